"""Per-school metrics: level, pupil-teacher ratio, risk flags and score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, Rules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_high_school(grade: Column | str, category: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """1 when the top grade is at least the secondary grade or the category
    mentions the keyword in any case, else 0. A NULL grade or category
    fails its own test."""
    by_grade = F.coalesce(_col(grade) >= F.lit(rules.secondary_min_grade), F.lit(False))
    by_name = F.coalesce(
        F.lower(_col(category)).contains(rules.secondary_keyword.lower()), F.lit(False)
    )
    return F.when(by_grade | by_name, F.lit(1)).otherwise(F.lit(0))


def pupil_teacher_ratio(students: Column | str, teachers: Column | str) -> Column:
    """Students per teacher rounded half-even to one decimal; 0 without teachers.

    ``rint`` rounds half to even in double arithmetic, matching the rule
    (s / t × 10 rounded to an integer) / 10.
    """
    s, t = _col(students), _col(teachers)
    safe_t = F.when(t > 0, t)
    return F.when(t > 0, F.rint(s / safe_t * F.lit(10.0)) / F.lit(10.0)).otherwise(F.lit(0.0))


def is_desert(distance_km: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Nearest secondary school strictly farther than the desert distance."""
    return _col(distance_km) > F.lit(rules.desert_km)


def is_zombie(ptr: Column | str, teachers: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Rounded ratio strictly below the floor with strictly more teachers than the minimum."""
    return (_col(ptr) < F.lit(rules.zombie_ptr_below)) & (
        _col(teachers) > F.lit(rules.zombie_teachers_above)
    )


def fragility_score(distance_km: Column | str, teachers: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Points for isolation plus points for having no teacher: 0, 50 or 100."""
    desert = F.when(is_desert(distance_km, rules), F.lit(rules.desert_weight)).otherwise(F.lit(0))
    empty = F.when(_col(teachers) == 0, F.lit(rules.no_teacher_weight)).otherwise(F.lit(0))
    return (desert + empty).cast("int")


def risk_color(desert: Column | str, zombie: Column | str) -> tuple[Column, Column, Column]:
    """Map colour (R, G, B): zombie gold, else desert red, else normal blue."""
    d, z = _col(desert), _col(zombie)

    def pick(zv: int, dv: int, nv: int) -> Column:
        return F.when(z, F.lit(zv)).when(d, F.lit(dv)).otherwise(F.lit(nv))

    return pick(255, 255, 0), pick(215, 50, 150), pick(0, 50, 255)
