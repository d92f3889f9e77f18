"""How gold moves when new uploads arrive.

``gold_latest`` is gold built from each code's current row only. Comparing
it before and after a cutoff shows which schools changed, including those
that changed without an upload of their own because a secondary school near
them appeared, moved or vanished.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, Rules
from ..operators.cleaning import clean_schools
from ..runtime import materialize
from .gold import SCORED_COLUMNS, build_gold_detail, project_gold, scored_nearest
from .register import latest_record_per_school, latest_schools

# Relative difference below which two distances count as equal.
DISTANCE_TOLERANCE = 1e-9


def gold_latest(register: DataFrame, rules: Rules = DEFAULT_RULES, report: list | None = None) -> DataFrame:
    """Gold of the current row of every school code."""
    return project_gold(build_gold_detail(latest_schools(register), rules, report))


def loaded_before(register: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Register rows that had landed before ``cutoff`` (a UTC time)."""
    return register.filter(F.col("loaded_at") < F.lit(cutoff.replace(tzinfo=dt.timezone.utc)))


def status_changes(before: DataFrame, after: DataFrame, tolerance: float = DISTANCE_TOLERANCE) -> DataFrame:
    """Schools added, removed or changed in desert flag, score or distance
    between two gold tables keyed by school_id (one shuffle join)."""
    b = before.select(
        "school_id", F.col("distance_km").alias("before_distance_km"),
        F.col("is_desert").alias("before_is_desert"), F.col("fragility_score").alias("before_score"),
        F.lit(True).alias("_in_before"),
    )
    a = after.select(
        "school_id", F.col("distance_km").alias("after_distance_km"),
        F.col("is_desert").alias("after_is_desert"), F.col("fragility_score").alias("after_score"),
        F.lit(True).alias("_in_after"),
    )
    joined = b.join(a, "school_id", "full")
    in_b, in_a = F.col("_in_before").isNotNull(), F.col("_in_after").isNotNull()
    d0, d1 = F.col("before_distance_km"), F.col("after_distance_km")
    moved = F.abs(d0 - d1) > F.lit(tolerance) * F.greatest(F.abs(d0), F.abs(d1))
    differs = (
        ~F.col("before_is_desert").eqNullSafe(F.col("after_is_desert"))
        | ~F.col("before_score").eqNullSafe(F.col("after_score"))
        | F.coalesce(moved, ~(d0.isNull() & d1.isNull()))
    )
    change = (
        F.when(in_a & ~in_b, F.lit("added"))
        .when(in_b & ~in_a, F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    return joined.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "school_id", "change", "before_distance_km", "after_distance_km", "before_is_desert",
        "after_is_desert", "before_score", "after_score",
    )


def desert_status_changes(register: DataFrame, cutoff: dt.datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Changes of current-row gold once uploads from ``cutoff`` on are taken in.

    Names and categories don't tell of a change, so they are left out before the searches.
    """
    def scored(rows: DataFrame) -> DataFrame:
        return scored_nearest(materialize(clean_schools(latest_record_per_school(rows), rules).select(*SCORED_COLUMNS)), rules)

    return status_changes(scored(loaded_before(register, cutoff)), scored(register))
