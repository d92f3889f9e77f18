"""Cleaning rules of the register, as narrow (shuffle-free) projections.

Each rule is a boolean column over the raw register columns. The rules are
applied in a fixed order and every rejected row is tagged with the first rule
it fails, so the audit reports (funnel, per-file audit, quarantine) and the
gold job agree on every row by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, RENAMES, Rules
from ..functions.numbers import is_all_digits, parse_count, parse_int, parse_number
from ..functions.scoring import is_high_school

# Reject rules in the order they are applied.
REJECT_RULES = (
    "numeric_district",
    "numeric_state",
    "state_equals_district",
    "ratio_above_150",
    "missing_coordinate",
    "zero_coordinate",
)

NAME_RULES = REJECT_RULES[:4]


def rule_conditions(
    state: str = "state_name",
    district: str = "district_name",
    teachers: str = "total_teachers",
    students: str = "class_students",
    lat: str = "latitude",
    lon: str = "longitude",
    rules: Rules = DEFAULT_RULES,
) -> dict[str, Column]:
    """Boolean column per reject rule over raw text columns; never NULL."""
    t = parse_count(teachers)
    s = parse_count(students)
    divisor = F.when(t == 0, F.lit(1.0)).otherwise(t)
    plat, plon = parse_number(lat), parse_number(lon)
    return {
        "numeric_district": is_all_digits(district),
        "numeric_state": is_all_digits(state),
        "state_equals_district": F.coalesce(F.col(state) == F.col(district), F.lit(False)),
        "ratio_above_150": s / divisor > F.lit(rules.max_students_per_teacher),
        "missing_coordinate": plat.isNull() | plon.isNull(),
        "zero_coordinate": F.coalesce((plat == 0) | (plon == 0), F.lit(False)),
    }


def first_failed_rule(conditions: dict[str, Column], names=REJECT_RULES) -> Column:
    """Name of the first rule a row fails, NULL when it passes all of them."""
    out = None
    for name in names:
        out = (F.when(conditions[name], F.lit(name)) if out is None
               else out.when(conditions[name], F.lit(name)))
    return out


def tag_rejects(register: DataFrame, rules: Rules = DEFAULT_RULES, column: str = "reject_rule") -> DataFrame:
    """Register rows with the first rule each fails (NULL for clean rows)."""
    return register.withColumn(column, first_failed_rule(rule_conditions(rules=rules)))


def sanitize(register: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Name, count and outlier rules; coordinates, grade and category untouched.

    Output: the school columns with counts as doubles. Applying it again to
    its own output changes nothing.
    """
    conds = rule_conditions(
        students="total_students" if "total_students" in register.columns else "class_students",
        rules=rules,
    )
    keep = ~(conds["numeric_district"] | conds["numeric_state"]
             | conds["state_equals_district"] | conds["ratio_above_150"])
    base = register.filter(keep)
    if "udise_school_code" in base.columns:
        base = base.withColumnsRenamed(RENAMES)
    return base.select(
        "school_id", "school_name", "state_name", "district_name",
        F.col("latitude").cast("string").alias("latitude"),
        F.col("longitude").cast("string").alias("longitude"),
        F.col("class_to").cast("string").alias("class_to"),
        "school_category",
        parse_count(F.col("total_teachers").cast("string")).alias("total_teachers"),
        parse_count(F.col("total_students").cast("string")).alias("total_students"),
    )


def clean_rows(tagged: DataFrame, rules: Rules = DEFAULT_RULES, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed school rows of a tagged register that pass every rule.

    Columns: school_id, names, category, parsed latitude/longitude/class_to,
    counts as doubles, the register columns named in ``extra`` unchanged and
    is_high_school (0 or 1).
    """
    return (
        tagged.filter(F.col("reject_rule").isNull())
        .select(
            F.col("udise_school_code").cast("string").alias("school_id"),
            "school_name", "state_name", "district_name",
            parse_number(F.col("latitude").cast("string")).alias("latitude"),
            parse_number(F.col("longitude").cast("string")).alias("longitude"),
            parse_number(F.col("class_to").cast("string")).alias("class_to"),
            "school_category",
            parse_count(F.col("total_teachers").cast("string")).alias("total_teachers"),
            parse_count(F.col("class_students").cast("string")).alias("total_students"),
            *extra,
        )
        .withColumn("is_high_school", is_high_school("class_to", "school_category", rules))
    )


def clean_schools(register: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Register rows that pass every rule, typed and classified by level."""
    return clean_rows(tag_rejects(register, rules), rules)


def school_levels(register: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The primary/secondary split of the clean rows."""
    return clean_schools(register, rules).select(
        "school_id", "class_to", "school_category", "is_high_school"
    )


def cleaning_funnel(register: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows read, dropped per rule (first failure only), clean, secondary, primary.

    One global aggregation with map-side partial counts, so only one small
    row per task crosses the network.
    """
    tagged = tag_rejects(register, rules).withColumn(
        "level", is_high_school(parse_number("class_to"), F.col("school_category"), rules)
    )
    rule = F.col("reject_rule")
    aggs = [F.count(F.lit(1)).alias("read")]
    aggs += [F.count_if(rule == F.lit(name)).alias(name) for name in REJECT_RULES]
    aggs += [
        F.count_if(rule.isNull()).alias("clean"),
        F.count_if(rule.isNull() & (F.col("level") == 1)).alias("secondary"),
        F.count_if(rule.isNull() & (F.col("level") == 0)).alias("primary"),
    ]
    stages = ["read", *REJECT_RULES, "clean", "secondary", "primary"]
    totals = tagged.agg(*aggs)
    stacked = ", ".join(f"'{s}', `{s}`" for s in stages)
    return totals.selectExpr(f"stack({len(stages)}, {stacked}) as (stage, rows)").select(
        "stage", F.col("rows").cast("bigint").alias("rows")
    )


def quarantine_rejects(register: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every rejected register row, unchanged, with the first rule it failed."""
    return tag_rejects(register, rules).filter(F.col("reject_rule").isNotNull())


def source_file_audit(register: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per upload: rows, rejects per rule, rows kept and kept secondary rows."""
    tagged = tag_rejects(register, rules).withColumn(
        "level", is_high_school(parse_number("class_to"), F.col("school_category"), rules)
    )
    rule = F.col("reject_rule")
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(rule == F.lit(name)).alias(name) for name in REJECT_RULES]
    aggs += [
        F.count_if(rule.isNull()).alias("kept"),
        F.count_if(rule.isNull() & (F.col("level") == 1)).alias("secondary"),
    ]
    return tagged.groupBy("source_file").agg(*aggs)


def usable_coordinates(lat: Column | str = "latitude", lon: Column | str = "longitude") -> Column:
    """Both coordinates parse as numbers and neither is zero (never NULL)."""
    plat, plon = parse_number(lat), parse_number(lon)
    return F.coalesce((plat != 0) & (plon != 0), F.lit(False))


def typed_silver(rows: DataFrame) -> DataFrame:
    """Silver rows: parsed coordinates, integer teachers, usable coordinates only.

    Column names and order are kept; every other column is unchanged.
    """
    kept = rows.filter(usable_coordinates())
    typed = {
        "latitude": parse_number("latitude"),
        "longitude": parse_number("longitude"),
        "total_teachers": parse_int(F.col("total_teachers").cast("string")),
    }
    return kept.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in rows.columns])


def row_audit(rows: DataFrame) -> DataFrame:
    """Rows read, kept by the silver coordinate check, and dropped."""
    ok = usable_coordinates()
    return rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_in"),
        F.count_if(ok).cast("bigint").alias("rows_kept"),
    ).withColumn("rows_dropped", F.col("rows_in") - F.col("rows_kept"))
