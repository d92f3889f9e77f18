"""Reporting aggregates over the gold table.

Each report is one or two grouped aggregates with map-side partial results;
per-group rankings use a row_number filter that Spark plans with a partial
per-group limit before the shuffle, so a huge district (one city may hold a
tenth of all schools) ships only its first rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.cleaning import clean_schools
from ..runtime import materialize
from .dashboard import top_per_group
from .gold import SCORED_COLUMNS, scored_nearest, split_levels


def desert_schools(gold: DataFrame) -> DataFrame:
    """Every desert school (no ratio or name filter) with its risk figures."""
    return gold.filter(F.col("is_desert")).select(
        "school_id", "school_name", "state_name", "district_name", "distance_km", "PTR",
        "is_zombie", "fragility_score",
    )


def district_summary(gold: DataFrame) -> DataFrame:
    """Per (state, district): counts of schools, deserts, zombies and means."""
    return _area_summary(gold, "state_name", "district_name")


def gold_by_block(gold: DataFrame) -> DataFrame:
    """``district_summary`` one level down: per (state, district, block), for gold rows with their block_name."""
    return _area_summary(gold, "state_name", "district_name", "block_name")


def _area_summary(gold: DataFrame, *area: str) -> DataFrame:
    return gold.groupBy(*area).agg(
        F.count(F.lit(1)).cast("bigint").alias("schools"),
        F.count_if(F.col("is_desert")).cast("bigint").alias("deserts"),
        F.count_if(F.col("is_zombie")).cast("bigint").alias("zombies"),
        F.avg("distance_km").alias("avg_distance_km"),
        F.avg("PTR").alias("avg_ptr"),
        F.avg("fragility_score").cast("double").alias("avg_score"),
        F.avg("latitude").alias("avg_latitude"),
        F.avg("longitude").alias("avg_longitude"),
    )


def risk_rollup(gold: DataFrame) -> DataFrame:
    """Risk counts per district, per state and for the whole country.

    One grouping-sets aggregate: every level is computed from the same
    partial aggregates, and ``grouping_id`` tells a rolled-up NULL apart from
    a NULL name.
    """
    sets = [["state_name", "district_name"], ["state_name"], []]
    agg = gold.groupingSets(sets, "state_name", "district_name").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).cast("bigint").alias("schools"),
        F.count_if(F.col("is_desert")).cast("bigint").alias("deserts"),
        F.count_if(F.col("is_zombie")).cast("bigint").alias("zombies"),
        F.count_if(F.col("total_teachers") == 0).cast("bigint").alias("no_teachers"),
        F.avg("distance_km").alias("avg_distance_km"),
    )
    level = F.when(F.col("gid") == 0, "district").when(F.col("gid") == 1, "state").otherwise("all")
    return agg.select(
        level.alias("level"), "state_name", "district_name", "schools", "deserts", "zombies",
        "no_teachers", "avg_distance_km",
    )


def risk_flag_counts(gold: DataFrame) -> DataFrame:
    """Schools per combination of desert flag, zombie flag and score."""
    return gold.groupBy("is_desert", "is_zombie", "fragility_score").agg(
        F.count(F.lit(1)).cast("bigint").alias("schools")
    )


def district_name_collisions(gold: DataFrame) -> DataFrame:
    """District names used under at least two states, with their row counts."""
    named = gold.filter(F.col("district_name").isNotNull())
    return (
        named.groupBy("district_name")
        .agg(
            F.count_distinct("state_name").cast("bigint").alias("states"),
            F.count(F.lit(1)).cast("bigint").alias("schools"),
        )
        .filter(F.col("states") >= 2)
    )


def most_isolated_per_district(gold: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` primary schools farthest from a secondary school per district."""
    order = (F.col("distance_km").desc(), F.col("school_id").asc(), F.col("total_students").asc())
    return top_per_group(gold, ["state_name", "district_name"], n, order).select(
        "state_name", "district_name", "rank", "school_id", "distance_km"
    )


def desert_threshold_curve(gold: DataFrame, thresholds=range(1, 21)) -> DataFrame:
    """Schools farther than each threshold, and their share of all gold rows.

    One pass: a conditional count per threshold in a single aggregate,
    unpivoted into one row per threshold.
    """
    ths = list(thresholds)
    counts = gold.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("distance_km") > F.lit(float(t))).alias(f"t{t}") for t in ths],
    )
    stacked = ", ".join(f"{t}, t{t}" for t in ths)
    return counts.selectExpr("total", f"stack({len(ths)}, {stacked}) as (threshold_km, schools)").select(
        F.col("threshold_km").cast("int").alias("threshold_km"),
        F.col("schools").cast("bigint").alias("schools"),
        F.when(F.col("total") > 0, F.col("schools") / F.col("total")).alias("share"),
    )


def distance_quantiles_by_state(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile distance per state.

    ``percentile_approx`` keeps a mergeable sketch per group, so the
    quantiles cost one shuffle of sketches, not of rows; the rank error is
    at most 1/accuracy of the group size.
    """
    q = F.percentile_approx("distance_km", [0.5, 0.9, 0.99], accuracy)
    return gold.groupBy("state_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("schools"), q.alias("q")
    ).select(
        "state_name", "schools", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def secondary_catchment(nearest: DataFrame, targets: DataFrame) -> DataFrame:
    """Per secondary school: primary rows that have it as nearest, mean distance.

    ``nearest`` has nearest_id and distance_km per primary row; ``targets``
    the secondary rows. Counts are aggregated before the join, so the join
    is between two tables of at most one row per secondary school.
    """
    counts = nearest.groupBy(F.col("nearest_id").alias("school_id")).agg(
        F.count(F.lit(1)).alias("primaries"), F.avg("distance_km").alias("avg_distance_km")
    )
    ids = targets.select("school_id").distinct()
    return ids.join(counts, "school_id", "left").select(
        "school_id",
        F.coalesce(F.col("primaries"), F.lit(0)).cast("bigint").alias("primaries"),
        "avg_distance_km",
    )


def secondary_load(current: DataFrame) -> DataFrame:
    """Per secondary school: its own pupils and those of the primary schools nearest to it.

    ``current`` has one register row per school. Pupils are summed per target
    before the join, so a school that many others have as nearest is one row.
    The rows are cleaned once, for the search and for the schools' own pupils.
    """
    clean = materialize(clean_schools(current).select(*SCORED_COLUMNS))
    moved = scored_nearest(clean).groupBy(F.col("nearest_id").alias("school_id")).agg(
        F.count(F.lit(1)).alias("primaries"), F.sum("total_students").alias("moved_students")
    )
    own = split_levels(clean)[1].select(
        "school_id", F.coalesce(F.col("total_students"), F.lit(0.0)).cast("double").alias("own_students")
    )
    moving = F.coalesce(F.col("moved_students"), F.lit(0.0)).cast("double")
    return own.join(moved, "school_id", "left").select(
        "school_id", F.coalesce(F.col("primaries"), F.lit(0)).cast("bigint").alias("primaries"), "own_students",
        moving.alias("moved_students"), (F.col("own_students") + moving).alias("students_after"),
    )
