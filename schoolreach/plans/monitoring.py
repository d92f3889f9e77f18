"""Where isolation clusters, which secondary schools must stay, and how many schools report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES
from ..operators.nearest import knn_join
from ..runtime import materialize
from .register import REGISTER_KEY

CELL_DEGREES = 0.25
# Standard score from which an area counts as a hotspot: the usual 95 % level.
HOTSPOT_SCORE = 1.96
# Sketches of 2 ** 13 counters of a byte each: a standard error of 1.2 %.
SKETCH_SIZE = 13


def isolation_hotspots(gold: DataFrame, degrees: float = CELL_DEGREES, score: float = HOTSPOT_SCORE) -> DataFrame:
    """Grid cells with their own and their surroundings' desert schools, and how unlikely these are by chance.

    Surroundings are the cell and the eight around it, not wrapping at the antimeridian. z_score compares
    them with a draw of as many schools from all schools; it is null where there is nothing to compare.
    Schools beyond the range of coordinates don't count. Schools are reduced to cells before cells meet.
    """
    placed = gold.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    keys = ["cell_lat", "cell_lon"]
    cells = materialize(placed.groupBy(*[
        F.floor(F.col(c) / degrees).alias(k) for c, k in zip(("latitude", "longitude"), keys)
    ]).agg(F.count("*").alias("schools"), F.count_if("is_desert").alias("deserts")))
    n, deserts = cells.agg(F.coalesce(F.sum("schools"), F.lit(0)), F.coalesce(F.sum("deserts"), F.lit(0))).first()
    around = cells
    for k in keys:
        around = around.withColumn(k, F.explode(F.array(*[F.col(k) + step for step in (-1, 0, 1)])))
    around = around.groupBy(*keys).agg(F.sum("schools").alias("near_schools"), F.sum("deserts").alias("near_deserts"))
    m, p = F.col("near_schools"), deserts / max(n, 1)
    spread = F.sqrt(F.lit(p * (1 - p)) * m * (n - m) / max(n - 1, 1))
    z = F.when(spread > 0, (F.col("near_deserts") - m * p) / F.nullif(spread, F.lit(0.0)))
    return cells.join(around, keys).withColumn("z_score", z).select(
        *keys, "schools", "deserts", "near_schools", "near_deserts", "z_score",
        F.coalesce(F.col("z_score") >= score, F.lit(False)).alias("is_hotspot"))


def secondary_closure_impact(primary: DataFrame, secondary: DataFrame, km: float = DEFAULT_RULES.desert_km) -> DataFrame:
    """For each secondary school, the primary schools that would be deserts without it.

    These have it within ``km`` and no other. Both sides hold one row per school. Columns: school_id,
    new_deserts, students (theirs) and avg_distance_after_km to their next secondary school, null without any.
    Two neighbours of each primary school settle it, so no list of all pairs is made.
    """
    targets = secondary.select("school_id", "latitude", "longitude")
    near = knn_join(primary.select(F.col("school_id").alias("primary_id"), "total_students", "latitude", "longitude"), targets, k=2)
    first, second = (F.max(F.when(F.col("rank") == r, F.struct("distance", "target_id"))) for r in (1, 2))
    near = near.groupBy("primary_id").agg(
        first.alias("own"), second.alias("other"), F.max("total_students").alias("students"))
    alone = near.where((F.col("own.distance") <= km) & (F.col("other").isNull() | (F.col("other.distance") > km)))
    lost = alone.groupBy(F.col("own.target_id").alias("school_id")).agg(
        F.count("*").alias("new_deserts"), F.sum("students").alias("students"), F.avg("other.distance").alias("avg_distance_after_km"))
    return targets.select("school_id").join(lost, "school_id", "left").select(
        "school_id", F.coalesce("new_deserts", F.lit(0)).cast("long").alias("new_deserts"),
        F.coalesce("students", F.lit(0.0)).cast("double").alias("students"), "avg_distance_after_km")


def monthly_submissions(register: DataFrame) -> DataFrame:
    """One summary for each state_code and month (UTC) of loading: rows, and a sketch of the school codes."""
    loaded = F.to_utc_timestamp("loaded_at", F.current_timezone())
    return register.groupBy(F.substring(REGISTER_KEY, 1, 2).alias("state_code"), F.trunc(loaded, "month").alias("month")).agg(
        F.count("*").alias("rows"), F.hll_sketch_agg(REGISTER_KEY, F.lit(SKETCH_SIZE)).alias("codes"))


def submissions_by_period(summaries: DataFrame) -> DataFrame:
    """Rows and distinct schools of each state for every span between two of its months.

    ``summaries`` come from ``monthly_submissions``. A school that reports in several months of a span counts
    once, as sketches are merged. A state has few months, so spans stay few however large the register.
    """
    firsts = summaries.select("state_code", F.col("month").alias("first_month"))
    spans = summaries.join(firsts, "state_code").where("first_month <= month")
    upto = Window.partitionBy("state_code", "first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select(
        "state_code", "first_month", F.col("month").alias("last_month"), F.sum("rows").over(upto).alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("codes").over(upto)).alias("schools"))
