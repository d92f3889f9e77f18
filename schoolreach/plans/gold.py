"""The gold job: clean register rows, split by level, nearest secondary school, scores.

Everything up to the split is one narrow (shuffle-free) stage over the
register. The only shuffles are those of the nearest-neighbour search.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, GOLD_COLUMNS, Rules
from ..functions.scoring import fragility_score, is_desert, is_zombie, pupil_teacher_ratio
from ..operators.cleaning import clean_rows, tag_rejects
from ..operators.nearest import nearest_join
from ..runtime import materialize

# Columns of a clean row that the search and the scores need.
SCORED_COLUMNS = ("school_id", "latitude", "longitude", "total_students", "total_teachers", "is_high_school")


# Text columns of gold, which only some readers need.
TEXT_COLUMNS = ("school_name", "state_name", "district_name", "school_category")


@dataclass
class GoldReport:
    """Row counts of one gold build."""

    rows_read: int
    rows_dropped: int
    rows_kept: int
    primary: int
    secondary: int


def split_levels(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Primary (level 0) and secondary (level 1) rows of a classified frame."""
    level = F.col("is_high_school")
    return clean.filter(level == 0), clean.filter(level == 1)


def score(schools: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add PTR, the two risk flags and the fragility score to rows with a distance."""
    return (
        schools.withColumn("PTR", pupil_teacher_ratio("total_students", "total_teachers"))
        .withColumn("is_desert", is_desert("distance_km", rules))
        .withColumn("is_zombie", is_zombie("PTR", "total_teachers", rules))
        .withColumn("fragility_score", fragility_score("distance_km", "total_teachers", rules))
    )


def project_gold(df: DataFrame) -> DataFrame:
    """The fourteen gold columns, or those of them that ``df`` has, in their fixed order and types."""
    types = {
        "school_id": "string", "school_name": "string", "state_name": "string",
        "district_name": "string", "total_students": "double", "total_teachers": "double",
        "latitude": "double", "longitude": "double", "distance_km": "double", "PTR": "double",
        "is_desert": "boolean", "is_zombie": "boolean", "fragility_score": "int",
        "school_category": "string",
    }
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in GOLD_COLUMNS if c in df.columns])


def scored_nearest(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Primary rows of ``clean`` with their nearest secondary school, scored.

    Gold's columns plus ``nearest_id``, the winning target's school_id.
    Runs the nearest-neighbour search eagerly; raises ``ValueError`` when no
    secondary school survives cleaning.
    """
    primary, secondary = split_levels(clean)
    joined = nearest_join(primary.drop("is_high_school"), secondary.select("school_id", "latitude", "longitude"))
    return score(joined, rules)


def build_gold_detail(register: DataFrame, rules: Rules = DEFAULT_RULES,
                      report: list | None = None, extra: tuple[str, ...] = (),
                      texts: tuple[str, ...] = TEXT_COLUMNS) -> DataFrame:
    """Materialized gold rows plus ``nearest_id`` and the register columns
    named in ``extra``, from register rows (raw text).

    Repeated rows are kept: one row per surviving primary row. Of the text
    columns only ``texts`` are carried through the search. If ``report`` is a list, a ``GoldReport`` is appended to it.
    """
    obs = Observation("gold_cleaning")
    tagged = tag_rejects(register, rules).observe(
        obs,
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("reject_rule").isNull()).alias("kept"),
    )
    clean = materialize(clean_rows(tagged, rules, extra).select(*SCORED_COLUMNS, *texts, *extra))
    # The search keeps its result, and scores are cheap: nothing is written a second time.
    columns = [c for c in GOLD_COLUMNS if c in texts or c not in TEXT_COLUMNS]
    detail = scored_nearest(clean, rules).select(*columns, "nearest_id", *extra)
    if report is not None:
        m = obs.get
        levels = {r["is_high_school"]: r["n"] for r in
                  clean.groupBy("is_high_school").agg(F.count(F.lit(1)).alias("n")).collect()}
        report.append(GoldReport(
            rows_read=m["read"], rows_dropped=m["read"] - m["kept"], rows_kept=m["kept"],
            primary=levels.get(0, 0), secondary=levels.get(1, 0),
        ))
    return detail


def build_gold(register: DataFrame, rules: Rules = DEFAULT_RULES,
               report: list | None = None) -> DataFrame:
    """Gold table of primary schools from register rows (raw text columns)."""
    return project_gold(build_gold_detail(register, rules, report))
