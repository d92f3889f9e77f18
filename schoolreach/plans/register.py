"""Register-level reports: repeated codes, current rows, shifted names.

All of them work on the landed register as submitted (text columns), before
any cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import REGISTER_COLUMNS

REGISTER_KEY = "udise_school_code"


def latest_record_per_school(register: DataFrame) -> DataFrame:
    """One current row per school code: greatest ``loaded_at``, then greatest
    ``source_file``; remaining ties are interchangeable.

    The pick is the greatest (loaded_at, source_file, other columns) struct
    per code, so a code with very many rows is reduced by partial aggregation
    instead of being gathered into one window partition.
    """
    cols = register.columns
    order = F.struct(
        F.col("loaded_at"), F.col("source_file"),
        *[F.col(c) for c in cols if c not in ("loaded_at", "source_file")],
    )
    return (
        register.groupBy(REGISTER_KEY)
        .agg(F.max(order).alias("best"))
        .select("best.*")
        .select(*cols)
    )


def latest_schools(register: DataFrame) -> DataFrame:
    """``latest_record_per_school`` without the columns after the last one that cleaning reads.

    Every row travels to its code's task, so spare columns cost most here. Those
    further in front stay: they may decide between tied rows.
    """
    columns = [c for c in register.columns if c not in ("loaded_at", "source_file")]
    last = max(i for i, c in enumerate(columns) if c in REGISTER_COLUMNS)
    return latest_record_per_school(register.select(*columns[:last + 1], "loaded_at", "source_file"))


def duplicate_code_report(register: DataFrame) -> DataFrame:
    """Codes submitted in more than one row: rows, distinct versions, first and
    last load time.

    Versions are counted by first reducing to distinct rows (NULL equal to
    NULL, as ``distinct`` compares), then counting per code; both steps
    aggregate map-side.
    """
    per_code = register.groupBy(REGISTER_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).filter(F.col("rows") > 1)
    versions = register.distinct().groupBy(REGISTER_KEY).agg(F.count(F.lit(1)).alias("versions"))
    return per_code.join(versions, REGISTER_KEY).select(
        REGISTER_KEY,
        F.col("rows").cast("bigint").alias("rows"),
        F.col("versions").cast("bigint").alias("versions"),
        "first_loaded_at",
        "last_loaded_at",
    )


def shifted_name_candidates(register: DataFrame) -> DataFrame:
    """Rows whose state field holds a name that some row uses as a district.

    The set of district names is deduplicated (map-side) and joined with a
    left-semi join; Spark broadcasts it when it is small and shuffles both
    sides otherwise, so nothing depends on its size.
    """
    districts = (
        register.select(F.col("district_name").alias("state_name"))
        .filter(F.col("state_name").isNotNull())
        .distinct()
    )
    return (
        register.filter(F.col("state_name").isNotNull())
        .join(districts, on="state_name", how="left_semi")
        .select(
            REGISTER_KEY, "state_name", "district_name", "loaded_at",
            F.coalesce(F.col("district_name") == F.col("state_name"), F.lit(False)).alias("same_row"),
        )
    )
