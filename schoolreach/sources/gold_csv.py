"""Saving the gold table as headed CSV and as Parquet split by state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import GOLD_COLUMNS
from .tables import read_parquet

GOLD_SCHEMA = (
    "school_id STRING, school_name STRING, state_name STRING, district_name STRING, "
    "total_students DOUBLE, total_teachers DOUBLE, latitude DOUBLE, longitude DOUBLE, "
    "distance_km DOUBLE, PTR DOUBLE, is_desert BOOLEAN, is_zombie BOOLEAN, "
    "fragility_score INT, school_category STRING"
)

# Options shared by writer and reader so that every text survives the trip:
# doubled quotes inside quoted fields, spaces kept, NULL as an empty field and
# an empty text as "".
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_gold_csv(gold: DataFrame, path: str) -> None:
    """Write gold as a headed CSV folder, replacing what was there."""
    gold.select(*GOLD_COLUMNS).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_gold_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a gold CSV folder with the gold column types."""
    # The reader takes an empty text for a NULL unless it is given another value meanwhile.
    empty = "\u0000"
    rows = spark.read.schema(GOLD_SCHEMA).options(**dict(_CSV_OPTIONS, multiLine="true", emptyValue=empty)).csv(path)
    return rows.select(*[
        F.when(F.col(c) == empty, "").otherwise(F.col(c)).alias(c) if kind == "string" else c
        for c, kind in rows.dtypes
    ])


# The partition column. Spark's own folder names cannot tell NULL from an
# empty name, so a state's folder is its name after an underscore and NULL has
# a folder without one; the exact name stays in the files.
_FOLDER = "state_folder"

# For ``read_gold_by_state``: every state (None is the state of rows without one).
ALL_STATES = object()


def _state_folder(state: Column) -> Column:
    return F.coalesce(F.concat(F.lit("_"), state), F.lit("none"))


def write_gold_by_state(gold: DataFrame, path: str) -> None:
    """Write gold as Parquet with one folder per state, replacing earlier output.

    Rows are brought together by state, so a state fills few files; Spark
    splits a state too large for one task over several.
    """
    (
        gold.select(*GOLD_COLUMNS).withColumn(_FOLDER, _state_folder(F.col("state_name")))
        .hint("rebalance", _FOLDER)
        .write.mode("overwrite").partitionBy(_FOLDER).parquet(path)
    )


def read_gold_by_state(spark: SparkSession, path: str, state: str | None | object = ALL_STATES) -> DataFrame:
    """Gold saved by ``write_gold_by_state``; only one state's folder when a state (or None) is given."""
    read_parquet(spark, path, "gold by state")  # fails with a clear error when absent
    df = spark.read.schema(f"{GOLD_SCHEMA}, {_FOLDER} STRING").parquet(path)
    if state is not ALL_STATES:
        df = df.filter(F.col(_FOLDER) == _state_folder(F.lit(state).cast("string")))
    return df.select(*GOLD_COLUMNS)
