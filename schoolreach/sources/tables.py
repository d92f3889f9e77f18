"""Reading the landed Parquet tables and writing job outputs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of a table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table; a missing table stops with an error naming it."""
    path = table_path(folder, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            raise FileNotFoundError(f"input table {name!r} not found at {path}") from err
        raise


def read_parquet(spark: SparkSession, path: str, what: str = "table") -> DataFrame:
    """Read a Parquet folder; a missing folder stops with an error naming it."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            raise FileNotFoundError(f"{what} not found at {path}") from err
        raise


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace a Parquet folder with ``df``.

    The output committer only publishes the files when the job succeeds, so
    an interrupted run leaves the previous output or none, and a rerun
    replaces whatever an interrupted run left behind.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
