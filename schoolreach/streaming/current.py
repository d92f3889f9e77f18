"""The current row of every school, kept up to date while register uploads arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.register import latest_record_per_school
from ..sources.tables import read_parquet, write_parquet

# Every so many batches the whole table is written, so readers never merge more than that.
WHOLE_EVERY = 16


def _folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch={batch_id}"


def keep_current(batch: DataFrame, batch_id: int, table: str) -> None:
    """Add one batch of uploads to ``table``.

    A batch is reduced to its own current rows and written to a folder of its own. As the choice
    between rows doesn't depend on their order, a batch that runs again after a failure writes the
    same rows to the same place.
    """
    rows = latest_record_per_school(batch)
    if batch_id and batch_id % WHOLE_EVERY == 0:
        rows = latest_record_per_school(_rows(batch.sparkSession, table, batch_id).unionByName(rows))
    write_parquet(rows, _folder(table, batch_id))


def _rows(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """Rows from the last whole table on, in batches below ``before``."""
    rows = read_parquet(spark, table, "current schools")
    if before is None:
        before = (rows.agg(F.max("batch")).first()[0] or 0) + 1
    return rows.where(F.col("batch").between((before - 1) // WHOLE_EVERY * WHOLE_EVERY, before - 1)).drop("batch")


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """One row per school code: the current one among all that have arrived."""
    return latest_record_per_school(_rows(spark, table))


def start_current_schools(spark: SparkSession, uploads: str, table: str, checkpoint: str, *, files_per_batch: int = 1,
                          available_now: bool = False, every: str = "30 seconds") -> StreamingQuery:
    """Follow the register files at ``uploads`` (a folder, or one file) and keep ``table``. ``checkpoint`` holds the progress.

    ``available_now`` takes the files that are there and stops.
    """
    schema, uploads = read_parquet(spark, uploads, "register uploads").schema, uploads.rstrip("/")
    # A stream takes a single file only from a pattern, here one that matches just this path.
    uploads = f"{uploads[:-1]}[{uploads[-1]}]"
    writer = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(uploads)
        .writeStream.foreachBatch(lambda rows, i: keep_current(rows, i, table)).option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()
