"""Continuous jobs: CSV submissions into silver, dashboard requests into answers.

Both read a landing folder as a stream with a fixed schema and handle every
micro-batch with the same code as the batch job, through ``foreachBatch``.
Each micro-batch writes its own folder ``batch-<id>`` under the output with
overwrite. The stream's checkpoint records which files each batch holds
before the batch runs and that it finished afterwards, so after a restart a
batch that was cut off is run again over the same files and replaces its
own partial output, and no file is read twice or skipped. The output table
is all batch folders read together.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans import requests as rq
from ..plans.silver import SILVER_CSV_COLUMNS, report_of, silver_with_report
from ..sources.csv_files import batch_limit, csv_stream, paths_of, read_csv_by_header
from ..sources.tables import write_parquet

_log = logging.getLogger(__name__)

VIEW_REQUEST_SCHEMA = (
    "request_id BIGINT, requested_at TIMESTAMP, state_name STRING, district_name STRING, "
    "school_category STRING, show_deserts BOOLEAN, show_zombies BOOLEAN, ptr_low INT, ptr_high INT"
)


@dataclass
class BatchReport:
    """Row counts of one micro-batch."""

    batch_id: int
    rows_read: int
    rows_kept: int
    rows_dropped: int


def batch_folder(out_path: str, batch_id: int) -> str:
    return f"{out_path.rstrip('/')}/batch-{batch_id:010d}"


def _read_all(spark: SparkSession, out_path: str, what: str) -> DataFrame:
    """Everything a stream has written to ``out_path``: all batch folders."""
    try:
        return spark.read.option("recursiveFileLookup", True).parquet(out_path)
    except AnalysisException as err:
        raise FileNotFoundError(f"{what} not found at {out_path}") from err


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- CSV submissions into silver -------------------------------------------

def silver_batch(batch: DataFrame, batch_id: int, silver_path: str) -> BatchReport:
    """Append one micro-batch of CSV files to silver; return its counts."""
    rows = read_csv_by_header(batch.sparkSession, paths_of(batch), SILVER_CSV_COLUMNS)
    silver, obs = silver_with_report(rows)
    write_parquet(silver, batch_folder(silver_path, batch_id))
    r = report_of(obs)
    report = BatchReport(batch_id, r.rows_read, r.rows_kept, r.rows_dropped)
    _log.info("silver batch %d: read %d, kept %d, dropped %d", batch_id, report.rows_read,
              report.rows_kept, report.rows_dropped)
    return report


def start_silver_ingest(spark: SparkSession, landing: str, silver_path: str, checkpoint: str, *,
                        files_per_batch: int | None = None, available_now: bool = False,
                        every: str = "30 seconds") -> StreamingQuery:
    """Start ingesting CSV files landing under ``landing`` into silver.

    ``available_now`` processes the files present and stops; otherwise the
    folder is polled ``every`` interval. Batches are as in ``csv_stream``.
    """
    writer = (
        csv_stream(spark, landing, files_per_batch).writeStream
        .foreachBatch(lambda df, i: silver_batch(df, i, silver_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def ingest_available_csv(spark: SparkSession, landing: str, silver_path: str, checkpoint: str,
                         files_per_batch: int | None = None) -> None:
    """Ingest every CSV file landed so far and not yet ingested, then stop."""
    _run(start_silver_ingest(spark, landing, silver_path, checkpoint,
                             files_per_batch=files_per_batch, available_now=True))


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return _read_all(spark, silver_path, "silver table")


# ---- dashboard requests into answers ----------------------------------------

def answer_batch(batch: DataFrame, batch_id: int, gold: DataFrame, cells: DataFrame, out_path: str) -> int:
    """Answer one micro-batch of requests against the fixed gold table."""
    answers = rq.answer_view_requests(gold, batch, cells=cells)
    write_parquet(answers, batch_folder(out_path, batch_id))
    return batch_id


def start_request_answers(spark: SparkSession, gold: DataFrame, landing: str, out_path: str,
                          checkpoint: str, *, files_per_batch: int | None = None, available_now: bool = False,
                          every: str = "5 seconds") -> StreamingQuery:
    """Start answering the request files landing under ``landing``.

    Every batch reads all of gold's cells, so one takes all files that wait, up to
    ``BATCH_BYTES``, unless ``files_per_batch`` is given.

    ``gold`` stays fixed while the stream runs; its per-view aggregate
    cells are computed once, kept, and shared by every micro-batch.
    """
    cells = rq.gold_cells(gold).persist(StorageLevel.MEMORY_AND_DISK)
    cells.count()
    source = (
        spark.readStream.schema(VIEW_REQUEST_SCHEMA)
        .option(*batch_limit(files_per_batch))
        .parquet(landing)
    )
    writer = (
        source.writeStream
        .foreachBatch(lambda df, i: answer_batch(df, i, gold, cells, out_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def answer_available_requests(spark: SparkSession, gold: DataFrame, landing: str, out_path: str,
                              checkpoint: str, files_per_batch: int | None = None) -> None:
    """Answer every request file landed so far and not yet answered, then stop."""
    _run(start_request_answers(spark, gold, landing, out_path, checkpoint,
                               files_per_batch=files_per_batch, available_now=True))


def read_answers(spark: SparkSession, out_path: str) -> DataFrame:
    return _read_all(spark, out_path, "request answers")
