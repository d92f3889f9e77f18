"""Session helpers: materializing intermediate results without long lineage."""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``materialize`` that also returns the row count."""
    kept = materialize(df)
    return kept, kept.count()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a checkpoint folder configured on the session the rows are written
    there as a Parquet table and read back, so a lost executor does not force
    the upstream plan to rerun and later joins are planned by the table's real
    size. Like checkpoints, the files stay until the folder is cleaned.
    Without one the rows are persisted to memory and disk, and a lost block is
    recomputed from the (deterministic) lineage.
    """
    shared = checkpoint_dir(df.sparkSession)
    if shared:
        path = f"{shared.rstrip('/')}/table-{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def output_root(spark: SparkSession) -> str:
    """Folder of all default outputs: the session's warehouse, which outlives the session."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/schoolreach"


def output_path(spark: SparkSession, name: str, source: str) -> str:
    """Default location of the output ``name`` made from the input ``source``: a folder of its own for each input."""
    return f"{output_root(spark)}/{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"
