"""Token ids of a corpus as compact files with random access by document.

A token folder is a Parquet table of blocks. Each block holds the ids of some
million tokens as one array, in ascending order of doc_id, and the document
boundaries in it as an Elias-Fano code. Blocks are ordered by (part, block).
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .elias_fano import EliasFano, encode
from .encoding import encoder, read_tokenizer, strings
from .packing import END_ID
from .store import new_path, stored
from .token_counts import TOKENIZER

BLOCK_TOKENS = 4_000_000


def id_bytes(model: bytes, kind: str, end_id: int) -> int:
    """Bytes that each id of a tokenizer takes: two or four."""
    return 2 if max(encoder(model, kind).greatest, end_id) < 1 << 16 else 4


def byte_strings(tokens: np.ndarray, stops: np.ndarray) -> pa.Array:
    """The bytes of ``tokens`` between each two ``stops``."""
    ends = (stops * tokens.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(stops) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(tokens))])


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of all ``documents``, each with ``end_id`` appended, to the new folder ``path``.

    Null texts are empty. Null ids come first; rows with equal ids are neighbours
    in any order. Ids take two bytes each where the vocabulary allows it. A document
    is never split, so one above ``BLOCK_TOKENS`` ids has a longer block.

    Texts are encoded where they are read, since their ids are far smaller to sort.
    """
    model, kind = read_tokenizer(tokenizer)
    width = id_bytes(model, kind, end_id)
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(model, kind)
        for batch in batches:
            held, size, done = [], 0, 0
            for k, ids in enumerate(known.ids(strings(batch.column(1))), 1):
                held.append(ids)
                size += len(ids)
                if size >= 4 * BLOCK_TOKENS or k == batch.num_rows:
                    tokens = np.frombuffer(end.join([*held, b""]), "<u4").astype(f"<u{width}")
                    stops = np.cumsum([0, *(len(ids) // 4 + 1 for ids in held)])
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, k - done), byte_strings(tokens, stops)], names=["doc_id", "ids"])
                    held, size, done = [], 0, k
        known.rest()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        docs, ids, stops, block = [], [], [0], 0

        def made() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "part": [part], "block": [block], "n_tokens": [stops[-1]], "width": [width],
                "doc_ids": pa.array([docs], pa.list_(kinds)), "boundaries": [encode(np.array(stops))], "ids": [b"".join(ids)],
            }, schema=pa.schema([("part", pa.int64()), ("block", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int32()),
                                 ("doc_ids", pa.list_(kinds)), ("boundaries", pa.binary()), ("ids", pa.binary())]))

        for batch in batches:
            kinds = batch.column(0).type
            for doc, own in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                ids.append(own.as_py())
                stops.append(stops[-1] + len(ids[-1]) // width)
                if stops[-1] >= BLOCK_TOKENS:
                    yield made()
                    docs, ids, stops, block = [], [], [0], block + 1
        if docs:
            yield made()

    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = rows.schema[0]
    # Stored first, as dividing by range reads its input twice.
    found = stored(rows.mapInArrow(encoded, T.StructType([own, *T.DataType.fromDDL("ids binary")])), "document-ids")
    schema = T.StructType([
        *T.DataType.fromDDL("part long, block long, n_tokens long, width int"),
        T.StructField("doc_ids", T.ArrayType(own.dataType)), *T.DataType.fromDDL("boundaries binary, ids binary")])
    (found.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(blocks, schema)
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: part, block, at (ids of the block before it), doc_id, n_tokens and ids
    (little-endian unsigned 32-bit)."""
    files = spark.read.parquet(path)
    columns = ["part", "block", "width", "doc_ids", "boundaries", "ids"]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                part, block, width, _, boundaries, ids = (c[k].as_py() if i != 3 else None for i, c in enumerate(batch.columns))
                stops = EliasFano(boundaries)
                tokens, docs = np.frombuffer(ids, f"<u{width}").astype("<u4"), batch.column(3)[k].values
                for first in range(0, len(docs), 1000):
                    own = stops.select(first, min(first + 1001, len(stops)))
                    n = len(own) - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, part)), pa.array(np.full(n, block)), pa.array(own[:-1]), docs.slice(first, n),
                         pa.array(np.diff(own)), byte_strings(tokens[own[0]:own[-1]], own - own[0])],
                        names=["part", "block", "at", "doc_id", "n_tokens", "ids"])

    schema = T.StructType([
        *T.DataType.fromDDL("part long, block long, at long"),
        T.StructField("doc_id", files.schema["doc_ids"].dataType.elementType), *T.DataType.fromDDL("n_tokens long, ids binary")])
    return files.select(columns).mapInArrow(documents, schema)


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """part, block and start: the number of ids in all blocks before it."""
    blocks = spark.read.parquet(path).select("part", "block", "n_tokens")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    # One row per written file, so a single task orders them.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return blocks.withColumn("_within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(parts, "part").select(
        "part", "block", (F.col("_before") + F.col("_within")).alias("start"))


def stored_token_ids(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the token files of all documents and read them back: place, length and checksum of each document."""
    path = path or new_path(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer)
    found = read_token_files(spark, path).select("part", "block", "at", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return found.join(block_starts(spark, path), ["part", "block"]).select(
        "doc_id", (F.col("start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
