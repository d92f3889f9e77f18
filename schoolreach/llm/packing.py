"""Packing of tokenized documents into sequences of a fixed length.

Best-fit decreasing looks only at lengths, and there are no more lengths than
tokens in a sequence. So the plan is made from the number of pieces of each
length, however many documents there are, and each piece then finds its place
from its number among the pieces of its length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .encoding import encoder, read_tokenizer, strings
from .store import stored
from .token_counts import TOKENIZER

SEQUENCE_TOKENS = 1024
END_ID = 2
BATCH_BYTES = 8_000_000


class Run(NamedTuple):
    """Pieces first..last-1 of one length: ``per_bin`` to a sequence, from ``bin`` and ``offset`` on."""

    length: int
    first: int
    last: int
    bin: int
    per_bin: int
    offset: int


class OpenBins:
    """Open sequences by remaining capacity, under a segment tree that finds the tightest fit."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.some = [False] * (2 * self.leaves)
        self.bins: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]

    def _mark(self, capacity: int) -> None:
        node = self.leaves + capacity
        self.some[node] = bool(self.bins[capacity])
        while node > 1:
            node //= 2
            self.some[node] = self.some[2 * node] or self.some[2 * node + 1]

    def put(self, capacity: int, first: int, n: int) -> None:
        """``n`` sequences from number ``first`` on have this capacity left."""
        if n and capacity:
            self.bins[capacity].append((first, n))
            self._mark(capacity)

    def take(self, capacity: int) -> tuple[int, int]:
        found = self.bins[capacity].pop()
        self._mark(capacity)
        return found

    def tightest(self, length: int) -> int | None:
        """The least capacity of an open sequence that holds ``length``."""
        node = self.leaves + length
        while not self.some[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.some[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_plan(counts: dict[int, int], size: int) -> list[Run]:
    """Best-fit decreasing for ``counts[length]`` pieces of each length.

    Equal pieces that meet equal open sequences are placed in one step, with the
    result that placing them one by one has.
    """
    runs, opened, bins = [], 0, OpenBins(size)
    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            capacity = bins.tightest(length)
            if capacity is None:
                capacity, first, n = size, opened, -(-(total - placed) // (size // length))
                opened += n
            else:
                first, n = bins.take(capacity)
            fit = capacity // length
            full = min(n, (total - placed) // fit)
            rest = min(total - placed - full * fit, fit - 1) if full < n else 0
            for start, k, per_bin in ((first, full, fit), (first + full, int(rest > 0), rest)):
                if k:
                    runs.append(Run(length, placed, placed + k * per_bin, start, per_bin, size - capacity))
                    bins.put(capacity - per_bin * length, start, k)
                    placed += k * per_bin
            used = full + (rest > 0)
            bins.put(capacity, first + used, n - used)
    return runs


class PieceNumbers:
    """Numbers the pieces of each length that one task meets, from 0 on."""

    SCHEMA = "_length int, _task long, _nth long"

    def __init__(self, size: int):
        self.task = TaskContext.get().partitionId()
        self.met = np.zeros(size + 1, np.int64)

    def __call__(self, lengths: np.ndarray) -> list[pa.Array]:
        """The columns of ``SCHEMA`` for the next pieces. Length 0 stands for pieces that fit nowhere."""
        order = np.argsort(lengths, kind="stable")
        found, starts, counts = np.unique(lengths[order], return_index=True, return_counts=True)
        nth = np.empty(len(order), np.int64)
        nth[order] = np.arange(len(order)) - np.repeat(starts - self.met[found], counts)
        self.met[found] += counts
        return [pa.array(lengths.astype(np.int32)), pa.array(np.full(len(order), self.task, np.int64)), pa.array(nth)]


def pack(pieces: DataFrame, size: int, length_col: str = "length") -> DataFrame:
    """``pieces`` with sequence_id and offset: their place in sequences of ``size`` tokens.

    Sequences are filled from offset 0 without gaps. Any other columns are kept;
    columns already called sequence_id or offset are replaced. A piece whose
    length is null, below 1 or above ``size`` has no place: both columns are null.
    """
    fits = F.coalesce(F.col(length_col).between(1, size), F.lit(False))
    rows = pieces.withColumn("_fits", F.when(fits, F.col(length_col).cast("int")).otherwise(F.lit(0)))
    schema = T.StructType([*rows.schema.fields[:-1], *T.DataType.fromDDL(PieceNumbers.SCHEMA)])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = PieceNumbers(size)
        for batch in batches:
            *kept, lengths = batch.columns
            yield pa.RecordBatch.from_arrays([*kept, *numbers(lengths.to_numpy(zero_copy_only=False))], names=schema.names)

    return _placed(rows.mapInArrow(number, schema), size)


def _placed(numbered: DataFrame, size: int) -> DataFrame:
    """Pieces with the columns of ``PieceNumbers``, which their places in sequences replace."""
    kept = [c for c in numbered.columns if c not in ("_length", "_task", "_nth", "sequence_id", "offset")]
    numbered = stored(numbered.select(*[F.col(f"`{c}`") for c in kept], "_length", "_task", "_nth"), "pieces")
    by_task = numbered.where("_length > 0").groupBy("_length", "_task").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("_length", "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    # One row for each length, so at most ``size`` rows reach the driver.
    counts = {r["_length"]: r["n"] for r in by_task.groupBy("_length").agg(F.sum("_n").alias("n")).collect()}
    runs = numbered.sparkSession.createDataFrame(
        best_fit_plan(counts, size), "_length int, _first long, _last long, _bin long, _per_bin long, _offset long")
    nth = F.col("_base") + F.col("_nth")
    at = F.col("_rank") - F.col("_first")
    # The plan's size depends on ``size`` alone, not on the number of pieces.
    return (
        numbered.join(bases, ["_length", "_task"], "left").withColumn("_rank", nth).alias("p")
        .join(F.broadcast(runs).alias("r"), (F.col("p._length") == F.col("r._length"))
              & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_last")), "left")
        .select(*[F.col(f"p.`{c}`") for c in kept],
                (F.col("_bin") + F.floor(at / F.col("_per_bin"))).cast("long").alias("sequence_id"),
                (F.col("_offset") + at % F.col("_per_bin") * F.col("p._length")).cast("long").alias("offset"))
    )


def numbered_pieces(documents: DataFrame, tokenizer: str, size: int, end_id: int = END_ID) -> DataFrame:
    """``token_pieces`` with the columns of ``PieceNumbers``, so that one Python worker for each core does both."""
    model, kind = read_tokenizer(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, numbers = encoder(model, kind), PieceNumbers(size)
        for batch in batches:
            rows: list[tuple[int, int, int, bytes]] = []
            held = 0

            def made() -> pa.RecordBatch:
                row, piece, start, ids = zip(*rows)
                lengths = np.array([len(x) // 4 for x in ids], np.int64)
                return pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(lengths), pa.array(ids, pa.binary()), *numbers(lengths)], names=schema.names)

            for i, own in enumerate(known.ids(strings(batch.column(1)))):
                own += end
                n = len(own) // 4
                for k, stop in enumerate(range((n - 1) % size + 1, n + 1, size)):
                    begin = stop - size if k else 0
                    rows.append((i, k, begin, own[4 * begin:4 * stop]))
                held += len(own)
                if held >= BATCH_BYTES:
                    yield made()
                    rows, held = [], 0
            if rows:
                yield made()
        known.rest()

    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = T.StructType([rows.schema[0], *T.DataType.fromDDL(
        f"piece int, start long, length long, ids binary, {PieceNumbers.SCHEMA}")])
    return rows.mapInArrow(cut, schema)


def token_pieces(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Documents as token ids with ``end_id`` appended, those above ``size`` cut into pieces.

    One row per piece: doc_id, piece, start (ids of the document before it),
    length and ids (little-endian unsigned 32-bit). All pieces but the first hold
    ``size`` ids. A null text is empty and gives one piece with the end id;
    repeated rows give pieces each, null ids stay, and no rows give none.
    """
    return numbered_pieces(documents, tokenizer, size, end_id).select("doc_id", "piece", "start", "length", "ids")


def pack_documents(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The ``token_pieces`` of ``documents``, ids included, with their places in sequences of ``size`` tokens."""
    return _placed(numbered_pieces(documents, tokenizer, size), size)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences of 1024 tokens, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = numbered_pieces(read_table(spark, folder, "documents"), path, SEQUENCE_TOKENS)
    return _placed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)
