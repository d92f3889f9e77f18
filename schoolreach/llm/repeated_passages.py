"""Removal of byte strings that an earlier document has too, by suffix arrays.

A suffix array of the whole corpus would pass through one task. Instead each
50-byte string belongs to its least 20-byte gram by hash. Equal strings have equal
grams, so the shard that owns a gram sees all copies of its strings:

1. Texts are stored in chunks. Each chunk names its grams, each once, to their shards.
2. Shards return the grams that more than one document may have.
3. Chunks send the text around those, each piece once with its least document.
4. Shards build a suffix array of the different pieces and return the least
   document of every 50-byte string.
5. Chunks delete what has a smaller document.

A frequent passage takes one piece per chunk at most, however many documents hold it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .store import stored
from .suffix_array import suffix_array, words

LENGTH = 50
GRAM = 20
CHUNK_BYTES = 4_000_000
SHARD_BYTES = 16_000_000  # of text for each shard, so that its suffix array fits a task
MOST_WINDOWS = 64  # of one piece
BETWEEN = 255  # no UTF-8 text has this byte
NO_ID = -(1 << 63)


def packed(data: bytes) -> bytes:
    return pa.compress(data, codec="zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> bytes:
    return pa.decompress(data, size, codec="zstd", asbytes=True) if size else b""


class Pieces(NamedTuple):
    """Runs of neighbouring windows with one gram: first window, number, gram and document of each."""

    starts: np.ndarray
    sizes: np.ndarray
    grams: np.ndarray
    docs: np.ndarray


def pieces(data: np.ndarray, docs: np.ndarray, sizes: np.ndarray) -> Pieces:
    """All windows of ``LENGTH`` bytes inside the documents that lie in ``data`` one after another."""
    if len(data) < LENGTH:
        return Pieces(*[np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.int64)])
    eight = words(data)[:-7]
    hashes = eight[:-12] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    hashes += eight[8:-4] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> np.uint64(29)
    hashes += eight[12:] * np.uint64(0x165667B19E3779F9)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    least, span, wanted = hashes, 1, LENGTH - GRAM + 1
    while 2 * span <= wanted:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:len(least) - (wanted - span)], least[wanted - span:])
    ends = sizes.cumsum()
    # Windows start in a document up to LENGTH bytes before its end.
    open_ = np.zeros(len(data) + 1, np.int8)
    fits = sizes >= LENGTH
    np.add.at(open_, (ends - sizes)[fits], 1)
    np.add.at(open_, ends[fits] - LENGTH + 1, -1)
    inside = open_.cumsum(dtype=np.int8)[:len(least)] > 0
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    new[(ends - sizes)[fits]] = True
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(least)))
    parts = -(-lengths // MOST_WINDOWS)
    nth = np.arange(parts.sum()) - np.repeat(parts.cumsum() - parts, parts)
    starts = np.repeat(starts, parts) + nth * MOST_WINDOWS
    lengths = np.minimum(np.repeat(lengths, parts) - nth * MOST_WINDOWS, MOST_WINDOWS)
    kept = inside[starts]
    starts, lengths = starts[kept], lengths[kept]
    return Pieces(starts, lengths, least[starts], docs[np.searchsorted(ends, starts, "right")])


class Chunk(NamedTuple):
    """Documents and what they have to ask or tell their shards."""

    data: np.ndarray
    docs: np.ndarray
    sizes: np.ndarray

    @classmethod
    def read(cls, row: dict) -> Chunk:
        sizes = np.array(row["sizes"], np.int64)
        data = unpacked(row["data"], int(sizes.sum()))
        docs = np.array([NO_ID if d is None else d for d in row["docs"]], np.int64)
        return cls(np.frombuffer(data, np.uint8), docs, sizes)

    def shared(self, grams: np.ndarray, shards: int) -> tuple[Pieces, np.ndarray, dict[int, list[bytes]], dict[int, list[int]]]:
        """Pieces whose gram is in ``grams``; for each, its number among the different texts of its
        shard; and these texts and their least documents by shard."""
        found = pieces(*self)
        grams = np.sort(grams)
        at = np.minimum(np.searchsorted(grams, found.grams), max(0, len(grams) - 1))
        chosen = grams[at] == found.grams if len(grams) else np.zeros(len(at), bool)
        found = Pieces(*(x[chosen] for x in found))
        data = self.data.tobytes()
        numbers: dict[int, dict[bytes, int]] = {}
        least: dict[int, list[int]] = {}
        number = np.zeros(len(found.starts), np.int64)
        rows = zip(found.starts.tolist(), found.sizes.tolist(), (found.grams % np.uint64(shards)).tolist(), found.docs.tolist())
        for i, (start, size, shard, doc) in enumerate(rows):
            known = numbers.setdefault(shard, {})
            own = least.setdefault(shard, [])
            number[i] = k = known.setdefault(data[start:start + size + LENGTH - 1], len(own))
            if k == len(own):
                own.append(doc)
            elif doc < own[k]:
                own[k] = doc
        return found, number, {s: list(known) for s, known in numbers.items()}, least


def least_documents(texts: list[bytes], docs: np.ndarray) -> list[np.ndarray]:
    """For every 50-byte string of each text, the least of ``docs`` among the texts that hold it."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(bytes([BETWEEN]).join(texts) + bytes([BETWEEN]) * (LENGTH + 8), np.uint8)
    starts = np.concatenate([[0], (sizes[:-1] + 1).cumsum()]).astype(np.int64)
    windows = sizes - LENGTH + 1
    position = np.repeat(starts - (windows.cumsum() - windows), windows) + np.arange(windows.sum())
    text_of = np.full(len(data), -1, np.int32)
    text_of[position] = np.repeat(np.arange(len(texts), dtype=np.int32), windows)
    order = suffix_array(data)
    order = order[text_of[order] >= 0]
    # Whether each suffix shares LENGTH bytes with the one before it in the array, found in text order.
    previous = np.full(len(data), -1, np.int32)
    previous[order[1:]] = order[:-1]
    eight = words(data)
    other = previous[position]
    same = other >= 0
    for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        at = np.flatnonzero(same)
        same[at] = eight[position[at] + k] == eight[other[at] + k]
    common = np.zeros(len(data), bool)
    common[position] = same
    group = np.flatnonzero(~common[order])
    least = np.minimum.reduceat(docs[text_of[order]], group)
    answer = np.zeros(len(data), np.int64)
    answer[order] = np.repeat(least, np.diff(np.append(group, len(order))))
    return np.split(answer[position], windows.cumsum()[:-1])


def _chunks(documents: DataFrame) -> DataFrame:
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        docs, texts, held = [], [], 0

        def made() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "chunk": pa.array([task << 32 | number], pa.int64()), "docs": pa.array([docs], pa.list_(pa.int64())),
                "sizes": pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
                "data": pa.array([packed(b"".join(texts))], pa.binary())})

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                texts.append(text.as_py().encode())
                held += len(texts[-1])
                if held >= CHUNK_BYTES:
                    yield made()
                    number, docs, texts, held = number + 1, [], [], 0
        if docs:
            yield made()

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return stored(rows.mapInArrow(gather, "chunk long, docs array<long>, sizes array<long>, data binary"), "chunks")


def shard_count(chunks: DataFrame) -> int:
    """Shards for the text in ``chunks``: one for each ``SHARD_BYTES``, and no fewer than shuffle partitions."""
    size = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n))).first()[0] or 0
    return max(int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) for each row of ``documents``.

    Removes every byte covered by a 50-byte string that also starts in a document
    with a smaller integer doc_id. Null texts are empty, a null id is smaller than
    all others, and rows with equal ids don't remove each other's text.
    """
    chunks = _chunks(documents)
    shards = shard_count(chunks)

    def name_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for k in range(b.num_rows) for r in b.slice(k, 1).to_pylist()):
            found = pieces(*Chunk.read(row))
            order = np.lexsort((found.docs, found.grams))
            grams, docs = found.grams[order], found.docs[order]
            # A gram that two documents of the chunk have is named twice.
            new = np.ones(len(grams), bool)
            new[1:] = grams[1:] != grams[:-1]
            second = np.zeros(len(grams), bool)
            second[1:] = new[:-1] & ~new[1:]
            several = np.maximum.reduceat(docs, np.flatnonzero(new)) != docs[new] if len(grams) else new
            second[second] = several[new.cumsum()[second] - 1]
            grams = grams[new | second]
            for shard, own in _by_shard(grams, shards):
                yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "chunk": [row["chunk"]], "grams": [own.tobytes()]})

    def common_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by_key(batches):
            named = [np.frombuffer(r["grams"], np.uint64) for r in rows]
            found, counts = np.unique(np.concatenate(named), return_counts=True)
            found = found[counts > 1]
            for r, own in zip(rows, named):
                own = np.unique(own)
                at = np.minimum(np.searchsorted(found, own), max(0, len(found) - 1))
                own = own[found[at] == own] if len(found) else own[:0]
                if len(own):
                    yield pa.RecordBatch.from_pydict({"chunk": [r["chunk"]], "grams": [own.tobytes()]})

    def send_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for k in range(b.num_rows) for r in b.slice(k, 1).to_pylist()):
            _, _, texts, docs = Chunk.read(row).shared(np.frombuffer(b"".join(row["grams"]), np.uint64), shards)
            for shard, own in texts.items():
                sizes = np.array([len(t) for t in own], np.uint8)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard], pa.int32()), "chunk": [row["chunk"]], "sizes": [sizes.tobytes()],
                    "docs": [np.array(docs[shard], np.int64).tobytes()], "texts": [packed(b"".join(own))]})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by_key(batches):
            numbers: dict[bytes, int] = {}
            places, docs = [], []
            for r in rows:
                sizes = np.frombuffer(r["sizes"], np.uint8).astype(np.int64)
                text, stops = unpacked(r["texts"], int(sizes.sum())), sizes.cumsum().tolist()
                places.append(np.array([numbers.setdefault(text[a:b], len(numbers)) for a, b in zip([0, *stops], stops)]))
                docs.append(np.frombuffer(r["docs"], np.int64))
            least = np.full(len(numbers), np.iinfo(np.int64).max)
            np.minimum.at(least, np.concatenate(places), np.concatenate(docs))
            found = least_documents(list(numbers), least)
            for r, own in zip(rows, places):
                data = np.concatenate([found[i] for i in own])
                yield pa.RecordBatch.from_pydict({
                    "chunk": [r["chunk"]], "shard": pa.array([r["shard"]], pa.int32()), "least": [packed(data.tobytes())]})

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for k in range(b.num_rows) for r in b.slice(k, 1).to_pylist()):
            chunk = Chunk.read(row)
            found, number, texts, _ = chunk.shared(np.frombuffer(b"".join(row["grams"] or []), np.uint64), shards)
            edges = np.zeros(len(chunk.data) + 1, np.int32)
            shard_of = (found.grams % np.uint64(shards)).astype(np.int64)
            for reply in row["answers"] or []:
                sizes = np.array([len(t) - LENGTH + 1 for t in texts[reply["shard"]]])
                least = np.frombuffer(unpacked(reply["least"], int(8 * sizes.sum())), np.int64)
                own = np.flatnonzero(shard_of == reply["shard"])
                n = found.sizes[own]
                nth = np.arange(n.sum()) - np.repeat(n.cumsum() - n, n)
                earlier = least[np.repeat((sizes.cumsum() - sizes)[number[own]], n) + nth] < np.repeat(found.docs[own], n)
                at = (np.repeat(found.starts[own], n) + nth)[earlier]
                np.add.at(edges, at, 1)
                np.add.at(edges, at + LENGTH, -1)
            gone = edges.cumsum()[:-1] > 0
            stops = chunk.sizes.cumsum()
            for first in range(0, len(stops), 1000):
                out = []
                for doc, a, b in zip(row["docs"][first:first + 1000], (stops - chunk.sizes)[first:first + 1000].tolist(), stops[first:first + 1000].tolist()):
                    own = gone[a:b]
                    spans = int(own[0]) + int((own[1:] & ~own[:-1]).sum()) if b > a else 0
                    out.append({"doc_id": doc, "n_bytes": b - a, "n_removed": int(own.sum()), "n_spans": spans,
                                "kept": (chunk.data[a:b][~own] if spans else chunk.data[a:b]).tobytes()})
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    def by_shard(df: DataFrame) -> DataFrame:
        return df.repartition(shards, "shard").sortWithinPartitions("shard", "chunk")

    named = by_shard(chunks.mapInArrow(name_grams, "shard int, chunk long, grams binary"))
    common = stored(named.mapInArrow(common_grams, "chunk long, grams binary"), "common-grams")
    # Lists here have a row for each shard at most.
    asked = common.groupBy("chunk").agg(F.sort_array(F.collect_list("grams")).alias("grams"))
    sent = by_shard(chunks.join(asked, "chunk").mapInArrow(
        send_pieces, "shard int, chunk long, sizes binary, docs binary, texts binary"))
    answers = stored(sent.mapInArrow(answer, "chunk long, shard int, least binary"), "least-documents")
    answers = answers.groupBy("chunk").agg(F.collect_list(F.struct("shard", "least")).alias("answers"))
    return chunks.join(asked, "chunk", "left").join(answers, "chunk", "left").mapInArrow(
        delete, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _by_shard(grams: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    shard = (grams % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    return ((s, grams[order[cuts[s]:cuts[s + 1]]]) for s in range(shards) if cuts[s] < cuts[s + 1])


def _by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """Rows of each shard together; they come sorted by it."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and held[0]["shard"] != row["shard"]:
                yield held[0]["shard"], held
                held = []
            held.append(row)
    if held:
        yield held[0]["shard"], held


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a checksum of what remains."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
