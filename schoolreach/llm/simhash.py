"""Near-duplicate documents by SimHash and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .components import connected_components
from .store import row_key, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
BLOCK = 4096
_TEXT_HASHES = 2_000_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of ``text``; 0 without words."""
    return int(_fingerprints([text], shingle_words)[0])


def _hashes(text: str, n: int) -> list[int]:
    words = text.encode().lower().split()  # of bytes: only A-Z and the six ASCII spaces count
    digest, join = xxhash.xxh64_intdigest, b" ".join
    if len(words) <= n:
        return [digest(join(words), SEED)] if words else []
    return [digest(join(s), SEED) for s in zip(*(words[i:] for i in range(n)))]


def _fingerprints(texts: list[str], n: int) -> np.ndarray:
    out = np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        hashes = np.array(_hashes(text, n), "<u8")
        if len(hashes):
            ones = np.zeros(64, np.int64)
            for first in range(0, len(hashes), _TEXT_HASHES):
                bits = np.unpackbits(hashes[first:first + _TEXT_HASHES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                ones += bits.sum(axis=0, dtype=np.int64)
            out[i] = np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0]
    return out


def covering_masks(distance: int) -> list[int]:
    """Bit masks such that any two values within ``distance`` bits agree on all bits of one mask at least.

    Each bit gets a vector of distance + 1 binary digits, and mask v keeps the bits
    whose vector has an odd product with v. The vectors of up to ``distance``
    differing bits do not span the space, so some v is even with all of them.
    """
    vectors = 2 ** (distance + 1) - 1
    return [sum(1 << bit for bit in range(64) if (v & (1 + bit % vectors)).bit_count() % 2) for v in range(1, vectors + 1)]


def near_links(values: np.ndarray, others: np.ndarray | None, distance: int) -> list[tuple[int, int]]:
    """Links that join ``values`` (and ``others``) as all pairs within ``distance`` bits would.

    With ``others``, only pairs between the two sides count. Every value found
    near is taken off the list of its side, so there are fewer links than values.
    """
    links: list[tuple[int, int]] = []
    sides = [values] if others is None else [values, others]
    left = [np.ones(len(s), bool) for s in sides]
    for first in range(len(values)):
        if not left[0][first]:
            continue
        left[0][first] = False
        queue = [(0, first)]
        while queue:
            side, i = queue.pop()
            other = 0 if others is None else 1 - side
            open_ones = np.flatnonzero(left[other])
            if not len(open_ones):
                continue
            near = open_ones[np.bitwise_count(sides[other][open_ones] ^ sides[side][i]) <= distance]
            left[other][near] = False
            links += [(int(sides[side][i]), int(v)) for v in sides[other][near]]
            queue += [(other, k) for k in near.tolist()]
    return links


def fingerprint_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE, block: int = BLOCK) -> DataFrame:
    """Links a, b between the distinct values of ``fingerprints`` (column fingerprint, long).

    The links connect the same values as all pairs within ``distance`` bits. A
    bucket of more than ``block`` values is split into blocks, and each pair of
    blocks is compared in a task of its own.
    """
    masks = covering_masks(distance)
    buckets = fingerprints.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("key"),
                 "fingerprint") for t, m in enumerate(masks)])).alias("x")).select("x.*")
    # Only buckets with company, and one row for each of them.
    sizes = buckets.groupBy("t", "key").agg(F.count("*").alias("n")).where("n > 1")
    side = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    blocks = (
        buckets.join(sizes, ["t", "key"])
        .withColumn("parts", F.ceil(F.col("n") / block)).withColumn("side", side)
        .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("parts") - 1).cast("int"))))
        .select("t", "key", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "side", "fingerprint")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def made(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            """``rows``: whole groups of equal first four columns."""
            cuts = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(axis=1)) + 1
            found = []
            for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rows)]):
                if stop - start > 1:
                    own = rows[start:stop]
                    values = own[:, 5].view(np.uint64)
                    first = own[:, 4] == own[0, 2]
                    found += near_links(values, None, distance) if own[0, 2] == own[0, 3] else near_links(
                        values[first], values[~first], distance)
            ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            if not len(rows):
                continue
            cut = np.flatnonzero((rows[:, :4] != rows[-1, :4]).any(axis=1))
            if len(cut):
                yield from made(np.concatenate([*held, rows[:cut[-1] + 1]]))
                held = [rows[cut[-1] + 1:]]
            else:
                if held and (held[-1][-1, :4] != rows[0, :4]).any():
                    yield from made(np.concatenate(held))
                    held = []
                held.append(rows)
        if held:
            yield from made(np.concatenate(held))

    keys = ["t", "key", "i", "j"]
    return blocks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fingerprint and component_id (the least doc_id reachable over links) for each row of ``documents``.

    Two documents link if their 64-bit SimHashes differ in at most ``distance``
    bits. Null and empty texts have fingerprint 0 and link like any other.
    Rows with equal ids stay and link by their own texts. A null id stays and
    never names a component of which another row has an id.
    """

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _fingerprints(batch.column(1).to_pylist(), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = T.StructType([rows.schema[0], T.StructField("fingerprint", T.LongType())])
    marked = stored(rows.mapInArrow(fingerprints, schema), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    groups = connected_components(fingerprint_links(distinct, distance))
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(named.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def first_of_each_group(documents: DataFrame) -> DataFrame:
    """One row of ``documents`` for each group of near copies: the one with the least id.

    Ties go to the least hash of the text, and a null id loses to any other. Null and
    empty texts form a group like any other. Of rows equal in id and text, one stays.
    """
    groups = stored(near_duplicates(documents.withColumn("doc_id", row_key())), "groups")
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_copy")).distinct()
    firsts = documents.join(copies, row_key() == F.col("_copy"), "left_anti")
    again = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_again")).count().where("count > 1").drop("count")
    if again.isEmpty():
        return firsts
    # Only rows that are repeated whole have to be brought together.
    one = firsts.join(again, row_key() == F.col("_again"), "left_semi").withColumn("_key", row_key())
    return firsts.join(again, row_key() == F.col("_again"), "left_anti").union(one.dropDuplicates(["_key"]).drop("_key"))
