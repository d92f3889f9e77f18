"""Removal of documents that hold benchmark passages, by winnowed word fingerprints.

Only DataFrame functions run here, so all of the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .store import row_key

WINDOW_WORDS = 10
GRAM_WORDS = 5
BROADCAST_FINGERPRINTS = 500_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# ASCII but for letters, digits and the space.
SIGNS = "".join(c for c in map(chr, range(128)) if not c.isalnum() and c != " ")


def words(text: str) -> Column:
    """Words of a text column: runs of 0-9, a-z and non-ASCII characters, with A-Z lower-cased."""
    spaced = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER + SIGNS, LOWER + " " * len(SIGNS))
    return F.array_remove(F.split(spaced, " "), "")


def winnowed(texts: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """Fingerprints of ``texts`` (columns id and words): id, fingerprint, start and span.

    Every window of ``window`` words has the least hash of its ``gram``-word
    sequences as fingerprint, so equal windows have equal fingerprints. Neighbouring
    windows that share one give a single row: start is the first word of the first
    of them, and span holds the words of them all.
    """
    def hashes(i: Column) -> Column:
        return F.xxhash64(*[F.get("words", i + k) for k in range(gram)])

    def least(i: Column) -> Column:
        return F.least(*[F.get("hashes", i + k) for k in range(window - gram + 1)])

    last = F.size("words") - window
    return (
        texts.where(F.size("words") >= window)
        .select("id", "words", F.transform(F.sequence(F.lit(0), F.size("words") - gram), hashes).alias("hashes"))
        .select("id", "words", F.transform(F.sequence(F.lit(0), last), least).alias("least"))
        .select("id", "words", "least", F.filter(
            F.sequence(F.lit(0), last), lambda i: (i == 0) | (F.get("least", i) != F.get("least", i - 1))).alias("starts"))
        .select("id", F.explode(F.transform("starts", lambda start, i: F.struct(
            F.get("least", start).alias("fingerprint"), start.alias("start"),
            F.slice("words", start + 1, F.coalesce(F.get("starts", i + 1), last + 1) - start + window - 1).alias("span"),
        ))).alias("x"))
        .select("id", "x.*")
    )


def windows(texts: DataFrame, n: int, sequence: str = "words") -> DataFrame:
    """Each ``n`` consecutive words of the column ``sequence``: all other columns, at and window (space-joined)."""
    others = [c for c in texts.columns if c != sequence]
    return texts.where(F.size(sequence) >= n).select(*others, F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size(sequence) - n + 1),
        lambda i: F.concat_ws(" ", *[F.get(sequence, i + k - 1) for k in range(n)]))).alias("at", "window"))


def texts_of(documents: DataFrame) -> DataFrame:
    """id and words of each row."""
    return documents.select(F.col("doc_id").alias("id"), words("text").alias("words"))


def passage_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Occurrences of benchmark windows in ``documents``: doc_id, start, stop (word numbers) and items.

    A window is ``window`` consecutive words of an item, or all words of a shorter
    one. ``items`` lists the ids, as text, of all items that hold the window; an
    item without an id has hits, but is not listed.
    """
    texts = texts_of(documents)
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), words("text").alias("words"))
    known = items.where(F.size("words") >= window)
    fingerprints = winnowed(known, window).select("fingerprint").distinct()
    if fingerprints.count() <= BROADCAST_FINGERPRINTS:
        fingerprints = F.broadcast(fingerprints)
    else:
        # Spans are wide. Where they would have to be shuffled, first find the documents that need it.
        near = winnowed(texts, window).select("id", "fingerprint").join(fingerprints, "fingerprint").select("id").distinct()
        texts = texts.join(near.withColumnRenamed("id", "_near"), F.col("id").eqNullSafe(F.col("_near")), "left_semi")
    by_window = windows(known, window).groupBy("window").agg(F.collect_set("id").alias("items"))
    spans = winnowed(texts, window).join(fingerprints, "fingerprint").select("id", "start", "span")
    hits = windows(spans, window, "span").join(by_window, "window").select(
        "id", (F.col("start") + F.col("at")).alias("start"), F.lit(window).alias("n"), "items")
    # At most window - 1 different lengths.
    lengths = items.select(F.size("words").alias("n")).where(F.col("n").between(1, window - 1)).distinct().collect()
    for n in sorted(r["n"] for r in lengths):
        short = windows(items.where(F.size("words") == n), n).groupBy("window").agg(F.collect_set("id").alias("items"))
        found = windows(texts_of(documents), n).join(short, "window")
        hits = hits.union(found.select("id", F.col("at").alias("start"), F.lit(n).alias("n"), "items"))
    return hits.select(F.col("id").alias("doc_id"), "start", (F.col("start") + F.col("n")).alias("stop"), "items")


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of ``documents``: doc_id, n_words, n_hit (words inside hits) and items (sorted ids).

    Null texts and null items have no words. Rows with equal ids share their hits.
    """
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "stop"))), F.struct(F.lit(0).alias("stop"), F.lit(0).alias("n")),
        lambda done, hit: F.struct(
            F.greatest(done["stop"], hit["stop"]).alias("stop"),
            (done["n"] + F.greatest(F.lit(0), hit["stop"] - F.greatest(done["stop"], hit["start"]))).alias("n")),
        lambda done: done["n"])
    hits = passage_hits(documents, benchmark, window).groupBy(F.col("doc_id").alias("_id")).agg(
        covered.alias("_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("_items"))
    counted = documents.select("doc_id", F.size(words("text")).cast("long").alias("n_words"))
    return counted.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", "n_words", F.coalesce("_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("_items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and from how many items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold any benchmark window.

    Rows are told apart by id and text, so neither null nor repeated ids drag clean
    rows along. Null and empty texts stay; repeated rows stay or go together.
    """
    hit = passage_hits(documents.withColumn("doc_id", row_key()), benchmark).select(F.col("doc_id").alias("_hit")).distinct()
    return documents.join(hit, row_key() == F.col("_hit"), "left_anti")
