"""Removal of repeated runs of lines, by a distributed suffix array over lines.

Only DataFrame functions run here, so all of the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .store import stored

MIN_WORDS = 8
WORD = r"[^\x20\x09-\x0D]+"


def _numbered(documents: DataFrame, min_words: int) -> DataFrame:
    """Lines with words: doc (id and text hash), at (number among them), line, two hashes, run and last.

    ``run`` is the number of lines that it takes from here on to reach
    ``min_words`` words; null where the document ends before. ``last`` is the
    greatest number of lines from here on that would miss ``min_words`` without
    this one, or ``run`` if that is more.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(
        F.transform(F.split(text, "\n"), lambda line, i: F.struct(
            i.alias("line"), F.regexp_count(line, F.lit(WORD)).alias("words"),
            # Two hashes with different seeds: 128 bits, so that different lines never meet.
            F.xxhash64(line).alias("h"), F.xxhash64(F.lit(1), line).alias("g"))),
        lambda x: x["words"] > 0)

    def run(i: Column) -> Column:
        total, found = F.lit(0), F.lit(None).cast("int")
        sums = []
        for k in range(min_words):
            total = total + F.get("lines", i + k)["words"]
            sums.append((k + 1, total))
        for k, reached in reversed(sums):
            found = F.when(reached >= min_words, k).otherwise(found)
        return found

    return (
        documents.select(F.struct("doc_id", F.xxhash64(text).alias("text")).alias("doc"), lines.alias("lines"))
        .select("doc", F.posexplode(F.transform("lines", lambda x, i: F.struct(
            x["line"].alias("line"), x["h"].alias("h"), x["g"].alias("g"),
            run(i).alias("run"), F.coalesce(run(i + 1), F.size("lines") - i).alias("last")))).alias("at", "x"))
        .select("doc", "at", "x.*").withColumn("last", F.greatest("run", "last")).dropDuplicates(["doc", "at"])
    )


def _first_places(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Suffixes that share ``keys`` with another one, with ``first``: the least place of those that do."""
    groups = suffixes.groupBy(*keys).agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("_n")).where("_n > 1")
    return suffixes.join(groups.drop("_n"), keys)


def repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of line runs: doc, line (number in its text) for every line in one.

    Suffixes of the line sequence are grouped by their first 1, 2, 4, ... lines.
    Each round names a suffix by the first place of its group and joins the names
    of neighbours at twice the distance; a suffix without company drops out, so a
    round holds only intervals of the suffix array whose common prefix is that
    long. Two overlapping names compare runs of any length. A run of
    ``min_words`` words that starts earlier elsewhere is a later copy. The
    shortest such runs from each line on and up to each line are compared:
    together they cover every line of each maximal run.
    """
    lines = stored(_numbered(documents, min_words), "lines")
    level = stored(_first_places(lines, ["h", "g"]).select("doc", "at", "run", "last", "first"), "suffixes")
    later = F.struct("doc", "at") > F.col("first")
    copies = level.where((F.col("run") == 1) & later).select("doc", "at", "run")
    length = 1
    while True:
        ahead = level.select("doc", F.col("at").alias("_at"), F.col("first").alias("second"))
        # Runs of length + 1 to 2 * length lines: the names of their first and last ``length`` lines.
        runs = level.where((F.col("run") <= 2 * length) & (F.col("last") > length)).withColumn("run", F.explode(F.sequence(
            F.greatest("run", F.lit(length + 1)), F.least("last", F.lit(2 * length)))))
        runs = runs.withColumn("_at", F.col("at") + F.col("run") - length)
        pairs = runs.withColumnRenamed("first", "begin").join(ahead, ["doc", "_at"])
        found = _first_places(pairs, ["run", "begin", "second"]).where(later).select("doc", "at", "run")
        copies = copies.union(found)
        if 2 * length >= min_words:
            break
        pairs = level.withColumn("_at", F.col("at") + length).withColumnRenamed("first", "begin").join(ahead, ["doc", "_at"])
        level = stored(_first_places(pairs, ["begin", "second"]).select("doc", "at", "run", "last", "first"), "suffixes")
        length *= 2
    covered = copies.select("doc", F.explode(F.sequence("at", F.col("at") + F.col("run") - 1)).alias("at")).distinct()
    return covered.join(lines.select("doc", "at", "line"), ["doc", "at"]).select("doc", "line")


def without_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with later copies of repeated line runs deleted from their texts.

    A run is one or more whole lines of ``min_words`` words in all; blank lines
    between them don't matter and stay. The copy in the least doc_id, and there
    the first one, stays. All rows and columns are kept: a text of which nothing
    is left is empty, a null text stays null, a null id comes before all others,
    and rows that are repeated as a whole count as one document.
    """
    removed = repeated_runs(documents, min_words).groupBy("doc").agg(F.collect_set("line").alias("_removed"))
    removed = removed.select(F.col("doc.doc_id").alias("_id"), F.col("doc.text").alias("_text"), "_removed")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_text"))
    # array_except keeps the order of the line numbers.
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_removed")
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n"))
    return (
        documents.join(removed, same, "left").withColumn("_lines", F.split("text", "\n"))
        .withColumn("text", text).select(*documents.columns)
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text after line dedup and the number of lines before it."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    before = documents.withColumn("n_lines", F.size(F.split(F.coalesce("text", F.lit("")), "\n")))
    return without_repeated_lines(before)
