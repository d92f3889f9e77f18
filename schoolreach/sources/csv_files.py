"""Reading raw register CSV submissions whose headers differ in column order.

Spark's CSV reader maps fields to columns by position, taking one header for
all files. Submissions name their columns in different orders, so every file's
own header is used to pick each field by name:

1. One scan of the folder reduces the records to one row per file: its header
   names and how many records have how many fields. A multi-line CSV file is
   never split, so its records reach one task in file order and
   ``monotonically_increasing_id`` numbers them in that order; the smallest
   number of a file marks its header.
2. The data scan lets the reader drop each file's header, is as wide as the
   widest header, and joins the header names on the file's path.
3. Each wanted column takes the field at its header position, NULL when the
   header lacks it or the record is short.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CSV_NULL_TOKENS, REGISTER_COLUMNS
from ..runtime import materialize

# Quoted line breaks stay inside their record; all files under a folder count.
_OPTIONS = {
    "multiLine": True, "quote": '"', "escape": '"', "mode": "PERMISSIVE",
    "recursiveFileLookup": True, "pathGlobFilter": "*.csv",
}

# A quoted section of a record, and one field after its comma.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = f",({_QUOTED}|[^,]*)"

# Size of the files that one batch of a stream takes.
BATCH_BYTES = 256_000_000


class MissingColumnError(ValueError):
    """A CSV file's header lacks a required column."""


def batch_limit(files_per_batch: int | None) -> tuple[str, int]:
    """The option of a file stream that limits a batch to so many files, or by default to ``BATCH_BYTES``."""
    return ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)


def csv_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The CSV files landing under ``folder`` as a stream of their records'
    first fields with the file's path (see ``paths_of``).

    A batch takes ``files_per_batch`` files, or by default those waiting up to ``BATCH_BYTES``,
    so that many small files don't take a batch each.
    """
    return (
        spark.readStream.schema("_c0 STRING").options(**_OPTIONS)
        .option(*batch_limit(files_per_batch)).csv(folder)
        .select("_c0", F.col("_metadata.file_path").alias("_file"))
    )


def paths_of(batch: DataFrame) -> list[str]:
    """Paths of the files in one micro-batch of ``csv_stream`` (as many as the stream takes at a time)."""
    plain = F.url_decode(F.replace(F.col("_file"), F.lit("+"), F.lit("%2B")))
    return [r[0] for r in batch.select(plain).distinct().collect()]


def _names(record: Column) -> Column:
    """The trimmed column names of a header record."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1))
    return F.transform(fields, lambda f: F.trim(
        F.when(f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')))
        .otherwise(f)))


def field_count(record: Column) -> Column:
    """Number of fields of one CSV record (quoted sections may hold commas,
    doubled quotes and line breaks)."""
    return F.size(F.split(F.regexp_replace(record, _QUOTED, ""), ",", -1))


def csv_headers(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """One row per file: ``_file``, ``_header`` (its names) and ``widths``, the
    number of records (header included) for each number of fields.

    The scan's schema has one column, so the reader hands over the raw text of
    every record with more fields in the corrupt-record column.
    """
    records = (
        spark.read.schema("_c0 STRING, _raw STRING").options(**_OPTIONS)
        .option("columnNameOfCorruptRecord", "_raw").csv(folder)
        .select(
            F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_pos"),
            F.regexp_replace("_raw", r"[\r\n]+$", "").alias("_raw"), F.coalesce("_c0", F.lit("")).alias("_c0"),
        )
        .withColumn("n", F.coalesce(field_count(F.col("_raw")), F.lit(1)))
    )
    per_width = records.groupBy("_file", "n").agg(
        F.count("*").alias("k"), F.min(F.struct("_pos", "_raw", "_c0")).alias("first")
    )
    return materialize(
        per_width.groupBy("_file").agg(F.min("first").alias("h"), F.collect_list(F.struct("n", "k")).alias("widths"))
        .select("_file", F.coalesce(_names(F.col("h._raw")), F.array(F.trim("h._c0"))).alias("_header"), "widths")
    )


def file_name_of(path: Column) -> Column:
    """The last segment of a file path."""
    return F.regexp_extract(path, r"([^/]+)$", 1)


def null_tokens(value: Column) -> Column:
    """NULL for a missing-value token, else the text unchanged."""
    return F.when(~value.isin(*CSV_NULL_TOKENS), value)


def _checked_headers(headers: DataFrame, required: Sequence[str]) -> None:
    """Stop with an error naming the first missing required column and its file."""
    missing = F.filter(
        F.array(*[F.lit(c) for c in required]), lambda c: ~F.array_contains(F.col("_header"), c)
    )
    bad = headers.select("_file", missing.alias("missing")).filter(F.size("missing") > 0).limit(1).collect()
    if bad:
        row = bad[0]
        raise MissingColumnError(
            f"CSV file {row['_file']} lacks required column {row['missing'][0]!r}"
        )


def read_csv_by_header(spark: SparkSession, folder: str | list[str], columns: Sequence[str],
                       required: Sequence[str] = REGISTER_COLUMNS, keep_file: bool = False,
                       headers: DataFrame | None = None) -> DataFrame:
    """Columns ``columns`` (all text) of every data record under ``folder`` (a folder or paths of files).

    Fields are taken by header name; a column a file's header lacks is NULL,
    as is a field a short record lacks, an empty field and a missing-value
    token. A header-only file adds no rows. A file whose header lacks one of
    ``required`` stops the read with ``MissingColumnError``. ``headers`` may
    hand over ``csv_headers`` of the same files.
    """
    headers = csv_headers(spark, folder) if headers is None else headers
    if required:
        _checked_headers(headers, required)
    width = headers.agg(F.max(F.size("_header"))).first()[0] or 1
    fields = [f"_c{i}" for i in range(width)]
    rows = (
        spark.read.schema(", ".join(f"{c} STRING" for c in fields)).options(**_OPTIONS).option("header", True)
        .csv(folder)
        .select(F.col("_metadata.file_path").alias("_file"), F.array(*fields).alias("_fields"))
        .join(headers.select("_file", "_header"), "_file")
    )
    out = []
    for name in columns:
        pos = F.array_position("_header", name)
        out.append(null_tokens(F.when(pos > 0, F.element_at("_fields", pos.cast("int")))).alias(name))
    if keep_file:
        out.append(file_name_of(F.col("_file")).alias("file_name"))
    return rows.select(*out)


def _integer_text(c: Column) -> Column:
    return c.rlike(r"^\s*[+-]?[0-9]+\s*$")


def _decimal_text(c: Column) -> Column:
    return c.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def infer_types(df: DataFrame) -> DataFrame:
    """Cast every text column to the narrowest type all its values fit.

    BIGINT when every non-NULL value is an integer in range, DOUBLE when
    every one is a decimal, BOOLEAN for true/false, else STRING. One global
    aggregate with map-side partial results decides all columns at once.
    """
    checks = []
    for c in df.columns:
        v = F.col(c)
        checks += [
            F.bool_and(F.coalesce(_integer_text(v) & v.try_cast("bigint").isNotNull(), F.lit(True)))
            .alias(f"{c}__int"),
            F.bool_and(F.coalesce(_decimal_text(v), F.lit(True))).alias(f"{c}__dec"),
            F.bool_and(F.coalesce(F.lower(F.trim(v)).isin("true", "false"), F.lit(True)))
            .alias(f"{c}__bool"),
            F.count(v).alias(f"{c}__n"),
        ]
    facts = df.agg(*checks).collect()[0]
    out = []
    for c in df.columns:
        v = F.col(c)
        if not facts[f"{c}__n"]:
            out.append(v)
        elif facts[f"{c}__int"]:
            out.append(F.trim(v).cast("bigint").alias(c))
        elif facts[f"{c}__dec"]:
            out.append(F.trim(v).cast("double").alias(c))
        elif facts[f"{c}__bool"]:
            out.append((F.lower(F.trim(v)) == "true").alias(c))
        else:
            out.append(v)
    return df.select(*out)


def scan_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Every column any header names, in header order, with types inferred from the values."""
    headers = csv_headers(spark, folder)
    seen = (
        headers.select(F.posexplode("_header").alias("i", "name")).filter("name != ''")
        .groupBy("name").agg(F.min("i").alias("i")).orderBy("i", "name").collect()
    )
    return infer_types(read_csv_by_header(spark, folder, [r["name"] for r in seen], required=(), headers=headers))


def validate_csv_folder(spark: SparkSession, folder: str,
                        required: Sequence[str] = REGISTER_COLUMNS) -> DataFrame:
    """Per CSV file under ``folder``: header width, missing required names,
    data-record count, and counts of records with fewer or more fields than
    the header."""
    def total(keep) -> Column:
        kept = F.filter("widths", keep)
        return F.aggregate(kept, F.lit(0).cast("bigint"), lambda s, w: s + w["k"])

    missing = F.filter(F.array(*[F.lit(c) for c in required]), lambda c: ~F.array_contains("_header", c))
    return csv_headers(spark, folder).withColumn("columns", F.size("_header")).select(
        file_name_of(F.col("_file")).alias("file_name"), "columns", missing.alias("missing"),
        (total(lambda w: w["n"] > 0) - 1).alias("records"),
        total(lambda w: w["n"] < F.col("columns")).alias("short"),
        total(lambda w: w["n"] > F.col("columns")).alias("long"),
    ).withColumn("ok", (F.size("missing") == 0) & (F.col("short") == 0) & (F.col("long") == 0))
