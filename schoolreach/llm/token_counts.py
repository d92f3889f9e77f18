"""Token counts of whole documents."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .encoding import encoder, read_tokenizer, strings

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def token_counts(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``documents``: ``id_col``, n_bytes (UTF-8) and n_tokens.

    ``tokenizer`` is a .json file of the tokenizers library or a .model file of
    sentencepiece. Only lengths leave the Python workers. A null text counts as
    empty, a null id stays, repeated rows are counted each, other columns are
    not read.
    """
    model, kind = read_tokenizer(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(model, kind)
        for batch in batches:
            texts = batch.column(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(known.counts(strings(texts), len(texts)))],
                names=[id_col, "n_bytes", "n_tokens"])
        known.rest()

    rows = documents.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    schema = T.StructType([rows.schema[0], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 512 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_counts(read_table(spark, folder, "documents"), path).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
