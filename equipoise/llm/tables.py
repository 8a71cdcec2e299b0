"""Corpus table schemas, and helpers for reading, keying and filtering their rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from equipoise.operators.common.frames import unique_column_name
from equipoise.sources.scratch import materialize

MAX_BROADCAST_KEYS = 500_000

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, expected to include the columns in ``CORPUS_SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitised_text() -> Column:
    """Return ``text`` with nulls replaced by the empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def language_or_empty(docs: DataFrame) -> Column:
    """Return ``lang``, defaulting to the empty string if it is null or missing from ``docs``."""
    lang_col = col("lang").cast("string") if "lang" in docs.columns else lit(None)
    return coalesce(lang_col, lit("")).alias("language")


def document_join_key(*extra_cols: Column) -> Column:
    """Build a join key from ``doc_id`` and a hash of ``text`` and ``extra_cols``.

    This lets results be joined back to their documents even if ids are null or duplicated.
    """
    return struct("doc_id", xxhash64("text", *extra_cols).alias("digest"))


def filter_by_keys(
    docs: DataFrame, key: Column, listed: DataFrame, keep: bool
) -> DataFrame:
    """Semi join (if ``keep``) or anti join ``docs`` on ``key`` with the single-column ``listed``.

    Up to ``MAX_BROADCAST_KEYS`` distinct keys are broadcast to avoid shuffling the documents.
    With more keys, the documents are shuffled once.
    """
    name = unique_column_name("key", docs)
    listed = materialize(listed.toDF(name).distinct(), "keys")
    if listed.count() <= MAX_BROADCAST_KEYS:
        listed = broadcast(listed)
    join_type = "left_semi" if keep else "left_anti"
    return docs.withColumn(name, key).join(listed, name, join_type).drop(name)
