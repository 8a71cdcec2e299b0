"""Queries that run the operators on a directory's full corpus tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from equipoise.llm import pii
from equipoise.llm.chat import rotate_perspectives
from equipoise.llm.decontamination import find_contamination
from equipoise.llm.fertility import evaluate_quality
from equipoise.llm.language_model import train_language_model
from equipoise.llm.packing import pack_by_retrieval
from equipoise.llm.simhash import find_near_duplicate_groups
from equipoise.llm.tables import read_corpus
from equipoise.llm.training_order import write_training_order
from equipoise.llm.url_filter import evaluate_urls
from equipoise.operators.common.frames import create_local_dataframe
from equipoise.sources.scratch import create_scratch_dir

# Tokenizer file and end-of-document token id.
PACKING_TOKENIZER_CONFIG = {"tokenizer": "word_bpe_49k.json", "end_id": 1}
TRAINING_TOKENIZER_CONFIG = {"tokenizer": "byte_bpe_50k.json", "end_id": 50256}

# Each rule is (action, host, path).
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
# The crawl's known advertising, adult, gambling, pharmacy and link-farm sites.
BLOCKED_SITES = [
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
]


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with its loss mask."""
    examples = rotate_perspectives(read_corpus(spark, data_dir, "conversations"))
    return examples.withColumn("loss_mask", col("messages.loss")).drop("messages")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token windows and return each piece's position and token CRC-32."""
    docs = read_corpus(spark, data_dir, "documents")
    return with_checksums(pack_by_retrieval(docs, **PACKING_TOKENIZER_CONFIG)).drop(
        "ids"
    )


def with_checksums(df: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` to packed pieces, directly after the document span columns."""
    span_cols = ["doc_id", "start", "length"]
    return df.select(
        *span_cols, crc32("ids").alias("ids_crc32"), *df.drop(*span_cols).columns
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the PII in each document.

    Returns a count per high-confidence kind, a SHA-256 digest of those spans, and all ``spans``.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    base_kinds = [recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS]
    return pii.find_personal_data(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each page against ``URL_RULES``, falling back to ``BLOCKED_SITES`` if none matches."""
    verdicts = evaluate_urls(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"),
        create_local_dataframe(
            spark, URL_RULES, "action string, host string, path string"
        ),
        create_local_dataframe(spark, zip(BLOCKED_SITES), "host string"),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "listed_site")


def training_shards(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    key: str = "epoch-0",
) -> DataFrame:
    """Write the documents as shuffled token shards, by default to scratch, and return the index."""
    docs = read_corpus(spark, data_dir, "documents")
    destination = destination or create_scratch_dir(spark, "shards")
    return write_training_order(docs, destination, key=key, **TRAINING_TOKENIZER_CONFIG)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on about 90% of them; the rest are ``held_out``."""
    hash_bucket = crc32(col("doc_id").cast("string")) % 10
    docs = read_corpus(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", coalesce(hash_bucket == 0, lit(True)))
    model = train_language_model(docs.filter(~col("held_out")))
    return model.score(docs.select("doc_id", "held_out", "text")).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a full benchmark item or one of its 10-grams."""
    docs, items = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, ``kept`` flag and tokenizer fertility metrics."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    metric_cols = [
        "script",
        "chars_per_token",
        "fallback_share",
        "token_entropy",
        "outliers",
    ]
    return evaluate_quality(docs).select(
        "doc_id", *count_cols, "base_failed", "kept", *metric_cols
    )
