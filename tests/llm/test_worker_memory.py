"""A Python worker's peak memory usage is independent of partition size."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, count_if, lit, repeat

from equipoise.llm.fertility import evaluate_quality
from equipoise.llm.simhash import find_near_duplicate_groups
from equipoise.llm.tasks import CHUNK_BYTES, iter_chunks, sum_over_partitions

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
PROC_STATUS_PATH = Path("/proc/self/status")


def make_large_partition_df(spark):
    text = concat(repeat(lit("internationalisation "), 500), col("id").cast("string"))
    return spark.range(0, 1200, 1, 1).select(
        col("id").alias("doc_id"), text.alias("text")
    )


def test_quality_evaluation_uses_small_batches_and_preserves_session_config(spark):
    batch_bytes = arrow_udf(
        lambda texts: pa.array([texts.nbytes] * len(texts)), "bigint"
    )
    quality_df = evaluate_quality(
        make_large_partition_df(spark).withColumn("batch", batch_bytes("text"))
    )
    count, max_batch_bytes = quality_df.agg(
        count_if(col("n_words") == 501), F.max("batch")
    ).first()
    assert count == 1200 and max_batch_bytes <= 2 * CHUNK_BYTES
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None


def test_sum_over_partitions_processes_all_rows_in_small_batches(spark):
    def compute_chunk_stats(chunks):
        sizes = [(len(chunk), chunk.get_total_buffer_size()) for chunk in chunks]
        return np.array(
            [sum(num_rows for num_rows, _ in sizes), max(nbytes for _, nbytes in sizes)]
        )

    count, max_batch_bytes = sum_over_partitions(
        make_large_partition_df(spark).select("text"), compute_chunk_stats, (2,)
    )
    assert count == 1200 and max_batch_bytes <= 2 * CHUNK_BYTES


def test_texts_are_fingerprinted_in_small_batches(spark):
    batch_bytes = arrow_udf(
        lambda texts: pa.array([texts.nbytes] * len(texts)), "bigint"
    )
    docs = make_large_partition_df(spark).withColumn("doc_id", batch_bytes("text"))
    count, max_batch_bytes = (
        find_near_duplicate_groups(docs).agg(F.count("*"), F.max("doc_id")).first()
    )
    assert count == 1200 and max_batch_bytes <= 2 * CHUNK_BYTES


@pytest.mark.parametrize("allocate", [pa.allocate_buffer, bytearray])
def test_iter_chunks_releases_freed_memory_to_os(allocate):
    def get_rss_bytes() -> int:
        return (
            int(re.search(r"RssAnon:\s+(\d+)", PROC_STATUS_PATH.read_text())[1]) << 10
        )

    batch = pa.record_batch({"text": ["word"]})
    buffers = [allocate(1 << 16) for _ in range(4096)]
    for buffer in buffers:
        np.frombuffer(buffer, np.uint8).fill(1)
    rss_before = get_rss_bytes()
    del buffers[:-1]
    assert list(iter_chunks([batch])) == [batch]
    assert rss_before - get_rss_bytes() > 128 << 20
