"""Helpers for running vectorised code in Spark tasks on size-bounded chunks of text."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from equipoise.llm.tables import sanitised_text

CHUNK_BYTES = 4 << 20

_MIN_BLOCK_CELLS = 256
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Two chunks, minus headroom because Spark can exceed the limit by one row.
_BATCH_BYTES = 2 * CHUNK_BYTES - CHUNK_BYTES // 8

Built = TypeVar("Built")
Columns = dict[str, Sequence]


def release_memory() -> None:
    """Return this Python worker's unused memory to the operating system.

    Spark reuses workers, and both the Arrow and C allocators retain freed memory. Without this, a
    worker would hold the sum of their peak usage from earlier jobs throughout every later job.
    """
    # ``release_unused`` acts on the default pool, whichever pool it is called on.
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
        pa.set_memory_pool(pool)
        pool.release_unused()


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by row into non-empty chunks of about ``CHUNK_BYTES`` of ``text``."""
    for batch in batches:
        release_memory()
        sizes = pc.binary_length(batch["text"]).to_numpy()
        chunk_starts = np.flatnonzero(
            np.diff(np.cumsum(sizes) // CHUNK_BYTES, prepend=-1)
        )
        for start, stop in pairwise([*chunk_starts, len(sizes)]):
            yield batch.slice(start, stop - start)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about two chunks, instead of 10,000 rows, for jobs run in this block.

    The JVM and Python hold several off-heap copies of each batch, which Spark does not account
    for. A byte limit already configured on the session takes precedence.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_CONFIG_KEY)


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a picklable function that converts named columns to a record batch of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(columns, arrow_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's chunks, producing a DataFrame with ``schema``."""
    to_batch = make_batch_builder(schema)
    return df.mapInArrow(
        lambda batches: map(to_batch, func(iter_chunks(batches))), schema
    )


def annotate(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    **inputs: Column
) -> DataFrame:
    """Add the columns of ``schema``, computed per chunk by ``func`` with one result per row.

    Only ``text`` and ``inputs`` are sent to Python. Columns with the same names are replaced.
    """
    to_batch = make_batch_builder(schema)
    input_names = ["text", *inputs]

    def process_batch(*columns):
        chunks = iter_chunks([pa.record_batch(list(columns), input_names)])
        return pa.concat_batches(
            [to_batch(func(chunk)) for chunk in chunks]
        ).to_struct_array()

    output_schema = StructType.fromDDL(schema)
    result = arrow_udf(process_batch, output_schema)(sanitised_text(), *inputs.values())
    # Wrap the UDF in a generator expression so a downstream filter cannot evaluate it again.
    return docs.drop(*output_schema.names).select("*", inline(array(result)))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a function that tasks call to get ``factory(*args)``.

    The result is cached in the broadcast value, so each Python worker builds it once and releases
    it with the broadcast. The caller must ensure the arguments are small enough to broadcast.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def sum_over_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``func`` to each partition's chunks and sum the resulting arrays of fixed ``shape``.

    Arrays are shuffled as float32, in one block per shuffle partition, and summed incrementally.
    Only the total is collected to the driver, regardless of the number of partitions.
    """
    schema = "block int, cells binary"
    to_batch = make_batch_builder(schema)
    n_blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = min(n_blocks, math.ceil(math.prod(shape) / _MIN_BLOCK_CELLS))

    def compute_blocks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for first_chunk in chunks:
            cells = (
                func(chain([first_chunk], chunks))
                .astype(np.float32, copy=False)
                .ravel()
            )
            for block_id, block in enumerate(np.array_split(cells, n_blocks)):
                yield {"block": [block_id], "cells": [block.tobytes()]}

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for block_id, cells in zip(batch["block"].to_pylist(), batch["cells"]):
                partial_sum = np.frombuffer(cells.as_buffer(), np.float32)
                totals[block_id] = np.add(
                    totals.get(block_id, 0), partial_sum, dtype=np.float64
                )
        for block_id, total in totals.items():
            yield to_batch(
                {"block": [block_id], "cells": [total.astype(np.float32).tobytes()]}
            )

    blocks = map_chunks(df, compute_blocks, schema).repartitionById(
        n_blocks, col("block")
    )
    with small_batches(df.sparkSession):
        buf = b"".join(
            row.cells for row in sorted(blocks.mapInArrow(sum_blocks, schema).collect())
        )
    return (
        np.frombuffer(buf, np.float32).reshape(shape)
        if buf
        else np.zeros(shape, np.float32)
    )
