"""Corpus-wide nearest-neighbour search, and an ordering that keeps neighbours together.

The search is exact: each task holds the inverted index of one block of queries, streams candidate
texts in batches, and scores each pair on all shared terms. Memory per task is bounded, and the
numbers of tasks and shuffled rows are linear in the number of texts. The number of block-batch
pairs, and therefore the compute cost, is quadratic.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_min,
    array_position,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    reverse,
    size,
    spark_partition_id,
    struct,
)

from equipoise.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    lengths_to_segment_ids,
    expand_ranges,
)
from equipoise.llm.tasks import make_batch_builder, release_memory, small_batches
from equipoise.operators.common.frames import create_local_dataframe
from equipoise.operators.common.skew import salted_join
from equipoise.sources.scratch import materialize, create_scratch_dir

BLOCK_TEXTS = 8192

_BLOCK_TERM_BYTES = 10 << 20
# A kind gets dedicated blocks if it fills this fraction of a block and is among the largest kinds.
_MIN_FILL_RATIO = 0.4
_MAX_KINDS = 1000
# The corpus is read in this many partitions, each yielding one candidate neighbour per text.
_CORPUS_PARTITIONS = 4
# A term shared by this fraction of pairs is cheaper to score by matrix product than by postings.
_DENSE_THRESHOLD = 0.006
# A block's most frequent terms are eligible for the dense product, in equal-sized bands.
_BANDS, _BAND_TERMS = 12, 64
_TEXTS_PER_BATCH = 1024
_TERM_BYTES_PER_BATCH = 2 << 20
# Parquet buffers a number of rows regardless of their size, so write only a few batches per file.
_BATCHES_PER_FILE = 2
_BATCH_SCHEMA = pa.schema(
    {"node": pa.int64(), "terms": pa.binary(), "impacts": pa.binary()}
)
# Smaller matrix products cost more per row.
_ROWS_PER_BATCH = 256


def find_nearest_neighbours(
    texts: DataFrame, block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Find for each ``node`` the ``neighbour`` whose ``impacts`` for its ``terms`` sum highest.

    Nodes are distinct hashes, and ``texts`` should be cheap to scan repeatedly. Ties go to the
    smaller node, and a text that shares no term with any other is its own neighbour.

    An optional integer column ``kind`` groups texts with similar frequent terms, such as texts in
    one language. It only affects performance; all pairs are scored regardless of kind.
    """
    kind = col("kind") if "kind" in texts.columns else lit(0)
    texts = texts.withColumn("kind", kind.cast("bigint"))
    schema = "node bigint, neighbour bigint, score float"
    build_batch = make_batch_builder(schema)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            if index is None:
                index = _QueryBlockIndex(batch["seeds"][0].values)
                batch = batch[1:]
                release_memory()
            for payload in batch["bundle"]:
                index.meet(
                    pa.ipc.read_record_batch(payload.as_buffer(), _BATCH_SCHEMA),
                    may_wait=True,
                )
        if index is not None:
            index.score_waiting()
            yield build_batch(
                {"node": index.nodes, "neighbour": index.leaders, "score": index.scores}
            )

    # A Cartesian product rereads the stored batches instead of shuffling copies. The query block
    # joins only to a partition's first row; every batch joins to the null row after the block.
    is_first_row = monotonically_increasing_id() % (1 << 33) == 0
    corpus = (
        _materialise_batches(texts)
        .coalesce(_CORPUS_PARTITIONS)
        .withColumn("opens", is_first_row)
    )
    blocks = _build_query_blocks(texts, block_texts).select(
        explode(array("seeds", lit(None)))
    )
    blocks = blocks.toDF("seeds").hint("shuffle_replicate_nl")
    candidates = corpus.join(blocks, col("opens") | col("seeds").isNull()).mapInArrow(
        search_partition, schema
    )
    best_neighbour = F.min(struct(-col("score"), "neighbour")).neighbour.alias(
        "neighbour"
    )
    with small_batches(texts.sparkSession):
        return materialize(candidates.groupBy("node").agg(best_neighbour), "neighbours")


def compute_node_offsets(edges: DataFrame) -> DataFrame:
    """Order the nodes and set each one's ``place`` to the total ``load`` of all preceding nodes.

    The edges from ``node`` to ``neighbour`` form trees, which are ordered depth first. Lighter
    subtrees come first, so splitting the ordering separates few nodes from their neighbours.
    """
    ancestors = _find_root_paths(edges).select(
        "node", "load", posexplode("path").alias("depth", "branch")
    )
    subtree_weights = ancestors.groupBy("branch").agg(F.sum("load").alias("weight"))
    sort_key = array_sort(collect_list(struct("depth", "weight", "branch"))).alias(
        "route"
    )
    keyed_nodes = (
        salted_join(ancestors, subtree_weights, ["branch"], "node")
        .groupBy("node", "load")
        .agg(sort_key)
    )
    partitioned = materialize(keyed_nodes, "routes").repartitionByRange("route")
    partitioned = materialize(
        partitioned.withColumn("part", spark_partition_id()), "ranges"
    )

    partition_totals = dict(
        sorted(partitioned.groupBy("part").agg(F.sum("load")).collect())
    )
    starts = zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    starts = create_local_dataframe(
        edges.sparkSession, starts, "part int, start bigint"
    )
    local_offset = F.sum("load").over(
        Window.partitionBy("part").orderBy("route")
    ) - col("load")
    global_offset = (col("start") + local_offset).alias("place")
    return partitioned.join(broadcast(starts), "part").select(
        "node", "load", global_offset
    )


def _find_root_paths(edges: DataFrame) -> DataFrame:
    """Return each node's ``path`` from its root, the smallest node in the cycle it leads to."""
    paths = edges.select("node", "load", array("node").alias("trail"), "neighbour")
    paths = materialize(paths, "trails")
    # Pointer jumping: double the paths until each already contains its last node's neighbour.
    while not paths.where(~array_contains("trail", col("neighbour"))).isEmpty():
        next_paths = paths.select("node", "trail", "neighbour").toDF(
            "neighbour", "onward", "beyond"
        )
        walk = concat("trail", "onward")
        visited = array_distinct(walk)
        neighbour = get(array_append(walk, col("beyond")), size(visited))
        extended_paths = salted_join(paths, next_paths, ["neighbour"], "node").select(
            "node", "load", visited.alias("trail"), neighbour.alias("neighbour")
        )
        paths = materialize(extended_paths, "trails")

    cycle = F.slice("trail", array_position("trail", col("neighbour")), size("trail"))
    root_path = reverse(F.slice("trail", 1, array_position("trail", array_min(cycle))))
    return paths.select("node", "load", root_path.alias("path"))


def _build_query_blocks(texts: DataFrame, block_texts: int) -> DataFrame:
    """Group queries into blocks, by ``kind`` where possible, with one partition and row each."""
    texts = texts.select("node", "terms", "kind")
    fill_ratio = greatest(
        count("*") / block_texts, F.sum(length("terms")) / _BLOCK_TERM_BYTES
    )
    kinds = texts.dropna(subset="kind").groupBy("kind").agg(fill_ratio.alias("fill"))
    large_kinds = kinds.where(col("fill") >= _MIN_FILL_RATIO).orderBy(
        desc("fill"), "kind"
    )
    block_counts = {
        row.kind: math.ceil(row.fill) for row in large_kinds.limit(_MAX_KINDS).collect()
    }
    block_ranges = zip(
        block_counts,
        block_counts.values(),
        accumulate(block_counts.values(), initial=0),
    )
    block_ranges = create_local_dataframe(
        texts.sparkSession, block_ranges, "kind bigint, ways int, first int"
    )
    texts = texts.join(broadcast(block_ranges), "kind", "left")

    num_dedicated = sum(block_counts.values())
    num_mixed = math.ceil(texts.where(col("ways").isNull()).agg(fill_ratio).first()[0])
    block_id = coalesce("first", lit(num_dedicated)) + pmod(
        "node", coalesce("ways", lit(num_mixed))
    )
    partitioned = texts.withColumn("block", block_id.cast("int")).repartitionById(
        num_dedicated + num_mixed or 1, "block"
    )
    return partitioned.groupBy("block").agg(
        collect_list(struct("node", "terms")).alias("seeds")
    )


def _materialise_batches(texts: DataFrame) -> DataFrame:
    """Store the texts as serialised Arrow batches for scoring, one per row in column ``bundle``.

    Every block reads all texts, so batching avoids decoding, joining and encoding them row by row.
    Texts of similar kind and length are batched together because they use similar dense terms.
    """
    spark = texts.sparkSession
    schema = "bundle binary"
    build_batch = make_batch_builder(schema)

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["terms"]).to_numpy()
            sizes = np.maximum(sizes, _TERM_BYTES_PER_BATCH // _TEXTS_PER_BATCH)
            for start, stop in _split_ranges_by_size(sizes, _TERM_BYTES_PER_BATCH):
                payload = batch[start:stop].cast(_BATCH_SCHEMA).serialize()
                yield build_batch({"bundle": [payload.to_pybytes()]})

    sorted_texts = texts.sortWithinPartitions("kind", length("terms").desc()).select(
        *_BATCH_SCHEMA.names
    )
    writer = sorted_texts.mapInArrow(serialise_batches, schema).write.option(
        "maxRecordsPerFile", _BATCHES_PER_FILE
    )
    scratch_dir = create_scratch_dir(spark, "bundles")
    with small_batches(spark):
        writer.parquet(scratch_dir, mode="append", compression="none")
    return spark.read.schema(schema).parquet(scratch_dir)


def _split_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` ranges of items whose ``sizes`` sum to about ``target_size``."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


class _Rows(NamedTuple):
    """Texts prepared for scoring: dense term ``weights``, plus flattened arrays of sparse terms."""

    nodes: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    impacts: np.ndarray

    def split(self, num_rows: int) -> tuple["_Rows", "_Rows"]:
        """Split into the first ``num_rows`` texts and the remainder."""
        ends = [num_rows] * 3 + [self.lengths[:num_rows].sum()] * 3
        heads, tails = zip(
            *((column[:end], column[end:]) for column, end in zip(self, ends))
        )
        return _Rows(*heads), _Rows(*tails)


class _QueryBlockIndex:
    """Inverted index of query ``nodes``, tracking best matches (``leaders``) and ``scores``."""

    def __init__(self, queries: pa.StructArray):
        self.nodes = queries.field("node").to_numpy().copy()
        self.leaders = self.nodes.copy()
        self.scores = np.zeros(len(queries), np.float32)
        self._columns = pd.Index(self.nodes)

        hashes, offsets = from_binary_array(queries.field("terms"), np.uint32)
        query_idx = np.arange(len(queries), dtype=np.uint32).repeat(np.diff(offsets))
        entries = np.stack([query_idx, hashes], axis=1, dtype="<u4")
        entries.view("<u8").ravel().sort()
        query_idx, hashes = entries.T
        is_boundary = np.ones(len(hashes) + 1, bool)
        is_boundary[1:-1] = hashes[1:] != hashes[:-1]
        offsets = np.flatnonzero(is_boundary)
        self._terms = pd.Index(hashes[offsets[:-1]])
        self._sizes = np.diff(offsets).astype(np.int32)
        self._holder_type = np.min_scalar_type(len(queries))
        postings = to_binary_array(query_idx.astype(self._holder_type), offsets)
        # Joining byte strings is faster than Arrow's ``take``.
        self._holders = postings.to_numpy(zero_copy_only=False)

        top_terms = np.argsort(-self._sizes, kind="stable")[: _BANDS * _BAND_TERMS]
        self._ranks = np.full(len(self._sizes), _BANDS * _BAND_TERMS, np.int16)
        self._ranks[top_terms] = np.arange(len(top_terms))
        self._holds = np.zeros((_BANDS * _BAND_TERMS, len(queries)), np.float32)
        for rank, term in enumerate(top_terms):
            self._holds[rank, query_idx[offsets[term] : offsets[term + 1]]] = 1
        self._waiting: dict[int, list[_Rows]] = defaultdict(list)
        self._sums = np.empty((_ROWS_PER_BATCH, len(queries)), np.float32)

    def meet(self, texts: pa.RecordBatch, may_wait: bool = False) -> None:
        """Score the texts against every query on all shared terms.

        Texts are batched by dense width (the number of terms in the matrix product) to avoid
        padding. With ``may_wait``, partial batches stay buffered until later texts fill them or
        ``score_waiting`` is called.
        """
        for width, rows in self._by_depth(texts):
            buffer = self._waiting[width]
            while len(rows.nodes):
                free_slots = _ROWS_PER_BATCH - sum(len(chunk.nodes) for chunk in buffer)
                head, rows = rows.split(free_slots)
                buffer.append(head)
                buffered_bytes = sum(chunk.terms.nbytes for chunk in buffer)
                if (
                    len(head.nodes) == free_slots
                    or buffered_bytes >= _TERM_BYTES_PER_BATCH
                ):
                    self._score(buffer)
        if not may_wait:
            self.score_waiting()

    def score_waiting(self) -> None:
        """Flush all buffered texts, updating ``leaders`` and ``scores``."""
        for buffer in filter(None, self._waiting.values()):
            self._score(buffer)

    def _by_depth(self, texts: pa.RecordBatch) -> Iterator[tuple[int, _Rows]]:
        """Group texts by dense width, keeping only the terms they share with some query."""
        hashes, offsets = from_binary_array(texts["terms"], np.uint32)
        terms = self._terms.get_indexer(hashes)
        shared = np.flatnonzero(terms >= 0)
        terms = terms.take(shared)
        text_idx = lengths_to_segment_ids(np.diff(np.searchsorted(shared, offsets)))
        impacts = (
            from_binary_array(texts["impacts"], np.float16)[0]
            .take(shared)
            .astype(np.float32)
        )
        ranks = self._ranks.take(terms)
        sizes = self._sizes.take(terms)

        widths = self._depths(len(texts), text_idx, ranks, sizes)
        is_dense = ranks < widths.take(text_idx)
        dense = np.flatnonzero(is_dense)
        sparse = np.flatnonzero(~is_dense)
        weights = np.zeros((len(texts), widths.max()), np.float32)
        weights[text_idx[dense], ranks[dense]] = _round_for_exact_sum(
            impacts[dense], text_idx[dense]
        )
        offsets = np.searchsorted(text_idx.take(sparse), np.arange(len(texts) + 1))
        nodes = texts["node"].to_numpy()
        for width in np.unique(widths).tolist():
            rows = np.flatnonzero(widths == width)
            lengths = offsets[rows + 1] - offsets[rows]
            entry_idx = sparse.take(expand_ranges(offsets[rows], lengths))
            sparse_columns = (
                terms.take(entry_idx).astype(np.int32),
                sizes.take(entry_idx),
                impacts.take(entry_idx),
            )
            yield width, _Rows(
                nodes[rows], weights[rows, :width], lengths, *sparse_columns
            )

    def _score(self, buffer: list[_Rows]) -> None:
        """Score the texts in ``buffer`` as one batch and clear it."""
        rows = _Rows(*map(np.concatenate, zip(*buffer)))
        buffer.clear()
        num_texts, width = rows.weights.shape
        scores = np.dot(rows.weights, self._holds[:width], out=self._sums[:num_texts])
        self._add_postings(scores, rows.lengths, rows.terms, rows.sizes, rows.impacts)
        self._keep_leaders(scores, rows.nodes)

    def _depths(
        self, num_texts: int, text_idx: np.ndarray, ranks: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return each text's cheapest dense width: how many top terms go in the matrix product."""
        bins = text_idx * (_BANDS + 1) + ranks // _BAND_TERMS
        posting_counts = np.bincount(bins, sizes, num_texts * (_BANDS + 1)).reshape(
            num_texts, -1
        )
        savings = posting_counts[:, :-1] - _DENSE_THRESHOLD * _BAND_TERMS * len(
            self.nodes
        )
        return (
            np.cumulative_sum(savings, axis=1, include_initial=True).argmax(axis=1)
            * _BAND_TERMS
        )

    def _add_postings(
        self,
        scores: np.ndarray,
        lengths: np.ndarray,
        terms: np.ndarray,
        sizes: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        """Add each text's sparse term impacts to ``scores`` for the queries with those terms."""
        for row, (start, stop) in zip(
            scores, pairwise(lengths_to_offsets(lengths).tolist())
        ):
            postings = b"".join(self._holders.take(terms[start:stop]).tolist())
            query_idx = np.frombuffer(postings, self._holder_type).astype(np.intp)
            np.add.at(row, query_idx, impacts[start:stop].repeat(sizes[start:stop]))

    def _keep_leaders(self, scores: np.ndarray, nodes: np.ndarray) -> None:
        """Update each query's best match from ``scores``, whose rows correspond to ``nodes``."""
        columns = self._columns.get_indexer(nodes)
        scores[columns >= 0, columns[columns >= 0]] = 0
        max_scores = scores.max(axis=0)
        query_idx = np.flatnonzero((max_scores >= self.scores) & (max_scores > 0))
        order = np.argsort(nodes)
        candidates = nodes[
            order[
                (scores.take(query_idx, axis=1) == max_scores[query_idx])[order].argmax(
                    axis=0
                )
            ]
        ]
        is_better = (max_scores[query_idx] > self.scores[query_idx]) | (
            candidates < self.leaders[query_idx]
        )
        self.leaders[query_idx[is_better]], self.scores[query_idx] = (
            candidates[is_better],
            max_scores[query_idx],
        )


def _round_for_exact_sum(impacts: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Round impacts to the precision of each text's total, so that sums are order-independent."""
    ulps = np.spacing(np.bincount(text_idx, impacts).astype(np.float32))[text_idx]
    return np.rint(impacts / ulps) * ulps
