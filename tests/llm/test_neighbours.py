"""Tests for blocked nearest-neighbour search against brute force, and for neighbour graph ordering."""

import tracemalloc
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa

from equipoise.llm import neighbours as search
from equipoise.llm.arrays import to_binary_array
from equipoise.llm.neighbours import find_nearest_neighbours, compute_node_offsets
from tests.support import frame, collect_sorted_rows, stage_widths


def make_impact_batch(impacts: np.ndarray) -> pa.RecordBatch:
    """Build a batch with one document per matrix row, keeping only terms with nonzero impact."""
    nodes, terms = np.nonzero(impacts)
    offsets = np.searchsorted(nodes, np.arange(len(impacts) + 1))
    return pa.record_batch(
        {
            "node": np.arange(len(impacts)),
            "terms": to_binary_array(terms.astype(np.uint32), offsets),
            "impacts": to_binary_array(
                impacts[nodes, terms].astype(np.float16), offsets
            ),
        }
    )


def product_shapes(index: search._QueryBlockIndex) -> list[tuple[int, int]]:
    """Spy on the index and return a list that records (n_docs, n_terms) for each matrix product."""
    shapes = []
    term_matrix_spy = MagicMock()
    original_keep_leaders = index._keep_leaders
    term_matrix_spy.__getitem__.side_effect = index._holds.__getitem__

    def record_shape(scores: np.ndarray, nodes: np.ndarray) -> None:
        shapes.append((len(scores), term_matrix_spy.__getitem__.call_args.args[0].stop))
        original_keep_leaders(scores, nodes)

    index._holds, index._keep_leaders = term_matrix_spy, record_shape
    return shapes


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(0)
    term_mask = rng.random((600, 2000)) < 0.5 / np.arange(1, 2001) ** 0.7
    term_mask[7] = False
    impacts = term_mask * rng.integers(1, 9, term_mask.shape).astype(float)
    rows = [
        (
            n - 300,
            np.flatnonzero(vector).astype("<u4").tobytes(),
            vector[vector > 0].astype("<f2").tobytes(),
        )
        for n, vector in enumerate(impacts)
    ]
    scores = term_mask @ impacts.T
    np.fill_diagonal(scores, 0.5)
    neighbours_df = find_nearest_neighbours(
        frame(spark, rows, "node bigint, terms binary, impacts binary"), 120
    )
    expected = [
        (n - 300, nearest - 300) for n, nearest in enumerate(scores.argmax(axis=1))
    ]
    assert sorted(neighbours_df.collect()) == expected


def test_neighbours_are_found_across_kinds_and_partitions(spark):
    rng = np.random.default_rng(1)
    term_mask = rng.random((300, 1500)) < 0.5 / np.arange(1, 1501) ** 0.7
    term_mask[200:] = term_mask[200:, ::-1]
    term_mask[100:150] = False
    kinds = [1] * 100 + [2] * 50 + [1, 3, 3, None, 4] * 30
    impacts = term_mask * rng.integers(1, 9, term_mask.shape).astype("<f2")
    rows = [
        (
            n,
            kind,
            np.flatnonzero(vector).astype("<u4").tobytes(),
            vector[vector > 0].tobytes(),
        )
        for n, (kind, vector) in enumerate(zip(kinds, impacts))
    ]
    scores = term_mask @ impacts.T.astype(float)
    np.fill_diagonal(scores, 0.5)
    docs_df = frame(
        spark, rows, "node bigint, kind bigint, terms binary, impacts binary"
    )
    neighbours_df = find_nearest_neighbours(docs_df.repartition(5), 100)
    assert collect_sorted_rows(neighbours_df) == list(enumerate(scores.argmax(axis=1)))


def test_scoring_does_not_materialize_full_score_matrix():
    nodes, offsets = np.arange(4096), np.arange(4097)
    terms = (nodes // 2).astype(np.uint32)
    impacts = np.ones(4096, np.float16)
    batch = pa.record_batch(
        {
            "node": nodes,
            "terms": to_binary_array(terms, offsets),
            "impacts": to_binary_array(impacts, offsets),
        }
    )
    index = search._QueryBlockIndex(batch.to_struct_array())
    tracemalloc.start()
    index.meet(batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert index.leaders.tolist() == (nodes ^ 1).tolist() and peak_bytes < 16 << 20


def test_postings_are_added_one_document_at_a_time():
    nodes, offsets = np.arange(4096), np.arange(4097)
    block = {
        "node": nodes,
        "terms": to_binary_array((nodes % 2).astype(np.uint32), offsets),
    }
    index = search._QueryBlockIndex(pa.record_batch(block).to_struct_array())
    scores = np.zeros((256, 4096), np.float32)
    terms = np.arange(256) % 2
    tracemalloc.start()
    index._add_postings(
        scores, np.full(256, 1), terms, np.full(256, 2048), np.ones(256, "<f4")
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (scores == (terms[:, None] == nodes % 2)).all() and peak_bytes < 256 << 10


def test_documents_without_common_terms_add_no_matrix_product_cost():
    impacts = np.zeros((1000, 700))
    impacts[:200, :128] = 1
    impacts[np.arange(1000), 200 + np.arange(1000) // 2] = 1
    batch = make_impact_batch(impacts)
    index = search._QueryBlockIndex(batch.to_struct_array())
    shapes = product_shapes(index)
    index.meet(batch)
    assert index.leaders.tolist() == [n ^ 1 for n in range(1000)]
    assert sum(n_docs * n_terms for n_docs, n_terms in shapes) == 200 * 128


def test_documents_are_buffered_across_batches_and_remainder_is_scored_on_flush():
    rng = np.random.default_rng(2)
    common_term_counts = rng.permutation([0, 64, 192] * 300)
    term_mask = (rng.random((900, 2000)) < 0.002) | (
        np.arange(2000) < common_term_counts[:, None]
    )
    impacts = term_mask * rng.integers(1, 3, term_mask.shape).astype(float)
    batch = make_impact_batch(impacts)
    index = search._QueryBlockIndex(batch.to_struct_array())
    shapes = product_shapes(index)
    for row_indices in np.split(rng.permutation(900), 30):
        index.meet(batch.take(row_indices), may_wait=True)
    assert sorted(shapes) == [(256, 0), (256, 64), (256, 192)]

    index.score_waiting()
    scores = term_mask @ impacts.T
    np.fill_diagonal(scores, 0.5)
    assert sum(n_docs for n_docs, _ in shapes) == 900
    assert index.leaders.tolist() == scores.argmax(axis=1).tolist()


def test_long_documents_flush_buffer_early():
    batch = make_impact_batch(np.ones((4, 300_000)))
    index = search._QueryBlockIndex(batch[:1].to_struct_array())
    shapes = product_shapes(index)
    for i in range(4):
        index.meet(batch[i : i + 1], may_wait=True)
    assert [n_docs for n_docs, _ in shapes] == [2, 2]


def test_task_count_is_linear_in_number_of_blocks(spark, with_settings):
    with_settings({"spark.sql.files.maxPartitionBytes": "1m"})
    rows = [
        (n, np.uint32(n // 2).tobytes(), np.float16(1).tobytes()) for n in range(24)
    ]
    docs_df = frame(spark, rows, "node bigint, terms binary, impacts binary")
    with stage_widths(spark) as task_counts:
        actual = collect_sorted_rows(find_nearest_neighbours(docs_df, block_texts=2))
    assert actual == [(n, n ^ 1) for n in range(24)]
    assert max(task_counts) <= 4 * 12


def test_blocks_are_joined_with_batches_instead_of_individual_documents(
    spark, monkeypatch
):
    rows = [
        (n, np.uint32(n % 1500).tobytes(), np.float16(1).tobytes()) for n in range(3000)
    ]
    docs_df = frame(spark, rows, "node bigint, terms binary, impacts binary").coalesce(
        2
    )
    row_counts = []
    original_map_in_arrow = type(docs_df).mapInArrow

    def record_row_count(df, *args):
        row_counts.append(df.count())
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(docs_df), "mapInArrow", record_row_count)
    actual = collect_sorted_rows(find_nearest_neighbours(docs_df, block_texts=500))
    assert actual == [(n, (n + 1500) % 3000) for n in range(3000)]
    assert max(row_counts) <= len(rows)


def test_document_exceeding_batch_size_is_not_truncated(spark):
    terms = np.arange(600_000, dtype=np.uint32)
    terms_per_doc = [terms[:1], terms, terms[-1:], terms[-3:-1], terms[:0]]
    rows = [
        (n, doc_terms.tobytes(), np.ones(len(doc_terms), "<f2").tobytes())
        for n, doc_terms in enumerate(terms_per_doc)
    ]
    docs_df = frame(spark, rows, "node bigint, terms binary, impacts binary").coalesce(
        1
    )
    assert collect_sorted_rows(find_nearest_neighbours(docs_df)) == [
        (0, 1),
        (1, 3),
        (2, 1),
        (3, 1),
        (4, 4),
    ]
    assert find_nearest_neighbours(docs_df.limit(0)).isEmpty()


def test_node_offsets_keep_trees_contiguous_with_smaller_subtrees_first(spark):
    neighbours = {1: 2, 2: 3, 3: 1, 4: 1, 5: 2, 6: 5, 7: 7, 8: 9, 9: 8}
    rows = [(*edge, 10) for edge in neighbours.items()]
    offsets_df = compute_node_offsets(
        frame(spark, rows, "node bigint, neighbour bigint, load bigint")
    )
    expected_order = [7, 8, 9, 1, 4, 3, 2, 5, 6]
    assert dict(collect_sorted_rows(offsets_df, "node", "place")) == {
        node: 10 * i for i, node in enumerate(expected_order)
    }
