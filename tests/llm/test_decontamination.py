"""Tests for benchmark decontamination against a brute-force sliding-window search."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from equipoise.llm import queries
from equipoise.llm.decontamination import (
    ContaminationConfig,
    find_contamination,
    remove_contamination,
)
from equipoise.llm.suffix_automaton import SuffixAutomaton
from equipoise.llm.tables import CORPUS_SCHEMAS
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    run_sql_definition,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows

QUESTION = "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (3, "Zwölf äpfel?"),
    (4, None),
    (5, "?!"),
]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.tuples(st.text("abc", max_size=12), st.integers(1, 5))), st.text("abcd")
)
def test_suffix_automaton_matches_brute_force(items, text):
    automaton = SuffixAutomaton(
        [(item_id, *item) for item_id, item in enumerate(items)]
    )
    actual = {
        (start, end, item_id)
        for start, end, item_ids in automaton.matches(text)
        for item_id in item_ids
    }
    assert actual == {
        (start, start + window_size, item_id)
        for item_id, (item, window_size) in enumerate(items)
        for start in range(len(text) - window_size + 1)
        if text[start : start + window_size] in item
    }


def test_benchmark_leaks_match_sql_definition(spark, sample_market):
    leaks = queries.benchmark_leaks(spark, sample_market).toArrow()
    assert any(leaks["contaminated"].to_pylist())
    assert_same_rows(leaks, run_sql_definition(sample_market, "benchmark_leaks"))


@pytest.mark.parametrize("shard_bytes", [10_000, 50])
def test_detects_contamination_regardless_of_ascii_case_punctuation_and_sharding(
    spark, shard_bytes
):
    rows = [
        (20, "x W2,w3_w4\nw5 w6 w7 w8 w9 w10 w11! ZWöLF äpfel"),
        (21, "w1 w2 w3 w4 w5 w6 w7 w8 w9 ZWÖLF äpfel"),
        *[(None, "a nameless b")] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows() + rows)
    )
    benchmark_df = frame(
        spark, [*BENCHMARK_ITEMS, (None, "Nameless")], CORPUS_SCHEMAS["benchmark"]
    )
    actual = find_contamination(
        docs_df, benchmark_df, ContaminationConfig(shard_bytes=shard_bytes)
    )
    actual = collect_sorted_rows(
        actual, "n_hit", "doc_id", "n_words", "hit_spans", "item_ids"
    )
    assert len(actual) == len(make_edge_case_rows() + rows)
    assert (0, 4, 0, [], []) in actual
    assert [row for row in actual if row[0]] == [
        *[(1, None, 3, [(1, 2)], [])] * 2,
        (12, 20, 13, [(1, 13)], ["10", "3", "9"]),
    ]


def test_short_match_is_flagged_when_it_meets_coverage_threshold(spark):
    docs_df = make_documents_df(
        spark, [(1, "w1 w2 w3 w4 w5"), (2, "w1 w2 w3 w4 w5 w6")]
    )
    result_df = find_contamination(
        docs_df,
        frame(spark, BENCHMARK_ITEMS, CORPUS_SCHEMAS["benchmark"]),
        ContaminationConfig(coverage=0.5),
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_hit") == [(1, 0), (2, 6)]


def test_redacts_contaminated_spans_and_drops_heavily_contaminated_documents(spark):
    rows = [
        (20, "Écoute bien: Zwölf äpfel? Non, merci."),
        (21, f"Mostly {QUESTION}"),
        (22, "one two three zwölf zwölf äpfel äpfel"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows() + rows)
    )
    cleaned_df = remove_contamination(
        docs_df, frame(spark, BENCHMARK_ITEMS, CORPUS_SCHEMAS["benchmark"])
    )
    redacted_rows = [
        (20, "Écoute bien: […]? Non, merci."),
        (22, "one two three zwölf […] äpfel"),
    ]
    expected_df = make_documents_df(spark, make_edge_case_rows() + redacted_rows)
    assert cleaned_df.columns == docs_df.columns
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == collect_sorted_rows(
        expected_df, "doc_id", "text"
    )


def test_handles_empty_benchmark_or_documents(spark):
    empty_benchmark_df = frame(spark, [], CORPUS_SCHEMAS["benchmark"])
    docs_df = make_documents_df(spark, [(1, QUESTION)])
    assert collect_sorted_rows(
        find_contamination(docs_df, empty_benchmark_df), "n_words", "n_hit"
    ) == [(12, 0)]
    assert find_contamination(
        make_documents_df(spark, []), empty_benchmark_df
    ).isEmpty()
