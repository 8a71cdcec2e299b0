"""Tests for text metrics against reference counts, and for outlier-based quality filtering."""

import base64
import math
import random
import re
from collections import Counter

import pytest
import sentencepiece

from equipoise.llm import fertility, queries
from equipoise.llm.tokenizing import read_vocabulary_file
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def to_cyrillic(text: str) -> str:
    return text.translate({ord("a") + n: 0x430 + n for n in range(26)})


def test_keeps_high_quality_documents_and_rejects_most_low_quality_ones(
    spark, sample_market
):
    results = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, sample_market).collect()
    }
    for doc_id, text in read_corpus_rows(sample_market, "documents", "doc_id", "text"):
        assert results[doc_id][1:7] == compute_reference_counts(text)
    labels = read_corpus_rows(sample_market, "labels", "doc_id", "quality")
    good_kept = [
        results[key].kept
        for key, quality in labels
        if quality and not results[key].base_failed
    ]
    bad_kept = [results[key].kept for key, quality in labels if not quality]
    assert sum(good_kept) >= 0.99 * len(good_kept) and sum(bad_kept) <= 0.5 * len(
        bad_kept
    )
    missed_by_baseline = [
        results[key]
        for key, quality in labels
        if not quality and not results[key].base_failed
    ]
    assert sum(row.kept for row in missed_by_baseline) < 0.5 * len(missed_by_baseline)
    assert not any(row.kept and row.base_failed for row in results.values())


def test_edge_case_metrics_match_reference_tokenizer(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "a b c\n \na b c\n \na b c\r\n#<>"),
        (21, "c a b"),
        (22, "c a b"),
    ]
    metrics = fertility.compute_text_metrics(
        with_conflicting_columns(make_documents_df(spark, rows)).coalesce(1)
    ).collect()
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary_file("piece_bpe_32k.model")
    )
    assert len(metrics) == len(rows)
    for row in metrics:
        assert tuple(row[name] for name in COUNT_COLUMNS) == compute_reference_counts(
            row.text
        )
        token_counts = Counter(
            token for word in tokenizer.encode(split_words(row.text)) for token in word
        )
        token_probs = {
            token: count / token_counts.total() for token, count in token_counts.items()
        }
        expected = [
            row.word_chars / max(token_counts.total(), 1),
            sum(
                prob for token, prob in token_probs.items() if tokenizer.is_byte(token)
            ),
            -sum(prob * math.log2(prob) for prob in token_probs.values()),
        ]
        actual = [row.chars_per_token[0], row.fallback_share[0], row.token_entropy[0]]
        assert actual == pytest.approx(expected)


def test_outliers_are_detected_per_script(spark):
    rng = random.Random(0)
    outlier_words_by_metric = {
        "chars_per_token": [
            base64.b64encode(rng.randbytes(6)).decode() for _ in range(100)
        ],
        "fallback_share": [
            word + chr(0x1F9D0 + n)
            for n, word in enumerate(generate_text(0, 100).split())
        ],
        "token_entropy": rng.choices("the of and to in is it as".split(), k=70),
    }
    rows = [(n, generate_text(n, 100)) for n in range(40)]
    rows += [(n, to_cyrillic(generate_text(n, 100))) for n in range(40, 50)]
    rows += [
        (-1, " ".join(words), None, metric)
        for metric, words in outlier_words_by_metric.items()
    ]
    results = fertility.evaluate_quality(
        make_documents_df(spark, rows).coalesce(2)
    ).collect()
    assert Counter(row.script for row in results if row.kept) == {
        "Latin": 40,
        "Cyrillic": 10,
    }
    assert all(row.source in row.outliers for row in results if row.source)


def test_small_and_non_alphabetic_cohorts_fall_back_to_language_or_script_bounds(spark):
    # The base64 data and numeric dumps are synthetic.
    rng = random.Random(0)

    def generate_base64_text(n_words: int) -> str:
        return " ".join(
            base64.b64encode(rng.randbytes(6)).decode() for _ in range(n_words)
        )

    good_rows = [(generate_text(n, 100), "en") for n in range(60)]
    good_rows += [
        (generate_text(60, 5000), "en"),
        (generate_text(61, 100), "xx"),
        (to_cyrillic(generate_text(62, 100)), "yy"),
    ]
    numeric_dumps = [
        " ".join(str(rng.randrange(10**6)) for _ in range(100)) for _ in range(30)
    ]
    bad_rows = [
        (generate_base64_text(5000), "en"),
        (generate_base64_text(9000), "en"),
        (generate_base64_text(100), "xx"),
        (numeric_dumps[0], "zz"),
    ]
    bad_rows += [(dump, "en") for dump in numeric_dumps]
    docs_df = make_documents_df(
        spark, [(n, *row) for n, row in enumerate(good_rows + bad_rows)]
    )
    results = fertility.evaluate_quality(docs_df.coalesce(2)).collect()
    assert sorted(row.doc_id for row in results if row.kept) == list(
        range(len(good_rows))
    )


def test_fitted_bounds_apply_to_new_documents_by_language(spark):
    history_df = make_documents_df(
        spark, [(n, generate_text(n, 100), "en") for n in range(40)]
    ).coalesce(1)
    bounds = fertility.fit_outlier_bounds(
        fertility.compute_text_metrics(history_df), vocabularies=2
    )
    numeric_text = " ".join(f"x{n**3}" for n in range(100))
    new_docs_df = make_documents_df(
        spark,
        [
            (1, numeric_text, "en"),
            (1, numeric_text, "xx"),
            (2, generate_text(99, 100), "en"),
        ],
    )
    filtered_df = fertility.drop_low_quality(new_docs_df.coalesce(1), bands=bounds)
    assert collect_sorted_rows(filtered_df, "doc_id", "lang") == [(1, "xx"), (2, "en")]


def test_filtering_preserves_duplicates_null_ids_and_all_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows())
    ).coalesce(2)
    filtered_df = fertility.drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (None, 1, 1, 1, 2**62)
    ]


def test_empty_input_returns_no_rows(spark):
    assert fertility.evaluate_quality(
        with_conflicting_columns(make_documents_df(spark, [])).drop("lang")
    ).isEmpty()
