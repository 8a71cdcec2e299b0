"""Tests that the language model is normalized and outperforms a unigram model on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from equipoise.llm import language_model, maxent, queries
from equipoise.llm.language_model import train_language_model
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


def build_unigram_scorer(train_texts: list[str | None]):
    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def score(text: str | None) -> tuple:
        token_counts = [counts[token] for token in tokenize(text)]
        return (
            len(token_counts),
            np.count_nonzero(token_counts),
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts),
        )

    return score, counts.total()


def test_leaf_probabilities_sum_to_one_for_arbitrary_weights():
    rng = np.random.default_rng(0)
    masses = np.zeros(maxent.BRANCHES**maxent.LEVELS)
    leaves = np.append(np.arange(5000), maxent.FIRST_RARE_LEAF)
    masses[leaves] = rng.uniform(1, 100, len(leaves))
    priors = maxent.class_priors(masses)
    weights = rng.standard_normal(maxent.zero_weights(6).shape, np.float32)
    history = maxent.history_features(np.arange(4), np.array([4]))[:, [3] * len(leaves)]

    probs = np.exp(maxent.log_probabilities(weights, priors, history, leaves))
    assert probs.sum() == pytest.approx(1)
    untrained_probs = np.exp(
        maxent.log_probabilities(0 * weights, priors, history, leaves)
    )
    np.testing.assert_allclose(
        untrained_probs, masses[leaves] / masses.sum(), rtol=1e-5
    )


def test_history_features_do_not_cross_document_boundaries():
    batch_features = maxent.history_features(
        np.array([5, 6, 7, 8, 9]), np.array([3, 2])
    )
    single_doc_features = maxent.history_features(np.array([8, 9]), np.array([2]))
    np.testing.assert_array_equal(batch_features[:, 3:], single_doc_features)


def test_unigram_scores_match_reference_and_model_improves_held_out_scores(
    spark, sample_market
):
    texts = dict(read_corpus_rows(sample_market, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    score_unigram, n_train_tokens = build_unigram_scorer(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    )
    rows = queries.language_model_scores(spark, sample_market).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            n_train_tokens,
        )
        expected = score_unigram(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(expected)
    held_out_rows = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out_rows)
    assert gain > 0.2 * sum(row.n_tokens for row in held_out_rows)


def test_learns_skip_grams_from_multiple_partitions(spark):
    rng = random.Random(0)

    def make_text(pairs: list[str]) -> str:
        sampled_pairs = rng.choices(pairs, k=300)
        return " ".join(
            f"{first} w{rng.randrange(500)} {second}" for first, second in sampled_pairs
        )

    pairs_per_doc = [["ab", "cd"]] * 40 + [["ef", "gh"]] * 40
    train_df = make_documents_df(
        spark, [(n, make_text(pairs)) for n, pairs in enumerate(pairs_per_doc)]
    )
    model = train_language_model(train_df.coalesce(4))
    eval_texts = [
        f"{first} never {second}" for first, second in ("ab", "ad", "ef", "eh")
    ]
    scored_df = model.score(make_documents_df(spark, list(enumerate(eval_texts))))
    scores = dict(collect_sorted_rows(scored_df, "doc_id", "score"))
    assert scores[0] > scores[1] + 0.5 and scores[2] > scores[3] + 0.5


def test_out_of_vocabulary_words_are_used_as_context(spark):
    texts = ["x a " * 100 + "a " * 10, "y b " * 100 + "b " * 10] * 40
    train_df = make_documents_df(spark, list(enumerate(texts))).coalesce(1)
    model = train_language_model(train_df, vocabulary_size=2)
    assert model.frequent.to_pylist() == ["a", "b"]
    scored_df = model.score(
        make_documents_df(spark, list(enumerate(["x a", "y a", "y b", "x b"])))
    )
    scores = dict(collect_sorted_rows(scored_df, "doc_id", "score"))
    assert scores[0] > scores[1] + 0.2 and scores[2] > scores[3] + 0.2


def test_weight_table_scales_with_corpus_up_to_size_limit(spark):
    train_df = make_documents_df(
        spark, [(n, "a b c " * 2000) for n in range(100)]
    ).coalesce(1)
    assert len(train_language_model(train_df).weights) > len(maxent.zero_weights(13))
    largest_table = maxent.zero_weights(maxent.choose_hash_bits(10**12))
    assert maxent.MAX_WEIGHT_BYTES / 2 < largest_table.nbytes <= maxent.MAX_WEIGHT_BYTES


def test_counts_are_exact_for_edge_cases_and_out_of_vocabulary_words(spark):
    train_rows = make_edge_case_rows()
    eval_rows = [*make_edge_case_rows(), (20, "never seen")]
    model = train_language_model(
        make_documents_df(spark, train_rows).coalesce(2), 10, vocabulary_size=20
    )
    score_unigram, _ = build_unigram_scorer([text for _, text in train_rows])
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(*row, None, None, i) for i, row in enumerate(eval_rows)]
        )
    )
    scored_rows = sorted(model.score(docs_df).collect(), key=lambda row: row.n_chars)
    for row, (doc_id, text) in zip(scored_rows, eval_rows, strict=True):
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            score_unigram(text)
        )
        assert (row.doc_id, row["count"]) == (
            doc_id,
            "extra",
        ) and -math.inf < row.score < 0


def test_model_trained_on_empty_corpus_gives_unknown_token_probability_one(spark):
    model = train_language_model(make_documents_df(spark, []), hash_bits=10)
    scored_df = model.score(make_documents_df(spark, [(1, "any words")]))
    assert collect_sorted_rows(scored_df, "n_known", "base_score", "score") == [
        pytest.approx((0, 0, 0))
    ]
    assert model.score(make_documents_df(spark, [])).isEmpty()


def test_training_combines_small_partitions_without_losing_rows(spark, monkeypatch):
    task_counts = []
    trained_texts = []
    texts = [f"word{n} and more" for n in range(40)]

    def record_batch(batch_df, model):
        task_counts.append(batch_df.rdd.getNumPartitions())
        trained_texts.extend(row.text for row in batch_df.collect())
        return np.zeros_like(model.weights)

    monkeypatch.setattr(language_model, "_mixed_changes", record_batch)
    train_language_model(
        make_documents_df(spark, list(enumerate(texts))).repartition(20, "doc_id")
    )
    assert task_counts == [spark.sparkContext.defaultParallelism] * 2
    assert sorted(trained_texts) == sorted(texts)
