"""Text quality filters based on tokeniser fertility under public vocabularies.

Prose in a given language has a stable characters-per-token ratio, a low byte-fallback rate and a
characteristic token entropy. Markup, encoded data, broken encodings and spam do not. Each metric
therefore has outlier bounds per language and script, and documents outside them are rejected.
Words are tokenised individually, so whitespace does not affect the metrics.
"""

import base64
from collections.abc import Callable, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    greatest,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    percentile,
    sequence,
    size,
    struct,
    when,
    zip_with,
)

from equipoise.llm.arrays import (
    EncodedWords,
    lengths_to_offsets,
    dictionary_encode_words,
    lengths_to_segment_ids,
    count_pairs,
    segment_sums,
    split_words,
)
from equipoise.llm.tables import document_join_key, filter_by_keys, language_or_empty
from equipoise.llm.tasks import Columns, annotate, cache_per_worker, small_batches
from equipoise.llm.tokenizing import CachedEncoder, read_vocabulary_file
from equipoise.operators.common.frames import unique_column_name
from equipoise.operators.common.skew import salted_join
from equipoise.sources.scratch import materialize

VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
SCRIPTS = tuple(
    "Arabic Bengali Cyrillic Devanagari Greek Han Hangul Hebrew Hiragana Katakana Latin Tamil Thai"
    " Other".split()
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BAND_WIDTH = 5.0

# Minimum deviation per metric, so that near-identical documents do not collapse the bounds.
_MIN_DEVIATION = {"chars_per_token": 0.04, "fallback_share": 0.02, "token_entropy": 0.1}
# Metrics whose typical value is independent of text length.
_POOLED_METRICS = ("chars_per_token", "fallback_share")
# Sample size at which a fit's deviation is doubled and the fit has the same weight as its prior.
_FEW_DOCUMENTS = 10
# Minimum deviation across the languages of a script, as a multiple of _MIN_DEVIATION.
_LANGUAGE_SCATTER = 5
# Script value in the cohort key of texts with no letters.
_NO_SCRIPT = ""
_LENGTH_CLASSES = 32

_CACHE_BYTES = 24 << 20
_TOKENS_PER_BATCH = 1 << 17
_SYMBOL_PATTERN = "[#*$%&|<>]"
# Pre-tokenisation pattern for the byte-level BPE rank files.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# BPE merging takes quadratic time, so longer words are encoded in segments of this length.
_MAX_SEGMENT_LENGTH = 512

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, script string, has_letters boolean, chars_per_token array<double>,"
    " fallback_share array<double>, token_entropy array<double>"
)


def compute_text_metrics(
    docs: DataFrame, vocabularies: Sequence[str] = VOCABULARIES
) -> DataFrame:
    """Add quality metrics computed over the full ``text``, replacing columns with the same names.

    - ``n_words``, ``word_chars`` and ``n_symbols`` (the number of characters from ``#*$%&|<>``);
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words in trigrams that occur more than once in the text;
    - ``base_failed``: whether the text has too few words, or over half of them are repeated;
    - ``script``: the dominant script by character count, classifying each word by its first letter;
    - ``has_letters``: whether the text contains any letter;
    - with one value per vocabulary: ``chars_per_token``, ``fallback_share`` (the fraction of
      byte-fallback tokens) and ``token_entropy`` (in bits).

    Vocabularies are SentencePiece ``.model`` files or ``.tiktoken`` rank files. A text that is
    null or has no words gets zero for every metric and the script ``Other``.
    """
    files = [(Path(name).suffix, read_vocabulary_file(name)) for name in vocabularies]
    get_encoders = cache_per_worker(docs.sparkSession, _load_encoders, files)

    def compute_chunk_metrics(chunk: pa.RecordBatch) -> Columns:
        script_encoder, vocabs = get_encoders()
        words = split_words(chunk["text"])
        word_lengths = pc.utf8_length(words.distinct).to_numpy()
        word_chars = words.total(word_lengths)
        script_ids = script_encoder(words.distinct).flatten().to_numpy()
        fertility = np.array(
            [_compute_fertility(words, word_chars, vocab) for vocab in vocabs]
        )
        return {
            "n_words": words.lengths,
            "word_chars": word_chars,
            "n_symbols": words.total(
                pc.count_substring_regex(words.distinct, _SYMBOL_PATTERN).to_numpy()
            ),
            "n_dup_lines": _count_duplicate_lines(chunk["text"]),
            "n_repeat_words": _count_repeated_words(words),
            "script": _detect_dominant_scripts(words, word_lengths, script_ids),
            "has_letters": words.total(script_ids < len(SCRIPTS)) > 0,
            **dict(zip(_MIN_DEVIATION, fertility.transpose(1, 2, 0).tolist())),
        }

    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | too_repetitive
    return annotate(docs, compute_chunk_metrics, _METRICS_SCHEMA).withColumn(
        "base_failed", base_failed
    )


def fit_outlier_bounds(
    metrics_df: DataFrame, vocabularies: int, n_deviations: float = BAND_WIDTH
) -> DataFrame:
    """Fit ``bands`` for each ``cohort``: ``low`` and ``high`` bounds per metric and vocabulary.

    A cohort is a language, script and length bucket, since short texts have higher variance and
    lower entropy. The bounds lie ``n_deviations`` deviations either side of the median. The
    deviation is estimated from the interquartile range to be robust to outliers. The fit uses all
    documents that pass the base rules, after deduplication. Persist the bounds to evaluate later
    batches consistently.

    For ``chars_per_token`` and ``fallback_share``, smaller cohorts are shrunk more strongly towards
    the estimates for their language and script across all lengths, which are in turn shrunk towards
    those for the script. Texts without letters use the bounds of their language's dominant script,
    falling back to that of the corpus. Entropy grows with length, so its bounds are fitted on the
    cohort alone and widened for small samples.
    """
    metric_vocab_pairs = [
        (metric, i) for metric in _MIN_DEVIATION for i in range(vocabularies)
    ]
    pooled_fields = [
        f"{metric}_{i}" for metric, i in metric_vocab_pairs if metric in _POOLED_METRICS
    ]
    valid_df = metrics_df.where(~col("base_failed"))
    samples_df = valid_df.select(
        _cohort_key(metrics_df).alias("cohort"), "n_words", *_MIN_DEVIATION
    )
    samples_df = samples_df.distinct().select("cohort.*", "n_words", *_MIN_DEVIATION)
    cohort_keys = ["script", "language", "length_class"]

    def compute_robust_stats(metric: str, vocab_index: int) -> Column:
        # Round to limit the number of distinct values the exact percentile holds in memory.
        quartiles = percentile(F.round(col(metric)[vocab_index], 3), [0.25, 0.5, 0.75])
        n_texts = count("*")
        min_deviation = lit(_MIN_DEVIATION[metric])
        deviation = greatest((quartiles[2] - quartiles[0]) / 1.349, min_deviation)
        deviation *= 1 + _FEW_DOCUMENTS / n_texts
        if metric in _POOLED_METRICS:
            floor_scale = when(col("language").isNull(), _LANGUAGE_SCATTER).otherwise(1)
            # With four texts or fewer, a single outlier shifts a quartile and would mask itself.
            deviation = greatest(
                when(n_texts > 4, deviation), floor_scale * min_deviation
            )
        return struct(quartiles[1].alias("median"), deviation.alias("deviation"))

    def shrink_to_prior(
        group_stats: Column, prior: Column, prior_scale: Column | int = 1
    ) -> Column:
        n_texts = coalesce(group_stats.texts, lit(0))
        weight = n_texts / (n_texts + _FEW_DOCUMENTS)
        estimates = []
        for field in pooled_fields:
            fitted = coalesce(group_stats[field], prior[field])
            prior_median = prior[field].median
            median = prior_median + weight * (fitted.median - prior_median)
            # Outliers do affect the quartiles of small samples; a geometric mean limits the effect.
            deviation = fitted.deviation**weight * (
                prior_scale * prior[field].deviation
            ) ** (1 - weight)
            estimates.append(
                struct(median.alias("median"), deviation.alias("deviation")).alias(
                    field
                )
            )
        return struct(
            n_texts.alias("texts"), group_stats.log_words.alias("log_words"), *estimates
        )

    group_stats, prior = col("own"), col("pool")
    size_aggs = [
        count("*").alias("texts"),
        F.median(F.round(log2("n_words"), 1)).alias("log_words"),
    ]
    stats_agg = struct(
        *size_aggs,
        *(
            compute_robust_stats(metric, i).alias(f"{metric}_{i}")
            for metric, i in metric_vocab_pairs
        ),
    )
    stats_df = materialize(
        samples_df.rollup(*cohort_keys).agg(stats_agg.alias("own")), "fits"
    )
    pooled_stats_df = stats_df.where(
        (col("script") != _NO_SCRIPT) & col("length_class").isNull()
    )
    script_priors_df = pooled_stats_df.where(col("language").isNull()).select(
        "script", group_stats.alias("pool")
    )
    priors_df = (
        pooled_stats_df.where(col("language").isNotNull())
        .join(script_priors_df, "script")
        .select("script", "language", shrink_to_prior(group_stats, prior).alias("pool"))
    )
    priors_df = materialize(priors_df, "pools")
    dominant_prior = max_by("pool", struct("pool.texts", "script", "language"))
    no_script_priors_df = (
        stats_df.select("language")
        .dropna()
        .distinct()
        .join(
            priors_df.groupBy("language").agg(dominant_prior.alias("own")),
            "language",
            "left",
        )
        .crossJoin(priors_df.agg(dominant_prior.alias("pool")))
        .select(
            lit(_NO_SCRIPT).alias("script"),
            "language",
            coalesce(group_stats, prior).alias("pool"),
        )
    )
    length_class = explode(sequence(lit(0), lit(_LENGTH_CLASSES - 1)))
    # Texts a quarter of the prior's median length have twice the deviation.
    prior_scale = greatest(
        F.pow(2, (prior.log_words - col("length_class") - 0.5) / 2), lit(1)
    )
    cohorts_df = (
        priors_df.unionByName(no_script_priors_df)
        .withColumn("length_class", length_class)
        .join(stats_df, cohort_keys, "left")
        .withColumns(
            {
                "trusted": when(col("script") != _NO_SCRIPT, group_stats),
                "scatter": prior_scale,
            }
        )
    )
    shrunk_stats = shrink_to_prior(col("trusted"), prior, col("scatter"))
    cohorts_df = materialize(cohorts_df.withColumn("pool", shrunk_stats), "cohorts")

    def compute_bounds(metric: str, vocab_index: int) -> Column:
        field = f"{metric}_{vocab_index}"
        estimate = group_stats[field]
        if metric in _POOLED_METRICS:
            estimate = when(prior[field].median.isNotNull(), prior[field]).otherwise(
                estimate
            )
        median = estimate.median
        margin = n_deviations * estimate.deviation
        return struct((median - margin).alias("low"), (median + margin).alias("high"))

    bands = [
        array(*(compute_bounds(metric, i) for i in range(vocabularies))).alias(metric)
        for metric in _MIN_DEVIATION
    ]
    cohort = struct("language", "script", "length_class")
    return cohorts_df.select(cohort.alias("cohort"), struct(*bands).alias("bands"))


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[str] = VOCABULARIES,
    bands: DataFrame | None = None,
) -> DataFrame:
    """Replace ``text`` with the :func:`compute_text_metrics` columns, ``outliers`` and ``kept``.

    ``outliers`` lists the metrics that are out of bounds under any vocabulary, so an anomaly that
    one vocabulary misses is still flagged. ``kept`` is true if a document has no outliers and
    passes the base rules. If ``bands`` is omitted, the bounds are fitted on ``docs``. Cohorts
    without bounds pass the outlier check.

    Null and empty texts fail the base rules. Documents without a ``lang`` are evaluated by script.
    Bounds are inclusive. Duplicate rows and null ids are preserved, existing columns with the same
    names as the outputs are replaced, and empty input returns no rows.
    """
    row_id_col, cohort_col, bounds_col = (
        unique_column_name(stem, docs) for stem in ("row", "cohort", "bands")
    )
    metrics_df = compute_text_metrics(docs, vocabularies).drop("text")
    metrics_df = metrics_df.withColumn(row_id_col, monotonically_increasing_id())
    with small_batches(docs.sparkSession):
        metrics_df = materialize(metrics_df, "measures")
    if bands is None:
        bands = materialize(fit_outlier_bounds(metrics_df, len(vocabularies)), "bands")

    def is_outlier(metric: str) -> Column:
        in_bounds = zip_with(
            metric, col(bounds_col)[metric], lambda x, b: x.between(b.low, b.high)
        )
        return exists(in_bounds, lambda x: ~x)

    outliers = array_compact(array(*(when(is_outlier(m), m) for m in _MIN_DEVIATION)))
    with_cohort_df = metrics_df.withColumn(cohort_col, _cohort_key(metrics_df))
    bands = bands.select("cohort", "bands").toDF(cohort_col, bounds_col)
    return (
        salted_join(with_cohort_df, bands, [cohort_col], row_id_col, "left")
        .withColumn("outliers", outliers)
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
        .drop(row_id_col, cohort_col, bounds_col)
    )


def drop_low_quality(
    docs: DataFrame,
    vocabularies: Sequence[str] = VOCABULARIES,
    bands: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their columns unchanged."""
    join_key = document_join_key(language_or_empty(docs))
    texts = docs.select(
        join_key.alias("key"), "text", language_or_empty(docs).alias("lang")
    )
    rejected_df = evaluate_quality(texts, vocabularies, bands).where(~col("kept"))
    return filter_by_keys(docs, join_key, rejected_df.select("key"), keep=False)


def _cohort_key(metrics_df: DataFrame) -> Column:
    length_class = floor(log2(col("n_words") + 1)).cast("int").alias("length_class")
    script = (
        when(col("has_letters"), col("script")).otherwise(_NO_SCRIPT).alias("script")
    )
    return struct(language_or_empty(metrics_df), script, length_class)


class _Vocabulary(NamedTuple):
    encode: CachedEncoder
    is_fallback: np.ndarray


def _load_encoders(
    files: list[tuple[str, bytes]],
) -> tuple[CachedEncoder, list[_Vocabulary]]:
    """Return a cached word-to-script encoder and the loaded vocabularies."""
    letter_pattern = regex.compile(
        "|".join(rf"(\p{{{name}}})" for name in (*SCRIPTS[:-1], "L"))
    )

    def detect_scripts(words: list[str]) -> list[list[int]]:
        matches = map(letter_pattern.search, words)
        return [[match.lastindex - 1 if match else len(SCRIPTS)] for match in matches]

    loaders: dict[str, Callable] = {
        ".model": _load_sentencepiece_vocabulary,
        ".tiktoken": _load_tiktoken_vocabulary,
    }
    vocabs = [loaders[suffix](content) for suffix, content in files]
    return CachedEncoder(detect_scripts, _CACHE_BYTES // 4), vocabs


def _load_sentencepiece_vocabulary(content: bytes) -> _Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    is_fallback = [model.is_byte(i) or model.is_unknown(i) for i in range(len(model))]
    encoder = CachedEncoder(
        lambda words: model.encode(words, num_threads=1), _CACHE_BYTES
    )
    return _Vocabulary(encoder, np.array(is_fallback))


def _load_tiktoken_vocabulary(content: bytes) -> _Vocabulary:
    """Load a byte-level BPE vocabulary, marking tokens that split a character as fallbacks."""
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    model = tiktoken.Encoding(
        "", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    is_fallback = np.zeros(model.n_vocab, bool)
    for token, rank in ranks.items():
        is_fallback[rank] = "\ufffd" in token.decode(errors="replace")

    def encode_word(word: str) -> list[int]:
        token_ids = model.encode_ordinary(f" {word[:_MAX_SEGMENT_LENGTH]}")
        for start in range(_MAX_SEGMENT_LENGTH, len(word), _MAX_SEGMENT_LENGTH):
            token_ids += model.encode_ordinary(
                word[start : start + _MAX_SEGMENT_LENGTH]
            )
        return token_ids

    encoder = CachedEncoder(lambda words: list(map(encode_word, words)), _CACHE_BYTES)
    return _Vocabulary(encoder, is_fallback)


def _compute_fertility(
    words: EncodedWords, word_chars: np.ndarray, vocabulary: _Vocabulary
) -> list[np.ndarray]:
    """Compute characters per token, fallback share and token entropy for each text."""
    encoded = vocabulary.encode(words.distinct)
    n_texts = len(words.lengths)
    n_tokens = words.total(encoded.value_lengths().to_numpy())
    offsets, (fallback_share, entropy) = lengths_to_offsets(words.lengths), np.zeros(
        (2, n_texts)
    )
    batch_starts = np.flatnonzero(
        np.diff(np.cumsum(n_tokens) // _TOKENS_PER_BATCH, prepend=-1)
    )
    for start, stop in pairwise([*batch_starts, n_texts]):
        lengths = n_tokens[start:stop]
        tokens = (
            encoded.take(words.codes[offsets[start] : offsets[stop]])
            .flatten()
            .to_numpy()
        )
        text_ids, token_ids, counts = count_pairs(
            lengths_to_segment_ids(lengths), tokens
        )
        probs = counts / lengths[text_ids]
        is_fallback = vocabulary.is_fallback[token_ids]
        fallback_share[start:stop] = np.bincount(
            text_ids, probs * is_fallback, len(lengths)
        )
        entropy[start:stop] = np.bincount(
            text_ids, -probs * np.log2(probs), len(lengths)
        )
    return [word_chars / np.maximum(n_tokens, 1), fallback_share, entropy]


def _detect_dominant_scripts(
    words: EncodedWords, word_lengths: np.ndarray, script_ids: np.ndarray
) -> pa.Array:
    """Return each text's dominant script by character count, breaking ties in ``SCRIPTS`` order.

    Words without letters have the script id ``len(SCRIPTS)`` and are ignored.
    """
    n_bins = len(SCRIPTS) + 1
    bin_ids = words.owners * n_bins + script_ids[words.codes]
    char_counts = np.bincount(
        bin_ids, word_lengths[words.codes], len(words.lengths) * n_bins
    )
    char_counts = char_counts.reshape(-1, n_bins)[:, :-1]
    return pa.array(SCRIPTS).take(
        np.where(char_counts.any(axis=1), char_counts.argmax(axis=1), n_bins - 2)
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    raw_lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(raw_lines.flatten())).to_numpy() > 0
    )
    lines = dictionary_encode_words(raw_lines, has_word)
    text_ids, _, _ = count_pairs(lines.owners, lines.codes)
    return lines.lengths - np.bincount(text_ids, minlength=len(texts))


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    n_distinct = len(words.distinct)
    codes = words.codes
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    unigram_keys = words.owners[starts] * n_distinct + codes[starts]
    bigram_ids, _ = pd.factorize(unigram_keys * n_distinct + codes[starts + 1])
    repeat_starts = starts[
        pd.Index(bigram_ids * n_distinct + codes[starts + 2]).duplicated(keep=False)
    ]
    is_repeat = np.zeros(len(codes), bool)
    is_repeat[repeat_starts[:, None] + np.arange(3)] = True
    return segment_sums(is_repeat, words.lengths)
