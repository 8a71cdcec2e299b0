"""Train a maximum-entropy language model on a corpus and score texts with it.

Tokens are the ASCII-lowercased words of a text, followed by one end token. Exact counts for all
tokens are kept in a DataFrame. The most frequent tokens each get a leaf in the ``maxent`` model,
which has a bounded size and is broadcast. Rare tokens share one leaf and split its probability in
proportion to their counts. In history features, every word keeps its own identity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from xxhash import xxh32_intdigest

from equipoise.llm import maxent
from equipoise.llm.arrays import (
    EncodedWords,
    to_string_list,
    lengths_to_offsets,
    lengths_to_segment_ids,
    count_pairs,
    split_words,
)
from equipoise.llm.tables import language_or_empty, sanitised_text
from equipoise.llm.tasks import (
    Columns,
    annotate,
    map_chunks,
    small_batches,
    sum_over_partitions,
)
from equipoise.operators.common.frames import unique_column_name
from equipoise.sources.scratch import materialize

SMOOTHING = 0.1

# Words are never empty, so the empty string is a safe end token.
_END_TOKEN = ""
_LANGUAGE_CODES = 1 << 16
_CHUNKS_PER_COUNT = 8
# Each task returns deltas for all weights, so it needs about this many tokens to amortise the cost.
_TOKENS_PER_TASK = 1 << 21


@dataclass(frozen=True)
class LanguageModel:
    """A trained maximum-entropy language model.

    ``counts`` holds every training ``token`` and its ``count``. ``tokens`` is the total token count
    and ``types`` the number of distinct tokens. ``frequent`` lists the tokens that have their own
    leaf, in leaf order, and ``masses`` holds the smoothed count of each leaf.
    """

    counts: DataFrame
    tokens: int
    types: int
    frequent: pa.Array
    masses: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace each row's ``text`` with ``score``, the log10 probability of the full text.

        Also adds ``n_tokens``, ``n_known`` (how many of them were seen in training) and
        ``base_score`` (the score under a unigram model with additive smoothing). Both models treat
        all unseen words as a single out-of-vocabulary token.

        A null or empty text is scored as just the end token. Duplicate rows and null ids are
        preserved, existing columns with the same names as the outputs are replaced, and empty
        input returns no rows.
        """
        row_id_col, rare_tokens_col, rare_stats_col = (
            unique_column_name(stem, docs) for stem in ("row", "rare", "tail")
        )
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.frequent, self.masses, maxent.class_priors(self.masses), self.weights)
        )
        total_mass = self.tokens + SMOOTHING * (self.types + 1)

        def score_chunk(chunk: pa.RecordBatch) -> Columns:
            """Compute partial scores, using a placeholder mass of one for each rare token."""
            frequent, masses, priors, weights = broadcast_model.value
            tokens = _tokenize(chunk)
            leaf_ids = _lookup_leaf_ids(tokens, frequent)
            text_ids = tokens.owners
            lengths = tokens.lengths
            features = _build_history_features(tokens, leaf_ids)
            log_probs = maxent.log_probabilities(
                weights, priors, features, leaf_ids
            ) / math.log(10)
            log_masses = np.log10(masses[leaf_ids])
            is_rare = leaf_ids == maxent.FIRST_RARE_LEAF
            n_rare = np.bincount(text_ids[is_rare], minlength=len(lengths))
            rare_tokens = tokens.distinct.take(tokens.codes[is_rare])
            return {
                "n_tokens": lengths,
                "n_known": lengths - n_rare,
                "base_score": np.bincount(
                    text_ids, log_masses * ~is_rare - math.log10(total_mass)
                ),
                "score": np.bincount(text_ids, log_probs - log_masses * is_rare),
                rare_tokens_col: pa.ListArray.from_arrays(
                    lengths_to_offsets(n_rare).astype(np.int32), rare_tokens
                ),
            }

        schema = "n_tokens bigint, n_known bigint, base_score double, score double"
        scored_df = annotate(
            docs, score_chunk, f"{schema}, {rare_tokens_col} array<string>"
        ).drop("text")
        with small_batches(docs.sparkSession):
            scored_df = materialize(
                scored_df.withColumn(row_id_col, monotonically_increasing_id()),
                "scores",
            )

        # Frequent tokens are excluded from this join, so its keys are not skewed.
        log_mass = log10(coalesce("count", lit(0)) + SMOOTHING)
        rare_stats_df = (
            scored_df.select(row_id_col, explode(rare_tokens_col).alias("token"))
            .join(self.counts, "token", "left")
            .groupBy(row_id_col)
            .agg(
                struct(count("count").alias("known"), F.sum(log_mass).alias("log_mass"))
            )
            .toDF(row_id_col, rare_stats_col)
        )
        n_known_rare, rare_log_mass = (
            coalesce(f"{rare_stats_col}.{f}", lit(0)) for f in ("known", "log_mass")
        )
        adjusted_columns = {
            "n_known": col("n_known") + n_known_rare,
            "base_score": col("base_score") + rare_log_mass,
            "score": col("score") + rare_log_mass,
        }
        return (
            scored_df.join(rare_stats_df, row_id_col, "left")
            .withColumns(adjusted_columns)
            .drop(row_id_col, rare_tokens_col, rare_stats_col)
        )


def train_language_model(
    docs: DataFrame,
    hash_bits: int | None = None,
    n_rounds: int = 2,
    vocabulary_size: int = maxent.FIRST_RARE_LEAF,
) -> LanguageModel:
    """Train on ``docs`` for one epoch, using gradient descent with parameter mixing.

    Partitions are assigned round-robin to ``n_rounds`` rounds. In each round, every task starts
    from the current weights and runs SGD on its own partition. The deltas are then averaged,
    weighting each row by how often the task used it (McDonald, Hall and Mann, 2010). Each increment
    of ``hash_bits`` doubles the size of the weight table. By default it scales with the token
    count, from 6 MB up to ``maxent.MAX_WEIGHT_BYTES``. The weights depend slightly on the
    partitioning; the counts do not. Small partitions are coalesced.

    The ``vocabulary_size`` most frequent tokens, with ties broken lexicographically, are grouped
    into classes by frequency and by the ``lang`` in which they are most common, if that column
    exists. Null texts are treated as empty, and rows are not deduplicated. Empty input produces a
    model in which every token is out of vocabulary.
    """
    if not 0 < vocabulary_size <= maxent.FIRST_RARE_LEAF:
        raise ValueError(f"vocabulary_size must be from 1 to {maxent.FIRST_RARE_LEAF}")
    with small_batches(docs.sparkSession):
        counts_df = materialize(_count_tokens(docs), "counts")
    n_tokens, n_types = counts_df.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    if hash_bits is None:
        hash_bits = maxent.choose_hash_bits(n_tokens)
    top_tokens = (
        counts_df.orderBy(desc("count"), "token").limit(vocabulary_size).toArrow()
    )
    top_tokens = top_tokens.sort_by(
        [("language", "ascending"), ("count", "descending"), ("token", "ascending")]
    )

    frequent_counts = top_tokens["count"].to_numpy()
    masses = np.zeros(maxent.BRANCHES**maxent.LEVELS)
    masses[: len(top_tokens)] = frequent_counts + SMOOTHING
    masses[maxent.FIRST_RARE_LEAF] = (
        n_tokens - frequent_counts.sum() + SMOOTHING * (n_types - len(top_tokens) + 1)
    )
    model = LanguageModel(
        counts=counts_df.select("token", "count"),
        tokens=n_tokens,
        types=n_types,
        frequent=top_tokens["token"].combine_chunks(),
        masses=masses,
        weights=maxent.zero_weights(hash_bits),
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    for round_index in range(n_rounds):
        texts = docs.filter(spark_partition_id() % n_rounds == round_index).select(
            sanitised_text()
        )
        texts = texts.coalesce(
            max(math.ceil(n_tokens / n_rounds / _TOKENS_PER_TASK), parallelism)
        )
        model = replace(model, weights=model.weights + _mixed_changes(texts, model))
    return model


def _count_tokens(docs: DataFrame) -> DataFrame:
    """Return each ``token``, its ``count`` and the ``language`` with its highest per-chunk count."""

    def count_chunk(chunk: pa.RecordBatch) -> pa.Table:
        tokens = _tokenize(chunk)
        languages = chunk["language"].to_numpy()[tokens.owners]
        languages, codes, counts = count_pairs(languages, tokens.codes)
        packed_count_language = counts * _LANGUAGE_CODES + languages
        return pa.table(
            {
                "token": tokens.distinct.take(codes),
                "count": counts,
                "bid": packed_count_language,
            }
        )

    def count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        while tables := list(map(count_chunk, islice(chunks, _CHUNKS_PER_COUNT))):
            by_token = pa.concat_tables(tables).group_by("token", use_threads=False)
            for batch in by_token.aggregate(
                [("count", "sum"), ("bid", "max")]
            ).to_batches():
                yield {
                    "token": batch["token"],
                    "count": batch["count_sum"],
                    "bid": batch["bid_max"],
                }

    language_code = pmod(xxhash64(language_or_empty(docs)), lit(_LANGUAGE_CODES))
    texts = docs.select(sanitised_text(), language_code.alias("language"))
    partial_counts_df = map_chunks(
        texts, count_partition, "token string, count bigint, bid bigint"
    )
    return partial_counts_df.groupBy("token").agg(
        F.sum("count").alias("count"),
        (F.max("bid") % _LANGUAGE_CODES).alias("language"),
    )


def _mixed_changes(texts: DataFrame, model: LanguageModel) -> np.ndarray:
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        (model.frequent, maxent.class_priors(model.masses), model.weights)
    )

    def train_partition(chunks: Iterator[pa.RecordBatch]) -> np.ndarray:
        frequent, priors, initial_weights = broadcast_model.value
        weights = initial_weights.copy()
        update_counts = np.zeros(len(initial_weights))
        for chunk in chunks:
            tokens = _tokenize(chunk)
            leaf_ids = _lookup_leaf_ids(tokens, frequent)
            features = _build_history_features(tokens, leaf_ids)
            maxent.run_sgd_epoch(weights, update_counts, priors, features, leaf_ids)
        weighted_deltas = np.empty(
            (len(initial_weights), maxent.BRANCHES + 1), np.float32
        )
        weights -= initial_weights
        np.multiply(weights, update_counts[:, None], out=weighted_deltas[:, :-1])
        weighted_deltas[:, -1] = update_counts
        return weighted_deltas

    totals = sum_over_partitions(
        texts, train_partition, (len(model.weights), maxent.BRANCHES + 1)
    )
    broadcast_model.destroy()
    return totals[:, :-1] / np.maximum(totals[:, -1:], 1)


def _tokenize(chunk: pa.RecordBatch) -> EncodedWords:
    """Split each text into ASCII-lowercased words and append the end token."""
    words = split_words(pc.ascii_lower(chunk["text"]))
    distinct = pa.concat_arrays(
        [words.distinct, pa.array([_END_TOKEN], words.distinct.type)]
    )
    codes = np.insert(
        words.codes, lengths_to_offsets(words.lengths)[1:], len(words.distinct)
    )
    return EncodedWords(
        distinct, codes, lengths_to_segment_ids(words.lengths + 1), words.lengths + 1
    )


def _build_history_features(tokens: EncodedWords, leaf_ids: np.ndarray) -> np.ndarray:
    """Build each token's history features, identifying rare words by hash instead of leaf id."""
    rare_codes = np.flatnonzero(
        np.bincount(tokens.codes[leaf_ids == maxent.FIRST_RARE_LEAF])
    )
    rare_tokens = to_string_list(tokens.distinct.take(rare_codes).cast(pa.binary()))
    hashes = np.zeros(len(tokens.distinct), np.int64)
    hashes[rare_codes] = np.fromiter(map(xxh32_intdigest, rare_tokens), np.int64)
    word_ids = np.where(
        leaf_ids == maxent.FIRST_RARE_LEAF, hashes[tokens.codes], leaf_ids
    )
    return maxent.history_features(leaf_ids, tokens.lengths, word_ids)


def _lookup_leaf_ids(tokens: EncodedWords, frequent: pa.Array) -> np.ndarray:
    leaf_ids = pc.index_in(tokens.distinct, value_set=frequent).fill_null(
        maxent.FIRST_RARE_LEAF
    )
    return leaf_ids.to_numpy().astype(np.int64)[tokens.codes]
