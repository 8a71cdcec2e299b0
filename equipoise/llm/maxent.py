"""NumPy kernels for training and scoring a hashed maximum-entropy language model on token batches.

The model uses a hierarchical softmax (Goodman, "Classes for Fast Maximum Entropy Training",
2001): a word is a leaf of a class tree, and its probability is the product of one small softmax
per level. Each history feature is hashed, together with the current class, to a row of weights
for that class's branches (Mikolov et al., ASRU 2011).
"""

from collections.abc import Iterator

import numpy as np

from equipoise.llm.arrays import lengths_to_offsets

BRANCHES = 16
LEVELS = 4

_TOP_CLASS_SIZE = BRANCHES ** (LEVELS - 1)
# The last top-level class has a single leaf, shared by all words without a dedicated leaf.
FIRST_RARE_LEAF = (BRANCHES - 1) * _TOP_CLASS_SIZE
_START_OF_TEXT = BRANCHES**LEVELS

# Feature types per level: class n-grams predict coarse classes, trigrams predict fine ones.
_FEATURE_TYPES_BY_LEVEL = ([0, 1, 2], [0, 1, 2], [1, 2, 3], [1, 2, 3])
_TABLE_INDICES = np.arange(np.size(_FEATURE_TYPES_BY_LEVEL)).reshape(LEVELS, -1, 1)
_BATCH_SIZE = 4096
# 2**64 divided by the golden ratio, for multiplicative hashing.
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Pseudo-count added to each row's visit count to damp its first updates.
_PRIOR_VISITS = 100

# The weights are broadcast, and every training task returns a delta of the same size.
MAX_WEIGHT_BYTES = 32 << 20
_TOKENS_PER_ROW = 64
_MIN_HASH_BITS = 13


def choose_hash_bits(num_tokens: int, max_bytes: int = MAX_WEIGHT_BYTES) -> int:
    """Return the hash width that gives each table a row per 64 tokens, capped by ``max_bytes``."""
    target_bits = max((num_tokens // _TOKENS_PER_ROW).bit_length(), _MIN_HASH_BITS)
    return min(target_bits, (max_bytes // zero_weights(0).nbytes).bit_length() - 1)


def zero_weights(hash_bits: int) -> np.ndarray:
    """Return zeroed weights: one table of ``2 ** hash_bits`` rows per level and feature type.

    Separate tables keep the many rare trigrams from colliding with the few strong features.
    """
    return np.zeros((_TABLE_INDICES.size << hash_bits, BRANCHES), np.float32)


def class_priors(leaf_masses: np.ndarray) -> list[np.ndarray]:
    """Return, for each level, the prior log-probabilities of every class's branches.

    They are added to the logits as fixed biases, so zero weights give the unigram model.
    """
    priors = []
    for level in range(LEVELS):
        masses = leaf_masses.reshape(BRANCHES**level, BRANCHES, -1).sum(axis=2)
        probs = masses / np.maximum(
            masses.sum(axis=1, keepdims=True), np.finfo(float).tiny
        )
        log_probs = np.log(probs, out=np.full_like(probs, -np.inf), where=probs > 0)
        priors.append(log_probs.astype(np.float32))
    return priors


def history_features(
    leaves: np.ndarray, lengths: np.ndarray, word_ids: np.ndarray | None = None
) -> np.ndarray:
    """Hash the preceding context of each token within its text, one row per feature type.

    The features are the top-level classes of the last three words (class 4-gram), the last word
    (bigram), the word before it (skip-gram), and both together (trigram). ``word_ids`` are 32-bit
    values that distinguish tokens sharing a leaf; if omitted, tokens are identified by leaf.
    """
    positions = np.arange(len(leaves)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )

    def lag(values: np.ndarray, n: int) -> np.ndarray:
        return np.where(positions >= n, np.roll(values, n), _START_OF_TEXT).astype(
            np.uint64
        )

    def hash32(values: np.ndarray) -> np.ndarray:
        hashes = values * _GOLDEN_RATIO_MULTIPLIER
        return ((hashes ^ hashes >> 32) * _GOLDEN_RATIO_MULTIPLIER >> 32).astype(
            np.uint32
        )

    class_hashes = hash32(
        sum(lag(leaves, n) // _TOP_CLASS_SIZE << 24 - 8 * n for n in (1, 2, 3))
    )
    prev1, prev2 = (lag(leaves if word_ids is None else word_ids, n) for n in (1, 2))
    return np.stack(
        [class_hashes, hash32(prev1), hash32(prev2), hash32(prev2 << 32 | prev1)]
    )


def log_probabilities(
    weights: np.ndarray,
    priors: list[np.ndarray],
    features: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Return the natural log-probability of each leaf given its history."""
    log_probs = np.zeros(len(leaves))
    for start in range(0, len(leaves), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        levels = _iter_level_softmaxes(
            weights, priors, features[:, batch], leaves[batch]
        )
        for token_idx, _, exp_logits, normalisers, target_idx in levels:
            log_probs[start + token_idx] += np.log(
                exp_logits.take(target_idx) / normalisers
            )
    return log_probs


def run_sgd_epoch(
    weights: np.ndarray,
    visits: np.ndarray,
    priors: list[np.ndarray],
    features: np.ndarray,
    leaves: np.ndarray,
) -> None:
    """Run one epoch of mini-batch gradient descent, updating ``weights`` and ``visits`` in place.

    A row's step size decays with the square root of its visit count, and with the number of times
    it occurs in the current batch.
    """
    num_batches = -(-len(leaves) // _BATCH_SIZE)
    # A complex view lets the scatter-add update two weights per element.
    weight_pairs = weights.view(np.complex64).ravel()
    for i in range(num_batches):
        # Strided slicing mixes the chunk's documents in every batch.
        levels = _iter_level_softmaxes(
            weights, priors, features[:, i::num_batches], leaves[i::num_batches]
        )
        for _, rows, exp_logits, normalisers, target_idx in levels:
            # This gives the loss gradient times the normalisers, which the step sizes divide out.
            exp_logits.ravel()[target_idx] -= normalisers
            prev_visits = visits.take(rows)
            np.add.at(visits, rows.ravel(), np.ones(rows.size))
            damping = (
                np.sqrt(prev_visits + _PRIOR_VISITS) + visits.take(rows) - prev_visits
            )
            step_sizes = (-1 / (damping * normalisers)).astype(np.complex64)
            column_gradients = np.ascontiguousarray(exp_logits.view(np.complex64).T)
            row_offsets = rows.ravel() * len(column_gradients)
            for column, gradient in enumerate(column_gradients):
                np.add.at(
                    weight_pairs[column:], row_offsets, (step_sizes * gradient).ravel()
                )


def _iter_level_softmaxes(
    weights: np.ndarray,
    priors: list[np.ndarray],
    features: np.ndarray,
    leaves: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the softmax terms of each level, skipping rare-leaf tokens below the top level.

    Each tuple holds the token indices, their weight row indices, the exponentiated logits of all
    branches, their per-token sums, and the flat indices of the target branches.
    """
    table_size = len(weights) // _TABLE_INDICES.size
    token_idx = np.arange(len(leaves))
    for level, feature_types in enumerate(_FEATURE_TYPES_BY_LEVEL):
        if level == 1:
            token_idx = np.flatnonzero(leaves != FIRST_RARE_LEAF)
            features = features.take(token_idx, axis=1)
            leaves = leaves[token_idx]
        child_nodes = leaves // BRANCHES ** (LEVELS - 1 - level)
        classes = child_nodes // BRANCHES
        branches = child_nodes & (BRANCHES - 1)
        rows = (
            (features[feature_types] + classes) & (table_size - 1)
        ) + _TABLE_INDICES[level] * table_size
        logits = priors[level].take(classes, axis=0)
        for feature_rows in rows:
            logits += weights.take(feature_rows, axis=0)
        exp_logits = np.exp(logits, out=logits)
        normalisers = exp_logits @ np.ones(BRANCHES, np.float32)
        yield token_idx, rows, exp_logits, normalisers, np.arange(
            len(leaves)
        ) * BRANCHES + branches
