"""Numeric kernels that run in Python workers on blocks of bounded size."""

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Ship this module with each task, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A sum of squared deviations below this fraction of the sum of squares is treated as rounding error.
_CONSTANT_TOLERANCE = 1e-13

# Number of items per batch when multiplying set membership matrices, to limit task memory.
_ITEMS_PER_BATCH = 4096

# Maximum number of cells per matrix, regardless of the input batch size.
_CELLS_PER_BATCH = 1 << 17

# Compares two blocks of tickers and returns a mask of matching pairs and named metric matrices.
Comparison = Callable[
    [pd.DataFrame, pd.DataFrame], tuple[np.ndarray, dict[str, np.ndarray]]
]


def label_components(sources: pd.Series, targets: pd.Series) -> pd.DataFrame:
    """Label each ``node`` with the smallest node in its ``component`` using union-find."""
    parent: dict = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for source, target in zip(sources, targets):
        low, high = sorted((find_root(source), find_root(target)))
        parent[high] = low
    nodes = list(parent)
    return pd.DataFrame(
        {"node": nodes, "component": [find_root(n) for n in nodes]}, dtype=object
    )


def find_matching_pairs(tile: pd.DataFrame, compare: Comparison) -> pd.DataFrame:
    """Return the pairs matched by ``compare`` and their metrics, with ``ticker_a`` <= ``ticker_b``.

    A diagonal tile compares a block with itself, so each unordered pair is considered once,
    including self-pairs.
    """
    left, right = _split_tile(tile)
    if left.empty or right.empty:
        return pd.DataFrame()
    match_mask, metrics = compare(left, right)
    indices = np.nonzero(np.triu(match_mask) if left is right else match_mask)
    lhs = left["ticker"].to_numpy()[indices[0]]
    rhs = right["ticker"].to_numpy()[indices[1]]
    tickers = {"ticker_a": np.minimum(lhs, rhs), "ticker_b": np.maximum(lhs, rhs)}
    return pd.DataFrame(
        tickers | {name: matrix[indices] for name, matrix in metrics.items()}
    )


def closest_in_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """For each ``url``, find the list in the opposite block with the highest Jaccard similarity.

    Each input list has a ``size`` and its tickers in ``held``. Returns the best match as ``other``,
    the sum of both list sizes as ``sizes`` and the intersection size as ``shared``. Ties are broken
    by the smallest URL.
    """
    left, right = _split_tile(tile.sort_values("url"))
    if left.empty or right.empty:
        return pd.DataFrame()
    overlaps = intersection_sizes(left["held"], right["held"])
    if left is right:
        np.fill_diagonal(overlaps, 0)

    def find_nearest(
        queries: pd.DataFrame, candidates: pd.DataFrame, counts: np.ndarray
    ) -> pd.DataFrame:
        sizes = np.add.outer(queries["size"].to_numpy(), candidates["size"].to_numpy())
        best = np.arange(len(queries)), (counts / (sizes - counts)).argmax(axis=1)
        nearest_urls = candidates["url"].to_numpy()[best[1]]
        return queries[["url"]].assign(
            other=nearest_urls, sizes=sizes[best], shared=counts[best]
        )

    matches = pd.concat(
        [find_nearest(left, right, overlaps), find_nearest(right, left, overlaps.T)]
    )
    return matches[matches["shared"] > 0]


def pairwise_moments(left: pd.DataFrame, right: pd.DataFrame) -> dict[str, np.ndarray]:
    """Compute pairwise observation counts, covariances and correlations between two blocks.

    Both blocks have ``days`` and ``returns`` columns. Each pair uses only the days present in both
    series, selected by multiplying with 0/1 masks. The correlation is NaN if either series is
    constant over those days.
    """
    calendar = np.unique(np.concatenate([*left["days"], *right["days"]]))
    (x, mask_x), (y, mask_y) = on_calendar(left, calendar), on_calendar(right, calendar)
    count = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    sum_sq_x = (x * x) @ mask_y.T
    sum_sq_y = mask_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        comoment = x @ y.T - sum_x * sum_y / count
        sq_dev_x = sum_sq_x - sum_x**2 / count
        sq_dev_y = sum_sq_y - sum_y**2 / count
        both_vary = (sq_dev_x > _CONSTANT_TOLERANCE * sum_sq_x) & (
            sq_dev_y > _CONSTANT_TOLERANCE * sum_sq_y
        )
        correlation = np.clip(comoment / np.sqrt(sq_dev_x * sq_dev_y), -1.0, 1.0)
        return {
            "observations": count.astype(np.int64),
            "covariance": np.where(both_vary, comoment / (count - 1), 0.0),
            "correlation": np.where(both_vary, correlation, np.nan),
        }


def slice_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each form a bounded-size matrix with ``width`` columns."""
    rows_per_slice = max(_CELLS_PER_BATCH // max(width, 1), 1)
    for batch in batches:
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def on_calendar(
    block: pd.DataFrame, calendar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert sparse series to a dense matrix with one column per day and a mask of observed cells."""
    values, mask = np.zeros((2, len(block), len(calendar)))
    for row, (days, returns) in enumerate(zip(block["days"], block["returns"])):
        columns = np.searchsorted(calendar, days)
        values[row, columns], mask[row, columns] = returns, 1.0
    return values, mask


def hamming_distances(left: pd.Series, right: pd.Series) -> np.ndarray:
    """Compute pairwise Hamming distances between two blocks of equal-length byte strings."""

    def unpack_signs(sketches: pd.Series) -> np.ndarray:
        packed = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
        return np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1

    x, y = unpack_signs(left), unpack_signs(right)
    return (x.shape[1] - x @ y.T) / 2


def intersection_sizes(left: pd.Series, right: pd.Series) -> np.ndarray:
    """Compute pairwise intersection sizes between two blocks of sets."""
    sides = [sets.reset_index(drop=True).explode() for sets in (left, right)]
    common_items = pd.Index(sides[0].unique()).intersection(sides[1].unique())

    def encode_multi_hot(side: pd.Series, items: pd.Index) -> np.ndarray:
        columns = items.get_indexer(side)
        matrix = np.zeros((side.index[-1] + 1, len(items)), np.float32)
        matrix[side.index[columns >= 0], columns[columns >= 0]] = 1
        return matrix

    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_items), _ITEMS_PER_BATCH):
        x, y = (
            encode_multi_hot(side, common_items[start : start + _ITEMS_PER_BATCH])
            for side in sides
        )
        counts += (x @ y.T).astype(np.int64)
    return counts


def _split_tile(tile: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return a tile's left and right blocks, which are the same object for a diagonal tile."""
    left = tile[tile["is_left"]]
    is_diagonal = tile["left_block"].iloc[0] == tile["right_block"].iloc[0]
    return left, left if is_diagonal else tile[~tile["is_left"]]
