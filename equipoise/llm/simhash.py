"""Near-duplicate detection using SimHash (Charikar, 2002) and exact tiled comparison.

Distinct fingerprints are grouped into tiles of equal popcount. The Hamming distance between two
fingerprints is at least the difference of their popcounts, so only tiles whose popcounts are within
the distance threshold are compared. Each task compares a pair of tiles using XOR and popcount, and
emits a spanning forest of the matching pairs.
"""

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from equipoise.llm.tables import document_join_key, filter_by_keys
from equipoise.llm.tasks import Columns, annotate, make_batch_builder, small_batches
from equipoise.operators.common.components import connected_components
from equipoise.operators.common.frames import unique_column_name
from equipoise.operators.common.skew import salted_join
from equipoise.sources.scratch import materialize

TILE_SIZE = 4096
BUCKET_SIZE = 1 << 16

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1
# Fingerprint pairs compared per batch, sized so that the XOR result fits in a core's cache.
_CELLS_PER_BATCH = 1 << 15


def with_fingerprints(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` computed over the full ``text``.

    Shingles are n-grams of ``shingle_size`` words with A-Z lower-cased, including duplicates; a
    shorter text is a single shingle. A bit is set if it is set in more than half of the shingles'
    XXH64 hashes. A text that is null or has no words gets fingerprint zero.
    """

    def compute_fingerprints(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"].cast(pa.binary()).to_pylist()
        fingerprints = b"".join(_compute_simhash(text, shingle_size) for text in texts)
        return {"fingerprint": np.frombuffer(fingerprints, "<i8")}

    return annotate(docs, compute_fingerprints, "fingerprint bigint")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all
    its ids are null. ``component_size`` is the component's row count.

    Texts without words share fingerprint zero and are matched like any other. Duplicate rows are
    preserved, other columns are ignored, and an empty input returns no rows.
    """
    members = _assign_components(docs, shingle_size, max_distance)
    components = members.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    joined = salted_join(
        members, materialize(components, "groups"), ["component"], "row"
    )
    return joined.select("key.doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by text
    hash, and exact duplicates are reduced to one row.
    """
    sort_key = struct(col("key.doc_id").isNull(), "key", "row")
    members = _assign_components(docs, shingle_size, max_distance)
    canonical = members.groupBy("component").agg(F.min(sort_key).alias("first"))
    canonical = materialize(canonical, "survivors")
    duplicates = salted_join(members, canonical, ["component"], "row").filter(
        "row != first.row"
    )
    has_canonical_key = (col("key") == col("first.key")).alias("is_repeat")
    duplicates = materialize(duplicates.select("key", has_canonical_key), "surplus")
    deduped = filter_by_keys(
        docs, document_join_key(), duplicates.select("key"), keep=False
    )

    # The anti join also drops canonical rows that share a key with a duplicate, so restore them.
    shared_keys = duplicates.filter("is_repeat").select("key")
    key = unique_column_name("key", docs)
    if shared_keys.isEmpty():
        return deduped
    copies = filter_by_keys(docs, document_join_key(), shared_keys, keep=True)
    return deduped.union(
        copies.withColumn(key, document_join_key()).dropDuplicates([key]).drop(key)
    )


def find_fingerprint_components(
    df: DataFrame,
    max_distance: int,
    tile_size: int = TILE_SIZE,
    lane_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return the connected ``component`` of each ``fingerprint`` that has a neighbour.

    A component is identified by one of its fingerprints. ``tile_size`` and ``lane_size`` (the
    target LSH bucket size) only affect performance; every match is found regardless.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}")
    to_batch = make_batch_builder("one bigint, other bigint")

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                tiles = left.values.to_numpy(), right.values.to_numpy()
                yield to_batch(_find_spanning_edges(*tiles, max_distance))

    fingerprints = materialize(df.select("fingerprint").distinct(), "fingerprints")
    tile_pairs = build_tile_pairs(fingerprints, max_distance, tile_size, lane_size)
    edges = tile_pairs.mapInArrow(compare_tiles, "one bigint, other bigint")
    components = connected_components(edges, "one", "other")
    return components.withColumnRenamed("node", "fingerprint")


def build_tile_pairs(
    df: DataFrame, max_distance: int, tile_size: int, lane_size: int
) -> DataFrame:
    """Tile distinct fingerprints and return the candidate tile pairs as ``left`` and ``right``."""
    group_keys = ["lane", "ones"]
    bucketed = df.select(
        "fingerprint",
        explode(_lsh_buckets(df.count(), max_distance, lane_size)).alias("lane"),
        bit_count("fingerprint").alias("ones"),
    )
    slices = bucketed.groupBy(*group_keys).agg(
        ceil(F.count("*") / tile_size).alias("slices")
    )
    tile_key = struct(
        *group_keys, pmod(xxhash64("fingerprint"), "slices").alias("slice")
    )
    tiles = materialize(
        salted_join(bucketed, slices, group_keys, "fingerprint")
        .groupBy(tile_key.alias("tile"))
        .agg(collect_list("fingerprint").alias("prints")),
        "tiles",
    )

    # Pair tiles by key first, so fingerprint arrays are only shuffled to where they are compared.
    popcounts = explode(sequence("tile.ones", col("tile.ones") + max_distance))
    left_keys = tiles.select(
        col("tile").alias("left_tile"), "tile.lane", popcounts.alias("ones")
    )
    right_keys = tiles.select(col("tile").alias("right_tile"), "tile.lane", "tile.ones")
    return (
        left_keys.join(right_keys, group_keys)
        .filter(col("left_tile") <= col("right_tile"))
        .join(tiles.toDF("left_tile", "left"), "left_tile")
        .repartition("right_tile")
        .join(tiles.toDF("right_tile", "right"), "right_tile")
        .select("left", "right")
    )


def _lsh_buckets(count: int, max_distance: int, lane_size: int) -> Column:
    """Return a fingerprint's LSH bucket ids. Tiles are only compared within a bucket.

    Popcount pruning only reduces the quadratic cost by a constant factor. However, matching
    fingerprints agree on at least one of ``max_distance + 1`` disjoint bands of bits. Large inputs
    are therefore bucketed by each band, using just enough bits for buckets of ``lane_size``.
    """
    bands = max_distance + 1
    bits = min(
        math.ceil(math.log2(max(count / lane_size, 1))), _FINGERPRINT_BITS // bands
    )
    if 1 << bits <= bands:
        bands, bits = 1, 0
    values = (shiftrightunsigned("fingerprint", band * bits) for band in range(bands))
    return array(
        *(v.bitwiseAND((1 << bits) - 1) * bands + band for band, v in enumerate(values))
    )


def _assign_components(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return each document's ``key``, ``fingerprint``, ``component`` and ``row`` id for salting."""
    hashed = with_fingerprints(
        docs.select(document_join_key().alias("key"), "text"), shingle_size
    )
    indexed = hashed.select(
        "key", "fingerprint", monotonically_increasing_id().alias("row")
    )
    with small_batches(docs.sparkSession):
        indexed = materialize(indexed, "prints")
    components = find_fingerprint_components(indexed, max_distance)
    members = salted_join(indexed, components, ["fingerprint"], "row", "left")
    component = coalesce("component", "fingerprint")
    return materialize(members.withColumn("component", component), "members")


def _compute_simhash(text: bytes, shingle_size: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_size, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Columns:
    """Return a spanning forest of the matches between two tiles.

    It has the same connected components as the full match graph, but fewer edges than fingerprints.
    """
    rows_per_batch = max(1, _CELLS_PER_BATCH // len(right))
    column = left.view(np.uint64)[:, None]
    row = right.view(np.uint64)
    matches = []
    for start in range(0, len(left), rows_per_batch):
        distances = np.bitwise_count(column[start : start + rows_per_batch] ^ row)
        matches.append(np.flatnonzero(distances <= max_distance) + start * len(right))
    left_idx, right_idx = np.divmod(np.concatenate(matches), len(right))

    nodes, edges = np.unique(
        np.stack([left[left_idx], right[right_idx]]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while np.any(edges[0] != edges[1]):
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
    is_non_root = nodes != nodes[roots]
    return {"one": nodes[is_non_root], "other": nodes[roots][is_non_root]}
