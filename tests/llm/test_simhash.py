"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import pytest
import xxhash

from equipoise.llm import queries, simhash, tables
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hash_bits = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), 42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(column))) for column in zip(*hash_bits)
        ),
        2,
    )


def find_connected_components(fingerprints: set[int], radius: int) -> list[set[int]]:
    groups = []
    for fp in fingerprints:
        adjacent_groups = [
            g
            for g in groups
            if any(((fp ^ member) % 2**64).bit_count() <= radius for member in g)
        ]
        groups = [group for group in groups if group not in adjacent_groups] + [
            {fp}.union(*adjacent_groups)
        ]
    return groups


def compute_expected_groups(rows: list[tuple]) -> Counter:
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    expected = Counter()
    for group in find_connected_components({fp for _, fp in doc_fingerprints}, 3):
        members = [member for member in doc_fingerprints if member[1] in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update((*member, min_doc_id, len(members)) for member in members)
    return expected


def test_corpus_groups_match_brute_force(spark, sample_market):
    rows = queries.near_duplicates(spark, sample_market).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows)
    expected = compute_expected_groups(
        read_corpus_rows(sample_market, "documents", "doc_id", "text")
    )
    assert Counter((row[0], int(row[1], 16), *row[2:]) for row in rows) == expected


def test_edge_case_groups_match_brute_force(spark):
    rows = simhash.find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    ).collect()
    unsigned_rows = [(row[0], row[1] % 2**64, *row[2:]) for row in rows]
    assert Counter(unsigned_rows) == compute_expected_groups(make_edge_case_rows())


@pytest.mark.parametrize(
    ("radius", "tile_size", "lane_size"), [(3, 8, 10_000), (3, 8, 8), (0, 99, 8)]
)
def test_components_match_brute_force_with_small_tile_and_lane_sizes(
    spark, radius, tile_size, lane_size
):
    rng, fingerprints = random.Random(0), set()
    for value in [0, -1, *(rng.getrandbits(64) for _ in range(40))]:
        for _ in range(10):
            fingerprints.add((value + 2**63) % 2**64 - 2**63)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
    fingerprints_df = frame(spark, list(zip(fingerprints)), "fingerprint bigint")
    components_df = simhash.find_fingerprint_components(
        fingerprints_df, radius, tile_size, lane_size
    )
    expected_groups = [
        group
        for group in find_connected_components(fingerprints, radius)
        if len(group) > 1
    ]
    assert collect_sorted_rows(components_df) == sorted(
        (fp, min(group)) for group in expected_groups for fp in group
    )


def test_tiles_are_paired_once_and_only_when_popcounts_are_within_radius(spark):
    fingerprints_df = frame(
        spark, [(2**popcount - 1,) for popcount in (1, 4, 5, 30)], "fingerprint bigint"
    )
    pairs = simhash.build_tile_pairs(
        fingerprints_df, 3, tile_size=10, lane_size=10
    ).collect()
    popcount_pairs = sorted(
        (left[0].bit_count(), right[0].bit_count()) for left, right in pairs
    )
    assert popcount_pairs == [(1, 1), (1, 4), (4, 4), (4, 5), (5, 5), (30, 30)]


@pytest.mark.parametrize("max_broadcast_keys", [0, 100])
def test_deduplication_keeps_one_row_per_group_with_all_columns(
    spark, monkeypatch, with_settings, max_broadcast_keys
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text = generate_text(5, 4000)
    rows = [
        (3, text),
        (2, f"{text} edited"),
        (None, text.upper()),
        (None, generate_text(6)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, rows + [(7, generate_text(7))] * 3 + [(8, None), (9, "")]
        )
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "key") == [
        (doc_id, "extra") for doc_id in (None, 2, 7, 8)
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
