"""Tests that sequence packing preserves all token IDs and orders documents by BM25 relevance."""

import math
import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from equipoise.llm import packing, queries
from equipoise.llm.packing import pack_by_retrieval, build_padded_sequences
from equipoise.llm.queries import PACKING_TOKENIZER_CONFIG
from equipoise.llm.tokenizing import read_vocabulary_file
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_corpus_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_buffer(
        read_vocabulary_file(PACKING_TOKENIZER_CONFIG["tokenizer"])
    )
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)


def collect_sorted_pieces(pieces_df) -> list:
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def get_window_lengths(pieces: list) -> list[int]:
    """Return the length of each window, asserting that its pieces are contiguous."""
    lengths = []
    for _, window in groupby(pieces, lambda piece: piece.sequence_id):
        lengths.append(0)
        for piece in window:
            assert piece.offset == lengths[-1]
            lengths[-1] += piece.length
    return lengths


def test_every_token_is_packed_exactly_once_into_full_windows(spark, data_root, ids_of):
    data_dir = str(data_root / "sf0.001")
    pieces = collect_sorted_pieces(queries.packed_pieces(spark, data_dir))
    assert set(get_window_lengths(pieces)[:-1]) == {2048}
    token_ids_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in read_corpus_rows(data_dir, "documents", "doc_id", "text")
    }
    packed_counts = Counter()
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start :][: piece.length], "<u4")
        )
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_edge_case_rows_round_trip_across_shards_regardless_of_partitioning(
    spark, ids_of
):
    rows = (
        make_edge_case_rows()
        + [(n, generate_text(n, 30)) for n in range(10, 60)]
        + [(99, "same row")] * 100
    )
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    pieces, repartitioned_pieces = (
        collect_sorted_pieces(
            pack_by_retrieval(
                df, **PACKING_TOKENIZER_CONFIG, window=256, shard_bytes=2000
            )
        )
        for df in (docs_df.coalesce(1), docs_df.repartition(3))
    )
    assert pieces == repartitioned_pieces
    assert max(get_window_lengths(pieces)) == 256
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 5

    reconstructed_docs = []
    for piece in pieces:
        prefix_ids = reconstructed_docs.pop()[1] if piece.start else ()
        reconstructed_docs.append(
            (piece.doc_id, (*prefix_ids, *np.frombuffer(piece.ids, "<u4").tolist()))
        )
    assert Counter(reconstructed_docs) == Counter(
        (doc_id, ids_of(text)) for doc_id, text in rows
    )


def test_each_seed_is_packed_with_its_highest_scoring_unused_neighbours(spark):
    rng = random.Random(0)
    topics = [[f"{topic}{n}" for n in range(12)] + ["the"] * 6 for topic in "abcde"]
    words_by_doc = {
        n: rng.choices(topics[n % 5], k=rng.randint(5, 25)) for n in range(40)
    }
    mean_length = np.mean([len(words) for words in words_by_doc.values()])

    def bm25(seed_id: int, candidate_id: int) -> float:
        score = 0.0
        length_norm = 1.2 * (
            0.25 + 0.75 * len(words_by_doc[candidate_id]) / mean_length
        )
        for term in set(words_by_doc[seed_id]):
            doc_freq = sum(term in words for words in words_by_doc.values())
            term_freq = words_by_doc[candidate_id].count(term)
            idf = max(
                math.log((len(words_by_doc) - doc_freq + 0.5) / (doc_freq + 0.5)), 0
            )
            score += idf * term_freq * 2.2 / (term_freq + length_norm)
        return score

    docs_df = make_documents_df(
        spark, [(n, " ".join(words).title() + ".") for n, words in words_by_doc.items()]
    )
    unused_ids = set(words_by_doc)
    for piece in collect_sorted_pieces(
        pack_by_retrieval(docs_df.coalesce(2), **PACKING_TOKENIZER_CONFIG, window=128)
    ):
        if piece.offset == 0:
            seed_id = piece.doc_id
            assert piece.relevance is None and (
                piece.start or seed_id == min(unused_ids)
            )
        else:
            best_score = max(bm25(seed_id, candidate_id) for candidate_id in unused_ids)
            assert [piece.relevance, bm25(seed_id, piece.doc_id)] == pytest.approx(
                [best_score] * 2, 2e-3
            )
        unused_ids.discard(piece.doc_id)
    assert not unused_ids


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_nearest_neighbours_are_colocated_with_many_shards(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(packing, "MAX_BROADCAST_KEYS", broadcast_keys, raising=False)

    def make_text(n: int) -> str:
        return " ".join([f"pair{n % 150}", *(f"own{n}x{i}" for i in range(30))])

    docs_df = make_documents_df(
        spark, [(n, make_text(n)) for n in range(300)]
    ).coalesce(2)
    pieces = pack_by_retrieval(
        docs_df, **PACKING_TOKENIZER_CONFIG, shard_bytes=12_000
    ).collect()
    shard_by_doc = {piece.doc_id: piece.sequence_id >> 32 for piece in pieces}
    assert len(set(shard_by_doc.values())) >= 10
    assert (
        sum(shard_by_doc[n] == shard_by_doc[n + 150] for n in range(150)) >= 0.9 * 150
    )


def test_each_task_packs_one_shard_even_with_single_input_partition(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_BYTES", 2000)
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, 30)) for n in range(50)]
    ).coalesce(1)
    pieces_df = pack_by_retrieval(docs_df, **PACKING_TOKENIZER_CONFIG, shard_bytes=2000)
    partition_shard_pairs = set(
        pieces_df.selectExpr("spark_partition_id()", "sequence_id >> 32").collect()
    )
    assert len(partition_shard_pairs) == len(dict(partition_shard_pairs)) > 8


def test_ties_are_broken_by_doc_id_and_only_last_window_is_padded(spark):
    docs_df = make_documents_df(spark, [(None, ""), (3, None), (2, "")]).coalesce(1)
    windows_df = build_padded_sequences(
        pack_by_retrieval(docs_df, **PACKING_TOKENIZER_CONFIG, window=2), 2, pad_id=9
    )
    actual = [
        (w.doc_ids, np.frombuffer(w.ids, "<u4").tolist())
        for w in sorted(windows_df.collect())
    ]
    assert actual == [([None, 2], [1, 1]), ([3], [1, 9])]


def test_empty_input_returns_no_rows(spark):
    assert pack_by_retrieval(
        make_documents_df(spark, []), **PACKING_TOKENIZER_CONFIG
    ).isEmpty()
