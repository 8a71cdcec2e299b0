"""Reading and unshuffling the shards reproduces the documents' token IDs exactly."""

import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, reflect
from tokenizers import Tokenizer

from equipoise.llm import queries
from equipoise.llm.feistel import permute
from equipoise.llm.queries import TRAINING_TOKENIZER_CONFIG
from equipoise.llm.tokenizing import read_vocabulary_file
from equipoise.llm.training_order import (
    read_layout,
    read_sequences,
    write_training_order,
)
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_corpus_rows,
    with_conflicting_columns,
)

END_TOKEN_ID = TRAINING_TOKENIZER_CONFIG["end_id"]
SMALL = TRAINING_TOKENIZER_CONFIG | {
    "key": "test",
    "sequence_length": 64,
    "sequences_per_shard": 100,
}


def assert_round_trip(output_dir: str, index_df, rows: list[tuple]) -> None:
    tokenizer = Tokenizer.from_buffer(
        read_vocabulary_file(TRAINING_TOKENIZER_CONFIG["tokenizer"])
    )
    encoded = [(doc_id, tokenizer.encode(text or "").ids) for doc_id, text in rows]
    token_stream = [
        (token, doc_id) for doc_id, ids in encoded for token in [*ids, END_TOKEN_ID]
    ]
    layout = read_layout(output_dir)
    entries = sorted(index_df.collect())
    assert layout.tokens == len(token_stream)
    assert [entry.slot for entry in entries] == list(range(layout.sequences))
    sequence_ids = permute(
        np.arange(layout.sequences), layout.sequences, layout.key, inverse=True
    )
    assert [entry.sequence_id for entry in entries] == sequence_ids.tolist()

    for entry, ids in zip(entries, read_sequences(output_dir), strict=True):
        start = entry.sequence_id * layout.sequence_length
        tokens, doc_ids = zip(*token_stream[start : start + layout.sequence_length])
        assert ids.tolist() == [
            *tokens,
            *[END_TOKEN_ID] * (layout.sequence_length - len(tokens)),
        ]
        assert (entry.n_tokens, entry.crc32) == (len(tokens), zlib.crc32(ids))
        assert set(entry.doc_ids) == set(doc_ids)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 1000, 4097])
def test_permutation_covers_range_and_is_invertible(size):
    slots = permute(np.arange(size), size, "key")
    assert (
        sorted(slots)
        == permute(slots, size, "key", inverse=True).tolist()
        == list(range(size))
    )


def test_permutation_is_uncorrelated_across_keys_and_adjacent_inputs():
    slots_a, slots_b = (
        permute(np.arange(5000), 10**12, key) for key in ("one", "other")
    )
    assert abs(np.corrcoef(slots_a, slots_b)[0, 1]) < 0.05
    assert abs(np.corrcoef(slots_a[1:], slots_a[:-1])[0, 1]) < 0.05
    with pytest.raises(ValueError, match="from 0 to 4"):
        permute([5], 5, "key")


def test_corpus_round_trip(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    output_dir = f"{tmp_path}/with space"
    index_df = queries.training_shards(spark, data_dir, output_dir)
    assert_round_trip(
        output_dir,
        index_df,
        sorted(read_corpus_rows(data_dir, "documents", "doc_id", "text")),
    )


def test_edge_case_rows_round_trip_and_reading_resumes_from_offset(spark, tmp_path):
    rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is not None, row[0], row[1] or ""),
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows())
    ).coalesce(1)
    assert_round_trip(
        str(tmp_path), write_training_order(docs, str(tmp_path), **SMALL), rows
    )

    *full_shards, _ = sorted(tmp_path.glob("*.bin*"))
    assert {shard.stat().st_size for shard in full_shards} == {100 * 64 * 2}
    all_sequences = list(read_sequences(str(tmp_path)))
    np.testing.assert_array_equal(
        list(read_sequences(str(tmp_path), 257)), all_sequences[257:]
    )


def test_shard_bytes_are_independent_of_partitioning_for_sorted_input(spark, tmp_path):
    docs = make_documents_df(spark, [(n, generate_text(n, 400)) for n in range(16)])
    for num_partitions in (1, 3):
        write_training_order(
            docs.coalesce(num_partitions), f"{tmp_path}/{num_partitions}", **SMALL
        )
    expected, actual = (
        [f.read_bytes() for f in sorted(tmp_path.glob(f"{n}/*.bin"))] for n in (1, 3)
    )
    assert expected == actual != []


def test_nondeterministic_input_fails_without_writing_manifest(spark, tmp_path):
    random_text = reflect(lit("java.util.UUID"), lit("randomUUID")).alias("text")
    docs = spark.range(3, numPartitions=1).select(
        col("id").alias("doc_id"), random_text
    )
    with pytest.raises(PythonException, match="documents changed"):
        write_training_order(docs, str(tmp_path), **SMALL)
    assert not (tmp_path / "manifest.json").exists()


def test_empty_input_writes_empty_dataset_and_rejects_overwrite(spark, tmp_path):
    assert write_training_order(
        make_documents_df(spark, []), str(tmp_path), **SMALL
    ).isEmpty()
    assert list(read_sequences(str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_training_order(make_documents_df(spark, []), str(tmp_path), **SMALL)
