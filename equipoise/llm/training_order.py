"""Write and read token shards stored in training order.

A dataset is a directory::

    shard-000000.bin ...   fixed-size sequences in slot order, with no header
    index/                 Parquet index of each slot's location and contents
    manifest.json          the layout; written last to mark the dataset as complete

A slot is a sequence's position in the shuffled order. Reads are sequential, and a trainer only
needs its next slot number to resume.
"""

import json
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from equipoise.llm.arrays import to_binary_array, lengths_to_offsets, expand_ranges
from equipoise.llm.feistel import permute
from equipoise.llm.tables import sanitised_text
from equipoise.llm.tasks import (
    Columns,
    make_batch_builder,
    map_chunks,
    cache_per_worker,
)
from equipoise.llm.tokenizing import TextEncoder, read_vocabulary_file
from equipoise.sources.files import hadoop_path

_MANIFEST = "manifest.json"

EncodeFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Layout:
    """Dataset metadata needed to locate a slot and identify the sequence stored in it."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_type: str
    end_id: int
    key: str

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.id_type).itemsize

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset of ``slot``."""
        shard, index_in_shard = divmod(slot, self.sequences_per_shard)
        return f"shard-{shard:06d}.bin", index_in_shard * self.stride


def write_training_order(
    docs: DataFrame,
    destination: str,
    tokenizer: str,
    end_id: int,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
) -> DataFrame:
    """Write all documents to a new dataset, shuffled by ``key``, and return its index.

    Tokenized documents, each followed by ``end_id``, are concatenated into one stream and split
    into sequences; the last is padded with ``end_id``. A Feistel permutation assigns each sequence
    its slot map-side, and a single shuffle sends it to the task that writes that slot range. Files
    are renamed into place only when complete, so task retries are idempotent.

    Rows are sorted by ``doc_id`` within partitions, and partitions by their first ``doc_id``, so a
    table stored in that order produces identical bytes regardless of partitioning. To avoid
    materializing ``docs``, it is tokenized twice, the first time only to count tokens. It should
    be a stored table: the job fails if a partition changes between the two passes.

    For each ``slot``, the index records the ``file`` and ``byte_offset``, the ``sequence_id`` in
    the stream, ``n_tokens`` excluding padding, the ``crc32`` of the stored bytes and ``doc_ids``.

    A null or empty text is encoded as just ``end_id``, and a long text spans multiple sequences.
    Null ids sort first, ties are broken by text, and duplicate rows are preserved. Other columns
    are ignored. An empty input produces a dataset with no shards. Raises ``FileExistsError`` if
    ``destination`` is not empty.
    """
    spark = docs.sparkSession
    doc_id_type = docs.schema["doc_id"].dataType.simpleString()
    tokenizer_json = read_vocabulary_file(tokenizer)
    get_encoder = cache_per_worker(spark, TextEncoder, tokenizer_json)

    def encode(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return get_encoder()(chunk["text"], end_id)

    hadoop_fs, output_path = hadoop_path(spark, destination)
    if hadoop_fs.exists(output_path) and len(hadoop_fs.listStatus(output_path)):
        raise FileExistsError(f"{destination} is not empty")
    dataset_dir = hadoop_fs.makeQualified(output_path).toUri().toASCIIString()

    texts = docs.select("doc_id", sanitised_text(), spark_partition_id().alias("part"))
    texts = texts.sortWithinPartitions("doc_id", "text")
    partition_stats = _collect_partition_stats(texts, encode, doc_id_type)
    layout = Layout(
        tokens=sum(n_tokens for _, n_tokens, _ in partition_stats.values()),
        sequence_length=sequence_length,
        sequences_per_shard=sequences_per_shard,
        id_type=TextEncoder(tokenizer_json).id_type(end_id).str,
        end_id=end_id,
        key=key,
    )
    broadcast_stats = spark.sparkContext.broadcast(partition_stats)
    fragments = map_chunks(
        texts,
        lambda chunks: _split_into_fragments(
            chunks, encode, broadcast_stats.value, layout
        ),
        f"slot bigint, position bigint, ids binary, doc_ids array<{doc_id_type}>",
    )

    # Slots are contiguous, so balanced ranges are known without range partitioning's sampling pass.
    n_shards = max(1, -(-layout.sequences // sequences_per_shard))
    shards_per_task = -(
        -n_shards // int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    partition_id = expr(f"int(slot div {sequences_per_shard * shards_per_task})")
    partitioned = fragments.repartitionById(
        -(-n_shards // shards_per_task), partition_id
    )
    schema = (
        "slot bigint, file string, byte_offset bigint, sequence_id bigint, n_tokens bigint,"
        f" crc32 bigint, doc_ids array<{doc_id_type}>"
    )
    to_batch = make_batch_builder(schema)
    partitioned.sortWithinPartitions("slot", "position").mapInArrow(
        lambda batches: map(to_batch, _write_shards(batches, dataset_dir, layout)),
        schema,
    ).write.parquet(f"{destination}/index")

    index = spark.read.schema(schema).parquet(f"{destination}/index")
    if (index.agg(F.sum("n_tokens")).first()[0] or 0) != layout.tokens:
        raise RuntimeError("the documents changed while they were being written")
    fs, root = _resolve_filesystem(dataset_dir)
    with fs.open_output_stream(f"{root}/{_MANIFEST}") as manifest:
        manifest.write(json.dumps(asdict(layout)).encode())
    return index


def read_layout(dataset_dir: str) -> Layout:
    """Read the layout from the manifest of a complete dataset at an absolute path or URI."""
    fs, root = _resolve_filesystem(dataset_dir)
    with fs.open_input_stream(f"{root}/{_MANIFEST}") as manifest:
        return Layout(**json.loads(manifest.read()))


def read_sequences(dataset_dir: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield a dataset's sequences in training order, starting at ``first_slot``."""
    layout, (fs, root) = read_layout(dataset_dir), _resolve_filesystem(dataset_dir)
    locations = map(layout.locate, range(first_slot, layout.sequences))
    for file_name, shard_locations in groupby(locations, itemgetter(0)):
        with fs.open_input_file(f"{root}/{file_name}") as shard:
            for _, byte_offset in shard_locations:
                yield np.frombuffer(
                    shard.read_at(layout.stride, byte_offset), layout.id_type
                )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for ``uri``, mapping Hadoop's s3a scheme to s3."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _collect_partition_stats(
    df: DataFrame, encode: EncodeFn, doc_id_type: str
) -> dict[int, tuple]:
    """Return the token stream offset, token count and CRC-32 of each non-empty partition."""

    def compute_stats(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_row, n_tokens, checksum = None, 0, 0
        for chunk in chunks:
            ids, _ = encode(chunk)
            first_row = first_row or chunk.select(["part", "doc_id"])[:1].to_pydict()
            n_tokens = n_tokens + len(ids)
            checksum = zlib.crc32(ids, checksum)
        if first_row:
            yield first_row | {"tokens": [n_tokens], "checksum": [checksum]}

    schema = f"doc_id {doc_id_type}, part int, tokens bigint, checksum bigint"
    rows = map_chunks(df, compute_stats, schema).collect()
    rows.sort(key=lambda row: (row.doc_id is not None, row))
    starts = accumulate((row.tokens for row in rows), initial=0)
    return {
        row.part: (start, row.tokens, row.checksum) for row, start in zip(rows, starts)
    }


def _split_into_fragments(
    chunks: Iterator[pa.RecordBatch],
    encode: EncodeFn,
    stats: dict[int, tuple],
    layout: Layout,
) -> Iterator[Columns]:
    """Split a partition's token ids at sequence boundaries.

    Partial sequences only occur at the start and end of a chunk.
    """
    expected, actual = [0, 0], [0, 0]
    for chunk in chunks:
        start, *expected = stats.get(chunk["part"][0].as_py(), (0, 0, 0))
        ids, doc_offsets = encode(chunk)
        position = start + actual[0]
        actual = [actual[0] + len(ids), zlib.crc32(ids, actual[1])]
        if actual[0] > expected[0]:
            break

        length = layout.sequence_length
        offsets = np.union1d(
            [0, len(ids)], np.arange(-position % length, len(ids), length)
        )
        first_docs = np.searchsorted(doc_offsets, offsets[:-1], side="right") - 1
        doc_counts = np.searchsorted(doc_offsets, offsets[1:]) - first_docs
        doc_ids = chunk["doc_id"].take(expand_ranges(first_docs, doc_counts))
        positions = position + offsets[:-1]
        yield {
            "slot": permute(positions // length, layout.sequences, layout.key),
            "position": positions,
            "ids": to_binary_array(ids, offsets),
            "doc_ids": pa.ListArray.from_arrays(
                lengths_to_offsets(doc_counts).astype(np.int32), doc_ids
            ),
        }
    if actual != expected:
        raise RuntimeError("the documents changed while they were being written")


def _write_shards(
    batches: Iterable[pa.RecordBatch], dataset_dir: str, layout: Layout
) -> Iterator:
    """Stream sorted fragments to their shard files and yield each shard's index entries."""
    fs, root = _resolve_filesystem(dataset_dir)
    padding = np.full(layout.sequence_length, layout.end_id, layout.id_type)
    rows = (
        row
        for batch in batches
        for offset in range(0, len(batch), 256)
        for row in batch.slice(offset, 256).to_pylist()
    )
    for file_name, shard_rows in groupby(
        rows, lambda row: layout.locate(row["slot"])[0]
    ):
        temp_path, entries = f"{root}/_{file_name}.{uuid.uuid4().hex}", []
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as shard:
            for slot, fragments in groupby(shard_rows, itemgetter("slot")):
                fragments = list(fragments)
                ids = b"".join(fragment["ids"] for fragment in fragments)
                n_tokens = len(ids) // padding.itemsize
                ids += padding[n_tokens:].tobytes()
                shard.write(ids)
                entries.append(
                    {
                        "slot": slot,
                        "file": file_name,
                        "byte_offset": layout.locate(slot)[1],
                        "sequence_id": fragments[0]["position"]
                        // layout.sequence_length,
                        "n_tokens": n_tokens,
                        "crc32": zlib.crc32(ids),
                        "doc_ids": [
                            doc for fragment in fragments for doc in fragment["doc_ids"]
                        ],
                    }
                )
        fs.move(temp_path, f"{root}/{file_name}")
        yield {column: [entry[column] for entry in entries] for column in entries[0]}
