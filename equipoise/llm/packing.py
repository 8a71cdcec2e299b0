"""Pack related documents into the same training window using BM25 retrieval.

Based on structured packing (Staniszewski et al., 2023). Each text is first matched to its nearest
neighbour in the whole corpus. The neighbour graph is split into shards of bounded size, which are
packed in parallel, each with its own inverted index. Term statistics are computed over the whole
corpus.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    rpad,
    struct,
    xxhash64,
)
from xxhash import xxh32_intdigest

from equipoise.llm.arrays import (
    to_binary_array,
    to_string_list,
    lengths_to_offsets,
    from_binary_array,
    lengths_to_segment_ids,
    count_pairs,
    split_words,
    expand_ranges,
)
from equipoise.llm.neighbours import find_nearest_neighbours, compute_node_offsets
from equipoise.llm.tables import MAX_BROADCAST_KEYS, sanitised_text
from equipoise.llm.tasks import (
    Columns,
    make_batch_builder,
    iter_chunks,
    map_chunks,
    cache_per_worker,
    small_batches,
    sum_over_partitions,
)
from equipoise.llm.tokenizing import TextEncoder, read_vocabulary_file
from equipoise.operators.common.skew import salted_join
from equipoise.sources.scratch import (
    materialize,
    create_scratch_dir,
    short_lived_scratch,
)

SHARD_BYTES = 4 << 20

# Standard BM25 parameters for term-frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75

_PUNCTUATION = ".,;:!?\"'()[]"
# Terms are hashed into this many buckets to bound the size of the broadcast corpus statistics.
_NUM_BUCKETS = 1 << 20
# Fixed overhead per document, so that empty documents also count towards the shard size.
_ROW_BYTES = 256
_PACKING_ORDER = [("doc_id", "ascending"), ("ids", "ascending")]


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    window: int = 2048,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each and pack them into windows as pieces.

    The first document in a window is its seed. The shard's remaining documents are added in order
    of BM25 score against the seed's terms until the window is full. The document that overflows
    is split and its remainder seeds the next window, so only a shard's last window can be partial.
    A text is in the same shard as its nearest neighbour in the corpus, unless their connected
    component crosses a shard boundary.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens``, ``sequence_id``, the ``offset`` in that sequence, the BM25 ``relevance`` (null
    for a seed) and ``ids`` as little-endian uint32. The result does not depend on partitioning.

    A null or empty text encodes to just ``end_id``, and a long one spans several windows. Ties,
    including zero scores, go to the smaller ``doc_id``, nulls first. Duplicate rows are all packed,
    next to each other, so deduplicate first. Other columns are ignored, and empty input produces
    no pieces.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", sanitised_text())
    get_statistics = cache_per_worker(
        spark, _CorpusStatistics, *_compute_corpus_statistics(texts.select("text"))
    )
    get_encoder = cache_per_worker(spark, TextEncoder, read_vocabulary_file(tokenizer))

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        ids, id_offsets = get_encoder()(chunk["text"], end_id)
        return {
            "shard": chunk["shard"],
            "doc_id": chunk["doc_id"],
            "doc_tokens": np.diff(id_offsets),
            "ids": to_binary_array(ids, id_offsets),
            **_build_postings(_terms(chunk["text"]), get_statistics()),
        }

    build_encoded_batch = make_batch_builder(
        f"shard bigint, doc_id {id_type}, doc_tokens bigint, ids binary, terms binary,"
        " impacts binary",
    )
    schema = (
        f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,"
        " offset bigint, relevance double, ids binary"
    )
    build_batch = make_batch_builder(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = 0
        encoded = (
            build_encoded_batch(encode_chunk(chunk)) for chunk in iter_chunks(batches)
        )
        for shard in _iter_shards(encoded, 4 * shard_bytes):
            shard = shard.sort_by(_PACKING_ORDER, null_placement="at_start")
            sequence_id = max(sequence_id, shard["shard"][0].as_py() << 32)
            pieces = _pack_shard(shard, window, sequence_id)
            sequence_id = pieces["sequence_id"][-1] + 1
            yield build_batch(pieces)

    sharded = _partition_by_shard(texts, get_statistics, shard_bytes)
    return sharded.sortWithinPartitions("shard", "doc_id", "text").mapInArrow(
        pack_partition, schema
    )


def build_padded_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``doc_ids``, ``length`` and padded ``ids``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(
        concatenated_ids, lit(4 * window), lit(pad_id.to_bytes(4, "little"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .withColumns({"doc_ids": col("pieces.doc_id"), "ids": padded_ids})
        .drop("pieces")
    )


class _Terms(NamedTuple):
    """The distinct terms of each text with their frequencies, and each text's word count."""

    owners: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    words: np.ndarray


class _CorpusStatistics(NamedTuple):
    """Inverse document frequency per hash bucket, and the mean text length in words."""

    idf: np.ndarray
    mean_words: float


def _terms(texts: pa.Array) -> _Terms:
    """Hash and count each text's terms: lower-cased words stripped of surrounding punctuation."""
    words = split_words(texts)
    normalised = pc.ascii_trim(pc.utf8_lower(words.distinct), _PUNCTUATION).cast(
        pa.binary()
    )
    word_hashes = np.fromiter(
        map(xxh32_intdigest, to_string_list(normalised)), np.int64
    )
    text_idx, hashes, counts = count_pairs(words.owners, word_hashes[words.codes])
    return _Terms(text_idx, hashes, counts, words.lengths)


def _compute_corpus_statistics(texts: DataFrame) -> _CorpusStatistics:
    def count_partition(chunks: Iterator[pa.RecordBatch]) -> np.ndarray:
        doc_freqs = np.zeros(_NUM_BUCKETS)
        totals = np.zeros(2)
        for chunk in chunks:
            terms = _terms(chunk["text"])
            np.add.at(doc_freqs, terms.hashes % _NUM_BUCKETS, 1.0)
            totals += len(chunk), terms.words.sum()
        return np.concatenate([doc_freqs, totals])

    counts = sum_over_partitions(texts, count_partition, (_NUM_BUCKETS + 2,))
    doc_freqs, (num_docs, num_words) = np.split(counts, [_NUM_BUCKETS])
    # Robertson-Sparck Jones IDF: terms in at least half of the documents get zero weight.
    idf = np.log(np.maximum((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5), 1))
    return _CorpusStatistics(idf, float(max(num_words, 1) / max(num_docs, 1)))


def _build_postings(terms: _Terms, statistics: _CorpusStatistics) -> Columns:
    """Return each text's ``terms`` and their BM25 ``impacts``, dropping zero-impact terms."""
    length_norm = _K1 * (1 - _B + _B * terms.words / statistics.mean_words)
    saturation = terms.counts * (_K1 + 1) / (terms.counts + length_norm[terms.owners])
    impacts = statistics.idf[terms.hashes % _NUM_BUCKETS] * saturation
    has_impact = impacts > 0
    offsets = np.searchsorted(terms.owners[has_impact], np.arange(len(terms.words) + 1))
    return {
        "terms": to_binary_array(terms.hashes[has_impact].astype(np.uint32), offsets),
        "impacts": to_binary_array(impacts[has_impact].astype(np.float16), offsets),
    }


def _most_frequent_terms(terms: _Terms) -> np.ndarray:
    """Return the hash of each text's most frequent term, usually a stop word of its language."""
    max_keys = np.zeros(len(terms.words), np.int64)
    np.maximum.at(max_keys, terms.owners, terms.counts << 32 | terms.hashes)
    return max_keys & 0xFFFFFFFF


def _partition_by_shard(
    texts: DataFrame, get_statistics: Callable[[], _CorpusStatistics], shard_bytes: int
) -> DataFrame:
    """Partition texts by ``shard``, a contiguous range of the nearest-neighbour ordering.

    There is one partition per ``SHARD_BYTES``, which bounds the size of batches sent to Python.
    """
    size = octet_length("text").cast("bigint") + _ROW_BYTES
    texts = texts.withColumns({"node": xxhash64("text"), "size": size})
    total_bytes = texts.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= shard_bytes:
        return texts.select(
            "doc_id", "text", lit(0).cast("bigint").alias("shard")
        ).repartition(1)

    def index_chunk(chunk: pa.RecordBatch) -> Columns:
        terms = _terms(chunk["text"])
        postings = _build_postings(terms, get_statistics())
        return {
            "node": chunk["node"],
            "size": chunk["size"],
            "kind": _most_frequent_terms(terms),
            **postings,
        }

    schema = "node bigint, size bigint, kind bigint, terms binary, impacts binary"
    indexed = map_chunks(
        texts.drop("doc_id"), lambda chunks: map(index_chunk, chunks), schema
    )
    # Deduplicate identical texts into one node, which is queried once and has their total size.
    nodes = indexed.groupBy("node").agg(
        F.sum("size").alias("load"),
        F.min(struct("kind", "terms", "impacts")).alias("postings"),
    )
    scratch_dir = create_scratch_dir(texts.sparkSession, "places")
    with short_lived_scratch(), small_batches(texts.sparkSession):
        nodes = materialize(nodes.select("node", "load", "postings.*"), "postings")
        edges = find_nearest_neighbours(nodes).join(
            nodes.select("node", "load"), "node"
        )
        compute_node_offsets(edges).write.parquet(scratch_dir, mode="append")
    node_offsets = texts.sparkSession.read.parquet(scratch_dir)
    if node_offsets.count() <= MAX_BROADCAST_KEYS:
        with_offsets = texts.join(broadcast(node_offsets), "node")
    else:
        with_offsets = salted_join(texts, node_offsets, ["node"], "doc_id")
    duplicate_offset = pmod(xxhash64("doc_id"), col("load") - col("size") + 1)
    shard = floor((col("place") + duplicate_offset) / shard_bytes)
    sharded = with_offsets.select("doc_id", "text", shard.alias("shard"))
    return sharded.repartitionById(
        math.ceil(total_bytes / SHARD_BYTES), col("shard").cast("int")
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows by shard, splitting any shard that duplicates push past ``max_bytes``."""
    buffer = []
    current_shard = None
    buffered_bytes = 0
    for batch in batches:
        row_sizes = pc.binary_length(batch["ids"]).to_numpy() + _ROW_BYTES
        start = 0
        for row, (shard, size) in enumerate(
            zip(batch["shard"].to_numpy(), row_sizes.tolist())
        ):
            if buffered_bytes and (
                shard != current_shard or buffered_bytes >= max_bytes
            ):
                yield pa.concat_batches([*buffer, batch[start:row]])
                buffer, start, buffered_bytes = [], row, 0
            current_shard = shard
            buffered_bytes = buffered_bytes + size
        buffer.append(batch[start:])
    if buffered_bytes:
        yield pa.concat_batches(buffer)


class _InvertedIndex:
    """Inverted index of one shard, with a precomputed BM25 impact for each posting."""

    def __init__(self, shard: pa.RecordBatch):
        terms, self._term_bounds = from_binary_array(shard["terms"], np.uint32)
        entries = np.sort(terms.astype(np.int64) << 31 | np.arange(len(terms)))
        term_order = entries & (1 << 31) - 1
        self._documents = lengths_to_segment_ids(np.diff(self._term_bounds))[term_order]
        self._impacts = from_binary_array(shard["impacts"], np.float16)[0][
            term_order
        ].astype(np.float64)
        starts = np.flatnonzero(np.diff(entries >> 31, prepend=-1))
        sizes = np.diff(starts, append=len(terms))
        self._starts, self._sizes = np.empty((2, len(terms)), np.int64)
        self._starts[term_order], self._sizes[term_order] = starts.repeat(
            sizes
        ), sizes.repeat(sizes)

    def scores(self, seed: int) -> np.ndarray:
        """Score every document using all of the seed document's terms as the query."""
        query = slice(*self._term_bounds[seed : seed + 2])
        postings = expand_ranges(self._starts[query], self._sizes[query])
        num_docs = len(self._term_bounds) - 1
        return np.bincount(self._documents[postings], self._impacts[postings], num_docs)


def _greedy_order(shard: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard's document indices in greedy packing order, and their relevance scores."""
    index = _InvertedIndex(shard)
    lengths = shard["doc_tokens"].to_numpy().tolist()
    used_mask = np.zeros(len(lengths))
    order = []
    relevance = []
    window_offset = 0
    scores = None
    for _ in lengths:
        if window_offset == 0:
            next_doc, score = int(used_mask.argmax()), np.nan
        else:
            if scores is None:
                scores = index.scores(order[-1]) + used_mask
            next_doc = int(scores.argmax())
            score, scores[next_doc] = scores[next_doc], -np.inf
        used_mask[next_doc] = -np.inf
        order.append(next_doc)
        relevance.append(score)
        full_windows, window_offset = divmod(window_offset + lengths[next_doc], window)
        if full_windows:
            scores = None
    return np.array(order), np.array(relevance)


def _pack_shard(shard: pa.RecordBatch, window: int, first_sequence_id: int) -> Columns:
    order, relevance = _greedy_order(shard, window)
    lengths = shard["doc_tokens"].to_numpy()[order]
    doc_offsets = lengths_to_offsets(lengths)
    id_bytes, _ = from_binary_array(shard["ids"].take(order), np.uint8)
    ids = id_bytes.view(f"<u{len(id_bytes) // doc_offsets[-1]}").astype("<u4")

    split_points = np.union1d(doc_offsets, np.arange(0, doc_offsets[-1], window))
    doc_idx = np.searchsorted(doc_offsets, split_points[:-1], side="right") - 1
    sequence_idx, offsets = np.divmod(split_points[:-1], window)
    return {
        "doc_id": shard["doc_id"].take(order[doc_idx]),
        "start": split_points[:-1] - doc_offsets[doc_idx],
        "length": np.diff(split_points),
        "doc_tokens": lengths[doc_idx],
        "sequence_id": first_sequence_id + sequence_idx,
        "offset": offsets,
        "relevance": pa.array(relevance[doc_idx], mask=offsets == 0),
        "ids": to_binary_array(ids, split_points),
    }
