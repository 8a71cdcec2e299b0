"""Detect and remove benchmark contamination in training documents.

Benchmark items are compiled into a suffix automaton, and each document's words are streamed
through it map-side. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased, so matching ignores differences in ASCII case, spacing and punctuation.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from equipoise.llm.suffix_automaton import SuffixAutomaton
from equipoise.llm.tables import document_join_key, sanitised_text
from equipoise.llm.tasks import Columns, annotate, cache_per_worker
from equipoise.operators.common.frames import unique_column_name, union_by_name
from equipoise.sources.scratch import materialize

# Lower-cases A-Z and replaces non-alphanumeric ASCII with spaces, preserving byte offsets.
_NORMALISATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()
_REDACTION_MARKER = "[…]".encode()
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_MATCHES_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {_SPANS_TYPE}, item_ids array<string>"
)
_PRIOR_MATCHES_TYPE = f"struct<hit_spans: {_SPANS_TYPE}, item_ids: array<string>>"

Spans = list[tuple[int, int]]
AutomatonLoader = Callable[[], SuffixAutomaton]


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds and shard size for contamination detection.

    A match needs at least ``words`` consecutive words of an item, or a ``coverage`` fraction of it.
    Each automaton holds about ``shard_bytes`` of items, which bounds the broadcast size and task
    memory. A larger benchmark costs one extra scan of the documents per shard.
    """

    words: int = 10
    coverage: float = 1.0
    shard_bytes: int = 1 << 20

    def for_item(self, length: int) -> int:
        """Return the minimum match length for an item with ``length`` words."""
        return max(1, min(self.words, math.ceil(self.coverage * length)))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (matched word count), ``hit_spans`` and matched ``item_ids``.

    Spans are zero-based, end-exclusive word offsets. Item ids are distinct, sorted strings.
    ``benchmark`` must have ``item_id`` and ``text``.

    Null text in a document or item is treated as empty. Items with identical text are all
    reported; an item with a null id still matches but is omitted from ``item_ids``. Every row of
    ``docs`` is preserved, including duplicates and null ids, and existing columns with the output
    names are overwritten. An empty benchmark yields no matches, and empty ``docs`` yields no rows.
    """
    df, prior_col, load_automaton = _search_all_but_last_shard(docs, benchmark, config)
    annotated = annotate(
        df, _make_matcher(load_automaton), _MATCHES_SCHEMA, earlier=col(prior_col)
    )
    return annotated.drop(prior_col)


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    max_hit_ratio: float = 0.5,
) -> DataFrame:
    """Replace :func:`find_contamination` matches in ``text`` with the marker ``[…]``.

    The marker counts as a word, so the words on either side of a redaction cannot form a new match.
    A document is dropped if its fraction of matched words exceeds ``max_hit_ratio``. All other
    rows, including those with null text, and all other columns are unchanged.
    """
    redacted_col = unique_column_name("rest", docs)
    keep_col = unique_column_name("sound", docs)
    df, prior_col, load_automaton = _search_all_but_last_shard(docs, benchmark, config)

    def redact_document(
        text: bytes, prior_matches: dict | None
    ) -> tuple[bytes | None, bool]:
        n_words, n_hit, spans, _ = _find_matches(text, load_automaton(), prior_matches)
        return (
            _redact_spans(text, spans) if spans else None
        ), n_hit <= max_hit_ratio * n_words

    def redact_batch(batch: pa.RecordBatch) -> Columns:
        return dict(
            zip(
                (redacted_col, keep_col),
                zip(*map(redact_document, *_unpack_chunk(batch))),
            )
        )

    annotated = annotate(
        df,
        redact_batch,
        f"{redacted_col} string, {keep_col} boolean",
        earlier=col(prior_col),
    )
    cleaned = annotated.filter(keep_col).withColumn(
        "text", coalesce(redacted_col, "text")
    )
    return cleaned.drop(prior_col, redacted_col, keep_col)


def _search_all_but_last_shard(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> tuple[DataFrame, str, AutomatonLoader]:
    """Return ``docs`` with a column of prior shards' matches, its name, and the last loader."""
    key_col = unique_column_name("key", docs)
    prior_col = unique_column_name("earlier", docs)
    hits = []
    no_matches = lit(None).cast(_PRIOR_MATCHES_TYPE)
    loaders = _build_automata(benchmark, config)
    load_automaton = next(loaders)
    for next_loader in loaders:
        keyed = docs.select(document_join_key().alias(key_col), "text")
        annotated = annotate(
            keyed, _make_matcher(load_automaton), _MATCHES_SCHEMA, earlier=no_matches
        )
        hits.append(
            materialize(annotated.filter("n_hit > 0").drop("text").distinct(), "leaks")
        )
        load_automaton = next_loader
    if not hits:
        return docs.withColumn(prior_col, no_matches), prior_col, load_automaton

    merged = (
        flatten(collect_list(name)).alias(name) for name in ("hit_spans", "item_ids")
    )
    hits_by_doc = (
        union_by_name(*hits).groupBy(key_col).agg(struct(*merged).alias(prior_col))
    )
    joined = docs.withColumn(key_col, document_join_key()).join(
        materialize(hits_by_doc, "leaks"), key_col, "left"
    )
    return joined.drop(key_col), prior_col, load_automaton


def _build_automata(
    benchmark: DataFrame, config: ContaminationConfig
) -> Iterator[AutomatonLoader]:
    """Yield an automaton loader per shard (at least one), collecting one shard at a time."""

    def compile_items(items: list[tuple[str | None, str]]) -> SuffixAutomaton:
        tokenised = [
            (item_id, _split_normalised_words(text.encode())) for item_id, text in items
        ]
        return SuffixAutomaton(
            [(item_id, w, config.for_item(len(w))) for item_id, w in tokenised]
        )

    items = benchmark.select(col("item_id").cast("string"), sanitised_text()).distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / config.shard_bytes)
    for shard in range(num_shards):
        rows = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).collect()
        yield cache_per_worker(
            benchmark.sparkSession, compile_items, list(map(tuple, rows))
        )


def _make_matcher(
    load_automaton: AutomatonLoader,
) -> Callable[[pa.RecordBatch], Columns]:
    def match_batch(batch: pa.RecordBatch) -> Columns:
        rows = [
            _find_matches(text, load_automaton(), prior)
            for text, prior in zip(*_unpack_chunk(batch))
        ]
        return dict(zip(("n_words", "n_hit", "hit_spans", "item_ids"), zip(*rows)))

    return match_batch


def _unpack_chunk(batch: pa.RecordBatch) -> tuple[list[bytes], list[dict | None]]:
    return batch["text"].cast(pa.binary()).to_pylist(), batch["earlier"].to_pylist()


def _split_normalised_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _find_matches(
    text: bytes, automaton: SuffixAutomaton, prior_matches: dict | None
) -> tuple[int, int, Spans, list[str]]:
    words, spans, item_id_sets = _split_normalised_words(text), [], {}
    for start, end, matched_ids in automaton.matches(words):
        spans.append((start, end))
        item_id_sets[id(matched_ids)] = matched_ids
    item_ids = set().union(*item_id_sets.values()) - {None}
    if prior_matches:
        spans += [(span["start"], span["end"]) for span in prior_matches["hit_spans"]]
        item_ids.update(prior_matches["item_ids"])
    spans = _merge_spans(spans)
    return len(words), sum(end - start for start, end in spans), spans, sorted(item_ids)


def _merge_spans(spans: Iterable[tuple[int, int]]) -> Spans:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _redact_spans(text: bytes, spans: Spans) -> bytes:
    offsets = [
        word.span()
        for word in re.finditer(rb"[^ ]+", text.translate(_NORMALISATION_TABLE))
    ]
    segments, cursor = [], 0
    for start, end in spans:
        segments.append(text[cursor : offsets[start][0]])
        cursor = offsets[end - 1][1]
    return _REDACTION_MARKER.join([*segments, text[cursor:]])
