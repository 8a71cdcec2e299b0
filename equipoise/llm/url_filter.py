"""Allow or block URLs using rules and a site blocklist, without joining the pages to either.

Each URL has only a few candidate keys: its host suffix and path prefix, truncated to the label
counts and path lengths that occur in the filter entries. The candidate keys of all pages form the
universe of a Bloom filter cascade, which gives an exact membership test for those keys.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    left,
    length,
    lit,
    pmod,
    raise_error,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from equipoise.llm.bloom_cascade import BloomCascade
from equipoise.operators.common.frames import unique_column_name
from equipoise.sources.scratch import materialize

KEYS_PER_CASCADE = 2_000_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches the userinfo prefix, trailing dot and port around a hostname.
_HOST_STRIP_PATTERN = r"(?s)^.*@|\.?(:[0-9]*)?\z"
_SITE_KIND = "site"
_ENTRIES_TYPE = "array<struct<size: int, kind: string, host: string, path: string>>"


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_sites: DataFrame | None = None,
    keys_per_cascade: int = KEYS_PER_CASCADE,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed_site`` and ``verdict`` columns for each ``url``.

    ``rules`` has ``action`` (allow or block), ``host`` and ``path`` columns. A rule matches its
    host and all subdomains when its path is a prefix of the URL's path. The longest matching rule
    applies, with block taking precedence on ties. If no rule matches, the URL is blocked when its
    host or a parent domain is a ``host`` in ``blocked_sites``, and allowed otherwise. Host matching
    is ASCII case-insensitive. Rules match the host as written, whereas blocklist matching strips
    any userinfo, port and trailing dot.

    Each cascade holds up to roughly ``keys_per_cascade`` entries, which limits the data sent to
    tasks. Each additional cascade requires another pass over the pages.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Entries without
    a host are ignored, a null path matches all paths, and an unknown action raises an error.
    Duplicate rows are preserved, existing output columns are overwritten, and inputs may be empty.
    """
    entries = materialize(_build_filter_entries(rules, blocked_sites), "entries")
    key_shapes = (
        entries.groupBy("kind", _count_host_labels(), length("path")).count().collect()
    )
    num_cascades = math.ceil(
        sum(shape["count"] for shape in key_shapes) / keys_per_cascade
    )

    matches_col = unique_column_name("fits", pages)
    url = coalesce(col("url").cast("string"), lit(""))
    result = pages.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _URL_PATTERN, 1)),
            "path": regexp_extract(url, _URL_PATTERN, 2),
            matches_col: array().cast(_ENTRIES_TYPE),
        }
    )
    for cascade_id in range(num_cascades):
        result = materialize(result, "pages") if cascade_id else result
        matches = _match_cascade_entries(
            result, entries, key_shapes, cascade_id, num_cascades
        )
        result = result.withColumn(matches_col, concat(matches_col, matches))

    rule = array_max(F.filter(matches_col, lambda entry: entry.kind != _SITE_KIND))
    site = array_max(F.filter(matches_col, lambda entry: entry.kind == _SITE_KIND))
    site_verdict = when(site.isNotNull(), "block").otherwise("allow")
    output_columns = {
        "rule": concat(rule.host, rule.path),
        "listed_site": site.host,
        "verdict": coalesce(rule.kind, site_verdict),
    }
    return result.withColumns(output_columns).drop(matches_col)


def _build_filter_entries(
    rules: DataFrame, blocked_sites: DataFrame | None
) -> DataFrame:
    """Union the rules and blocked sites into ``kind``, ``host`` and ``path`` entries."""
    action_error = raise_error(lit("the action of a URL rule must be allow or block"))
    kind = when(col("action").isin("allow", "block"), col("action")).otherwise(
        action_error
    )
    host = _ascii_lower(col("host")).alias("host")
    entries = rules.select(
        kind.alias("kind"), host, coalesce("path", lit("")).alias("path")
    )
    if blocked_sites is not None:
        entries = entries.union(blocked_sites.select(lit(_SITE_KIND), host, lit("")))
    return entries.filter(col("host") != "")


def _match_cascade_entries(
    pages: DataFrame,
    entries: DataFrame,
    key_shapes: list,
    cascade_id: int,
    num_cascades: int,
) -> Column:
    """Return an array column of each page's matching entries in one cascade's hash bucket."""

    def build_key(entry: Column) -> Column:
        return concat_ws("?", entry.kind, entry.host, entry.path)

    def is_in_bucket(entry: Column) -> Column:
        return pmod(xxhash64(build_key(entry)), lit(num_cascades)) == cascade_id

    def can_match(shape: Column) -> Column:
        return (shape.length <= length("path")) & (shape.labels <= _count_host_labels())

    def build_candidate(shape: Column) -> Column:
        stripped_host = regexp_replace("host", _HOST_STRIP_PATTERN, "")
        full_host = when(shape.kind == _SITE_KIND, stripped_host).otherwise(col("host"))
        host = call_function("substring_index", full_host, lit("."), -shape.labels)
        path = left("path", shape.length)
        return struct(length(host) + length(path), shape.kind, host, path)

    shape_array = array(*(struct(*map(lit, shape[:3])) for shape in key_shapes))
    shape_array = shape_array.cast(
        "array<struct<kind: string, labels: int, length: int>>"
    )
    candidates = transform(F.filter(shape_array, can_match), build_candidate).cast(
        _ENTRIES_TYPE
    )
    candidates = F.filter(candidates, is_in_bucket)
    entry = struct("kind", "host", "path")
    cascade = BloomCascade.of(
        listed=entries.filter(is_in_bucket(entry)).select(
            build_key(entry).alias("key")
        ),
        universe=pages.select(explode(transform(candidates, build_key)).alias("key")),
    )
    return F.filter(
        candidates, lambda candidate: cascade.contains(build_key(candidate))
    )


def _count_host_labels() -> Column:
    return regexp_count("host", lit(r"\.")) + 1


def _ascii_lower(host: Column) -> Column:
    return translate(host, _UPPER, _UPPER.lower())
