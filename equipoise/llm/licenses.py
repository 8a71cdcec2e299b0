"""Detect the licence of each file in a tree from its own notice or the nearest licence file."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    lit,
    log,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from equipoise.llm.license_templates import TEMPLATES
from equipoise.operators.common.frames import create_local_dataframe, unique_column_name
from equipoise.operators.common.skew import salted_join
from equipoise.sources.scratch import materialize

MIN_SIMILARITY = 0.7
UNRECOGNISED = "NOASSERTION"

_LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|permission|redistribut|warrant|public domain|cc0"
    r"|cc[ -]by|creative commons|released under"
)
# A line that is blank or contains only comment markers.
_PARAGRAPH_BREAK = r"\n[ \t\r#*/;%!-]*+\n"
_TERM_PATTERN = r"\p{L}[\p{L}0-9]*+|[0-9]++(?:\.[0-9]++)?"
_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser|lib))?$"
)
_RESULT_COLUMNS = ("license", "similarity", "origin", "license_path")


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Replace ``text`` with ``license``, ``similarity``, ``origin`` and ``license_path``.

    A file's notice consists of all paragraphs containing licence keywords, anywhere in the text. If
    it matches a template, ``origin`` is ``own``. Otherwise the licence is ``inherited`` from the
    licence file (LICENSE, COPYING, etc.) in the nearest ancestor directory of ``path`` that has
    one. An unmatched licence file yields ``NOASSERTION``, so that third-party code does not inherit
    a parent directory's licence. With no match and no licence file, all four columns are null.

    If a directory has several licence files, the best match is used, with ties broken by ascending
    path. A null or empty text has no notice. Files with a null path are excluded from inheritance
    in both directions, and empty or ``.`` path segments are ignored. Duplicate rows are preserved,
    existing columns with the same names as the outputs are replaced, and empty input returns no
    rows.
    """
    stems = ("row", "notice", "digest", "folder", "own", "inherited")
    row_id_col, notice_col, digest_col, folder_col, own_col, inherited_col = (
        unique_column_name(stem, files) for stem in stems
    )
    segments = F.filter(split("path", "/"), lambda name: ~name.isin("", "."))
    is_license_file = try_element_at(segments, lit(-1)).rlike(_LICENSE_FILE_PATTERN)
    parent_segments = F.slice(segments, 1, greatest(size(segments) - 1, lit(0)))
    scanned_df = files.drop(*_RESULT_COLUMNS).withColumns(
        {
            row_id_col: monotonically_increasing_id(),
            notice_col: _extract_notice(
                col("text").cast("string"), _build_keyword_pattern(templates)
            ),
            # Directory keys are never empty, so files without a path never join to a licence file.
            folder_col: coalesce(_folder_key(parent_segments), lit("")),
        }
    )
    scanned_df = materialize(
        scanned_df.drop("text").withColumn(digest_col, md5(notice_col)), "notices"
    )

    # Thousands of files can share a header, so deduplicate notices before matching.
    notices = (
        scanned_df.select(digest_col, notice_col).toDF("digest", "notice").distinct()
    )
    matches_df = materialize(
        match_notices(notices, templates, min_similarity), "matches"
    )
    matches_df = matches_df.select("digest", struct("license", "similarity")).toDF(
        digest_col, own_col
    )
    unrecognised = struct(
        lit(UNRECOGNISED).alias("license"), lit(None).cast("double").alias("similarity")
    )
    declared_license = coalesce(own_col, when(is_license_file, unrecognised))
    classified_df = salted_join(
        scanned_df.drop(notice_col), matches_df, [digest_col], row_id_col, "left"
    )
    classified_df = classified_df.withColumn(
        own_col, declared_license.withField("license_path", col("path"))
    )
    classified_df = materialize(classified_df.drop(digest_col), "files")

    folder_licenses_df = _find_nearest_licenses(
        folders=classified_df.select(col(folder_col).alias("folder")).distinct(),
        license_files=classified_df.filter(is_license_file)
        .select(folder_col, own_col)
        .toDF("folder", "grant"),
    )
    folder_licenses_df = materialize(folder_licenses_df, "folders").toDF(
        folder_col, inherited_col
    )
    license_info = coalesce(own_col, inherited_col)
    origin = when(col(own_col).isNotNull(), "own").when(
        license_info.isNotNull(), "inherited"
    )
    output_columns = dict(
        zip(
            _RESULT_COLUMNS,
            (
                license_info.license,
                license_info.similarity,
                origin,
                license_info.license_path,
            ),
        )
    )
    resolved_df = salted_join(
        classified_df, folder_licenses_df, [folder_col], row_id_col, "left"
    )
    return resolved_df.withColumns(output_columns).drop(
        row_id_col, folder_col, own_col, inherited_col
    )


def match_notices(
    notices: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return ``license`` and ``similarity`` for each ``digest`` whose ``notice`` matches a template.

    Each notice is compared in full, by paragraph and by line, and each passage is assigned the
    template with the highest TF-IDF cosine similarity. Among passages that meet ``min_similarity``,
    the one with the highest similarity times template norm is selected, so that a full licence text
    outranks an "All rights reserved" line above it. Ties are broken by ascending licence name.

    Term frequencies are log-scaled. A term's document frequency is the number of licences whose
    templates contain it. Terms that appear in no template get the maximum IDF.
    """
    idf_df, postings_df, max_idf = _build_template_index(notices, templates)
    lines = F.filter(
        split("notice", "\n"),
        lambda line: line.rlike(_build_keyword_pattern(templates)),
    )
    passage_texts = array_distinct(
        concat(array("notice"), split("notice", "\n\n"), lines)
    )
    passages_df = notices.select(
        "digest", posexplode(passage_texts).alias("passage", "text")
    )

    passage_keys = ["digest", "passage"]
    tf_idf = col("frequency") * coalesce("idf", max_idf)
    vectors_df = (
        _term_frequencies(passages_df.repartition("digest"), passage_keys)
        .join(broadcast(idf_df), "term", "left")
        .select(
            *passage_keys, "term", _l2_normalise(tf_idf, passage_keys).alias("share")
        )
    )
    cosine = F.sum(col("share") * col("weight")) / col("norm")
    candidates_df = (
        vectors_df.join(broadcast(postings_df), "term")
        .groupBy(*passage_keys, "template", "license", "norm")
        .agg(F.round(cosine, 9).alias("similarity"))
        .filter(col("similarity") >= min_similarity)
    )
    similarity = col("similarity")
    weighted_similarity = col("similarity") * col("norm")
    passage_matches_df = _select_best_per_group(
        candidates_df,
        passage_keys,
        struct(-similarity, "license", "similarity", "norm"),
    )
    notice_matches_df = _select_best_per_group(
        passage_matches_df,
        ["digest"],
        struct(-weighted_similarity, "license", "similarity"),
    )
    return notice_matches_df.select("digest", "license", "similarity")


def _build_template_index(
    notices: DataFrame, templates: Sequence[tuple[str, str]]
) -> tuple[DataFrame, DataFrame, Column]:
    """Return each term's ``idf``, its TF-IDF ``weight`` per template, and the maximum IDF."""
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    templates_df = create_local_dataframe(
        notices.sparkSession, rows, "template int, license string, text string"
    )
    n_licenses = len({name for name, _ in templates})
    document_frequency = size(collect_set("license").over(Window.partitionBy("term")))
    tf_idf = col("frequency") * col("idf")
    weights_df = materialize(
        _term_frequencies(templates_df.coalesce(1), ["template", "license"])
        .withColumn("idf", 1 + log(n_licenses / document_frequency))
        .withColumns({"weight": tf_idf, "norm": _l2_norm(tf_idf, ["template"])}),
        "templates",
    )
    postings_df = weights_df.select("term", "template", "license", "weight", "norm")
    return (
        weights_df.select("term", "idf").distinct(),
        postings_df,
        1 + log(lit(n_licenses)),
    )


def _term_frequencies(texts: DataFrame, keys: list[str]) -> DataFrame:
    terms = explode(regexp_extract_all(lower("text"), lit(_TERM_PATTERN), 0))
    by_term = texts.select(*keys, terms.alias("term")).groupBy(*keys, "term")
    return by_term.agg((1 + log(count("*"))).alias("frequency"))


def _l2_norm(weight: Column, keys: list[str]) -> Column:
    return sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))


def _l2_normalise(weight: Column, keys: list[str]) -> Column:
    return weight / _l2_norm(weight, keys)


def _select_best_per_group(
    df: DataFrame, keys: list[str], sort_key: Column
) -> DataFrame:
    """Return the fields of the minimum ``sort_key`` struct in each group."""
    return df.groupBy(*keys).agg(F.min(sort_key).alias("best")).select(*keys, "best.*")


def _build_keyword_pattern(templates: Sequence[tuple[str, str]]) -> str:
    """Build a regex of the default licence keywords plus all words from templates that have none."""
    unmatched_texts = (
        text for _, text in templates if not re.search(_LICENSE_KEYWORD_PATTERN, text)
    )
    extra_keywords = sorted(
        {word for text in unmatched_texts for word in re.findall(r"\w+", text)}
    )
    return "|".join(
        [_LICENSE_KEYWORD_PATTERN, *(f"(?u:{word})" for word in extra_keywords)]
    )


def _extract_notice(text: Column, keyword_pattern: str) -> Column:
    paragraphs = F.filter(
        split(text, _PARAGRAPH_BREAK), lambda p: p.rlike(keyword_pattern)
    )
    return coalesce(array_join(paragraphs, "\n\n"), lit(""))


def _folder_key(segments: Column) -> Column:
    return concat(lit("/"), array_join(segments, "/"))


def _find_nearest_licenses(folders: DataFrame, license_files: DataFrame) -> DataFrame:
    """Return each ``folder`` with the ``grant`` of the nearest licence file in it or an ancestor."""
    sort_key = struct(
        -coalesce("grant.similarity", lit(0)), "grant.license_path", "grant"
    )
    licenses_df = _select_best_per_group(license_files, ["folder"], sort_key).select(
        "folder", "grant"
    )
    licenses_df = materialize(licenses_df.toDF("ancestor", "grant"), "grants")

    segments = array_remove(split("folder", "/"), "")
    depths = sequence(lit(0), size(segments))
    ancestor_keys = transform(
        depths, lambda depth: _folder_key(F.slice(segments, 1, depth))
    )
    ancestors_df = folders.filter(col("folder") != "").select(
        "folder", posexplode(ancestor_keys).alias("depth", "ancestor")
    )
    ancestor_licenses_df = salted_join(
        materialize(ancestors_df, "ancestors"), licenses_df, ["ancestor"], "folder"
    )
    return ancestor_licenses_df.groupBy("folder").agg(
        max_by("grant", "depth").alias("grant")
    )
