"""Tests for license detection and directory inheritance. Files and copyright holders are fictional."""

import math
import textwrap
from collections import Counter

import pytest
import regex

from equipoise.llm.license_templates import TEMPLATES
from equipoise.llm.licenses import match_notices, scan_licenses
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import frame, collect_sorted_rows

FILES_SCHEMA = "path string, text string"


def get_license_text(license_id: str) -> str:
    return max(
        (
            text
            for template_license, text in TEMPLATES
            if template_license == license_id
        ),
        key=len,
    )


def make_source_with_header(text: str) -> str:
    lines = [
        "Copyright (c) 2020 Ann Example",
        "All rights reserved.",
        "",
        *textwrap.wrap(text, 60),
    ]
    return "".join(f"# {line}\n" for line in lines) + "\nimport sys\n"


def test_resolves_license_from_own_notice_or_nearest_license_file(spark):
    mit = ("MIT", "repo/LICENSE")
    apache = ("Apache-2.0", "repo/lib/COPYING.txt")
    unknown = ("NOASSERTION", "repo/vendor/LICENCE")
    long_text = f"{generate_text(2, 20_000)}\nLicensed under CC BY-NC 4.0."
    expected_by_file = {
        ("repo/LICENSE", f"MIT License\n\n{get_license_text('MIT')}"): mit,
        ("repo/a/b/c/deep.py", generate_text(1)): mit,
        ("/repo/./library//empty.py", ""): mit,
        ("repo/license.py", "Asks for a driving licence and a permission slip."): mit,
        ("repo/lib/COPYING.txt", get_license_text("Apache-2.0")): apache,
        ("repo/lib/LICENSE-MIT", get_license_text("MIT")): (
            "MIT",
            "repo/lib/LICENSE-MIT",
        ),
        ("repo/lib/x/null.py", None): apache,
        ("repo/lib/2.py", make_source_with_header(get_license_text("BSD-2-Clause"))): (
            "BSD-2-Clause",
            "repo/lib/2.py",
        ),
        ("repo/lib/3.py", make_source_with_header(get_license_text("BSD-3-Clause"))): (
            "BSD-3-Clause",
            "repo/lib/3.py",
        ),
        ("repo/gnu.c", make_source_with_header(get_license_text("LGPL-2.1"))): (
            "LGPL-2.1",
            "repo/gnu.c",
        ),
        ("repo/vendor/LICENCE", "Ask Ann first."): unknown,
        ("repo/vendor/v.c", "int v;"): unknown,
        ("long.txt", long_text): ("CC-BY-NC-4.0", "long.txt"),
        ("elsewhere/plain.txt", generate_text(3)): (None, None),
        (None, "// SPDX-License-Identifier: GPL-2.0"): ("GPL-2.0", None),
        (None, None): (None, None),
        ("", ""): (None, None),
    }
    rows = [(*file, i) for i, file in enumerate(expected_by_file)] * 2
    results = scan_licenses(
        with_conflicting_columns(frame(spark, rows, f"{FILES_SCHEMA}, number int"))
    ).collect()
    assert len(results) == len(rows)
    for file in results:
        assert (file.license, file.license_path) == list(expected_by_file.values())[
            file.number
        ]
        origin = "own" if file.license_path == file.path else "inherited"
        assert (file.origin, file.folder) == (file.license and origin, "extra")


def test_similarity_matches_reference_tf_idf_cosine(spark):
    templates = [
        ("A", "free free license 2.0"),
        ("A", "free use"),
        ("B", "strict license 3"),
    ]
    notices = ["Free license 2.0, truly free", "strict use of license", "license"]

    def count_terms(text: str) -> Counter:
        return Counter(regex.findall(r"[a-z]+|[0-9.]+", text.lower()))

    def vectorize(text: str) -> dict:
        license_counts = {
            t: len(
                {
                    license_id
                    for license_id, template in templates
                    if t in count_terms(template)
                }
            )
            or 1
            for t in count_terms(text)
        }
        idf = {term: 1 + math.log(2 / count) for term, count in license_counts.items()}
        tf_idf = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*tf_idf.values())
            for term, weight in tf_idf.items()
        }

    def cosine_similarity(left: str, right: str) -> float:
        return sum(
            weight * vectorize(right).get(term, 0)
            for term, weight in vectorize(left).items()
        )

    notices_df = frame(
        spark, list(zip(notices, notices)), "digest string, notice string"
    )
    matches = match_notices(notices_df, templates, min_similarity=0).collect()
    assert len(matches) == len(notices)
    for notice, license_id, similarity in matches:
        best_similarity, best_license = max(
            (cosine_similarity(notice, text), template_license)
            for template_license, text in templates
        )
        assert (license_id, similarity) == (
            best_license,
            pytest.approx(best_similarity),
        )


def test_every_template_matches_its_own_license(spark):
    rows = [
        (f"{license_id} {i}", " ".join(text.split()))
        for i, (license_id, text) in enumerate(TEMPLATES)
    ]
    matches_df = match_notices(
        frame(spark, rows, "digest string, notice string"), TEMPLATES, 0.99
    )
    assert collect_sorted_rows(matches_df, "digest", "license") == sorted(
        (key, key.split()[0]) for key, _ in rows
    )


def test_every_template_is_detected_in_source_and_license_files(spark):
    rows = [
        (f"{i}/{filename}", " ".join(text.split()), license_id)
        for i, (license_id, text) in enumerate(TEMPLATES)
        for filename in ("LICENSE", "notes.txt")
    ]
    result_df = scan_licenses(frame(spark, rows, f"{FILES_SCHEMA}, name string"))
    expected = sorted((path, license_id, "own") for path, _, license_id in rows)
    assert collect_sorted_rows(result_df, "path", "license", "origin") == expected


def test_custom_template_matches_without_standard_license_keywords(spark):
    files_df = frame(
        spark, [("a.txt", "Some notes\nFor internal use only.")], FILES_SCHEMA
    )
    result_df = scan_licenses(
        files_df, [("Internal", "Internal use only"), ("MIT", "the MIT License")]
    )
    assert collect_sorted_rows(result_df, "license", "origin") == [("Internal", "own")]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(frame(spark, [], FILES_SCHEMA)).isEmpty()
