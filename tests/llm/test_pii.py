"""Tests for PII detection and masking. All addresses, numbers and keys are fake or published examples."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from equipoise.llm import pii, queries
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

CARD_NUMBER = "4111 1111 1111 1111"
FAKE_SECRET_KEYS = [
    "0123456789abcdef" * 2,
    "MadeUp0ForThis1Test2.only-3_x",
    "Made+Up0For/This1Test2==",
]
TEXT_FRAGMENTS = [
    *"a_.@+- ()0129é\n",
    "255",
    "256",
    "1.2.3",
    "b.c",
    "x@y.z",
    "4111",
    "555-0100",
    CARD_NUMBER,
]


def extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def is_luhn_valid(match: str) -> bool:
    weighted = "".join(
        str(d * (1 + i % 2)) for i, d in enumerate(reversed(extract_digits(match)))
    )
    return sum(extract_digits(weighted)) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 16 <= len(extract_digits(m)) <= 19 and is_luhn_valid(m),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(extract_digits(m)) <= 15),
}


def find_reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find_pii_matches(text: str) -> list[tuple]:
    return [
        (span.kind, text[span.start : span.end]) for span in pii.find_pii_spans(text)
    ]


@settings(deadline=None, max_examples=600)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_unambiguous_spans_match_reference_detectors_in_any_context(text):
    text = f"order {text}"
    assert [
        span[:3]
        for span in pii.find_pii_spans(text)
        if span.kind in REFERENCE_DETECTORS
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        ("card", CARD_NUMBER, "4111 1111 1111 1112"),
        ("iban", "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32"),
        ("iban", "DE89370400440532013000", "DE89370400440532013001"),
        ("iban", "BE68 5390 0754 7034", "BE68 5390 0754 7035"),
        ("es_dni", "12345678Z", "12345678A"),
        ("fr_nir", "2 55 08 14 168 025 38", "2 55 08 14 168 025 39"),
        ("ip", "192.0.2.001", "192.0.2.256"),
        ("ipv6", "2001:db8::8a2e:370:7334", "2024:10:30"),
    ],
)
def test_validators_accept_valid_and_reject_invalid_matches(kind, valid, invalid):
    assert (kind, valid) in find_pii_matches(f"\U0001d400 {valid} EUR.")
    assert kind not in dict(find_pii_matches(f"\U0001d400 {invalid} EUR."))


@pytest.mark.parametrize(
    ("kind", "word", "number"),
    [
        ("short_card", "Amex", "3782 822463 10005"),
        ("us_ssn", "SSN", "078-05-1120"),
        ("local_phone", "Téléphone", "(202) 555-0142"),
    ],
)
def test_ambiguous_number_requires_nearby_context_keyword(kind, word, number):
    assert (
        find_pii_matches(f"{word}: {number}")
        == find_pii_matches(f"{number} ({word})")
        == [(kind, number)]
    )
    assert (
        find_pii_matches(number)
        == find_pii_matches(f"{word}{' far' * 20} {number}")
        == []
    )


@pytest.mark.parametrize(
    "setting", ['api_key = "{}"', "PASSWORD={}", "Authorization: Bearer {}."]
)
@pytest.mark.parametrize("key", FAKE_SECRET_KEYS)
def test_high_entropy_secret_is_detected_only_in_credential_context(setting, key):
    assert find_pii_matches(setting.format(key)) == [("credential", key)]
    assert (
        find_pii_matches(f"commit: {key}")
        == find_pii_matches(setting.format("x" * 30 + "1"))
        == []
    )


def test_context_keyword_matches_inside_field_name():
    assert find_pii_matches("phone_number: (202) 555-0142") == [
        ("local_phone", "(202) 555-0142")
    ]


def test_context_raises_or_lowers_confidence_score():
    scores = [
        pii.find_pii_spans(f"{word} {CARD_NUMBER}")[0].score
        for word in ("invoice", "and", "visa")
    ]
    assert scores == [0.6, 0.8, 1.0]
    assert find_pii_matches("order 12345678Z") == []


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "0", "1 ", "1.", "a@", "+1", "1-", "AB12", "2001:", "= ", "key=a1"],
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    pii.find_pii_spans(unit * 60_000 + ".1.1.1 @ + :")
    assert time.process_time() - start_time < 5


def test_corpus_counts_and_digests_match_reference_detectors(spark, sample_market):
    texts = dict(read_corpus_rows(sample_market, "documents", "doc_id", "text"))
    rows = queries.personal_data(spark, sample_market).collect()
    assert len(rows) == len(texts) and any(row.n_card for row in rows)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)


def test_masking_replaces_only_pii_spans_and_preserves_edge_case_rows(spark):
    pii_row = (20, f"é ann@10.0.0.1, {CARD_NUMBER} or +1 (202) 555-0142.")
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*make_edge_case_rows(), pii_row])
    )
    masked_df = pii.mask_personal_data(docs_df)
    expected_df = make_documents_df(
        spark, [*make_edge_case_rows(), (20, "é [EMAIL], [CARD] or [PHONE].")]
    )
    assert masked_df.columns == docs_df.columns
    assert collect_sorted_rows(masked_df, "doc_id", "text") == collect_sorted_rows(
        expected_df, "doc_id", "text"
    )
    assert collect_sorted_rows(
        pii.find_personal_data(docs_df).filter("size(spans) > 0"), "doc_id"
    ) == [(20,)]


def test_empty_input_returns_no_rows(spark):
    assert pii.find_personal_data(make_documents_df(spark, [])).isEmpty()
