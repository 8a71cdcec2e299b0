"""Detect and mask personally identifiable information (PII).

A regular expression finds candidate spans, a validator checks their checksum or structure, and
context words raise or lower the score. Every pattern runs in time linear in the text length.
"""

import ipaddress
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from equipoise.llm.tasks import Columns, annotate
from equipoise.operators.common.frames import unique_column_name

MIN_SCORE = 0.5

_CHARS_BEFORE, _CHARS_AFTER = 48, 24
_SUPPORT, _DOUBT = 0.35, 0.2
# Context words suggesting that a number is not a personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy example invoice isbn order sample serial sku tracking version".split()
)
# Check letters of Spanish identity numbers (DNI), indexed by remainder.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
# Entropy threshold, in bits per character, that separates generated keys from placeholders.
_MIN_KEY_ENTROPY = 2.8


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``hint`` is a cheap prefilter pattern found in any text with a match. ``score`` is the base
    score of a validated match, and ``context`` lists the words that boost it.
    """

    kind: str
    pattern: str
    hint: str
    confirms: Callable[[str], bool]
    score: float
    context: str

    def spans(self, text: str) -> Iterator[Span]:
        """Yield a scored span for each leftmost non-overlapping match that passes validation."""
        context_words = self.context.split()
        for match in regex.finditer(self.pattern, text):
            if self.confirms(match[0]):
                start, end = match.span()
                before = text[max(0, start - _CHARS_BEFORE) : start]
                after = text[end : end + _CHARS_AFTER]
                nearby_words = set(re.findall(r"[^\W_]+", f"{before} {after}".lower()))
                score = self.score + _SUPPORT * (
                    not nearby_words.isdisjoint(context_words)
                )
                score -= _DOUBT * (not nearby_words.isdisjoint(_NEGATIVE_CONTEXT_WORDS))
                yield Span(self.kind, start, end, round(min(score, 1.0), 2))


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether the IBAN has a valid length and mod-97 checksum."""
    compact = iban.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _make_card_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda match: min_digits <= len(
        _extract_digits(match)
    ) <= max_digits and passes_luhn(_extract_digits(match))


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda match: min_digits <= len(_extract_digits(match)) <= max_digits


def _is_ipv4(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    try:
        return ipaddress.IPv6Address(match) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


def _is_ssn(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_dni(match: str) -> bool:
    return _DNI_LETTERS[int(_extract_digits(match)) % 23] == match[-1]


def _is_nir(match: str) -> bool:
    number, check_digits = divmod(int(_extract_digits(match)), 100)
    return 97 - number % 97 == check_digits


def _is_generated_key(match: str) -> bool:
    probs = [count / len(match) for count in Counter(match).values()]
    entropy = -sum(prob * math.log2(prob) for prob in probs)
    return 0 < len(_extract_digits(match)) < len(match) and entropy >= _MIN_KEY_ENTROPY


_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
)
_PHONE_CONTEXT_WORDS = (
    "call cell fax handy mobile móvil phone portable tel telefon teléfono téléphone"
)
_IP_CONTEXT_WORDS = "address client host ip ipv4 ipv6 login"

# The format alone identifies these kinds: context never lowers them below MIN_SCORE. The
# lookbehinds only avoid retries inside a run that has already failed; they do not affect matches.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        bool,
        0.8,
        "contact correo courriel email kontakt mail write",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"\.[0-9]",
        _is_ipv4,
        0.7,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]++)++",
        "[0-9]",
        _make_card_validator(16, 19),
        0.8,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+",
        _make_digit_count_validator(8, 15),
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
)

# Recognizers with a base score below MIN_SCORE need a context word to reach the threshold.
CONTEXTUAL_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b(?<! [A-Z]+)",
        "[0-9]",
        passes_mod_97,
        0.8,
        "account bank compte cuenta iban konto",
    ),
    Recognizer(
        "short_card",
        r"(?<![0-9][ -]?)[3-6](?:[ -]?[0-9]++)++",
        "[0-9]",
        _make_card_validator(13, 15),
        0.4,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[23][0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        ":",
        _is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "us_ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "[0-9]",
        _is_ssn,
        0.4,
        "security social ssn",
    ),
    Recognizer(
        "es_dni", r"\b[0-9]{8}-?[A-Z]\b", "[0-9]", _is_dni, 0.5, "dni documento nif"
    ),
    Recognizer(
        "fr_nir",
        r"\b[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}\b",
        "[0-9]",
        _is_nir,
        0.5,
        "insee nir sociale sécurité",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}\b",
        "[0-9]",
        _make_digit_count_validator(9, 12),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "credential",
        r"""(?:[=:] *+["']?|Bearer )\K[A-Za-z0-9][A-Za-z0-9_+/-]{19,}+(?:\.[\w-]++)*+={0,2}""",
        "[0-9]",
        _is_generated_key,
        0.4,
        "apikey auth authorization bearer clave clé key passwd password passwort secret token",
    ),
)


def find_pii_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans in a text, ordered by recognizer and then by start offset.

    Contextual spans fully covered by high-confidence spans are redundant and are dropped.
    """
    hints = {
        recognizer.hint
        for recognizer in HIGH_CONFIDENCE_RECOGNIZERS + CONTEXTUAL_RECOGNIZERS
    }
    matched_hints = {hint for hint in hints if re.search(hint, text)}

    def run_recognizers(recognizers: Sequence[Recognizer]) -> list[Span]:
        applicable = (
            recognizer for recognizer in recognizers if recognizer.hint in matched_hints
        )
        return [
            span
            for recognizer in applicable
            for span in recognizer.spans(text)
            if span.score >= min_score
        ]

    high_confidence_spans = run_recognizers(HIGH_CONFIDENCE_RECOGNIZERS)
    covered = _merge_spans(high_confidence_spans)

    def is_uncovered(span: Span) -> bool:
        idx = bisect_left(covered, span.end, key=lambda other: other.end)
        return idx == len(covered) or covered[idx].start > span.start

    return high_confidence_spans + list(
        filter(is_uncovered, run_recognizers(CONTEXTUAL_RECOGNIZERS))
    )


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``score`` of each PII match.

    Each text is scanned in full, and spans of different kinds may overlap. Null or empty texts have
    no spans. Rows are processed independently, without a shuffle, so other columns, duplicate rows
    and null ids are preserved. An existing ``spans`` column is replaced, and empty input produces
    no rows.
    """

    def scan_chunk(chunk: pa.RecordBatch) -> Columns:
        return {
            "spans": [
                find_pii_spans(text, min_score) for text in chunk["text"].to_pylist()
            ]
        }

    schema = (
        "spans array<struct<kind: string, start: bigint, end: bigint, score: double>>"
    )
    return annotate(docs, scan_chunk, schema)


def mask_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``.

    Detection is the same as in :func:`find_personal_data`. Overlapping spans are merged and use the
    first span's placeholder. Texts without PII, including nulls, and other columns are unchanged.
    """
    masked_col = unique_column_name("masked", docs)

    def mask_chunk(chunk: pa.RecordBatch) -> Columns:
        return {
            masked_col: [
                _mask_text(text, min_score) for text in chunk["text"].to_pylist()
            ]
        }

    annotated = annotate(docs, mask_chunk, f"{masked_col} string")
    return annotated.withColumn("text", coalesce(masked_col, "text")).drop(masked_col)


def _mask_text(text: str, min_score: float) -> str | None:
    """Return the masked text, or None if it has no PII, to avoid sending it back to the JVM."""
    parts, prev_end = [], 0
    for span in _merge_spans(find_pii_spans(text, min_score)):
        parts += [text[prev_end : span.start], f"[{span.kind.upper()}]"]
        prev_end = span.end
    return "".join([*parts, text[prev_end:]]) if parts else None


def _merge_spans(spans: list[Span]) -> list[Span]:
    merged = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged
