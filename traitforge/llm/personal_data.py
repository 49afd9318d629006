"""Detect plain and obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the original text to produce the base spans, then on the deobfuscated text.
Matches found only in the second pass are mapped back to offsets in the original text and added.

Each row is scanned independently and in full, with no shuffle, so duplicate rows and null ids each
get a result. Null text has no spans and stays null after masking. Masking preserves all other
columns regardless of name, and empty input produces no rows.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame

from traitforge.llm.deobfuscation import Deobfuscated, build_obfuscation_prefilter
from traitforge.llm.spans import mask_documents, scan_texts


class PiiSpan(NamedTuple):
    kind: str
    start: int
    end: int
    is_base: bool


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(found: str) -> bool:
    """Return whether the match has 16 to 19 digits and passes the Luhn check."""
    digits = [int(char) for char in reversed(found) if char.isdigit()]
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone_number(found: str) -> bool:
    return 8 <= sum(map(str.isdigit, found)) <= 15


# The pattern and validator for each kind of PII. The lookbehinds do not affect what matches; they
# stop the search from restarting at every character of a long run.
_DETECTORS: dict[str, tuple[re.Pattern | regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (re.compile(r"[0-9](?:[\x20-]?[0-9])++"), _is_card_number),
    "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone_number),
}
KINDS = tuple(_DETECTORS)

_DIGIT_RUN = re.compile("[0-9]{7,}")
_SEQUENTIAL_DIGITS = "01234567890 09876543210"
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, is_base: boolean>>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted in ``KINDS`` order, then by start."""
    spans = scan_texts(
        docs.sparkSession, identifiers_in, build_pii_prefilter(), _SPANS_SCHEMA
    )
    return docs.select("doc_id", spans.alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Mask every PII span, including its obfuscation, preserving all rows and columns."""
    return mask_documents(
        docs,
        lambda text: [span[1:3] for span in identifiers_in(text)],
        build_pii_prefilter(),
    )


def identifiers_in(text: str) -> list[PiiSpan]:
    """Return the PII spans in a single text."""
    base_spans = set(_detect_spans(text))
    deobfuscated = Deobfuscated(text)
    decoded_spans = (
        _detect_deobfuscated_spans(deobfuscated) if deobfuscated.text != text else []
    )
    spans = base_spans | {
        (kind, *deobfuscated.source_span(start, end))
        for kind, start, end in decoded_spans
    }
    pii_spans = [PiiSpan(*span, span in base_spans) for span in spans]
    return sorted(
        pii_spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def build_pii_prefilter() -> str:
    """Build an RE2 prefilter pattern that matches every text containing a PII span."""
    return f"[0-9@]|{build_obfuscation_prefilter()}"


def _detect_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, is_valid) in _DETECTORS.items():
        if kind != "email" or "@" in text:
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def _detect_deobfuscated_spans(
    deobfuscated: Deobfuscated,
) -> Iterator[tuple[str, int, int]]:
    """Yield the PII spans in deobfuscated text. A run of 7 to 15 spelled-out digits counts as a
    phone number even without a plus, unless it is sequential or has at most two distinct digits.
    """
    covered = set()
    for kind, start, end in _detect_spans(deobfuscated.text):
        covered.update(range(start, end))
        yield kind, start, end
    for match in _DIGIT_RUN.finditer(deobfuscated.text):
        digits, (start, end) = match[0], deobfuscated.source_span(*match.span())
        is_spelled_out = end - start >= 3 * len(digits) and match.start() not in covered
        if (
            is_spelled_out
            and len(digits) <= 15
            and digits not in _SEQUENTIAL_DIGITS
            and len(set(digits)) > 2
        ):
            yield "phone", *match.span()
