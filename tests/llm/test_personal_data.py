"""Tests for detecting plain and obfuscated PII. All addresses and numbers are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from traitforge.llm.deobfuscation import Deobfuscated
from traitforge.llm.personal_data import (
    find_personal_data,
    identifiers_in,
    mask_personal_data,
)

OBFUSCATED_CASES = [
    ("email", "jo.doe [at] example (dot) org"),
    ("email", "jo dot doe at mail dot example dot com"),
    ("email", "jo @ example . com"),
    ("email", "jо​hn＠ехаmple.com"),
    ("email", "ana arroba ejemplo punto com"),
    ("email", "jo at example dot es"),
    ("email", "jo [at] example [dot] museum"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("card", "4111 1111 1111 one one one one"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("phone", "plus vier neun drei null eins zwei fünf 5501"),
    ("phone", "Five five five zero one four two"),
    ("phone", "+١ ٢٠٢ ٥٥٥ ٠١٤٢"),
]
CLEAN_TEXTS = [
    "Look at the dot com bubble, or at example.com, at some point in time.",
    "Count one two three four five six seven eight, then stop at nine.",
    "Version 1.2.3 costs 1,299.00; someone phoned at 10.30.",
    "Обычный русский текст без адресов.",
]


def find_expected_base_spans(text):
    def count_digits(value):
        return len(re.findall("[0-9]", value))

    def passes_luhn(value):
        digits = enumerate(reversed(re.findall("[0-9]", value)))
        return (
            sum(sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in digits) % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= count_digits(value) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= count_digits(value) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_spans_match_reference_patterns_and_no_text_is_skipped(spark):
    rng = random.Random(16)
    plain_parts = "a|b.c|@|_|.|1.|25.|0256|4111 1111|+1| |-|(|😀|\n".split("|")
    obfuscated_parts = (
        "jo| at | dot |[at]|(.)| punto |com|one |two |neun-|plus |ｘ|１|.".split("|")
    )
    random_texts = [
        "".join(rng.choices(p, k=rng.randrange(20)))
        for p in [plain_parts, obfuscated_parts] * 3000
    ]
    texts = [
        *EDGE_CASE_TEXTS[:5],
        *[text for _, text in OBFUSCATED_CASES],
        "a@b.c_d@e.f",
        *random_texts,
    ]
    rows = collect_by_doc_id(find_personal_data(documents(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        spans = rows[doc_id].spans
        assert [span[:3] for span in spans if span.is_base] == find_expected_base_spans(
            text or ""
        )
        assert list(map(tuple, spans)) == identifiers_in(text or ""), text


@pytest.mark.parametrize(("kind", "disguised"), OBFUSCATED_CASES)
def test_obfuscated_identifiers_map_to_source_offsets(kind, disguised):
    prefix = "😀​ ｘ, two [dot] three: "
    spans = identifiers_in(f"{prefix}{disguised}, thanks")
    assert spans == [(kind, len(prefix), len(prefix) + len(disguised), False)]


@pytest.mark.parametrize("text", CLEAN_TEXTS)
def test_plain_prose_has_no_spans(text):
    assert identifiers_in(text) == []


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(["#", " ", "one", " dot ", "[at]", "​", "ｘ", "plus "]))
)
def test_unchanged_characters_map_to_source_offsets(parts):
    source = "".join(parts)
    deobfuscated = Deobfuscated(source)
    source_spans = [
        deobfuscated.source_span(*match.span())
        for match in re.finditer("#", deobfuscated.text)
    ]
    assert source_spans == [match.span() for match in re.finditer("#", source)]


def test_long_repetitive_input_is_scanned_in_linear_time():
    text = (
        f"{'a' * 200_000}@ {'7' * 200_000}.1.1.1 {'x at ' * 20_000}{'0' * 5000}1.2.3.4"
    )
    assert [span.kind for span in identifiers_in(text)] == ["ip"]


def test_masking_redacts_entire_obfuscated_identifier(spark):
    docs = documents(
        spark, enumerate(["mail jo [at] example.org now", CLEAN_TEXTS[0], None])
    )
    rows = collect_by_doc_id(mask_personal_data(docs))
    assert [rows[i].text for i in range(3)] == [
        "mail [REDACTED] now",
        CLEAN_TEXTS[0],
        None,
    ]
