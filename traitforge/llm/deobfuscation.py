"""Identifier deobfuscation with offset mapping back to the source text.

Text passes through a chain of transducers: homoglyphs, at signs, spelled-out digits, dots and plus
signs. Each records its edits, so an output span can be mapped back to source offsets. All
lookaheads are bounded, which keeps the runtime linear in the length of the text.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

# Cyrillic, Greek and punctuation homoglyphs, mapped to the ASCII characters they resemble.
CONFUSABLES = {
    "аеіјорсѕухАВЕКМНОРСТХ": "aeijopcsyxABEKMHOPCTX",
    "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "aikvopuABEZHIKMNOPTYX",
    "。−": ".-",
}

# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
AT_NAMES = "at|arroba|arobase"
DOT_NAMES = "dot|punkt|point|punto"
# Top-level domains that mark the preceding plain words as an address. Common words such as "in",
# "it", "me" and "us" would cause false positives in prose, so they require bracketed obfuscation.
TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|mil|info|biz|dev|io|ai|co|eu"
    "|ar|au|br|ca|ch|cl|cn|cz|de|dk|es|fi|fr|gr|hu|ie|jp|kr|lu|mx|nl|nz|pe|pl|pt|ro|ru|ua|uk|uy|za"
)

_DIGITS = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_NAME = f"(?:{'|'.join(_DIGITS)})"
_MAX_FOLDED_CODE_POINT = 0x1FFFF


class Transducer(NamedTuple):
    """A rewrite rule that replaces each match of ``pattern`` with ``output(match)``."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


class Deobfuscated:
    """Deobfuscated text, with the edits needed to map spans back to the source."""

    def __init__(self, source: str):
        self.text, self._layers = source, []
        for transducer in _build_transducers():
            self._apply(transducer)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of ``text`` to the corresponding span of the source."""
        for edits in reversed(self._layers):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end

    def _apply(self, transducer: Transducer) -> None:
        edits = [_Edit(0, 0, 0, 0)]

        def replace_match(match: re.Match) -> str:
            replacement = transducer.output(match)
            start = edits[-1].end + match.start() - edits[-1].source_end
            edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        self.text = transducer.pattern.sub(replace_match, self.text)
        self._layers.append(edits)


def build_obfuscation_prefilter() -> str:
    """Build an RE2 prefilter for obfuscated identifiers that have no literal digit or at sign."""
    spelled_digit = rf"{_DIGIT_NAME}[^a-z]+(?:(?:{DOT_NAMES})[^a-z]+)?"
    word_pattern = rf"{_bracketed_pattern(AT_NAMES)}|{_bracketed_pattern(DOT_NAMES + '|[.]')}|(?:{spelled_digit}){{3}}"
    domain_pattern = rf" (?:{DOT_NAMES}|[.]) (?:{TOP_LEVEL_DOMAINS})"
    return f"{_build_homoglyph_char_class()}|(?i:{word_pattern}|{domain_pattern})"


def _get_source_span(edits: list[_Edit], position: int) -> tuple[int, int]:
    """Return the input span that produced the output character at ``position``."""
    edit = edits[bisect_right(edits, position, key=lambda edit: edit.start) - 1]
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = edit.source_end + position - edit.end
    return source_position, source_position + 1


def _bracketed_pattern(alternatives: str) -> str:
    return rf" ?[\[({{<] ?(?:{alternatives}) ?[\])}}>] ?"


@cache
def _build_transducers() -> list[Transducer]:
    bracketed_dot = _bracketed_pattern(f"{DOT_NAMES}|[.]")
    obfuscated_dot = f"(?:{bracketed_dot}| (?:{DOT_NAMES}|[.]) )"
    label = "[a-z0-9-]{1,63}+"
    tld = rf"(?:{TOP_LEVEL_DOMAINS})\b"
    labels = rf"(?:{label}(?:{obfuscated_dot}|\.)){{0,6}}"
    # A bare "at" is also a common word, so match it only before an obfuscated domain.
    at_pattern = (
        rf"{_bracketed_pattern(AT_NAMES + '|@')}| @ (?={labels}{tld})"
        rf"| (?:{AT_NAMES}) (?!(?:the|a) )(?={labels}{label}{obfuscated_dot}{tld})"
    )
    dot_pattern = rf"{bracketed_dot}| dot |(?<=[0-9]){obfuscated_dot}(?=[0-9])|{obfuscated_dot}(?={labels}{tld})"
    alnum = r"[^\W_]"
    digit_pattern = (
        rf"(?u:(?<!{alnum}))({_DIGIT_NAME})(?u:(?!{alnum}))(?:[ -](?={_DIGIT_NAME}\b))?"
    )
    rules = {
        at_pattern: lambda _: "@",
        digit_pattern: lambda match: _DIGITS[match[1].lower()],
        dot_pattern: lambda _: ".",
        r"\bplus ?(?=[0-9])": lambda _: "+",
    }
    return [
        Transducer(
            re.compile(_build_homoglyph_char_class()),
            lambda match: _build_homoglyph_map()[match[0]],
        ),
        *[
            Transducer(re.compile(pattern, re.IGNORECASE | re.ASCII), repl)
            for pattern, repl in rules.items()
        ],
    ]


@cache
def _build_homoglyph_map() -> dict[str, str]:
    """Map homoglyphs, styled letters and Unicode digits, dashes and spaces to ASCII.
    Invisible format characters map to the empty string."""
    ascii_map = {}
    for char in map(chr, range(0x80, _MAX_FOLDED_CODE_POINT + 1)):
        category = unicodedata.category(char)
        normalized = unicodedata.normalize("NFKC", char)
        if category == "Nd":
            ascii_map[char] = str(unicodedata.decimal(char))
        elif category in ("Cf", "Pd"):
            ascii_map[char] = "" if category == "Cf" else "-"
        elif normalized.isascii() and len(normalized) == 1:
            ascii_map[char] = normalized
    for homoglyphs, ascii_chars in CONFUSABLES.items():
        ascii_map.update(zip(homoglyphs, ascii_chars, strict=True))
    return ascii_map


def _build_homoglyph_char_class() -> str:
    code_points = set(map(ord, _build_homoglyph_map()))
    starts, ends = (
        sorted(code for code in code_points if code + step not in code_points)
        for step in (-1, 1)
    )
    return (
        f"[{''.join(f'{chr(start)}-{chr(end)}' for start, end in zip(starts, ends))}]"
    )
