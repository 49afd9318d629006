"""Password strength estimation by minimum-cost segmentation, based on zxcvbn (Wheeler, 2016).

A value is segmented into words, dates, repeats, keyboard walks and brute-force spans. Costs are in
bits (log2 of the number of guesses), so they are additive and dynamic programming finds the
minimum-cost segmentation in time linear in the value's length.
"""

import math
import re
from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

# Common passwords and placeholders that an attacker would try first, in order of likelihood.
COMMON_PASSWORDS = """
    password your here 123456 qwerty admin secret token key api test example changeme welcome
    letmein default none null true false user root pass login master dummy sample placeholder
    redacted hidden required iloveyou monkey dragon football baseball sunshine princess shadow
""".split()

# US keyboard layout, unshifted and shifted. Each row starts half a key further right.
KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEYBOARD = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")

# Leetspeak characters and the letters they replace.
LEET_SUBSTITUTIONS = {
    "4": "a",
    "@": "a",
    "3": "e",
    "1": "i",
    "0": "o",
    "5": "s",
    "$": "s",
    "7": "t",
}
WORD_SEPARATORS = ("_", "-")

# Per-segment cost of choosing one of the five pattern types.
SEGMENT_BITS = math.log2(5)
MIN_WALK, MAX_WALK, MAX_REPEAT_UNIT = 3, 32, 16
N_YEARS = 200

_KEY_POSITIONS = {
    key: (row, 2 * column + row)
    for layout in (KEYBOARD, SHIFTED_KEYBOARD)
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}

_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DATE_PATTERNS = [
    re.compile(rf"{first}([-./_]?){second}\1{third}")
    for year in (_YEAR, "[0-9]{2}")
    for first, second, third in (
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
        (year, _MONTH, _DAY),
    )
]
_YEAR_PATTERN = re.compile(_YEAR)


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


class PasswordStrengthEstimator:
    """Estimates strength against a dictionary of common passwords, then ``words``, most likely first.

    To keep the runtime linear, a walk longer than ``max_walk`` keys is scored as several walks, and
    a repeated unit longer than ``max_unit`` characters is scored separately at each occurrence.
    These limits can only raise the estimate, so they never cause a secret to be missed.
    """

    def __init__(
        self,
        words: Sequence[str] = (),
        max_walk: int = MAX_WALK,
        max_unit: int = MAX_REPEAT_UNIT,
    ):
        self._max_walk = max_walk
        self._max_unit = max_unit
        ranked_words = dict.fromkeys([*COMMON_PASSWORDS, *words])
        self._word_bits = {
            word: math.log2(rank) for rank, word in enumerate(ranked_words, 1)
        }
        self._prefixes = {
            word[:end] for word in ranked_words for end in range(1, len(word) + 1)
        }

    def bits(self, value: str) -> float:
        """Return the total bits of the minimum-cost segmentation."""
        return sum(segment.bits + SEGMENT_BITS for segment in self.segments(value))

    def segments(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of a value, from left to right."""
        costs = [0.0] + [math.inf] * len(value)
        backpointers = [None] * (len(value) + 1)

        def update_best_path(segment: Segment) -> None:
            cost = costs[segment.start] + SEGMENT_BITS + segment.bits
            if cost < costs[segment.end]:
                costs[segment.end], backpointers[segment.end] = cost, segment

        # Only the lowest-cost brute-force span ending at each position needs to be extended.
        span_start, span_bits = 0, 0.0
        for start, matches in enumerate(self.matches(value)):
            if costs[start] < costs[span_start] + span_bits:
                span_start, span_bits = start, 0.0
            span_bits += character_bits(value[start])
            for segment in *matches, Segment(
                "brute_force", span_start, start + 1, span_bits
            ):
                update_best_path(segment)

        path, end = [], len(value)
        while end:
            path.append(backpointers[end])
            end = backpointers[end].start
        return path[::-1]

    def matches(self, value: str) -> Iterator[list[Segment]]:
        """Yield the word, date, repeat and walk matches that start at each position."""
        run_ends = [0] * (self._max_unit + 1)
        unit_bits = {}
        for start in range(len(value)):
            candidates = [*self._words(value, start), *_match_dates(value, start)]
            candidates += _match_sequences(value, start, self._max_walk)
            for unit, count in _match_repeats(value, start, run_ends):
                if unit not in unit_bits:
                    unit_bits[unit] = self.bits(unit) - SEGMENT_BITS
                end = start + count * len(unit)
                candidates.append(
                    Segment("repeat", start, end, unit_bits[unit] + math.log2(count))
                )
            yield candidates

    def _words(self, value: str, start: int) -> Iterator[Segment]:
        """Yield dictionary matches at ``start``. Each uppercase letter, leet substitution and
        trailing separator adds one bit; an all-caps word counts as one uppercase letter.
        """
        for substitutions in {}, LEET_SUBSTITUTIONS:
            word = ""
            for end in range(start + 1, len(value) + 1):
                word += substitutions.get(value[end - 1], value[end - 1].lower())
                if word not in self._prefixes:
                    break
                if word in self._word_bits:
                    raw_word = value[start:end]
                    n_uppercase = (
                        1 if raw_word.isupper() else sum(map(str.isupper, raw_word))
                    )
                    n_changes = n_uppercase + sum(
                        char in substitutions for char in raw_word
                    )
                    bits = self._word_bits[word] + n_changes
                    yield Segment("word", start, end, bits)
                    if value[end : end + 1] in WORD_SEPARATORS:
                        yield Segment("word", start, end + 1, bits + 1)


def character_bits(char: str) -> float:
    """Return the bits to brute-force a character's class: digits, single-case letters or symbols."""
    return math.log2(10 if char.isdigit() else 26 if char.isalpha() else 33)


def _match_dates(value: str, start: int) -> Iterator[Segment]:
    if not value[start].isdigit():
        return
    if year_match := _YEAR_PATTERN.match(value, start):
        yield Segment("date", start, year_match.end(), math.log2(N_YEARS))
    for pattern in _DATE_PATTERNS:
        if date_match := pattern.match(value, start):
            yield Segment(
                "date",
                start,
                date_match.end(),
                math.log2(365 * N_YEARS) + 2 * len(date_match[1]),
            )


def _match_sequences(value: str, start: int, max_walk: int) -> Iterator[Segment]:
    """Yield keyboard walks and alphabetic sequences, scored by first key, length and turns."""
    for step_fn in _key_step, _letter_step:
        bits = math.log2(len(_KEY_POSITIONS))
        direction = None
        for end in range(start + 2, min(len(value), start + max_walk) + 1):
            step = step_fn(value[end - 2], value[end - 1])
            if step is None:
                break
            bits += math.log2(len(_ADJACENT_KEY_OFFSETS)) * (step != direction)
            direction = step
            if end - start >= MIN_WALK:
                yield Segment("walk", start, end, bits + math.log2(end - start))


def _key_step(first: str, second: str) -> tuple[int, int] | None:
    if first not in _KEY_POSITIONS or second not in _KEY_POSITIONS:
        return None
    (row, column), (next_row, next_column) = (
        _KEY_POSITIONS[first],
        _KEY_POSITIONS[second],
    )
    step = next_row - row, next_column - column
    return step if step in _ADJACENT_KEY_OFFSETS else None


def _letter_step(first: str, second: str) -> int | None:
    pair = min(first + second, second + first)
    return (
        ord(second) - ord(first)
        if pair in ascii_lowercase or pair in ascii_uppercase
        else None
    )


def _match_repeats(
    value: str, start: int, run_ends: list[int]
) -> Iterator[tuple[str, int]]:
    """Yield each unit that repeats from ``start``, with its repeat count.

    ``run_ends`` caches the end of the periodic run for each unit length, so runs are scanned once.
    """
    for length in range(1, min(len(run_ends) - 1, (len(value) - start) // 2) + 1):
        end = max(run_ends[length], start + length)
        while end < len(value) and value[end] == value[end - length]:
            end += 1
        run_ends[length] = end
        if end - start >= 2 * length:
            yield value[start : start + length], (end - start) // length
