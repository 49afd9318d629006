"""Detect secrets: fixed patterns, and hard-to-guess values in credential contexts.

The base kinds ``assign``, ``access`` and ``hex`` are always reported. In addition, the guessing
entropy of each value in a credential context is estimated from its minimum-cost segmentation.
Placeholders and common words score low and are ignored; stronger values are reported as
``password``, and the strongest as ``key``. The dictionary of common words is learned from the
corpus, in whatever languages it contains, but never from the credentials themselves, so a password
scores the same however many documents leak it.

Each row is scanned independently and in full, regardless of length, so duplicate rows and null ids
each get a result. Null text has no spans and stays null after masking. Masking preserves all other
columns regardless of name, and empty input produces no rows.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitforge.llm.columns import matches
from traitforge.llm.guessing import PasswordStrengthEstimator
from traitforge.llm.spans import mask_documents, mask_ranges, scan_texts
from traitforge.operators.ordering import rank_rows
from traitforge.runtime import materialize

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "password", "key")

# Any single dictionary word, even when capitalised, scores below the password threshold.
DICTIONARY_WORDS = 30_000
PASSWORD_BITS = 19
KEY_BITS = 64
MIN_VALUE_LENGTH = 6

_IGNORE_CASE_FLAGS = re.IGNORECASE | re.ASCII
_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    _IGNORE_CASE_FLAGS,
)
_KEY_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}

# Keywords that indicate a credential, in English, German, French and Spanish.
_CREDENTIAL_NAMES = (
    "password|passwd|passphrase|passcode|pwd|_pass|secret|token|credentials?"
    "|(?:api|access|private|secret)[_ -]?key|passwort|kennwort|mot de passe|contraseña"
)
# An unquoted value must not be followed by a bracket, which rules out calls and indexing in code.
_UNQUOTED_VALUE = r"""([^\s"'`,;()<>\[\]{}]++)(?![(\[{])"""
_QUOTED_VALUE = r"""["'`]([^\s"'`<>\[\]{}]++)["'`]"""
_VALUE = f"(?:{_QUOTED_VALUE}|{_UNQUOTED_VALUE})"
# In prose, an unquoted value must contain a digit.
_PROSE_VALUE = rf"(?:{_QUOTED_VALUE}|(?=[^\s0-9]*+[0-9]){_UNQUOTED_VALUE})"
_CONTEXT_PATTERNS = [
    re.compile(pattern, _IGNORE_CASE_FLAGS)
    for pattern in (
        rf"""(?:{_CREDENTIAL_NAMES})["']?[ \t]*+(?:=>|:=|[:=])[ \t]*+{_VALUE}""",
        rf"(?:{_CREDENTIAL_NAMES}) (?:is|was|ist|est|es):? {_PROSE_VALUE}",
        rf"--(?:{_CREDENTIAL_NAMES}) {_VALUE}",
        rf"bearer {_PROSE_VALUE}",
        rf"identified by {_QUOTED_VALUE}",
        r"://[^\s/:@]*+:([^\s/@<>\[\]{}]++)@",
    )
]
_PREFILTER_PATTERN = rf"(?i:{_CREDENTIAL_NAMES}|bearer |identified by )|://[^\s/:@]*:|AKIA|[0-9a-f]{{24}}"

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, is_base: boolean, value_start: int, "
    "guess_bits: double>>"
)


class SecretSpan(NamedTuple):
    """A detected secret. An assignment's name is at ``start`` and its value at ``value_start``."""

    kind: str
    start: int
    end: int
    is_base: bool
    value_start: int
    guess_bits: float | None = None


def find_common_words(docs: DataFrame, max_words: int = DICTIONARY_WORDS) -> list[str]:
    """Return the top lowercased words of 3 to 24 letters, by descending document frequency.

    Occurrences as a credential value are not counted.
    """

    def strip_credentials(text: str) -> str | None:
        spans = _find_credential_spans(text)
        return mask_ranges(text, spans, mask=" ") if spans else None

    redacted_text = F.coalesce(
        scan_texts(docs.sparkSession, strip_credentials, _PREFILTER_PATTERN, "string"),
        "text",
    )
    words = F.array_distinct(matches(F.lower(redacted_text), r"[a-z\p{L}]{3,}"))
    doc_words = docs.select(F.explode_outer(words).alias("word")).filter(
        F.length("word") <= 24
    )
    # A plain top-k would send max_words rows from every task to a single node.
    doc_frequencies = materialize(
        doc_words.groupBy("word").count().filter("count > 1"), release_shuffles=True
    )
    ranked = rank_rows(doc_frequencies, [F.desc("count"), "word"])
    top_words = ranked.filter(F.col("rank") <= max_words).select("rank", "word")
    return [word for _, word in sorted(top_words.collect())]


def find_secrets(docs: DataFrame, common_words: Sequence[str]) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start, then ``KINDS`` order."""
    spark = docs.sparkSession
    estimator = spark.sparkContext.broadcast(PasswordStrengthEstimator(common_words))
    spans = scan_texts(
        spark,
        lambda text: find_secrets_in_text(text, estimator.value),
        _PREFILTER_PATTERN,
        _SPANS_SCHEMA,
    )
    return docs.select("doc_id", spans.alias("spans"))


def mask_secrets(docs: DataFrame, common_words: Sequence[str]) -> DataFrame:
    """Mask the value of every secret, preserving all rows and columns."""
    estimator = docs.sparkSession.sparkContext.broadcast(
        PasswordStrengthEstimator(common_words)
    )

    def find_value_spans(text: str) -> list[tuple[int, int]]:
        return [
            (secret.value_start, secret.end)
            for secret in find_secrets_in_text(text, estimator.value)
        ]

    return mask_documents(docs, find_value_spans, _PREFILTER_PATTERN)


def find_secrets_in_text(
    text: str, estimator: PasswordStrengthEstimator
) -> list[SecretSpan]:
    """Return the secret spans in a single text."""
    secrets = list(_find_base_secrets(text))
    max_end = 0
    for start, end in sorted(
        _find_credential_spans(text), key=lambda span: (span[0], -span[1])
    ):
        # Trailing full stops are punctuation. A nested value is scored as part of the outer one.
        value = text[start:end].rstrip(".") if end > max_end else ""
        max_end = max(max_end, end)
        if (
            len(value) >= MIN_VALUE_LENGTH
            and (bits := estimator.bits(value)) >= PASSWORD_BITS
        ):
            kind = "key" if bits >= KEY_BITS else "password"
            secrets.append(
                SecretSpan(kind, start, start + len(value), False, start, bits)
            )
    return sorted(secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind)))


def _find_credential_spans(text: str) -> set[tuple[int, int]]:
    patterns = _ASSIGNMENT_PATTERN, *_CONTEXT_PATTERNS
    return {
        match.span(match.lastindex)
        for pattern in patterns
        for match in pattern.finditer(text)
    }


def _find_base_secrets(text: str) -> Iterator[SecretSpan]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[2]) >= MIN_VALUE_LENGTH:
            yield SecretSpan("assign", *match.span(), True, match.start(2))
    for kind, pattern in _KEY_PATTERNS.items():
        for match in pattern.finditer(text):
            yield SecretSpan(kind, *match.span(), True, match.start())
