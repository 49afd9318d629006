"""Tokenisation of app lists and other delimited text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of two or more Unicode letters, digits or underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def leading_token(text: Column, separator: str) -> Column:
    """Return the text before the first separator, or the whole string if there is none."""
    return F.substring_index(text, separator, 1)


def split_fields(text: Column, separator: str) -> Column:
    """Split on a literal separator, keeping empty fields; null input returns null."""
    return F.split(text, re.escape(separator))


def count_fields(text: Column, separator: str) -> Column:
    """Count the delimited fields, including empty ones; null input returns null."""
    return F.array_size(split_fields(text, separator))


def split_non_empty(text: Column, separator: str) -> Column:
    """Return the non-empty fields, unmodified and in order; null input returns an empty array."""
    return F.array_remove(split_fields(F.coalesce(text, F.lit("")), separator), "")


def word_tokens(text: Column) -> Column:
    """Extract lowercase word tokens in order; null input returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )
