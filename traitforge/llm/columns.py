"""Column expressions and literal tables shared by the corpus operators."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.functions.values import typed_literal

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, so Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def matches(text: Column, pattern: str) -> Column:
    """Extract all non-overlapping matches of a pattern, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_words(text: Column) -> Column:
    """Split text into ``WORD`` matches. Splitting on one literal character is faster than matching."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def count_matches(text: Column, pattern: str) -> Column:
    """Count the non-overlapping matches of a pattern."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so results do not depend on the Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def literal_table(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    """Build a DataFrame from literals in the query plan, so executors need no Python worker."""
    records_array = typed_literal(list(records), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(records_array))
