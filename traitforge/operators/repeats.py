"""Find rare duplicates of a wide key without shuffling every key.

Only key hashes are counted. Duplicate hashes go into a size-bounded Bloom filter, and only rows
that pass it are compared on their full keys. False positives add work but never affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traitforge.operators.skew import SkewedFrame
from traitforge.runtime import materialize

# Hashes do not compress, so truncate them. At this length, about 0.1% of a billion keys collide.
DIGEST_BITS = 40
DIGESTS_PER_WORD = 4
MAX_FILTER_WORDS = 2**21
# Keys with more rows than this stay distributed across tasks, at the cost of two extra scans.
MAX_ROWS_TOGETHER = 200_000


def find_duplicate_rows(
    rows: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return the rows of a materialized table whose ``keys`` are all non-null and duplicated.

    Adds ``n_repeats``, the number of rows with the same keys, and ``is_first``, which flags the
    smallest ``id_column`` value among them.
    """
    digest = F.xxhash64(*keys).bitwiseAND(2**DIGEST_BITS - 1)
    hashed_df = rows.dropna(subset=list(keys)).withColumn("_digest", digest)
    digest_counts = hashed_df.groupBy("_digest").agg(F.count("*").alias("load"))
    duplicate_digests = materialize(digest_counts.filter("load > 1"))
    agg_exprs = {"n_repeats": F.count("*"), "_first": F.min(id_column)}
    group_keys = ["_digest", *keys]

    def count_with_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*group_keys)
        return df.withColumns(
            {name: expr.over(window) for name, expr in agg_exprs.items()}
        )

    def count_with_broadcast(df: DataFrame) -> DataFrame:
        totals = df.groupBy(*group_keys).agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
        return df.join(F.broadcast(totals), group_keys)

    hot_keys = duplicate_digests.filter(F.col("load") > MAX_ROWS_TOGETHER)
    candidates = SkewedFrame(
        _apply_bloom_filter(hashed_df, duplicate_digests), ["_digest"], hot_keys
    )
    duplicates = candidates.per_key(count_with_window, count_with_broadcast).filter(
        "n_repeats > 1"
    )
    is_first = F.col(id_column) == F.col("_first")
    return duplicates.select(*rows.columns, "n_repeats", is_first.alias("is_first"))


def _apply_bloom_filter(rows: DataFrame, digests: DataFrame) -> DataFrame:
    """Keep rows whose ``_digest`` is in ``digests``, plus a few false positives.

    Each digest sets two bits in a single word of the filter.
    """
    n_words = min(digests.count() // DIGESTS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index = F.expr(f"pmod(_digest >> 12, {n_words})")
    bitmask = F.expr(
        "shiftleft(1L, int(_digest & 63)) | shiftleft(1L, int((_digest >> 6) & 63))"
    )
    bloom_filter = digests.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "semi")
