"""Blend the scores of two models. Scores are joined by key, never by row position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitforge.operators.reshape import union_with_source
from traitforge.runtime import materialize

# Exponents for the first and second scores. They deliberately sum to less than 1.
BLEND_POWERS = (0.4, 0.5)


def count_key_mismatches(
    first_df: DataFrame, second_df: DataFrame, key: str
) -> dict[str, int]:
    """Count the keys that are ``only_in_first``, ``only_in_second``, or ``repeated`` on either side."""
    keys = union_with_source(
        {"first": first_df.select(key), "second": second_df.select(key)}, "side"
    )
    key_counts = keys.groupBy(key).agg(
        F.count_if(F.col("side") == "first").alias("in_first"),
        F.count_if(F.col("side") == "second").alias("in_second"),
    )
    mismatch_counts = key_counts.selectExpr(
        "count_if(in_second = 0) AS only_in_first",
        "count_if(in_first = 0) AS only_in_second",
        "count_if(in_first > 1 OR in_second > 1) AS repeated",
    )
    return mismatch_counts.first().asDict()


def geometric_blend(
    first_df: DataFrame,
    second_df: DataFrame,
    key: str,
    powers: tuple[float, float] = BLEND_POWERS,
) -> DataFrame:
    """Inner-join two DataFrames on ``key`` and blend their ``score`` columns as ``p1`` and ``p2``.

    ``p2_aligned`` is ``p2`` rescaled to the mean of ``p1``, so neither model dominates by scoring
    higher overall. ``score`` is ``p1 ** powers[0] * p2_aligned ** powers[1]`` and is not clipped.
    """
    joined = materialize(
        first_df.selectExpr(key, "score AS p1").join(
            second_df.selectExpr(key, "score AS p2"), key
        )
    )
    mean_ratio = joined.agg(F.try_divide(F.avg("p1"), F.avg("p2"))).first()[0]
    aligned = joined.withColumn(
        "p2_aligned", F.col("p2") * F.lit(mean_ratio).cast("double")
    )
    return aligned.withColumn(
        "score", F.pow("p1", powers[0]) * F.pow("p2_aligned", powers[1])
    )
