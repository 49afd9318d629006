"""Count categories per user and select which values of a column to encode as features.

Value lists are fitted once and reused, so training and scoring rows get the same feature
positions. Values are handled as strings, with numbers in plain decimal notation.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from traitforge.functions.aggregates import sample_std, total, value_range
from traitforge.functions.values import bind, typed_literal, position_in
from traitforge.operators.ordering import rank_rows
from traitforge.operators.reshape import column_name_at, melt, posexplode_columns
from traitforge.runtime import collect_bounded

ValueLists = dict[str, list[str]]

MAX_CATEGORIES = 20_000
# Up to this k, Spark keeps only the top k rows of each partition before a ranking window.
MAX_WINDOW_TOP_K = 1_000


def category_counts(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Count rows (``n_rows``) per key, ``attribute`` and non-null ``category``."""
    melted = df.select(
        *keys, posexplode_columns(attributes).alias("attribute", "category")
    )
    non_null = melted.filter(F.isnotnull("category"))
    counts = non_null.groupBy(*melted.columns).agg(F.count("*").alias("n_rows"))
    return counts.withColumn(
        "attribute", column_name_at(F.col("attribute"), attributes)
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (``n_rows``) per ``column_name`` and non-null ``value``."""
    return category_counts(df, [], columns).toDF("column_name", "value", "n_rows")


def repartition_by_key(
    counts: DataFrame, keys: Sequence[str], n_tasks: int | None = None
) -> DataFrame:
    """Repartition ``category_counts`` by key ahead of a per-key median or pivot.

    Uses ``n_tasks`` partitions or the default parallelism, since Spark would size partitions by
    their small byte size rather than compute cost. There are no hot keys, because a key has one
    row per category regardless of its event count. Counts already stored in ``n_tasks`` buckets
    on these keys are not shuffled.
    """
    return counts.repartition(
        n_tasks or counts.sparkSession.sparkContext.defaultParallelism, *keys
    )


def histogram_stats(
    counts: DataFrame, keys: Sequence[str], n_tasks: int | None = None
) -> DataFrame:
    """Compute summary statistics of ``category_counts`` per key and attribute.

    The median is taken from sorted rows, which is faster than Spark's built-in for many small groups.
    """
    sorted_window = Window.partitionBy(*keys, "attribute").orderBy("n_rows")
    full_window = sorted_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_offset = 2 * F.row_number().over(sorted_window) - F.count("*").over(
        full_window
    )
    flagged = repartition_by_key(counts, keys, n_tasks).withColumn(
        "is_middle", median_offset.between(0, 2)
    )
    return flagged.groupBy(*keys, "attribute").agg(
        F.avg("n_rows").alias("mean_count"),
        sample_std("n_rows").alias("std_count"),
        F.avg(F.when(F.col("is_middle"), F.col("n_rows"))).alias("median_count"),
        F.max("n_rows").alias("max_count"),
        F.min("n_rows").alias("min_count"),
        value_range("n_rows").alias("count_range"),
    )


def fit_categories(df: DataFrame, columns: Sequence[str]) -> ValueLists:
    """Return each column's distinct non-null values, in code point order."""
    return observed_categories(category_counts(df, [], columns), columns)


def observed_categories(counts: DataFrame, attributes: Sequence[str]) -> ValueLists:
    """Return the categories of each attribute in ``category_counts``, in code point order."""
    distinct = counts.select("attribute", "category").distinct()
    rows = collect_bounded(
        distinct, MAX_CATEGORIES, "categories; keep only the top values"
    )
    return _collect_value_lists(sorted(rows), attributes)


def value_sort_keys(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Build sort keys for melted values that order numbers numerically and strings by code point."""
    numeric_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    numeric_value = F.when(F.col("column_name").isin(numeric_cols), F.col("value"))
    numeric_keys = (
        [numeric_value.cast("double"), numeric_value.try_cast("decimal(38,0)")]
        if numeric_cols
        else []
    )
    return [*numeric_keys, F.col("value")]


def top_fraction(
    df: DataFrame, columns: Sequence[str], fraction: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Return the most frequent ``fraction`` of each column's distinct values, rounded down, with ranks."""
    order = [F.desc("n_rows"), *value_sort_keys(df, columns)]
    ranked = rank_rows(value_counts(df, columns), order, by=["column_name"])
    top_values = ranked.filter(
        F.col("rank") * fraction.denominator <= F.col("group_size") * fraction.numerator
    )
    return top_values.select("column_name", "rank", "value", "n_rows")


def top_k(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return each column's ``limits[column]`` most frequent values, breaking ties by ascending value."""
    return _select_top_k(
        value_counts(df, list(limits)), limits, value_sort_keys(df, list(limits))
    )


def shared_values(
    df: DataFrame, columns: Sequence[str], split: str = "split"
) -> DataFrame:
    """Return the values present in both splits, with their ``train_rows`` and ``test_rows`` counts."""
    melted = melt(df, [split], columns).filter(F.isnotnull("value"))
    counts = melted.groupBy("column_name", "value").agg(
        F.count_if(F.col(split) == "train").alias("train_rows"),
        F.count_if(F.col(split) == "test").alias("test_rows"),
    )
    return counts.filter("train_rows > 0 AND test_rows > 0")


def shared_top_k(
    df: DataFrame, limits: Mapping[str, int], split: str = "split"
) -> DataFrame:
    """Compute ``top_k`` on the test split, restricted to values that also occur in training."""
    shared = shared_values(df, list(limits), split).withColumnRenamed(
        "test_rows", "n_rows"
    )
    return _select_top_k(shared, limits, value_sort_keys(df, list(limits)))


def kept_values(top_values: DataFrame, limits: Mapping[str, int]) -> ValueLists:
    """Collect the result of ``top_k`` or ``shared_top_k`` into one list per column, in rank order."""
    ranked = top_values.select("rank", "column_name", "value")
    rows = collect_bounded(ranked, sum(limits.values()), "kept values")
    return _collect_value_lists(
        [(column, value) for _, column, value in sorted(rows)], list(limits)
    )


def topk_encoding(df: DataFrame, keys: Sequence[str], kept: ValueLists) -> DataFrame:
    """Count each ``kept`` value and an "other" bucket per key and column, with summary statistics.

    Nulls count toward the "other" bucket. The statistics cover non-empty buckets only.
    """
    melted = _melt_category_positions(df, keys, kept)
    bucket_counts = melted.groupBy(*melted.columns).agg(F.count("*").alias("n_rows"))
    other_count = total(F.when(F.col("position") == 0, F.col("n_rows")))
    return bucket_counts.groupBy(*keys, "column_name").agg(
        _dense_counts(kept).alias("kept_counts"),
        other_count.alias("other_count"),
        (other_count / F.sum("n_rows")).alias("other_share"),
        (1 - other_count / F.sum("n_rows")).alias("kept_share"),
        F.avg("n_rows").alias("mean_count"),
        F.max("n_rows").alias("max_count"),
        F.min("n_rows").alias("min_count"),
        value_range("n_rows").alias("count_range"),
    )


def counts_per_category(
    value: Column, categories: Sequence[str], condition: Column
) -> Column:
    """Aggregate rows matching ``condition`` into an array of counts, one per category.

    The result is null if the group has no non-null ``value``.
    """
    value_str = F.when(condition, value.cast("string"))
    counts = [F.count_if(value_str == category) for category in categories]
    return F.when(F.count(value) > 0, F.array(*counts).cast("array<bigint>"))


def _select_top_k(
    counts: DataFrame, limits: Mapping[str, int], tiebreakers: list[Column]
) -> DataFrame:
    order = [F.desc("n_rows"), *tiebreakers]
    max_k = max(limits.values())
    if max_k <= MAX_WINDOW_TOP_K:
        rank = F.row_number().over(Window.partitionBy("column_name").orderBy(*order))
        ranked = counts.withColumn("rank", rank).filter(F.col("rank") <= max_k)
    else:
        ranked = rank_rows(counts, order, by=["column_name"])
    limit = typed_literal(dict(limits), "map<string,int>")[F.col("column_name")]
    return ranked.filter(F.col("rank") <= limit).select(
        "column_name", "rank", "value", "n_rows"
    )


def _collect_value_lists(
    pairs: Sequence[tuple[str, str]], columns: Sequence[str]
) -> ValueLists:
    value_lists: ValueLists = {column: [] for column in columns}
    for column, value in pairs:
        value_lists[column].append(value)
    return value_lists


def _melt_category_positions(
    df: DataFrame, keys: Sequence[str], value_lists: ValueLists
) -> DataFrame:
    positions = {
        column: position_in(values, F.col(column))
        for column, values in value_lists.items()
    }
    return melt(
        df.withColumns(positions),
        keys,
        list(value_lists),
        value="position",
        value_type="int",
    )


def _dense_counts(value_lists: ValueLists) -> Column:
    lengths = typed_literal(
        {column: len(values) for column, values in value_lists.items()},
        "map<string,int>",
    )
    zeros = F.array_repeat(F.lit(0).cast("long"), lengths[F.col("column_name")])
    return bind(
        F.map_from_entries(F.collect_list(F.struct("position", "n_rows"))),
        lambda counts: F.transform(
            zeros, lambda zero, i: F.coalesce(counts[i + 1], zero)
        ),
    )
