"""Measure feature distribution drift between the train and test splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitforge.functions.aggregates import total
from traitforge.operators.features import FEATURES, FeatureTable
from traitforge.operators.ordering import running_totals
from traitforge.runtime import materialize, create_small_table

SPLITS = ("train", "test")


def compare_splits(
    table: FeatureTable, undefined: float, split: str = "split"
) -> DataFrame:
    """Compute the row count, ``undefined`` count and mean of defined values per feature and split.

    ``ks_distance`` is the exact two-sample Kolmogorov-Smirnov statistic, including ``undefined``
    values; it is null if either split is empty. Rows from other splits are ignored.

    Counts are pre-aggregated before the shuffle, so even a feature's most frequent value takes
    only one row. Running totals for high-cardinality features are computed in value ranges.
    """
    df = table.rows.filter(F.col(split).isin(*SPLITS))
    melted = df.select(split, F.posexplode(FEATURES).alias("feature_no", "value"))
    counts = melted.groupBy("feature_no", "value").agg(
        *[F.count_if(F.col(split) == name).alias(name) for name in SPLITS]
    )
    count_cols = {name: F.col(name) for name in SPLITS}
    cumulative_counts = running_totals(
        materialize(counts), ["value"], count_cols, by=["feature_no"]
    )

    is_undefined = F.col("value") == undefined
    train_cdf, test_cdf = (
        F.try_divide(f"cum_{name}", f"total_{name}") for name in SPLITS
    )
    count_exprs = {f"n_{name}": F.sum(name) for name in SPLITS}
    count_exprs |= {
        f"{name}_undefined": total(F.when(is_undefined, F.col(name))) for name in SPLITS
    }
    metric_exprs = {
        f"{name}_mean": _mean(F.when(~is_undefined, F.col(name))) for name in SPLITS
    }
    metric_exprs["ks_distance"] = F.max(F.abs(train_cdf - test_cdf))
    stats = cumulative_counts.groupBy("feature_no").agg(
        *[expr.alias(name) for name, expr in (count_exprs | metric_exprs).items()]
    )
    feature_names = create_small_table(
        df.sparkSession, enumerate(table.names), "feature_no int, feature string"
    )
    report = feature_names.join(stats, "feature_no", "left").fillna(
        0, list(count_exprs)
    )
    return report.select("feature", *count_exprs, *metric_exprs)


def _mean(n_rows: Column) -> Column:
    return F.try_divide(F.sum(F.col("value") * n_rows), F.sum(n_rows))
