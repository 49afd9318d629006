"""Cross-validation folds, holdout splits and class weights.

Rows are randomized by sorting on a seeded hash of the key. Split sizes are exact, and the same
seed and rows give the same split regardless of input order or partitioning.
"""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitforge.operators.ordering import rank_rows

SEED = 7


def stratified_folds(
    df: DataFrame,
    key: str,
    label: str,
    fold_counts: Mapping[str, int],
    seed: int | None = SEED,
) -> DataFrame:
    """Add a fold column per entry of ``fold_counts``, assigned round-robin within each label.

    Unlabelled rows get null. If ``seed`` is None, folds are assigned in key order.
    """
    ranked = rank_rows(df, _sort_keys(key, seed), by=[label])
    row_index = F.when(F.isnotnull(label), F.col("rank") - 1)
    fold_columns = [
        (row_index % n_folds).cast("int").alias(name)
        for name, n_folds in fold_counts.items()
    ]
    return ranked.select(*df.columns, *fold_columns)


def assign_holdout_roles(
    df: DataFrame,
    key: str,
    label: str,
    fraction: Fraction = Fraction(3, 10),
    seed: int = SEED,
) -> DataFrame:
    """Add ``role``: 'holdout' for ``fraction`` of the labelled rows (rounded up), 'fit' for the
    remaining labelled rows and 'test' for unlabelled rows.
    """
    is_held_out = (F.col("rank") - 1) * fraction.denominator < F.col(
        "group_size"
    ) * fraction.numerator
    role = F.when(F.isnull(label), "test").when(is_held_out, "holdout").otherwise("fit")
    return _rank_labelled(df, label, _sort_keys(key, seed)).select(
        *df.columns, role.alias("role")
    )


def assign_ordered_halves(df: DataFrame, key: str, label: str) -> DataFrame:
    """Add ``half``: 1 for the first half of labelled rows by key (rounded down), 2 for the rest."""
    is_second_half = F.when(F.isnotnull(label), F.col("rank") * 2 > F.col("group_size"))
    half = is_second_half.cast("int") + 1
    return _rank_labelled(df, label, [F.col(key)]).select(
        *df.columns, half.alias("half")
    )


def add_class_weights(df: DataFrame, label: str) -> DataFrame:
    """Add ``class_size`` and a ``weight`` that gives class 1 the same total weight as class 0."""
    is_negative = F.col(label) == 0
    is_positive = F.col(label) == 1
    n_negative, n_positive = df.agg(
        F.count_if(is_negative), F.count_if(is_positive)
    ).first()
    class_size = (
        F.when(is_negative, n_negative).when(is_positive, n_positive).cast("long")
    )
    weight = F.when(is_negative, 1.0).when(is_positive, n_negative / max(n_positive, 1))
    return df.withColumns({"class_size": class_size, "weight": weight})


def _sort_keys(key: str, seed: int | None) -> list[Column]:
    hash_keys = [] if seed is None else [F.xxhash64(F.lit(seed), key)]
    return [*hash_keys, F.col(key)]


def _rank_labelled(df: DataFrame, label: str, sort_keys: list[Column]) -> DataFrame:
    return rank_rows(
        df.withColumn("_labelled", F.isnotnull(label)), sort_keys, by=["_labelled"]
    )
