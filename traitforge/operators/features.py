"""Assemble feature groups into one row per user.

Features are held in a single array column with a separate list of names. This keeps query plans
small even with a thousand features. Named columns are only created on output.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitforge.functions.values import bind, typed_literal
from traitforge.operators.dealing import Buckets
from traitforge.runtime import materialize, create_small_table

FEATURES = "features"


@dataclass(frozen=True)
class FeatureTable:
    """A DataFrame with a ``features`` array of doubles, and the feature name for each index."""

    rows: DataFrame
    names: Sequence[str]

    def __post_init__(self) -> None:
        counts = Counter(name.lower() for name in self.names)
        duplicates = sorted(name for name, count in counts.items() if count > 1)
        if duplicates:
            raise ValueError(f"Feature names are not unique: {', '.join(duplicates)}.")

    @property
    def other_columns(self) -> list[str]:
        return [column for column in self.rows.columns if column != FEATURES]

    def prefixed(self, prefix: str) -> "FeatureTable":
        return FeatureTable(self.rows, [f"{prefix}_{name}" for name in self.names])

    def stored(self, buckets: Buckets | None = None) -> "FeatureTable":
        """Materialize the features to shared storage, bucketed by ``buckets`` if given."""
        df = (
            buckets.store(buckets.deal(self.rows))
            if buckets
            else materialize(self.rows)
        )
        return FeatureTable(df, self.names)

    def wide(self, value_type: str = "double") -> DataFrame:
        """Convert to wide format, with one named column per feature."""
        exprs = [
            f"{value_type}({FEATURES}[{i}]) AS `{name}`"
            for i, name in enumerate(self.names)
        ]
        return self.rows.selectExpr(*self.other_columns, *exprs)

    def long(self) -> DataFrame:
        """Convert to long format, with one ``feature`` and ``feature_value`` per row."""
        exploded = F.posexplode(FEATURES).alias("feature", "feature_value")
        name = typed_literal(list(self.names), "array<string>")[F.col("feature")]
        return self.rows.select(*self.other_columns, exploded).withColumn(
            "feature", name
        )


def from_columns(df: DataFrame, keys: Sequence[str]) -> FeatureTable:
    """Build a feature table from all non-key columns."""
    names = [column for column in df.columns if column not in keys]
    values_sql = ", ".join(f"double(`{name}`)" for name in names)
    return FeatureTable(
        df.selectExpr(*keys, f"array({values_sql}) AS {FEATURES}"), names
    )


def pivot_features(
    df: DataFrame,
    keys: Sequence[str],
    pivot_columns: Sequence[str],
    pivot_values: Sequence[str | tuple[str, ...]],
    name_templates: Mapping[str, str],
) -> FeatureTable:
    """Pivot on ``pivot_columns``. Input rows must be unique per key and pivot value.

    ``name_templates`` maps each metric column to a feature name template, which is formatted with
    the pivot value. Pivot values missing for a key produce nulls, and unlisted ones are dropped.
    """
    pivot_values = [
        (value,) if isinstance(value, str) else value for value in pivot_values
    ]
    feature_names = {
        value: [
            template.format(*map(safe_name, value))
            for template in name_templates.values()
        ]
        for value in pivot_values
    }
    feature_values = F.array(
        *[F.col(column).cast("double") for column in name_templates]
    )
    return pivot_array_features(df, keys, pivot_columns, feature_names, feature_values)


def pivot_array_features(
    df: DataFrame,
    keys: Sequence[str],
    pivot_columns: Sequence[str],
    feature_names: Mapping[tuple[str, ...], Sequence[str]],
    feature_values: Column,
) -> FeatureTable:
    """Pivot an array column like ``pivot_features``, given the feature names per pivot value."""
    slot_lookup = create_small_table(
        df.sparkSession,
        [(i, *pivot_value) for i, pivot_value in enumerate(feature_names)],
        ", ".join(["slot_no int", *[f"{column} string" for column in pivot_columns]]),
    )
    entries_df = (
        df.join(F.broadcast(slot_lookup), list(pivot_columns))
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("slot_no", feature_values)).alias("entries"))
    )
    defaults = typed_literal(
        [[None] * len(names) for names in feature_names.values()],
        "array<array<double>>",
    )
    features = bind(
        F.map_from_entries("entries"),
        lambda slot_map: F.transform(
            defaults, lambda default, i: F.coalesce(slot_map[i], default)
        ),
    )
    all_names = [name for names in feature_names.values() for name in names]
    return FeatureTable(
        entries_df.select(*keys, F.flatten(features).alias(FEATURES)), all_names
    )


def assemble_features(
    spine: DataFrame,
    tables: Sequence[FeatureTable],
    fill: float | None = None,
    buckets: Buckets | None = None,
) -> FeatureTable:
    """Left join each feature table to the spine, using its non-feature columns as join keys.

    Tables already stored with the given ``buckets`` are joined without a shuffle.
    """
    # Rows get about 1000x wider here, so the spine's original partition count is too low.
    parallelism = spine.sparkSession.sparkContext.defaultParallelism
    df = (buckets or Buckets(tables[0].other_columns, parallelism)).deal(spine)
    for i, table in enumerate(tables):
        renamed = table.rows.withColumnRenamed(FEATURES, f"_block{i}")
        df = df.join(
            renamed.hint("merge") if buckets else renamed, table.other_columns, "left"
        )
    return _concat_features(df, spine.columns, tables, fill)


def outer_join_features(tables: Sequence[FeatureTable]) -> FeatureTable:
    """Full outer join feature tables that share the same key columns."""
    keys = tables[0].other_columns
    df = tables[0].rows.withColumnRenamed(FEATURES, "_block0")
    for i, table in enumerate(tables[1:], start=1):
        df = df.join(table.rows.withColumnRenamed(FEATURES, f"_block{i}"), keys, "full")
    return _concat_features(df, keys, tables, fill=None)


def safe_name(value: str) -> str:
    """Sanitize a value for a column name, adding a hash suffix where needed to avoid collisions."""
    sanitized = re.sub(r"[^a-z0-9_]", "_", value.lower())
    if sanitized == value and value:
        return sanitized
    return f"{sanitized}_{hashlib.sha256(value.encode()).hexdigest()[:8]}"


def _concat_features(
    df: DataFrame,
    keep_columns: Sequence[str],
    tables: Sequence[FeatureTable],
    fill: float | None,
) -> FeatureTable:
    features = F.concat(
        *[
            F.coalesce(f"_block{i}", _null_array(len(table.names)))
            for i, table in enumerate(tables)
        ]
    )
    if fill is not None:
        features = F.transform(
            features, lambda value: F.coalesce(value, F.lit(float(fill)))
        )
    names = [name for table in tables for name in table.names]
    return FeatureTable(df.select(*keep_columns, features.alias(FEATURES)), names)


def _null_array(length: int) -> Column:
    return F.array_repeat(F.lit(None).cast("double"), length)
