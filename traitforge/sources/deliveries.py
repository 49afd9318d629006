"""Incrementally merge numbered input units, such as shards or days, into an aggregate table.

The table tracks each unit's row count, order-independent checksum and contribution to the
aggregates. A unit that is redelivered unchanged is skipped. A unit with late-arriving rows must be
redelivered in full, and only the delta is merged.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitforge.functions.aggregates import total
from traitforge.runtime import collect_bounded, materialize
from traitforge.sources.incremental import KeyedTable

MAX_UNITS = 100_000
CONTRIBUTIONS = "contributions"

Unit = int | None


@dataclass(frozen=True)
class IncrementalAggregates:
    """An incrementally updated table of per-key ``sums``, ``extremes`` and row count ``n_rows``.

    ``extremes`` maps columns to ``F.min`` or ``F.max``. ``cells`` transforms the input into rows
    with the table's key columns, the ``unit`` column and the columns to aggregate.
    """

    table: KeyedTable
    unit: str
    cells: Callable[[DataFrame], DataFrame]
    sums: Sequence[str]
    extremes: Mapping[str, Callable[[str], Column]]

    def take_in(self, df: DataFrame, n_batches: int) -> DataFrame:
        """Merge new and changed units in up to ``n_batches`` batches and return the updated table.

        Raises before merging a batch if one of its units is missing previously merged rows.
        """
        merged = {
            unit: signature for unit, *signature in self.table.progress(default=[])
        }
        incoming = self._signatures(df)
        pending = [
            unit
            for unit, signature in incoming.items()
            if merged.get(unit) != signature
        ]
        for units in _chunk_units(pending, n_batches):
            if units or not self.table.exists():
                delta_df = self._gains(
                    df, units, [unit for unit in units if unit in merged]
                )
                merged |= {unit: incoming[unit] for unit in units}
                progress = [[unit, *signature] for unit, signature in merged.items()]
                updates_df = materialize(
                    delta_df.groupBy(*self.table.keys).agg(*self._combine)
                )
                self.table.merge(
                    updates_df, self._combine, progress, **{CONTRIBUTIONS: delta_df}
                )
        return self.table.current()

    @property
    def _combine(self) -> list[Column]:
        agg_funcs = {**dict.fromkeys([*self.sums, "n_rows"], total), **self.extremes}
        return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    def _signatures(self, df: DataFrame) -> dict[Unit, list]:
        """Return the row count and checksum of each unit."""
        checksum = F.sum(F.xxhash64("*").cast("decimal(38,0)")).cast("string")
        signatures_df = df.groupBy(self.unit).agg(F.count("*"), checksum)
        rows = collect_bounded(signatures_df, MAX_UNITS, f"values of {self.unit}")
        return {unit: signature for unit, *signature in rows}

    def _gains(
        self, df: DataFrame, units: list[Unit], merged_units: list[Unit]
    ) -> DataFrame:
        """Compute the delta per key and unit against the previously merged contributions."""
        values_df = self.cells(_filter_by_units(df, self.unit, units)).withColumn(
            "n_rows", F.lit(1)
        )
        if merged_units:
            prior_df = _filter_by_units(
                self.table.appended(CONTRIBUTIONS), self.unit, merged_units
            )
            negated_df = prior_df.withColumns(
                {name: -F.col(name) for name in [*self.sums, "n_rows"]}
            )
            values_df = values_df.select(*negated_df.columns).union(negated_df)
        delta_df = materialize(
            values_df.groupBy(*self.table.keys, self.unit).agg(*self._combine)
        )
        if merged_units and (invalid_row := delta_df.filter("n_rows < 0").first()):
            raise ValueError(
                f"{self.unit} {invalid_row[self.unit]} lacks rows that were merged before."
            )
        return delta_df


def split_into_batches(df: DataFrame, unit_col: str, n_batches: int) -> list[DataFrame]:
    """Split ``df`` into ``n_batches`` batches, keeping each unit in a single batch."""
    rows = collect_bounded(
        df.select(unit_col).distinct(), MAX_UNITS, f"values of {unit_col}"
    )
    return [
        _filter_by_units(df, unit_col, units)
        for units in _chunk_units([row[0] for row in rows], n_batches)
    ]


def _chunk_units(units: Collection[Unit], n_chunks: int) -> list[list[Unit]]:
    """Sort the units, nulls last, and split them into ``n_chunks`` contiguous chunks."""
    sorted_units = sorted(units, key=lambda unit: (unit is None, unit))
    bounds = [len(sorted_units) * i // n_chunks for i in range(n_chunks + 1)]
    return [sorted_units[start:end] for start, end in zip(bounds, bounds[1:])]


def _filter_by_units(
    df: DataFrame, unit_col: str, units: Collection[Unit]
) -> DataFrame:
    in_units = F.col(unit_col).isin([unit for unit in units if unit is not None])
    return df.filter(in_units | F.isnull(unit_col) if None in units else in_units)
