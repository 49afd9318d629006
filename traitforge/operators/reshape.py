"""Helpers for reshaping between wide and long formats and for unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitforge.functions.values import typed_literal

_SEPARATOR, _ESCAPE = ",", "~"


def melt(
    rows: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    name: str = "column_name",
    value: str = "value",
    value_type: str = "string",
) -> DataFrame:
    """Unpivot ``columns`` to one row per input row and column, keeping nulls.

    In long format, a single aggregation can cover any number of columns.
    """
    long_df = rows.select(
        *id_columns, posexplode_columns(columns, value_type).alias(name, value)
    )
    return long_df.withColumn(name, column_name_at(F.col(name), columns))


def posexplode_columns(columns: Sequence[str], value_type: str = "string") -> Column:
    """Explode columns into (position, value) rows. Grouping by position is faster than by name."""
    return F.posexplode(
        F.array(*[F.col(column).cast(value_type) for column in columns])
    )


def column_name_at(position: Column, columns: Sequence[str]) -> Column:
    """Look up the column name for a position produced by ``posexplode_columns``."""
    return typed_literal(list(columns), "array<string>")[position]


def pack_cells(columns: Sequence[str]) -> Column:
    """Encode columns as a delimited string, for values only compared for equality after a shuffle.

    An array would store an offset per element. Those shift with every null and compress poorly.
    """

    def escape(column: str) -> Column:
        text = F.replace(
            F.col(column).cast("string"), F.lit(_ESCAPE), F.lit(_ESCAPE + "e")
        )
        return F.coalesce(
            F.replace(text, F.lit(_SEPARATOR), F.lit(_ESCAPE + "s")), F.lit(_ESCAPE)
        )

    return F.concat_ws(_SEPARATOR, *map(escape, columns))


def unpack_cells(rows: DataFrame, packed: str) -> DataFrame:
    """Explode ``pack_cells`` output into ``position`` and non-null ``cell``, without unescaping."""
    exploded = F.posexplode_outer(F.split(packed, _SEPARATOR)).alias("position", "cell")
    return rows.select("*", exploded).drop(packed).filter(F.col("cell") != _ESCAPE)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(dfs: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Union DataFrames, such as splits or logs, prepending a column with each row's source."""
    return union_all(
        df.select(F.lit(source).alias(name), "*") for source, df in dfs.items()
    )
