"""Column-level profiles of imported tables, for reconciliation against the source."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from traitforge.functions.aggregates import total
from traitforge.operators.reshape import union_all
from traitforge.runtime import create_small_table
from traitforge.sources.schemas import DATE, DOUBLE, TEXT

COLUMN_KEYS = ["table_name", "column_name"]
CELL_SCHEMA = "table_name string, column_name string, value string, amount double"


def describe_columns(
    tables: Mapping[str, DataFrame],
    quarantine: DataFrame,
    column_names: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Profile each column, reporting it under its name in ``column_names``.

    Reports the data type, the table's accepted and rejected row counts, non-null and distinct
    counts, and a control ``total`` of numeric values, string lengths or days since the Unix epoch.
    All columns are unpivoted to long format, so one aggregation profiles every table.
    """
    spark = quarantine.sparkSession
    melted_tables = [
        _melt_table(table, df, column_names[table]) for table, df in tables.items()
    ]
    profiles = (
        union_all(melted_tables or [create_small_table(spark, [], CELL_SCHEMA)])
        .groupBy(*COLUMN_KEYS, "value")
        .agg(F.count("*").alias("n_rows"), F.sum("amount").alias("amount"))
        .groupBy(*COLUMN_KEYS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            total(F.when(F.isnotnull("value"), F.col("n_rows"))).alias("n_filled"),
            F.count("value").alias("n_distinct"),
            F.sum("amount").alias("total"),
        )
    )
    rejected_counts = quarantine.groupBy("table_name").agg(
        F.count("*").alias("n_rejected")
    )
    column_types = [
        (table, name, data_type)
        for table, df in tables.items()
        for name, (_, data_type) in zip(column_names[table], df.dtypes, strict=True)
    ]
    return (
        create_small_table(
            spark,
            column_types,
            "table_name string, column_name string, data_type string",
        )
        .join(profiles, COLUMN_KEYS, "left")
        .join(rejected_counts, "table_name", "left")
        .select(
            *COLUMN_KEYS,
            "data_type",
            "n_rows",
            "n_rejected",
            "n_filled",
            "n_distinct",
            "total",
        )
        .fillna(0)
    )


def _melt_table(table: str, df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    # Rename columns by position, since their names may contain dots and quotes.
    renamed = df.toDF(*[f"column_{i}" for i in range(len(column_names))])
    cells = F.array(*map(_cell_struct, renamed.schema, column_names))
    return renamed.select(F.lit(table).alias("table_name"), F.inline(cells))


def _cell_struct(field: StructField, name: str) -> Column:
    """Build a struct of a cell's column name, string value and contribution to the column total."""
    # Adding zero normalizes -0.0 to 0.0, so they count as one distinct value.
    value = F.col(field.name) + 0.0 if field.dataType == DOUBLE else F.col(field.name)
    amount = {TEXT: F.length(value), DATE: F.unix_date(value)}.get(
        field.dataType, value
    )
    return F.struct(
        F.lit(name).alias("column_name"),
        value.cast("string").alias("value"),
        amount.cast("double").alias("amount"),
    )
