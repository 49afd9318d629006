"""CSV schema inference: column names come from the headers and types from the values.

Spark's built-in inference applies one file's header to all files, trims values, guesses types and
converts ``07`` to 7 before an override can preserve it. This module aligns files by exact column
name, infers each type from all of the column's values and quarantines malformed lines with a reason.

Lines are not shuffled. Only the file headers are joined to them, and one row per column is
collected to the driver.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from traitforge.functions.fields import is_integer, quoted_fields, typed_field
from traitforge.functions.values import sentinel_to_null
from traitforge.operators.features import safe_name
from traitforge.operators.reshape import union_all
from traitforge.operators.skew import skew_aware_lookup
from traitforge.runtime import collect_bounded, materialize
from traitforge.sources.records import merge_multiline_records
from traitforge.sources.schemas import DOUBLE, LONG, TEXT
from traitforge.sources.tables import SchemaError

# Field values treated as null, even when quoted.
NULL_MARKERS = ("", "n/a", "NaN")
MAX_COLUMNS = 100_000
FILE_KEYS = ["table_name", "file_name"]


class InferredColumn(NamedTuple):
    """An inferred column. ``stored_name`` disambiguates header names that differ only by case."""

    name: str
    stored_name: str
    data_type: DataType


@dataclass(frozen=True)
class SchemalessFiles:
    """Infers schemas from ``lines`` (``table_name``, ``file_name``, ``line_no``, ``line_text``).

    A table is the union of its files, each with a header on line 1. A column is bigint if all
    values are integers in range, double if all are finite numbers but not all integer literals, and
    string otherwise or if it has no values. ``overrides`` sets explicit types by column name.
    """

    lines: DataFrame
    overrides: Mapping[str, str]
    separator: str = ","

    @cached_property
    def columns(self) -> dict[str, list[InferredColumn]]:
        """The inferred columns of each table with a valid header, in header order."""
        names_df = self._headers.select(
            "table_name", F.posexplode("names").alias("place", "name")
        )
        name_value_pairs = F.inline(F.arrays_zip("names", "fields")).alias(
            "name", "text"
        )
        values_df = self._kept.select("table_name", name_value_pairs).filter(
            F.isnotnull("text")
        )
        by_column = union_all([names_df, values_df]).groupBy("table_name", "name")
        types_df = by_column.agg(
            F.min("place").alias("place"), _infer_narrowest_type(F.col("text"))
        )
        rows = collect_bounded(types_df, MAX_COLUMNS, "columns")

        name_counts = Counter((row.table_name, row.name.lower()) for row in rows)
        schemas: dict[str, list[InferredColumn]] = {}
        for table, name, _, dtype in sorted(
            rows, key=lambda row: (row[0], row.place, row.name)
        ):
            stored_name = (
                name if name_counts[table, name.lower()] == 1 else safe_name(name)
            )
            data_type = self._forced.get(name) or DataType.fromDDL(dtype)
            schemas.setdefault(table, []).append(
                InferredColumn(name, stored_name, data_type)
            )
        return schemas

    def table(self, name: str) -> DataFrame:
        """Return a table's valid rows cast to its schema; columns missing from a file are null."""

        def parse_column(expected_index: int, column: InferredColumn) -> Column:
            is_aligned = F.get("names", expected_index) == column.name
            actual_index = F.array_position("names", column.name).cast("int") - 1
            text = F.get(
                "fields", F.when(is_aligned, expected_index).otherwise(actual_index)
            )
            return typed_field(text, column.data_type).alias(column.stored_name)

        table_df = self._kept.filter(F.col("table_name") == name)
        return table_df.select(
            *[parse_column(*entry) for entry in enumerate(self.columns[name])]
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines, each with the first ``reason`` that applies.

        Reasons are 'bad_header' (the file lacks a single header of unique, non-empty names),
        'bad_quotes', 'field_count' and 'bad_value' (a value cannot be cast to its override type).
        Empty lines and repeated headers are skipped, not rejected.
        """
        rejected_df = self._parsed.filter(F.isnotnull("reason"))
        return rejected_df.select(*FILE_KEYS, "line_no", "line_text", "reason")

    @cached_property
    def _forced(self) -> dict[str, DataType]:
        return {name: DataType.fromDDL(dtype) for name, dtype in self.overrides.items()}

    @cached_property
    def _headers(self) -> DataFrame:
        has_single_header = F.min("line_text") == F.max("line_text")
        by_file = self.lines.filter("line_no = 1").groupBy(*FILE_KEYS)
        headers_df = by_file.agg(
            F.when(has_single_header, F.min("line_text")).alias("header")
        )
        names = F.col("names")
        is_valid = (F.array_distinct(names) == names) & ~F.array_contains(names, "")
        parsed_df = headers_df.withColumn(
            "names", quoted_fields(F.col("header"), self.separator)
        )
        return materialize(parsed_df.withColumn("names", F.when(is_valid, names)))

    @cached_property
    def _parsed(self) -> DataFrame:
        def is_bad_value(name: Column, text: Column) -> Column:
            cast_failed = F.lit(False)
            for override_col, data_type in self._forced.items():
                if data_type != TEXT:
                    cast_failed |= (name == override_col) & F.isnull(
                        typed_field(text, data_type)
                    )
            return cast_failed & F.isnotnull(text)

        reason = (
            F.when(F.isnull("names"), "bad_header")
            .when(F.isnull("fields"), "bad_quotes")
            .when(F.size("fields") != F.size("names"), "field_count")
            .when(
                F.array_contains(F.zip_with("names", "fields", is_bad_value), True),
                "bad_value",
            )
        )
        raw_fields = quoted_fields(F.col("line_text"), self.separator)
        body_df = self.lines.select(*FILE_KEYS, "line_no", "line_text").filter(
            "line_no <> 1"
        )
        return materialize(
            skew_aware_lookup(
                body_df.filter("line_text <> ''"), self._headers, FILE_KEYS
            )
            .filter("NOT line_text <=> header")
            .withColumn(
                "fields",
                F.transform(raw_fields, lambda f: sentinel_to_null(f, NULL_MARKERS)),
            )
            .withColumn("reason", reason)
            .withColumn("line_text", F.when(F.isnotnull("reason"), F.col("line_text")))
            .drop("header")
        )

    @property
    def _kept(self) -> DataFrame:
        return self._parsed.filter(F.isnull("reason"))


def read_inferred(
    spark: SparkSession,
    paths: str | list[str],
    overrides: Mapping[str, str] | None = None,
    separator: str = ",",
) -> DataFrame:
    """Read CSV files with headers as one table with an inferred schema; fail on malformed lines.

    ``overrides`` sets types by column name, e.g. ``{"zip": "string", "day": "date"}``. Quoted
    fields may span lines.
    """
    lines_df = read_numbered_lines(spark, paths).withColumn(
        "table_name", F.lit("table")
    )
    files = SchemalessFiles(
        merge_multiline_records(lines_df, FILE_KEYS, separator),
        overrides or {},
        separator,
    )
    if rejected := files.quarantine().first():
        raise SchemaError(
            f"Line {rejected.line_no} of {rejected.file_name}: {rejected.reason}."
        )
    if not files.columns:
        raise SchemaError(f"{paths} has no header of distinct, non-empty names.")
    return files.table("table")


def read_numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files into ``file_name`` (the path), 1-based ``line_no`` and ``line_text``.

    Large files are read in parallel. Lines within a file split get consecutive IDs, so adding one
    offset per split converts the IDs to line numbers.
    """
    split_keys = ["file_name", "piece"]
    lines_df = materialize(
        spark.read.text(paths).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS piece",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.min("serial").alias("first"), F.count("*").alias("size")
    )
    n_preceding = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("piece")
    ) - F.col("size")
    offsets_df = materialize(
        splits_df.withColumn("offset", n_preceding + 1 - F.col("first"))
    )
    joined_df = skew_aware_lookup(lines_df, offsets_df, split_keys, load="size")
    return joined_df.selectExpr("file_name", "serial + offset AS line_no", "line_text")


def _infer_narrowest_type(text: Column) -> Column:
    """Return an aggregate expression naming the narrowest type that fits all non-null values."""

    def all_parsed(parsed_values: Column) -> Column:
        return F.count(parsed_values) == F.count(text)

    all_integers = all_parsed(F.when(is_integer(text), text))
    return (
        F.when((F.count(text) > 0) & all_parsed(typed_field(text, LONG)), "bigint")
        .when(all_parsed(typed_field(text, DOUBLE)) & ~all_integers, "double")
        .otherwise("string")
    )
