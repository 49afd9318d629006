"""Convert a directory of clean CSV and TSV exports into an input directory of Parquet tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.catalog import job
from traitforge.operators.reshape import union_with_source
from traitforge.plans.ingest.exports import TABLES_WITH_HEADER, get_separator
from traitforge.runtime import parallel_map
from traitforge.sources.delimited import read_headerless, read_with_header
from traitforge.sources.folders import glob_paths
from traitforge.sources.schemas import HEADER_ALIASES, TABLE_SCHEMAS, drop_fields
from traitforge.sources.tables import read_table, table_path

SPLITS = ("train", "test")
LOG_TABLES = ("operation_log", "transaction_log")
# Label columns of each user table, which are absent from its test files.
LABEL_COLUMNS = {
    "risk_users": ("tag",),
    "age_users": ("age",),
    "device_labels": ("sex", "age"),
}


@job
def import_clean_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Convert well-formed export files to Parquet and return the row count of each table.

    Log and user files are named ``<table>_train*`` and ``<table>_test*``, usage files
    ``app_usage_<shard>*``, and all others ``<table>*``. The three payment tables have headers;
    the two device tables are tab-separated. Completed tables are skipped, so the job is resumable.
    """
    tables = [
        name
        for name in TABLE_SCHEMAS
        if glob_paths(spark, input_dir, f"{name}*.{{csv,tsv}}")
    ]
    if not tables:
        raise FileNotFoundError(f"{input_dir} holds no export of a known table.")

    def convert_table(name: str) -> DataFrame:
        if not glob_paths(spark, table_path(output_dir, name), "_SUCCESS"):
            read_export(spark, input_dir, name).write.parquet(
                table_path(output_dir, name)
            )
        return read_table(spark, output_dir, name).agg(F.count("*").alias("n_rows"))

    return union_with_source(
        dict(zip(tables, parallel_map(spark, convert_table, tables))), "table_name"
    )


def read_export(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read all export files for a table using its declared schema."""

    def list_files(prefix: str) -> list[str]:
        return glob_paths(spark, input_dir, f"{prefix}*.{{csv,tsv}}")

    if table == "app_usage":
        return read_usage_shards(spark, list_files(table))
    if table in LOG_TABLES or table in LABEL_COLUMNS:
        paths_by_split = {split: list_files(f"{table}_{split}") for split in SPLITS}
        return read_splits(
            spark,
            table,
            {split: paths for split, paths in paths_by_split.items() if paths},
        )
    return read_headerless(
        spark, list_files(table), TABLE_SCHEMAS[table], get_separator(table)
    )


def read_usage_shards(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read files or directories named ``app_usage_<shard>*`` or ``app_usage=<shard>`` in one scan."""
    shard = F.regexp_extract(
        "_metadata.file_path", r"\A.*/app_usage[_=](-?[0-9]+)", 1
    ).cast("int")
    usage = read_headerless(
        spark, paths, drop_fields(TABLE_SCHEMAS["app_usage"], "shard")
    )
    return usage.withColumn("shard", shard)


def read_splits(
    spark: SparkSession,
    table: str,
    paths: Mapping[str, str | list[str]],
    multiline: bool = False,
) -> DataFrame:
    """Read a table's files for each split and union them by column name."""

    def read_split(split: str) -> DataFrame:
        excluded_labels = LABEL_COLUMNS.get(table, ()) if split == "test" else ()
        schema = drop_fields(TABLE_SCHEMAS[table], "split", *excluded_labels)
        if table in TABLES_WITH_HEADER:
            return read_with_header(
                spark, paths[split], schema, multiline, HEADER_ALIASES
            )
        return read_headerless(spark, paths[split], schema, get_separator(table))

    split_dfs = parallel_map(spark, read_split, paths)
    return union_with_source(dict(zip(paths, split_dfs)), "split").to(
        TABLE_SCHEMAS[table]
    )
