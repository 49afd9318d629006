"""Import CSV files with schema inference, taking column names from their headers.

Each run writes a new version of ``tables``: one Parquet table per feed, in the input directory
layout, plus the ``quarantine`` table. Inferred types depend on all files, so every version is a
full rebuild.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.catalog import job
from traitforge.plans.ingest.contents import describe_columns
from traitforge.plans.ingest.exports import TABLES_WITH_HEADER
from traitforge.runtime import parallel_map, resolve_output_folder, ensure_parallelism
from traitforge.sources.inference import FILE_KEYS, SchemalessFiles, read_numbered_lines
from traitforge.sources.records import MAX_RECORD_CHARS, merge_multiline_records
from traitforge.sources.store import new_version
from traitforge.sources.tables import read_table

# These codes may look numeric; read them as strings to preserve leading zeros.
TEXT_COLUMNS = {"device1": "string", "geo_code": "string", "channel": "string"}


@job
def import_undeclared_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    overrides: Mapping[str, str] = TEXT_COLUMNS,
    feeds: Sequence[str] = TABLES_WITH_HEADER,
) -> DataFrame:
    """Ingest ``export_lines`` with inferred types and return a profile of each stored column."""
    export_lines = read_table(spark, input_dir, "export_lines").filter(
        F.col("feed").isin(*feeds)
    )
    lines = ensure_parallelism(export_lines).withColumnRenamed("feed", "table_name")
    return _ingest_files(
        SchemalessFiles(lines, overrides), resolve_output_folder(spark, output_dir)
    )


@job
def import_csv_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    overrides: Mapping[str, str] = TEXT_COLUMNS,
    separator: str = ",",
    multiline: bool = False,
    max_record_chars: int = MAX_RECORD_CHARS,
) -> DataFrame:
    """Ingest each subdirectory's CSV files as a table with inferred types and profile its columns.

    With ``multiline``, quoted fields may span lines, up to ``max_record_chars`` per record.
    """
    lines = read_numbered_lines(spark, f"{input_dir}/*/*.csv")
    # Spark returns paths as URIs, where "+" is literal. Escape it so it is not decoded as a space.
    path_parts = F.split(
        F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B"))), "/"
    )
    name_columns = {
        "table_name": F.element_at(path_parts, -2),
        "file_name": F.element_at(path_parts, -1),
    }
    lines = lines.withColumns(name_columns)
    if multiline:
        lines = merge_multiline_records(lines, FILE_KEYS, separator, max_record_chars)
    return _ingest_files(SchemalessFiles(lines, overrides, separator), output_dir)


def _ingest_files(files: SchemalessFiles, output_dir: str) -> DataFrame:
    spark = files.lines.sparkSession
    headers = {
        table: [column.name for column in columns]
        for table, columns in files.columns.items()
    }
    with new_version(spark, f"{output_dir}/tables") as version:
        tables = parallel_map(
            spark, lambda t: version.write(files.table(t), f"{t}.parquet"), headers
        )
        quarantine = version.write(files.quarantine(), "quarantine")
        version.write_note({"header_names": headers})
    return describe_columns(dict(zip(headers, tables)), quarantine, headers)
