"""Read CSV and TSV files with explicit schemas, and write score and prediction files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from traitforge.sources.schemas import SCORE_FILE_SCHEMA, TEXT
from traitforge.sources.store import new_version
from traitforge.sources.tables import SchemaError

# Multiline CSV files are not splittable (one task reads each), so cap the rows per output file.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_with_header(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    line_breaks: bool = False,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files, matching columns to the schema by header name rather than position.

    ``aliases`` maps header names to schema names; columns not in the schema are dropped. The read
    fails on a missing column, a header that differs between files or a value of the wrong type.
    ``line_breaks`` allows multiline quoted fields.
    """
    options = {
        **_CSV_OPTIONS,
        "header": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    if line_breaks:
        options |= {"multiLine": True, "lineSep": "\n"}
    header = spark.read.options(**options).csv(paths).columns
    names = [(aliases or {}).get(raw_name, raw_name) for raw_name in header]
    missing_cols = [name for name in schema.names if name not in names]
    if missing_cols:
        raise SchemaError(f"The header of {paths} lacks {', '.join(missing_cols)}.")
    types = [schema[name].dataType if name in schema.names else TEXT for name in names]
    reader = spark.read.options(**options).schema(
        StructType(list(map(StructField, header, types)))
    )
    return reader.csv(paths).toDF(*names).select(*schema.names)


def read_headerless(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    separator: str = ",",
) -> DataFrame:
    """Read files without a header, such as numbered shards given as a list or a glob."""
    reader = spark.read.options(**_CSV_OPTIONS, sep=separator, mode="FAILFAST")
    return reader.schema(schema).csv(paths)


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    quote_all: bool = False,
    partition_cols: Sequence[str] = (),
) -> None:
    """Write a folder of CSV files, preserving whitespace, quotes and line breaks."""
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    writer.partitionBy(*partition_cols).csv(
        path, header=header, quoteAll=quote_all, lineSep="\n"
    )


def save_csv(df: DataFrame, folder: str, header: Sequence[str] | None = None) -> str:
    """Save ``df`` as a new CSV version and return its path; ``header`` renames the columns."""
    with new_version(df.sparkSession, folder) as version:
        write_csv(df.toDF(*header) if header else df, version.path())
    return version.path()


def save_scores(scores_df: DataFrame, folder: str) -> str:
    """Save ``uid`` and ``score`` as a score file with the header ``UID,Tag``."""
    return save_csv(scores_df.select("uid", "score"), folder, SCORE_FILE_SCHEMA.names)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read a score file into ``uid`` and ``score`` columns."""
    return read_with_header(spark, path, SCORE_FILE_SCHEMA).toDF("uid", "score")
