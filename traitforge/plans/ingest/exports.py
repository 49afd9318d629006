"""Import CSV and TSV table exports, quarantining malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from traitforge.catalog import job
from traitforge.functions.fields import quoted_fields
from traitforge.operators.reshape import union_with_source
from traitforge.plans.ingest.contents import describe_columns
from traitforge.plans.ingest.inbox import LINE_COLUMNS, parse_lines, unseen_lines
from traitforge.runtime import parallel_map, materialize, resolve_output_folder
from traitforge.sources.incremental import AppendTable
from traitforge.sources.schemas import LINE_TABLES, TABLE_SCHEMAS
from traitforge.sources.tables import read_table

EXPORTED_TABLES = [name for name in TABLE_SCHEMAS if name not in LINE_TABLES]
TABLES_WITH_HEADER = ("operation_log", "transaction_log", "risk_users")
# Tables whose test files contain only the key column.
TABLES_WITH_OPTIONAL_LABELS = ("age_users", "device_labels")
# Columns taken from the file name prefix (before the first underscore) rather than from the line.
FILE_NAME_COLUMNS = ("split", "shard")
FILE_KEYS = ["feed", "file_name"]


@job
def import_exports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse exported lines into typed tables and return a profile of each stored column.

    Each import appends a version to ``exports`` with the new files' rows, in the input folder
    layout, and their rejected lines in ``quarantine``. Previously imported files are skipped.
    """
    store = AppendTable(spark, f"{resolve_output_folder(spark, output_dir)}/exports")
    export_lines = read_table(spark, input_dir, "export_lines").filter(
        F.col("feed").isin(EXPORTED_TABLES)
    )
    new_lines = unseen_lines(export_lines, store, FILE_KEYS)
    if not store.exists() or not new_lines.isEmpty():
        results = parallel_map(
            spark,
            lambda name: materialize(_parse_table_lines(new_lines, name)),
            EXPORTED_TABLES,
        )
        parsed = dict(zip(EXPORTED_TABLES, results))
        tables = {
            f"{name}.parquet": df.filter("status = 'ok'").select(
                *TABLE_SCHEMAS[name].names
            )
            for name, df in parsed.items()
        }
        line_statuses = {name: df.select(*LINE_COLUMNS) for name, df in parsed.items()}
        quarantine = union_with_source(line_statuses, "table_name").filter(
            "status <> 'ok'"
        )
        store.append(
            {
                **tables,
                "quarantine": quarantine,
                "files": new_lines.select(*FILE_KEYS).distinct(),
            }
        )
    return _build_import_report(store)


def read_imported_table(store: AppendTable, name: str) -> DataFrame:
    """Read a table's rows across all imports."""
    return store.appended(f"{name}.parquet")


def get_separator(table: str) -> str:
    """Return the field delimiter. Device tables use tabs because their app lists contain commas."""
    return "\t" if table.startswith("device_") else ","


def _parse_table_lines(lines: DataFrame, table: str) -> DataFrame:
    schema = StructType(
        sorted(TABLE_SCHEMAS[table], key=lambda field: field.name in FILE_NAME_COLUMNS)
    )
    table_lines = lines.filter(F.col("feed") == table)
    if table in TABLES_WITH_HEADER:
        table_lines = table_lines.filter("line_no <> 1")
    fields = quoted_fields(F.col("line_text"), get_separator(table))
    if table in TABLES_WITH_OPTIONAL_LABELS:
        n_missing = F.when(F.size(fields) == 1, len(schema) - 1).otherwise(0)
        fields = F.concat(fields, F.array_repeat(F.lit(""), n_missing))
    if schema.names[-1] in FILE_NAME_COLUMNS:
        fields = F.concat(fields, F.array(F.substring_index("file_name", "_", 1)))
    return parse_lines(table_lines, fields, schema)


def _build_import_report(store: AppendTable) -> DataFrame:
    tables = parallel_map(
        store.spark, lambda name: read_imported_table(store, name), EXPORTED_TABLES
    )
    column_names = {name: TABLE_SCHEMAS[name].names for name in EXPORTED_TABLES}
    report = describe_columns(
        dict(zip(EXPORTED_TABLES, tables)), store.appended("quarantine"), column_names
    )
    return report.drop("data_type")
