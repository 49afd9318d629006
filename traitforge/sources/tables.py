"""Read and validate the Parquet tables in an input folder."""

from pyspark.sql import DataFrame, SparkSession

from traitforge.sources.schemas import TABLE_SCHEMAS


class SchemaError(ValueError):
    """Raised when an input is missing a required column or a column has the wrong type."""


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder of files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def validate_table_schemas(spark: SparkSession, folder: str, *names: str) -> None:
    """Check tables against their declared schemas and raise a SchemaError listing any mismatches.

    Spark reads a missing Parquet column as nulls, so long-running jobs call this to fail fast.
    """
    errors = []
    for name in names:
        dtypes = dict(spark.read.parquet(table_path(folder, name)).dtypes)
        for field in TABLE_SCHEMAS[name]:
            expected_type = field.dataType.simpleString()
            if field.name not in dtypes:
                errors.append(f"{name}.{field.name} is missing")
            elif dtypes[field.name] != expected_type:
                errors.append(
                    f"{name}.{field.name} is {dtypes[field.name]}, not {expected_type}"
                )
    if errors:
        raise SchemaError("; ".join(errors))
