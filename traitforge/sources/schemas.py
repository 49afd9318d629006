"""Schema definitions for all input tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()


def _build_schema(*groups: tuple[DataType, str]) -> StructType:
    """Build a schema from (data type, space-separated column names) pairs."""
    return StructType(
        [StructField(name, dtype) for dtype, names in groups for name in names.split()]
    )


TABLE_SCHEMAS = {
    "operation_log": _build_schema(
        (LONG, "uid"),
        (INT, "day_no"),
        (TEXT, "time_of_day mode_code"),
        (INT, "success"),
        (TEXT, "os app_version device1 device2 device_code1 device_code2 device_code3"),
        (TEXT, "mac1 mac2 ip1 ip2 ip1_sub ip2_sub wifi geo_code split"),
    ),
    "transaction_log": _build_schema(
        (LONG, "uid"),
        (INT, "day_no"),
        (TEXT, "time_of_day"),
        (LONG, "trans_amt bal"),
        (TEXT, "channel trans_type1 trans_type2 market_type amt_src1 amt_src2"),
        (TEXT, "merchant acc_id1 acc_id2 acc_id3 code1 code2 market_code"),
        (TEXT, "device1 device2 device_code1 device_code2 device_code3"),
        (TEXT, "mac1 ip1 ip1_sub geo_code split"),
    ),
    "risk_users": _build_schema((LONG, "uid"), (TEXT, "split"), (INT, "tag")),
    "age_users": _build_schema((LONG, "uid"), (INT, "age")),
    "user_handsets": _build_schema(
        (LONG, "uid"),
        (INT, "gender"),
        (TEXT, "city phone_type"),
        (DOUBLE, "ram ram_left rom rom_left"),
        (TEXT, "color"),
        (DOUBLE, "font_size"),
        (TEXT, "ct carrier os"),
    ),
    "user_behaviour": _build_schema(
        (LONG, "uid times"),
        (DOUBLE, "func_a func_b func_c func_d func_e func_f func_g"),
    ),
    "user_apps": _build_schema((LONG, "uid"), (TEXT, "apps")),
    "app_categories": _build_schema((TEXT, "appid category")),
    "app_usage": _build_schema(
        (LONG, "uid"),
        (TEXT, "appid"),
        (LONG, "duration times"),
        (DATE, "use_date"),
        (INT, "shard"),
    ),
    "device_apps": _build_schema((TEXT, "device_id apps")),
    "device_labels": _build_schema((TEXT, "device_id"), (INT, "sex age")),
    "inbox_lines": _build_schema(
        (LONG, "line_id"),
        (TEXT, "feed file_name"),
        (INT, "line_no"),
        (TEXT, "line_text"),
    ),
    "export_lines": _build_schema(
        (LONG, "line_id"),
        (TEXT, "feed file_name"),
        (INT, "line_no"),
        (TEXT, "line_text"),
    ),
    "score_lines": _build_schema(
        (LONG, "line_id"),
        (TEXT, "model file_name"),
        (INT, "line_no"),
        (TEXT, "line_text"),
    ),
}
# Tables with one row per line of the raw input files.
LINE_TABLES = ("inbox_lines", "export_lines", "score_lines")

# Maps alternative CSV header names to canonical column names.
HEADER_ALIASES = {
    "UID": "uid",
    "Tag": "tag",
    "day": "day_no",
    "time": "time_of_day",
    "mode": "mode_code",
    "version": "app_version",
}

SCORE_FILE_SCHEMA = _build_schema((LONG, "UID"), (DOUBLE, "Tag"))


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return the schema without the named fields, such as those derived from the file name."""
    return StructType([field for field in schema if field.name not in names])
