"""Column expressions for parsing hours and bucketing them into day parts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from traitforge.functions.values import typed_literal

# Day-part codes and their hours: night, morning, noon, afternoon, evening. Code 2 is not used.
DAY_PARTS = {
    0: (23, 0, 1, 2, 3, 4, 5, 6),
    1: (7, 8, 9, 10, 11),
    3: (12, 13),
    4: (14, 15, 16, 17),
    5: (18, 19, 20, 21, 22),
}


def hour_of_day(time_text: Column) -> Column:
    """Parse the hour (0-23) from an ``H:`` or ``HH:`` prefix; return null if there is no match."""
    digits = F.regexp_extract(time_text, r"\A([01]?[0-9]|2[0-3]):", 1)
    return F.nullif(digits, F.lit("")).cast("int")


def day_part(hour: Column) -> Column:
    """Map an hour to its ``DAY_PARTS`` code, or to null if it is outside 0-23."""
    code_by_hour = {h: code for code, hours in DAY_PARTS.items() for h in hours}
    return F.get(
        typed_literal([code_by_hour[h] for h in range(24)], "array<int>"), hour
    )
