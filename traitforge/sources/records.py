"""Reassemble multiline CSV records without reading each file in a single task.

A line with an odd number of double quotes opens a multiline record, and the next such line closes
it. A running count of these lines assigns each line to its record, regardless of split boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitforge.functions.fields import quoted_fields
from traitforge.operators.ordering import running_totals
from traitforge.operators.reshape import union_all
from traitforge.operators.skew import skew_aware_lookup
from traitforge.runtime import materialize

# Cap the record size: two stray quotes could enclose most of a file and load it into one task.
MAX_RECORD_CHARS = 2**22


def merge_multiline_records(
    df: DataFrame,
    file_keys: Sequence[str],
    separator: str = ",",
    max_chars: int = MAX_RECORD_CHARS,
) -> DataFrame:
    """Return one row per record with its ``file_keys``, first ``line_no`` and full ``line_text``.

    Line endings inside a field are normalized to LF. Lines are left unmerged if a quote is never
    closed, or if the merged record has invalid quoting or exceeds ``max_chars``. No lines are
    dropped; the loader rejects those with unbalanced quotes. After a stray quote, this applies to
    the rest of the file.
    """
    columns = [*file_keys, "line_no", "line_text"]
    record_keys = [*file_keys, "record"]
    text = F.col("line_text")
    df = df.select(*columns)
    has_odd_quotes = (F.length(text) - F.length(F.replace(text, F.lit('"')))) % 2 == 1
    if df.filter(has_odd_quotes).isEmpty():
        return df

    counts_df = running_totals(
        df, ["line_no"], {"odd": F.when(has_odd_quotes, 1).otherwise(0)}, by=file_keys
    )
    record_id = F.expr("(cum_odd + 1) DIV 2")
    is_multiline = (has_odd_quotes | (F.col("cum_odd") % 2 == 1)) & (
        2 * record_id <= F.col("total_odd")
    )
    tagged_df = materialize(
        counts_df.select(*columns, F.when(is_multiline, record_id).alias("record"))
    )
    multiline_df = tagged_df.filter(F.isnotnull("record"))
    sizes_df = multiline_df.groupBy(*record_keys).agg(
        F.count("*").alias("n_lines"),
        (F.sum(F.length(text) + 1) - 1 <= max_chars).alias("fits"),
    )
    joined_df = skew_aware_lookup(
        multiline_df, materialize(sizes_df), record_keys, load="n_lines"
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text"))).alias(
        "parts"
    )
    first_line_no = F.array_min("parts.line_no").alias("line_no")
    merged_text = F.array_join("parts.line_text", "\n")
    merged_record = F.array(F.struct(first_line_no, merged_text.alias("line_text")))
    records = F.when(
        F.isnotnull(quoted_fields(merged_text, separator)), merged_record
    ).otherwise(F.col("parts"))
    merged_df = (
        joined_df.filter("fits")
        .groupBy(*record_keys)
        .agg(sorted_lines)
        .select(*file_keys, F.inline(records))
    )
    unmerged_dfs = tagged_df.filter(F.isnull("record")), joined_df.filter("NOT fits")
    return materialize(
        union_all(part_df.select(*columns) for part_df in (merged_df, *unmerged_dfs))
    )
