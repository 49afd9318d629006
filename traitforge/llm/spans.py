"""Find, format and mask text spans. Offsets are in code points, and end offsets are exclusive."""

from collections.abc import Callable, Iterable
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from traitforge.llm.columns import valid_utf8_text
from traitforge.runtime import ship_library

MASK = "[REDACTED]"


def scan_texts(
    spark: SparkSession, scan_fn: Callable[[str], Any], prefilter: str, result_type: str
) -> Column:
    """Apply ``scan_fn`` to each full text without a shuffle, treating null text as empty.

    ``prefilter`` is an RE2 pattern that must match every text with a finding. Arrow evaluates it
    per batch; non-matching texts get the result of ``scan_fn("")`` without conversion to Python.
    """
    ship_library(spark)
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    @F.arrow_udf(data_type)
    def scan_batch(texts: pa.Array) -> pa.Array:
        results = [scan_fn("")] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            results[row] = scan_fn(texts[row].as_py())
        return pa.array(results, arrow_type)

    return scan_batch(valid_utf8_text())


def mask_documents(
    docs: DataFrame, find_ranges: Callable[[str], list[tuple[int, int]]], prefilter: str
) -> DataFrame:
    """Mask the detected ranges and update ``n_chars`` if present, keeping all rows and columns."""

    def mask_text(text: str) -> str | None:
        ranges = find_ranges(text)
        return mask_ranges(text, ranges) if ranges else None

    masked_text = scan_texts(docs.sparkSession, mask_text, prefilter, "string")
    updates = {"text": F.coalesce(masked_text, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(F.length(masked_text), "n_chars")
    return docs.withColumns(updates)


def mask_ranges(text: str, ranges: Iterable[tuple[int, int]], mask: str = MASK) -> str:
    """Merge overlapping ranges and replace each merged range in ``text`` with ``mask``."""
    unmasked_parts, position = [], 0
    for start, end in sorted(ranges):
        if start >= position:
            unmasked_parts.append(text[position:start])
        position = max(position, end)
    return mask.join([*unmasked_parts, text[position:]])


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )
