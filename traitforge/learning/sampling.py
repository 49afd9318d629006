"""Stratified downsampling of labelled rows, to cap the cost of fitting a model.

Only training data is sampled. Validation, scoring and reports always cover all rows.
"""

from dataclasses import replace

from pyspark.sql import functions as F

from traitforge.learning.base import Examples, get_passthrough_columns
from traitforge.operators.ordering import rank_rows
from traitforge.runtime import materialize

MAX_FIT_ROWS = 1_000_000


def downsample_examples(
    examples: Examples, max_rows: int | None, seed: int
) -> Examples:
    """Downsample to ``max_rows`` labelled rows, or return ``examples`` as is if within the limit.

    Each (fold, class) stratum keeps its proportional share, rounded down, and at least one row.
    Rows with the lowest seeded hashes of their non-``features`` columns are selected, so the sample
    is independent of feature values and of input partitioning and order.
    """
    if max_rows is None or sum(examples.sizes.values()) <= max_rows:
        return examples
    if max_rows < 1:
        raise ValueError("A model needs at least one row to be fitted on.")
    return examples.once(
        ("sample", max_rows, seed), lambda: _draw(examples, max_rows, seed)
    )


def _draw(examples: Examples, max_rows: int, seed: int) -> Examples:
    """Sample by ranking hashes and broadcasting each stratum's cutoff, without shuffling features."""
    strata_cols = ["fold", "target"]
    total_rows = sum(examples.sizes.values())
    row_hash = F.xxhash64(
        F.lit(seed), F.lit("sample"), *get_passthrough_columns(examples.rows)
    )
    ranked_df = rank_rows(
        examples.labelled.select(*strata_cols, row_hash.alias("_last")),
        ["_last"],
        strata_cols,
    )
    quota_expr = (
        f"greatest(1, CAST(group_size AS DECIMAL(19)) * {max_rows} DIV {total_rows})"
    )
    cutoffs_df = F.broadcast(
        ranked_df.filter(f"rank = {quota_expr}").select(*strata_cols, "_last")
    )
    sampled_df = examples.labelled.join(cutoffs_df, strata_cols).filter(
        row_hash <= F.col("_last")
    )
    return replace(
        examples, rows=materialize(sampled_df.select(*examples.rows.columns))
    )
