"""Column expressions for cleaning, flagging and encoding scalar values."""

import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fallback category for values that are not among the retained categories.
OTHER_CATEGORY = "THE_OTHER"


def typed_literal(value: Any, data_type: str) -> Column:
    """Encode a list or dict as a single literal, keeping the query plan small for large values."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def bind(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Apply ``fn`` to ``value``, evaluating ``value`` only once even if array lambdas reuse it."""
    return F.transform(F.array(value), lambda bound_value: fn(bound_value))[0]


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def equals_flag(value: Column, sentinel: Any) -> Column:
    """Return 1 if the value equals ``sentinel`` and 0 otherwise, using null-safe equality."""
    return value.eqNullSafe(sentinel).cast("int")


def sentinel_to_null(value: Column, sentinels: Sequence[Any]) -> Column:
    """Replace missing-value sentinels with null."""
    return F.when(~value.isin(*sentinels), value)


def position_in(values: Sequence[str], value: Column) -> Column:
    """Return the 1-based position of the value, as a string, in ``values``; 0 if null or absent."""
    position = F.array_position(
        typed_literal(list(values), "array<string>"), value.cast("string")
    )
    return F.coalesce(position, F.lit(0)).cast("int")


def collapse_rare(
    value: Column, categories: Sequence[str], fallback: str = OTHER_CATEGORY
) -> Column:
    """Cast to string, replacing nulls and values not in ``categories`` with ``fallback``."""
    return typed_literal([fallback, *categories], "array<string>")[
        position_in(categories, value)
    ]


def composite_label(first: Column, second: Column) -> Column:
    """Concatenate two integer labels with ``-``; return null if either is null."""
    return F.concat(
        first.cast("int").cast("string"), F.lit("-"), second.cast("int").cast("string")
    )


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Scale [``low``, ``high``] to [0, 1]; non-null values become 0 if the bounds are equal."""
    return F.when(high > low, (value - low) / (high - low)).when(value.isNotNull(), 0.0)
