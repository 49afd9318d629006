"""Column expressions for arrays of tokens, class scores and features."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from traitforge.functions.values import bind

# Scores within this tolerance are tied, so floating-point error cannot decide a label.
TIE_TOLERANCE = 1e-12


def last_items(items: Column, count: int) -> Column:
    """Return the last ``count`` items, or the whole array if it is shorter."""
    return F.reverse(F.slice(F.reverse(items), 1, count))


def pad_left(items: Column, length: int, pad_value: Column) -> Column:
    """Left-pad or truncate an array to exactly ``length`` items, keeping the last ones."""
    return F.slice(F.concat(F.array_repeat(pad_value, length), items), -length, length)


def tally(items: Column) -> Column:
    """Count each distinct item, returning (``item``, ``n_times``) structs sorted by item."""

    def run_length_encode(sorted_items: Column) -> Column:
        end_indices = F.array_compact(
            F.transform(
                sorted_items,
                lambda item, i: F.when(~item.eqNullSafe(F.get(sorted_items, i + 1)), i),
            )
        )
        singleton_runs = F.transform(
            sorted_items, lambda item: _make_run_struct(item, F.lit(1))
        )
        return F.when(
            F.size(F.array_distinct(sorted_items)) == F.size(sorted_items),
            singleton_runs,
        ).otherwise(
            bind(
                end_indices,
                lambda run_ends: _compute_run_lengths(sorted_items, run_ends),
            )
        )

    return bind(F.sort_array(items), run_length_encode)


def argmax(scores: Column) -> Column:
    """Return the 1-based position of the highest score, choosing the first on ties."""

    def find_max_position(bound_scores: Column) -> Column:
        is_max = F.transform(
            bound_scores,
            lambda score: score >= F.array_max(bound_scores) - TIE_TOLERANCE,
        )
        return F.array_position(is_max, True).cast("int")

    return bind(scores, find_max_position)


def normalise(weights: Column) -> Column:
    """Scale non-negative weights to sum to 1; all-zero weights give a uniform distribution."""

    def divide_by_total(bound_weights: Column, total: Column) -> Column:
        return F.transform(
            bound_weights,
            lambda x: F.coalesce(F.try_divide(x, total), 1 / F.size(bound_weights)),
        )

    def scale(bound_weights: Column) -> Column:
        total = F.aggregate(bound_weights, F.lit(0.0), lambda acc, weight: acc + weight)
        return bind(
            total, lambda bound_total: divide_by_total(bound_weights, bound_total)
        )

    return bind(weights, scale)


def softmax(margins: Column) -> Column:
    """Convert margins to probabilities with a numerically stable softmax."""
    return normalise(
        F.transform(margins, lambda margin: F.exp(margin - F.array_max(margins)))
    )


def sigmoid_shares(margins: Column) -> Column:
    """Apply the sigmoid to one-vs-rest margins and normalise the results to sum to 1."""
    log_sigmoids = F.transform(
        margins,
        lambda margin: F.least(margin, F.lit(0.0)) - F.log1p(F.exp(-F.abs(margin))),
    )
    return bind(log_sigmoids, softmax)


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse MLlib vector from ascending indices and their values.

    Spark cannot cast to ``VectorUDT``, but ``from_json`` can parse into it, avoiding a Python UDF.
    """
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(vector_struct.alias("vector"))), schema)[
        "vector"
    ]


def count_vector(indices: Column, size: int) -> Column:
    """Build a sparse MLlib vector that counts the occurrences of each index in an array."""
    return bind(
        tally(indices),
        lambda counts: sparse_vector(size, counts["item"], counts["n_times"]),
    )


def _compute_run_lengths(sorted_items: Column, end_indices: Column) -> Column:
    def encode_run(end: Column, run_index: Column) -> Column:
        previous_end = F.coalesce(F.get(end_indices, run_index - 1), F.lit(-1))
        return _make_run_struct(sorted_items[end], end - previous_end)

    return F.transform(end_indices, encode_run)


def _make_run_struct(item: Column, length: Column) -> Column:
    return F.struct(item.alias("item"), length.alias("n_times"))
