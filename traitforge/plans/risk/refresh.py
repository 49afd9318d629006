"""Incrementally refresh the shared-value features from new operation files, without a full scan.

A batch changes a value's row and user counts, and therefore the sums of every user linked to that
value. Edges are hash-partitioned by value, so a batch reads only the partitions containing its
values, and only the deltas are merged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.catalog import job
from traitforge.functions.aggregates import total
from traitforge.operators.reshape import union_all
from traitforge.operators.skew import skew_aware_lookup
from traitforge.plans.ingest.inbox import new_lines, parse_operations, side_tables
from traitforge.plans.risk.columns import OPERATION_COLUMNS
from traitforge.plans.risk.logs import SPLIT_USER_KEYS, Log
from traitforge.runtime import materialize, resolve_output_folder
from traitforge.sources.incremental import KeyedTable
from traitforge.sources.tables import read_table

FEATURE_KEYS = [*SPLIT_USER_KEYS, "link"]
VALUE_KEYS = ["split", "link", "value"]
SUM_COLUMNS = ("own_rows", "rows_sum", "users_sum", "n_values")
MAX_AGG_COLUMNS = ("users_max", "in_history", "is_changed")


@job
def graph_feature_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Merge new operation files into the operation log's stored ``neighbour_degrees``.

    The log is read on the first run only. New files are hashed into ``deliveries`` batches, each of
    which commits its features, edges, quarantine and file names together. ``status`` marks each row
    as 'new', 'changed' or 'same' relative to the features computed from the log alone.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/neighbour_degrees"
    table = KeyedTable(spark, folder, FEATURE_KEYS, lookups={"edges": VALUE_KEYS})
    lines = new_lines(spark, input_dir, "operation", table)
    if not table.exists():
        empty_tables = side_tables(lines.limit(0), parse_operations(lines.limit(0)))
        _merge_operations(
            table, read_table(spark, input_dir, OPERATION_COLUMNS.table), empty_tables
        )
    for batch_id in range(deliveries):
        batch = lines.filter(F.pmod(F.hash("file_name"), F.lit(deliveries)) == batch_id)
        if not batch.isEmpty():
            parsed = materialize(parse_operations(batch))
            _merge_operations(
                table, parsed.filter("status = 'ok'"), side_tables(batch, parsed)
            )
    status = F.when(~F.col("in_history"), "new").when(F.col("is_changed"), "changed")
    return table.current().select(
        *FEATURE_KEYS,
        "own_rows",
        "rows_sum",
        "users_sum",
        "users_max",
        F.try_divide("users_sum", "n_values").alias("users_mean"),
        status.otherwise("same").alias("status"),
    )


def _merge_operations(
    table: KeyedTable, operations: DataFrame, side_outputs: dict[str, DataFrame]
) -> None:
    """Merge operations into the feature table. The first merge is the historical load."""
    is_initial_load = not table.exists()
    batch_edges = edges = (
        Log(operations, OPERATION_COLUMNS).graph(OPERATION_COLUMNS.graph_links).edges
    )
    non_null_edges = batch_edges.filter(F.isnotnull("value"))
    edges = edges.withColumn("known_rows", F.lit(0))
    if not is_initial_load:
        existing_edges = table.look_up("edges", non_null_edges)
        combined_edges = union_all(
            [edges, existing_edges.withColumnRenamed("n_rows", "known_rows")]
        )
        count_aggs = [total(name).alias(name) for name in ("n_rows", "known_rows")]
        edges = materialize(
            combined_edges.groupBy(*FEATURE_KEYS, "value").agg(*count_aggs)
        )

    is_changed = F.lit(not is_initial_load) & (F.col("rows_sum") > 0)
    deltas = _gains(edges).withColumns(
        {"in_history": F.lit(is_initial_load), "is_changed": is_changed}
    )
    merge_aggs = [
        *[F.sum(c).alias(c) for c in SUM_COLUMNS],
        *[F.max(c).alias(c) for c in MAX_AGG_COLUMNS],
    ]
    table.merge(materialize(deltas), merge_aggs, edges=non_null_edges, **side_outputs)


def _gains(edges: DataFrame) -> DataFrame:
    """Compute each user's feature deltas from all edges of the affected values.

    Edges hold their stored count in ``known_rows`` and their incoming count in ``n_rows``. An
    existing edge contributes the increase in its value's counts; a new edge contributes the totals.
    """
    is_new = F.col("known_rows") == 0
    value_counts = (
        edges.filter(F.isnotnull("value"))
        .groupBy(*VALUE_KEYS)
        .agg(
            F.sum(F.col("known_rows") + F.col("n_rows")).alias("all_rows"),
            F.sum("n_rows").alias("new_rows"),
            F.count("*").alias("all_users"),
            F.count_if(is_new).alias("new_users"),
        )
    )
    has_value = F.isnotnull("value")
    return (
        skew_aware_lookup(
            edges, materialize(value_counts), VALUE_KEYS, load="all_users"
        )
        .groupBy(*FEATURE_KEYS)
        .agg(
            total(F.when(has_value, F.col("n_rows"))).alias("own_rows"),
            total(F.when(is_new, F.col("all_rows")).otherwise(F.col("new_rows"))).alias(
                "rows_sum"
            ),
            total(
                F.when(is_new, F.col("all_users")).otherwise(F.col("new_users"))
            ).alias("users_sum"),
            F.count_if(has_value & is_new).alias("n_values"),
            F.max("all_users").alias("users_max"),
        )
    )
