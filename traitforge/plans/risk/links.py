"""Jobs that compute per-user graph features from shared devices, networks and accounts.

Fraud rings reuse equipment, so these are the strongest signals in the logs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.catalog import job
from traitforge.operators.combinations import Combinations
from traitforge.operators.reshape import melt
from traitforge.plans.risk.columns import OPERATION_COLUMNS
from traitforge.plans.risk.logs import SPLIT_USER_KEYS, Log, apply_to_both_logs
from traitforge.runtime import resolve_output_folder
from traitforge.sources.deliveries import IncrementalAggregates
from traitforge.sources.incremental import KeyedTable
from traitforge.sources.tables import read_table

EDGE_KEYS = (*SPLIT_USER_KEYS, "link", "link_value")


@job
def popularity_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise how widely the link values in each user's events are shared."""
    return apply_to_both_logs(
        spark,
        input_dir,
        lambda log: log.graph(log.columns.popularity_links).popularity_profile(),
    )


@job
def propagated_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute column counts and distinct counts per link value and propagate them to its users."""

    def compute_counts(log: Log) -> DataFrame:
        partners = log.columns.propagation_partners
        return (
            log.graph(partners).propagated_counts(partners).long("link", "column_name")
        )

    return apply_to_both_logs(spark, input_dir, compute_counts)


@job
def propagated_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute day, amount and balance statistics per link value and propagate them to its users."""

    def compute_stats(log: Log) -> DataFrame:
        graph = log.graph(log.columns.propagation_links)
        return graph.propagated_stats(log.columns.numeric).long("link", "column_name")

    return apply_to_both_logs(spark, input_dir, compute_stats)


@job
def sharing_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count other users sharing each user's devices and networks, and measure their concentration."""
    return apply_to_both_logs(
        spark,
        input_dir,
        lambda log: log.graph(log.columns.sharing_links).sharing_exposure(),
    )


@job
def neighbour_degree(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the events and users associated with each user's distinct link values."""
    return apply_to_both_logs(
        spark,
        input_dir,
        lambda log: log.graph(log.columns.graph_links).neighbour_degree(),
    )


@job
def attribute_fanout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the values of one link column that co-occur with a user's values of another."""
    return apply_to_both_logs(
        spark,
        input_dir,
        lambda log: _find_combinations(log).fanout().long("centre", "neighbour"),
    )


@job
def pair_cooccurrence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the users who share each user's pairs of link values."""
    return apply_to_both_logs(
        spark,
        input_dir,
        lambda log: _find_combinations(log).cooccurrence().long("centre", "neighbour"),
    )


@job
def link_edge_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Incrementally merge daily operations into the user-to-value edge table ``link_edges``.

    A rerun ingests new days and any late-arriving rows for days that were already processed.
    """
    edge_table = KeyedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/link_edges", EDGE_KEYS
    )
    edges = IncrementalAggregates(
        edge_table,
        "day_no",
        _dated_link_values,
        [],
        {"first_day": F.min, "last_day": F.max},
    )
    return edges.take_in(
        read_table(spark, input_dir, OPERATION_COLUMNS.table), deliveries
    )


def _find_combinations(log: Log) -> Combinations:
    return Combinations.find(
        log.graph(log.columns.graph_links), log.columns.graph_partners
    )


def _dated_link_values(operations: DataFrame) -> DataFrame:
    unpivoted_df = melt(
        operations,
        [*SPLIT_USER_KEYS, "day_no"],
        OPERATION_COLUMNS.graph_links,
        *EDGE_KEYS[-2:],
    )
    day_columns = dict.fromkeys(("first_day", "last_day"), F.col("day_no"))
    return unpivoted_df.filter(F.isnotnull("link_value")).withColumns(day_columns)
