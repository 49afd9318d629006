"""The three wide feature tables used to train the risk models.

Each table is defined by a list of feature families. A family computes per-user features from one
log; all families are built concurrently for both logs and then joined to the user table. The logs
and every family's features are bucketed identically by user, so per-user aggregations and joins
need no further shuffle.
"""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.catalog import job
from traitforge.operators import categories, geo, profiles
from traitforge.operators.combinations import Combinations
from traitforge.operators.drift import compare_splits
from traitforge.operators.features import (
    FeatureTable,
    outer_join_features,
    assemble_features,
    from_columns,
    pivot_features,
    pivot_array_features,
)
from traitforge.operators.links import PairMetrics
from traitforge.plans.risk.categories import (
    count_categories,
    fit_shared_top_values,
    pivot_categories,
)
from traitforge.plans.risk.logs import (
    USER_KEYS,
    SPLIT_USER_KEYS,
    Log,
    read_logs,
    bucket_logs_by_user,
)
from traitforge.plans.risk.profiles import compare_row_counts
from traitforge.runtime import parallel_map, resolve_output_folder, run_concurrently
from traitforge.sources.store import save_table
from traitforge.sources.tables import read_table

Family = Callable[[Log], list[FeatureTable]]

# The browser IP columns are null for nearly all operations.
SPARSE_COLUMNS = ("ip2", "ip2_sub")


@job
def risk_propagation_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build one wide row per user of user-level and propagated statistics, with -1 for nulls."""
    users = read_table(spark, input_dir, "risk_users")
    return propagation_table(users, *read_logs(spark, input_dir)).wide()


@job
def risk_behaviour_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build one wide row per user of category, movement and popularity features, with 0 for nulls."""
    users = read_table(spark, input_dir, "risk_users")
    return behaviour_table(users, *read_logs(spark, input_dir)).wide()


@job
def risk_graph_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 883 graph features in long format, with one row per user and feature.

    Also saves ``graph_features``, the same values in wide format with one row per user.
    """
    users = read_table(spark, input_dir, "risk_users").drop("tag")
    wide_df = graph_table(users, *read_logs(spark, input_dir)).wide().drop("split")
    saved_df = save_table(
        wide_df, f"{resolve_output_folder(spark, output_dir)}/graph_features"
    )
    return from_columns(saved_df, USER_KEYS).long()


@job
def risk_feature_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each graph feature's drift between training and test users, without using labels."""
    users = read_table(spark, input_dir, "risk_users").drop("tag")
    return compare_splits(
        graph_table(users, *read_logs(spark, input_dir)), undefined=-1
    )


def propagation_table(
    users: DataFrame, operations: Log, transactions: Log
) -> FeatureTable:
    logs = bucket_logs_by_user([operations, transactions], SPLIT_USER_KEYS)
    blocks = _build_feature_blocks(
        logs, [_completeness_features, _numeric_features, _propagation_features]
    )
    return assemble_features(users, blocks, fill=-1, buckets=logs[0].by_user.buckets)


def behaviour_table(
    users: DataFrame, operations: Log, transactions: Log
) -> FeatureTable:
    logs = bucket_logs_by_user([operations, transactions], USER_KEYS)
    blocks = _build_feature_blocks(
        logs,
        [
            _histogram_features,
            _top_value_features,
            _movement_features,
            _popularity_features,
        ],
    )
    row_count_features = from_columns(
        compare_row_counts(operations, transactions), USER_KEYS
    )
    return assemble_features(
        users, [*blocks, row_count_features], fill=0, buckets=logs[0].by_user.buckets
    )


def graph_table(users: DataFrame, operations: Log, transactions: Log) -> FeatureTable:
    logs = bucket_logs_by_user([operations, transactions], SPLIT_USER_KEYS)
    blocks = _build_feature_blocks(
        logs, [_distinct_count_features, _graph_walk_features]
    )
    return assemble_features(users, blocks, fill=-1, buckets=logs[0].by_user.buckets)


def _build_feature_blocks(
    logs: Sequence[Log], families: Sequence[Family]
) -> list[FeatureTable]:
    def build_family(task: tuple[Log, Family]) -> list[FeatureTable]:
        log, family = task
        blocks = [block.prefixed(log.columns.prefix) for block in family(log)]
        return parallel_map(
            spark, lambda block: block.stored(log.by_user.buckets), blocks
        )

    spark = logs[0].rows.sparkSession
    blocks_per_task = parallel_map(spark, build_family, product(logs, families))
    return [block for blocks in blocks_per_task for block in blocks]


def _pivot_metrics(
    df: DataFrame,
    keys: Sequence[str],
    pivot_columns: Sequence[str],
    pivot_values: Sequence,
    prefix: str,
) -> FeatureTable:
    """Pivot all metrics of a long-format DataFrame into features named ``<prefix>_<metric>``."""
    name_templates = {
        name: f"{prefix}_{name}"
        for name in df.columns
        if name not in (*keys, *pivot_columns)
    }
    return pivot_features(df, keys, pivot_columns, pivot_values, name_templates)


def _completeness_features(log: Log) -> list[FeatureTable]:
    columns = log.columns.attributes
    counts = log.by_user.buckets.store(
        profiles.completeness_counts(log.by_user, SPLIT_USER_KEYS, columns)
    )
    event_counts = counts.filter(F.col("column_name") == columns[0]).select(
        *SPLIT_USER_KEYS, "n_rows"
    )
    return [
        from_columns(event_counts, SPLIT_USER_KEYS),
        _pivot_metrics(
            counts.drop("n_rows"), SPLIT_USER_KEYS, ["column_name"], columns, "{}"
        ),
    ]


def _numeric_features(log: Log) -> list[FeatureTable]:
    columns = log.columns.numeric
    profile = profiles.numeric_profile(log.by_user, SPLIT_USER_KEYS, columns)
    stats_without_counts = profile.drop("n_values", "n_distinct")
    return [
        _pivot_metrics(
            stats_without_counts, SPLIT_USER_KEYS, ["column_name"], columns, "{}"
        )
    ]


def _partner_via_link_features(metrics: PairMetrics) -> FeatureTable:
    return metrics.features(
        {name: "{partner}_via_{link}_" + name for name in metrics.names}
    )


def _propagation_features(log: Log) -> list[FeatureTable]:
    """Build propagated counts, propagated statistics and sharing exposure features.

    All three reuse the same materialized edges.
    """
    spec = log.columns
    partners = spec.propagation_partners
    sharing_links = spec.sharing_links
    graph = log.graph(
        dict.fromkeys([*partners, *spec.propagation_links, *sharing_links])
    ).prepared()
    counts, stats, exposure = run_concurrently(
        log.rows.sparkSession,
        lambda: graph.propagated_counts(partners, sum_type="double"),
        lambda: graph.propagated_stats(spec.numeric, spec.propagation_links),
        lambda: graph.sharing_exposure(sharing_links),
    )
    # Drop the median: it is constant within a split, so it would only leak the split to the model.
    exposure_features = _pivot_metrics(
        exposure.drop("median_sum"), SPLIT_USER_KEYS, ["link"], sharing_links, "{}"
    )
    return [
        _partner_via_link_features(counts),
        _partner_via_link_features(stats),
        exposure_features,
    ]


def _histogram_features(log: Log) -> list[FeatureTable]:
    buckets = log.by_user.buckets
    counts = buckets.store(log.per_user(count_categories))
    stats = categories.histogram_stats(counts, USER_KEYS, buckets.count)
    return [
        pivot_categories(counts, log.columns.histogram_attributes, buckets.count),
        _pivot_metrics(
            stats, USER_KEYS, ["attribute"], log.columns.histogram_attributes, "{}"
        ),
    ]


def _top_value_features(log: Log) -> list[FeatureTable]:
    vocabulary = fit_shared_top_values(log)
    encoded_df = log.by_user.buckets.store(
        log.per_user(
            lambda user_log: categories.topk_encoding(
                user_log.rows, USER_KEYS, vocabulary
            )
        )
    )
    feature_names = {
        (column,): [f"{column}_top_{i + 1}" for i in range(len(values))]
        for column, values in vocabulary.items()
    }
    counts = F.col("kept_counts").cast("array<double>")
    return [
        pivot_array_features(
            encoded_df, USER_KEYS, ["column_name"], feature_names, counts
        ),
        _pivot_metrics(
            encoded_df.drop("kept_counts"),
            USER_KEYS,
            ["column_name"],
            list(vocabulary),
            "{}_top",
        ),
    ]


def _movement_features(log: Log) -> list[FeatureTable]:
    extent = log.per_user(lambda user_log: geo.extent(user_log.enriched, USER_KEYS))
    daily_range = log.per_user(
        lambda user_log: geo.daily_range(user_log.enriched, USER_KEYS, "day_no")
    )
    return [
        outer_join_features(
            [
                from_columns(extent, USER_KEYS),
                from_columns(daily_range, USER_KEYS).prefixed("daily"),
            ]
        )
    ]


def _popularity_features(log: Log) -> list[FeatureTable]:
    links = log.columns.popularity_links
    return [
        _pivot_metrics(
            log.graph(links).popularity_profile(), USER_KEYS, ["link"], links, "{}"
        )
    ]


def _distinct_count_features(log: Log) -> list[FeatureTable]:
    columns = [name for name in log.columns.attributes if name not in SPARSE_COLUMNS]
    counts = profiles.distinct_counts(log.by_user, SPLIT_USER_KEYS, columns)
    return [from_columns(counts, SPLIT_USER_KEYS)]


def _graph_walk_features(log: Log) -> list[FeatureTable]:
    """Build degree, fan-out and co-occurrence features from the same materialized edges.

    These follow user-value-user, user-value-value and user-value-value-user paths, respectively.
    """
    links = log.columns.graph_links
    graph = log.graph(links)
    degrees, combinations = run_concurrently(
        log.rows.sparkSession,
        graph.neighbour_degree,
        lambda: Combinations.find(graph, log.columns.graph_partners),
    )
    fanout_templates = {
        f"fanout_{name}": "{partner}_per_{link}_" + name
        for name in ("sum", "max", "mean")
    }
    return [
        _pivot_metrics(
            degrees.withColumnRenamed("own_rows", "cnt"),
            SPLIT_USER_KEYS,
            ["link"],
            links,
            "{}",
        ),
        combinations.fanout().features(fanout_templates),
        combinations.cooccurrence().features(
            {"users_sum": "{link}_to_{partner}_users"}
        ),
    ]
