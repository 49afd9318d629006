"""Graph features from values shared by users: devices, networks, places, merchants and accounts.

Every feature follows the same pattern: aggregate events into user-value edges, compute a statistic
once per value, join it to the edges and aggregate per user. There are no user-to-user joins, and
the number of shuffles is independent of the number of columns.

Edges are materialized twice, bucketed by user and by value. A lookup therefore only shuffles the
statistics back to the user partitions. Statistics for hot values are broadcast instead.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitforge.functions.aggregates import sample_std, total, weighted_mean
from traitforge.functions.values import typed_literal
from traitforge.operators import distributions
from traitforge.operators.dealing import Buckets, Dealt
from traitforge.operators.features import FeatureTable, pivot_array_features
from traitforge.operators.reshape import (
    column_name_at,
    melt,
    posexplode_columns,
    pack_cells,
    union_all,
    unpack_cells,
)
from traitforge.operators.skew import estimate_key_loads, skew_aware_lookup
from traitforge.runtime import materialize

# Approximate memory footprint of an edge and its value's statistics, measured in grouped cells.
CELLS_PER_EDGE = 10

# Maps each link column to the partner columns it is paired with.
Partners = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class PairMetrics:
    """Metrics per user, link and partner column.

    There is one row per user and ``link``, with one struct per partner in the ``figures`` array.
    This shuffles 10-20x fewer rows than using one row per pair.
    """

    rows: DataFrame
    partners: Partners

    @property
    def keys(self) -> list[str]:
        return [
            column for column in self.rows.columns if column not in ("link", "figures")
        ]

    @property
    def names(self) -> list[str]:
        return self.rows.schema["figures"].dataType.elementType.names

    def long(self, link_column: str, partner_column: str) -> DataFrame:
        """Explode to one row per user, link and partner, using the given output column names."""
        partner_names = typed_literal(dict(self.partners), "map<string,array<string>>")[
            F.col("link")
        ]
        pairs = self.rows.select(
            "*", F.posexplode(partner_names).alias("at", partner_column)
        )
        metrics = pairs.selectExpr(
            *self.keys, f"link AS {link_column}", partner_column, "figures[at] AS own"
        )
        return metrics.select(*self.keys, link_column, partner_column, "own.*")

    def features(self, name_templates: Mapping[str, str]) -> FeatureTable:
        """Pivot to one row per user. Each metric's template takes ``{link}`` and ``{partner}``."""
        values = F.concat(
            *[F.col("figures")[name].cast("array<double>") for name in name_templates]
        )
        feature_names = {
            (link,): [
                template.format(link=link, partner=partner)
                for template in name_templates.values()
                for partner in partners
            ]
            for link, partners in self.partners.items()
        }
        return pivot_array_features(
            self.rows, self.keys, ["link"], feature_names, values
        )


@dataclass(frozen=True)
class LinkGraph:
    """A bipartite graph of users and the values in an event log's ``links`` columns.

    Each ``scope``, such as a dataset split, is processed independently. The user and scope columns
    must not be null. Unless documented otherwise, results include every user and link, even if the
    user has no value for that link. Methods that accept ``links`` or ``partners`` only process
    that subset, so features for different links can reuse the same edges.

    Pass ``by_user`` to avoid a shuffle if the log is already partitioned by user, or by user and
    scope.
    """

    log: DataFrame
    links: Sequence[str]
    user: str = "uid"
    scope: Sequence[str] = ()
    by_user: Dealt | None = None

    @property
    def user_keys(self) -> list[str]:
        return [*self.scope, self.user]

    @property
    def value_keys(self) -> list[str]:
        return [*self.scope, "link", "value"]

    def events(self, cells_per_row: int) -> Dealt:
        """Return the log partitioned by user, sized for ``cells_per_row`` cells per event."""
        if self.by_user is not None:
            return self.by_user
        n_cells = self.log.count() * cells_per_row
        return Dealt.of(
            self.log, Buckets.sized(self.log.sparkSession, [self.user], n_cells)
        )

    @property
    def edges(self) -> DataFrame:
        """Materialized ``n_rows`` per user, ``link`` and ``value``, including null values."""
        return self.edges_by_user.rows

    @cached_property
    def edges_by_user(self) -> Dealt:
        return self.events(len(self.links)).map(self._count_edges).stored()

    @cached_property
    def edges_by_value(self) -> Dealt:
        """Non-null edges bucketed by value. Edges of hot values are not materialized again."""
        spark = self.log.sparkSession
        keys = self.value_keys
        non_null_edges = self.edges.dropna(subset=keys)
        buckets = Buckets.sized(spark, keys, self.edges.count() * CELLS_PER_EDGE)
        key_loads = estimate_key_loads(non_null_edges, keys, "n_rows")
        partitioned = Dealt.of(
            non_null_edges, buckets.matching_shuffles(spark), key_loads
        )
        return replace(
            partitioned, ordinary=partitioned.buckets.store(partitioned.ordinary)
        )

    def prepared(self) -> "LinkGraph":
        """Materialize the edges eagerly so threads sharing this graph do not repeat the work."""
        _ = self.edges_by_value
        return self

    def popularity(self) -> DataFrame:
        """Count distinct users (``value_users``) and events (``value_rows``) per value."""
        return self._count_holders(self.edges.filter(F.isnotnull("value")))

    def popularity_profile(self) -> DataFrame:
        """Compute the mode, max, mean, std and median of users per value over each user's events.

        Each user's events are aggregated across all scopes.
        """
        if list(self.edges_by_user.buckets.keys) != [self.user]:
            raise ValueError(
                "A profile over all scopes needs a log that is dealt by user alone."
            )
        group_keys = [self.user, "link"]

        def summarize(edges: DataFrame) -> DataFrame:
            # User counts sum to the number of edges e, so fewer than sqrt(2e) are distinct.
            histogram = distributions.cumulative_histogram(
                edges, group_keys, "value_users", "n_rows", few_values=True
            )
            return histogram.groupBy(*group_keys).agg(
                distributions.mode().alias("mode_users"),
                F.max("value").alias("max_users"),
                distributions.mean().alias("mean_users"),
                distributions.std().alias("std_users"),
                distributions.quantile(0.5).alias("median_users"),
            )

        return self._edges_with_popularity(self.links).per_key(summarize)

    def neighbour_degree(self) -> DataFrame:
        """Aggregate event and user counts over a user's distinct values, including that user."""
        return self._per_link(
            self._edges_with_popularity(self.links),
            total(F.when(F.col("has_value"), F.col("n_rows"))).alias("own_rows"),
            total("value_rows").alias("rows_sum"),
            total("value_users").alias("users_sum"),
            F.max("value_users").alias("users_max"),
            F.avg("value_users").alias("users_mean"),
        )

    def sharing_exposure(self, links: Sequence[str] | None = None) -> DataFrame:
        """Count other users sharing each user's distinct values, for users with a non-null value.

        ``shared_ratio`` measures how concentrated the sharing is in a single value. The median sum
        is added to the denominator as smoothing, so users who share little do not score highly.
        """
        n_other_users = F.col("value_users") - 1
        edges = self._edges_with_popularity(links or self.links)
        exposure = edges.buckets.store(
            self._per_link(
                edges.map(lambda df: df.filter("has_value")),
                F.sum(n_other_users).alias("shared_sum"),
                F.max(n_other_users).alias("shared_max"),
            )
        )
        keys = [*self.scope, "link"]
        medians = distributions.exact_quantiles(
            exposure, keys, "shared_sum", {"median_sum": 0.5}
        )
        ratio = F.try_divide("shared_max", F.col("shared_sum") + F.col("median_sum"))
        return skew_aware_lookup(exposure, materialize(medians), keys).select(
            *exposure.columns, "median_sum", ratio.alias("shared_ratio")
        )

    def propagated_counts(
        self, partners: Partners, sum_type: str = "bigint"
    ) -> PairMetrics:
        """Sum each partner column's per-value non-null and distinct counts over a user's events.

        The sums grow quadratically with a hot user's event count. Use ``sum_type="double"`` to
        avoid overflow.
        """
        sums_sql = ", ".join(
            f"struct(coalesce(sum({sum_type}(n_rows) * filled_{slot}), 0) AS count_sum,"
            f" coalesce(sum({sum_type}(n_rows) * distinct_{slot}), 0) AS distinct_sum)"
            for slot in partner_slots(partners)
        )
        return self.roll_up(
            self._contents(partners), F.expr(f"array({sums_sql})"), partners
        )

    def propagated_stats(
        self, columns: Sequence[str], links: Sequence[str] | None = None
    ) -> PairMetrics:
        """Average each numeric column's per-value max, min, sum, mean and std over a user's events.

        Events for which a statistic is null are excluded from that statistic's average.
        """
        agg_funcs = {
            "max": F.max,
            "min": F.min,
            "sum": total,
            "mean": F.avg,
            "std": sample_std,
        }

        def summarize(column: str) -> Column:
            numeric_value = F.col(column).cast("double")
            fields = [
                agg_func(numeric_value).alias(name)
                for name, agg_func in agg_funcs.items()
            ]
            return F.struct(*fields).alias(column)

        def average_stats(column: str) -> Column:
            means = [
                weighted_mean(F.col(column)[name], F.col("n_rows"))
                for name in agg_funcs
            ]
            return F.struct(
                *[mean.alias(f"avg_{name}") for mean, name in zip(means, agg_funcs)]
            )

        partners = dict.fromkeys(links or self.links, columns)
        link_events = self._sightings(
            list(partners), {name: F.col(name) for name in columns}
        )
        value_stats = link_events.groupBy(*self.value_keys).agg(
            *map(summarize, columns)
        )
        return self.roll_up(
            value_stats, F.array(*map(average_stats, columns)), partners
        )

    def roll_up(
        self, value_stats: DataFrame, metrics: Column, partners: Partners
    ) -> PairMetrics:
        """Join per-value statistics to the edges and aggregate them per user and link.

        ``value_stats`` must come from a grouping by ``value_keys``. ``metrics`` is an array with
        one struct of aggregate expressions per index in ``partner_slots``. The expressions can
        reference the statistics as well as the edge's ``n_rows`` and ``has_value``.
        """
        sizes = typed_literal(
            {link: len(names) for link, names in partners.items()}, "map<string,int>"
        )
        link_metrics = F.slice(metrics, 1, sizes[F.col("link")]).alias("figures")
        value_edges = self.edges_by_value
        stats_df = value_edges.buckets.store(value_stats)
        bucketed_stats = replace(
            value_edges, ordinary=stats_df, hot=value_edges.hot_in(stats_df)
        )
        edges = self._edges_with(bucketed_stats, list(partners))
        return PairMetrics(self._per_link(edges, link_metrics), partners)

    def _count_edges(self, events: DataFrame) -> DataFrame:
        long_df = events.select(
            *self.user_keys, posexplode_columns(self.links).alias("link", "value")
        )
        edge_counts = long_df.groupBy(*long_df.columns).agg(
            F.count("*").alias("n_rows")
        )
        return edge_counts.withColumn("link", column_name_at(F.col("link"), self.links))

    def _count_holders(self, edges: DataFrame) -> DataFrame:
        agg_exprs = F.count("*").alias("value_users"), F.sum("n_rows").alias(
            "value_rows"
        )
        return edges.groupBy(*self.value_keys).agg(*agg_exprs)

    def _per_link(self, edges: Dealt, *agg_exprs: Column) -> DataFrame:
        return edges.per_key(
            lambda df: df.groupBy(*self.user_keys, "link").agg(*agg_exprs)
        )

    def _edges_with_popularity(self, links: Sequence[str]) -> Dealt:
        return self._edges_with(self.edges_by_value.map(self._count_holders), links)

    def _edges_with(self, stats: Dealt, links: Sequence[str]) -> Dealt:
        """Return edges for ``links`` with ``has_value`` and value stats, partitioned by user."""
        keys = self.value_keys

        def select_links(edges: DataFrame) -> DataFrame:
            filtered = edges.filter(F.col("link").isin(*links))
            return filtered.withColumn("has_value", F.isnotnull("value")).drop("value")

        def get_null_and_hot_edges(edges: DataFrame) -> DataFrame:
            dfs = [edges.filter(reduce(or_, map(F.isnull, keys)))]
            if stats.hot is not None:
                dfs.append(
                    stats.hot_in(edges).join(F.broadcast(stats.hot), keys, "left")
                )
            return select_links(union_all(dfs))

        non_hot_stats = stats.ordinary.hint("shuffle_hash")
        non_hot_edges = select_links(
            self.edges_by_value.ordinary.join(non_hot_stats, keys, "left")
        )
        return self.edges_by_user.alike(non_hot_edges).union(
            self.edges_by_user.map(get_null_and_hot_edges)
        )

    def _sightings(
        self, links: Sequence[str], columns: Mapping[str, Column]
    ) -> DataFrame:
        """Return ``columns`` per event and non-null link, preserving any partitioning by user."""
        events = (self.log if self.by_user is None else self.by_user.rows).withColumns(
            columns
        )
        return melt(events, [*self.scope, *columns], links, name="link").filter(
            F.isnotnull("value")
        )

    def _contents(self, partners: Partners) -> DataFrame:
        """Compute ``filled_<slot>`` and ``distinct_<slot>`` per value for each partner column."""
        partner_columns = list(
            dict.fromkeys(name for columns in partners.values() for name in columns)
        )
        slots = {
            link: [
                list(columns).index(name) if name in columns else None
                for name in partner_columns
            ]
            for link, columns in partners.items()
        }
        link_events = self._sightings(
            list(partners), {"cells": pack_cells(partner_columns)}
        )
        agg_exprs = []
        for slot in partner_slots(partners):
            agg_exprs.append(f"sum(if(slot = {slot}, n, 0)) AS filled_{slot}")
            agg_exprs.append(f"count_if(slot = {slot}) AS distinct_{slot}")

        def count_partner_values(df: DataFrame) -> DataFrame:
            return (
                df.withColumn(
                    "slots",
                    typed_literal(slots, "map<string,array<int>>")[F.col("link")],
                )
                .transform(unpack_cells, "cells")
                .withColumn("slot", F.col("slots")[F.col("position")])
                .filter(F.isnotnull("slot"))
                .groupBy(*self.value_keys, "slot", "cell")
                .agg(F.count("*").alias("n"))
                .groupBy(*self.value_keys)
                .agg(*map(F.expr, agg_exprs))
            )

        n_cells = self.log.count() * sum(map(len, partners.values()))
        return (
            self.edges_by_value.alike(link_events, n_cells)
            .map(count_partner_values)
            .rows
        )


def partner_slots(partners: Partners) -> range:
    """Return the indices of the longest partner list."""
    return range(max(map(len, partners.values())))
