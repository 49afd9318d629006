"""Features derived from pairs of link values that co-occur in an event."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitforge.functions.values import typed_literal
from traitforge.operators.dealing import Dealt
from traitforge.operators.links import LinkGraph, PairMetrics, Partners, partner_slots
from traitforge.operators.repeats import find_duplicate_rows
from traitforge.operators.reshape import column_name_at
from traitforge.runtime import materialize

COMBINATION_KEYS = ("pair", "first", "second")


@dataclass(frozen=True)
class Combinations:
    """Each user's distinct value combinations for the unordered ``pairs`` of links.

    ``holders`` has one row per user and combination. ``shared`` is the result of
    ``find_duplicate_rows`` on it: the rows of the few combinations with multiple users. Both are
    materialized and reused by ``cooccurrence`` and ``fanout``.
    """

    graph: LinkGraph
    partners: Partners
    pairs: list[tuple[str, str]]
    holders_by_user: Dealt
    shared: DataFrame

    @property
    def holders(self) -> DataFrame:
        return self.holders_by_user.rows

    @classmethod
    def find(cls, graph: LinkGraph, partners: Partners) -> "Combinations":
        links = list(graph.links)
        pairs = sorted(
            {
                _sorted_pair(link, partner)
                for link in partners
                for partner in partners[link]
            }
        )
        positions = typed_literal(
            [list(map(links.index, pair)) for pair in pairs], "array<array<int>>"
        )
        values = F.array(*[F.col(link).cast("string") for link in links]).alias(
            "values"
        )

        def explode_pairs(events: DataFrame) -> DataFrame:
            # Events in a session repeat the same values, so deduplicate before exploding.
            distinct_values = events.select(*graph.user_keys, values).distinct()
            return (
                distinct_values.select("*", F.posexplode(positions).alias("pair", "at"))
                .selectExpr(
                    *graph.user_keys,
                    "pair",
                    "values[at[0]] first",
                    "values[at[1]] second",
                )
                # Keep nulls for pair 0 so that users without any combination are not dropped.
                .filter("first IS NOT NULL AND second IS NOT NULL OR pair = 0")
                .distinct()
            )

        user_combinations = (
            graph.events(cells_per_row=len(pairs)).map(explode_pairs).stored()
        )
        shared = find_duplicate_rows(
            user_combinations.rows, [*graph.scope, *COMBINATION_KEYS], graph.user
        )
        return cls(graph, partners, pairs, user_combinations, materialize(shared))

    def cooccurrence(self) -> PairMetrics:
        """Count users per combination and sum the counts over each user's distinct combinations."""
        keys = self.graph.user_keys
        self_counts = self.holders.selectExpr(
            *keys, "pair", "nvl2(first, nvl2(second, 1, 0), 0) AS users"
        )
        other_counts = self.shared.selectExpr(*keys, "pair", "n_repeats - 1 AS users")
        sums_sql = ", ".join(
            f"sum(if(pair = {index}, users, 0))" for index in range(len(self.pairs))
        )
        pair_indices = {
            link: [
                self.pairs.index(_sorted_pair(link, partner))
                for partner in link_partners
            ]
            for link, link_partners in self.partners.items()
        }
        exploded_links = F.explode(
            typed_literal(pair_indices, "map<string,array<int>>")
        ).alias("link", "numbers")
        metrics = (
            self_counts.union(other_counts)
            .groupBy(*keys)
            .agg(F.expr(f"array({sums_sql}) AS sums"))
            .select("*", exploded_links)
            .selectExpr(
                *keys, "link", "transform(numbers, n -> struct(sums[n] AS users_sum))"
            )
        )
        return PairMetrics(metrics.toDF(*keys, "link", "figures"), self.partners)

    def fanout(self) -> PairMetrics:
        """Count distinct partner values per link value and aggregate over each user's distinct values."""
        is_linked = " AND ".join(
            ["has_value", *[f"isnotnull({key})" for key in self.graph.scope]]
        )
        # A value that appears in no combination has null fanouts, which count as 0.
        metrics_sql = ", ".join(
            f"struct(coalesce(sum(fanout_{slot}), 0) AS fanout_sum,"
            f" coalesce(max(fanout_{slot}), max(if({is_linked}, 0, NULL))) AS fanout_max,"
            f" try_divide(coalesce(sum(fanout_{slot}), 0), count_if({is_linked})) AS fanout_mean)"
            for slot in partner_slots(self.partners)
        )
        return self.graph.roll_up(
            self._fanouts(), F.expr(f"array({metrics_sql})"), self.partners
        )

    def _fanouts(self) -> DataFrame:
        """Count distinct combinations per link value and partner.

        Subtracts duplicates from the ``holders`` row count to avoid shuffling all combinations again.
        """
        graph, links = self.graph, list(self.graph.links)

        def get_link_and_slot(link: str, partner: str) -> list[int]:
            link_partners = list(self.partners.get(link, ()))
            return [
                links.index(link),
                link_partners.index(partner) if partner in link_partners else -1,
            ]

        endpoints = [
            [*get_link_and_slot(left, right), *get_link_and_slot(right, left)]
            for left, right in self.pairs
        ]
        duplicates = self.shared.filter("NOT is_first").selectExpr(
            *graph.scope, *COMBINATION_KEYS, "-1 n"
        )
        endpoint_counts = (
            self.holders.dropna()
            .select(*graph.scope, *COMBINATION_KEYS, F.lit(1).alias("n"))
            .unionByName(duplicates)
            .withColumn(
                "at", typed_literal(endpoints, "array<array<int>>")[F.col("pair")]
            )
            .selectExpr(
                *graph.scope,
                "n",
                "stack(2, at[0], at[1], first, at[2], at[3], second) AS (link, slot, value)",
            )
            .withColumn("link", column_name_at(F.col("link"), links))
        )
        sum_exprs = [
            f"sum(if(slot = {slot}, n, 0)) AS fanout_{slot}"
            for slot in partner_slots(self.partners)
        ]
        return endpoint_counts.groupBy(*graph.value_keys).agg(*map(F.expr, sum_exprs))


def _sorted_pair(left: str, right: str) -> tuple[str, str]:
    return min(left, right), max(left, right)
