"""Mix sources to target weights using capped water-filling.

Each source is allocated a weighted share of a word budget, capped at ``max_epochs`` epochs. Budget
that a small source cannot fill is redistributed to the others in proportion to their weights.
Each source's target is then met with full epochs plus one partial epoch sampled in seeded order.

Only ids, sizes and hashes are shuffled. The plan has one row per source, and a document's repeat
count follows from the plan and its own hash, so the text is never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitforge.functions.values import typed_literal
from traitforge.llm.columns import (
    WORD,
    count_matches,
    text_or_empty,
    unique_column_name,
)
from traitforge.operators.ordering import rank_rows, running_totals
from traitforge.operators.skew import SkewedFrame, skew_aware_lookup
from traitforge.runtime import materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mixture.

    ``weights`` maps sources to weights; unlisted sources get zero. A sequence of weights is
    assigned round-robin to the sources in code point order, nulls last. ``budget`` is the size of
    the mixture as a multiple of the corpus word count.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative."
            )


class Mixture:
    """Samples documents according to a ``MixConfig``. The input also needs a ``source`` column.

    Null is treated as a regular source, and null text has zero words. Sources with no words are
    not sampled. Every row counts as a document; rows with the same id and text get the same repeat
    count. If all sources reach their cap, the mixture stays under budget. Each source's word count
    is within half a document of its target, and results do not depend on partitioning. Long texts
    are never truncated. Other columns may have any name, and empty input produces no rows.
    """

    def __init__(self, docs: DataFrame, config: MixConfig):
        self._docs, self._recipe = docs, config
        self._draw = F.xxhash64(F.lit(config.seed), "doc_id", "text")

    @cached_property
    def plan(self) -> DataFrame:
        """The sampling plan, one row per source: ``n_docs``, ``source_size``, ``weight``,
        ``target``, ``whole_epochs`` and ``last_draw``, the largest hash in the partial epoch.
        """
        totals = self._sizes.groupBy("source_key", "source").agg(
            F.count("*").alias("n_docs"), F.sum("size").alias("source_size")
        )
        sources = materialize(_assign_weights(totals, self._recipe.weights))
        targets = sources.withColumn("target", _allocate_targets(sources, self._recipe))
        epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        targets = targets.withColumn("whole_epochs", epochs)
        return materialize(
            targets.join(
                _compute_sampling_cutoffs(self._sizes, targets), "source_key", "left"
            )
        )

    def ledger(self) -> DataFrame:
        """Return each row's ``size``, source statistics, ``repeats`` and words ``taken``."""
        with_plan = skew_aware_lookup(
            self._sizes, self.plan.drop("source"), ["source_key"], load="n_docs"
        )
        repeats = _repeat_count(
            F.col("draw"), F.col("whole_epochs"), F.col("last_draw")
        )
        return with_plan.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (repeats * F.col("size")).alias("taken"),
            repeats.alias("repeats"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all their columns, replicated by their repeat count."""
        key_col, quota_col, copy_col = (
            unique_column_name(self._docs, name) for name in ("key", "quota", "copy")
        )
        quotas = self.plan.select(
            F.col("source_key").alias(key_col),
            F.struct("whole_epochs", "last_draw").alias(quota_col),
        )
        key_counts = self.plan.select(
            F.col("source_key").alias(key_col), F.col("n_docs").alias("load")
        )
        with_plan = SkewedFrame(
            self._docs.withColumn(key_col, _source_join_key()), [key_col], key_counts
        ).join(quotas)
        repeats = _repeat_count(
            self._draw, F.col(quota_col)["whole_epochs"], F.col(quota_col)["last_draw"]
        )
        copies = F.explode(F.array_repeat(F.lit(0), repeats))
        return with_plan.withColumn(copy_col, copies).drop(key_col, quota_col, copy_col)

    @cached_property
    def _sizes(self) -> DataFrame:
        return materialize(
            self._docs.select(
                "doc_id",
                "source",
                _source_join_key().alias("source_key"),
                count_matches(text_or_empty(), WORD).alias("size"),
                self._draw.alias("draw"),
            )
        )


def _source_join_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_by_key = {
            "" if name is None else f"={name}": weight
            for name, weight in weights.items()
        }
        mapped_weight = F.try_element_at(
            typed_literal(weights_by_key, "map<string, double>"), F.col("source_key")
        )
        return sources.withColumn("weight", F.zeroifnull(mapped_weight))
    ranked = rank_rows(sources, [F.asc_nulls_last("source")])
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    assigned_weight = typed_literal(list(weights), "array<double>")[weight_index]
    return ranked.select(*sources.columns, assigned_weight.alias("weight"))


def _allocate_targets(sources: DataFrame, config: MixConfig) -> Column:
    """Compute each source's target word count without exceeding its cap.

    ``words_per_weight`` is the water-filling level. Each iteration clamps the sources that would
    exceed their cap and splits the remaining budget among the rest, which can only raise the level.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * config.max_epochs
    words_per_weight, n_clamped = 0.0, -1
    while True:
        is_clamped = weight * words_per_weight > cap
        stats = sources.agg(
            F.count_if(is_clamped).alias("n_clamped"),
            (
                F.sum(size) * config.budget
                - F.sum(F.when(is_clamped, cap).otherwise(0))
            ).alias("words"),
            F.sum(F.when(~is_clamped, weight)).alias("weight"),
        ).first()
        if stats.n_clamped <= n_clamped or not stats.weight:
            return F.least(weight * words_per_weight, cap.cast("double"))
        words_per_weight = stats.words / stats.weight
        n_clamped = stats.n_clamped


def _compute_sampling_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the hash cutoff for each source's partial epoch.

    A document is included if more than half of it fits in the remaining budget.
    """
    sizes_by_hash = sizes.groupBy("source_key", "draw").agg(F.sum("size").alias("size"))
    cumulative_sizes = running_totals(
        sizes_by_hash, ["draw"], {"size": F.col("size")}, by=["source_key"]
    )
    remaining_words = F.col("target") - F.col("whole_epochs") * F.col("source_size")
    remainders = targets.select(
        "source_key", "n_docs", remaining_words.alias("remainder")
    )
    return (
        skew_aware_lookup(cumulative_sizes, remainders, ["source_key"], load="n_docs")
        .filter("cum_size - size / 2 < remainder")
        .groupBy("source_key")
        .agg(F.max("draw").alias("last_draw"))
    )


def _repeat_count(
    sample_hash: Column, whole_epochs: Column, hash_cutoff: Column
) -> Column:
    return (whole_epochs + F.when(sample_hash <= hash_cutoff, 1).otherwise(0)).cast(
        "int"
    )
