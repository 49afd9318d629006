"""Naive Bayes on token arrays, fitting the models for all folds from a single grouped count.

Tokens may be of any type, and ``n_features`` is the vocabulary size. Priors are unsmoothed class
frequencies; MLlib's implementation smooths them and needs the vocabulary in memory.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitforge.functions.values import typed_literal
from traitforge.learning.base import Examples, FeatureForm
from traitforge.learning.weights import TokenWeights
from traitforge.runtime import materialize

ModelClassMatrix = list[list[float]]


@dataclass(frozen=True)
class MultinomialBayes:
    """Multinomial Naive Bayes on token counts, with additive smoothing."""

    smoothing: float = 1.0

    form = FeatureForm.TOKENS

    def fit(self, examples: Examples, held_out_folds: Sequence[int]) -> TokenWeights:
        counts_df = _count_tokens(examples, held_out_folds, F.col("features"))
        totals = _sum_cells(
            counts_df, "counts", len(held_out_folds), examples.n_classes
        )
        total_smoothing = self.smoothing * examples.n_features
        weights = _map_cells(
            totals,
            lambda n, total: F.log((n + self.smoothing) / (total + total_smoothing)),
        )
        weights_df = counts_df.select("token", "n_times", weights.alias("weights"))
        return TokenWeights(
            weights_df, list(held_out_folds), _log_priors(examples, held_out_folds)
        )


@dataclass(frozen=True)
class BernoulliBayes:
    """Bernoulli Naive Bayes on token presence or absence, with additive smoothing."""

    smoothing: float = 1.0

    form = FeatureForm.TOKENS

    def fit(self, examples: Examples, held_out_folds: Sequence[int]) -> TokenWeights:
        counts_df = _count_tokens(
            examples, held_out_folds, F.array_distinct("features")
        )
        class_sizes = [examples.training_sizes(fold) for fold in held_out_folds]
        alpha = self.smoothing
        # The intercept assumes every token is absent; a present token's weight corrects for that.
        log_prob_absent = _map_cells(
            class_sizes, lambda n, size: F.log1p(-(n + alpha) / (size + 2 * alpha))
        )
        weights = _map_cells(
            class_sizes, lambda n, size: F.log((n + alpha) / (size - n + alpha))
        )
        log_prob_absent_sums = _sum_cells(
            counts_df.select(log_prob_absent.alias("absent")),
            "absent",
            len(held_out_folds),
            examples.n_classes,
        )
        n_unseen = examples.n_features - counts_df.count()
        intercepts = [
            [
                log_prior
                + absent_sum
                + n_unseen * math.log1p(-alpha / (size + 2 * alpha))
                for log_prior, absent_sum, size in zip(*model_stats)
            ]
            for model_stats in zip(
                _log_priors(examples, held_out_folds), log_prob_absent_sums, class_sizes
            )
        ]
        weights_df = counts_df.select("token", "n_times", weights.alias("weights"))
        return TokenWeights(
            weights_df, list(held_out_folds), intercepts, presence_only=True
        )


def _count_tokens(
    examples: Examples, held_out_folds: Sequence[int], tokens: Column
) -> DataFrame:
    """Return training-set ``counts`` by model and class for every token in the full dataset."""
    counts = _build_matrix(
        len(held_out_folds),
        examples.n_classes,
        lambda model_index, target: f"count_if(target = {target} AND fold <> {held_out_folds[model_index]})",
    )
    tokens_df = examples.rows.select("fold", "target", F.explode(tokens).alias("token"))
    by_token = tokens_df.groupBy("token")
    return materialize(
        by_token.agg(F.count("*").alias("n_times"), counts.alias("counts"))
    )


def _sum_cells(
    df: DataFrame, column: str, n_models: int, n_classes: int
) -> ModelClassMatrix:
    sums = _build_matrix(
        n_models, n_classes, lambda m, k: f"coalesce(sum({column}[{m}][{k}]), 0)"
    )
    return df.agg(sums).first()[0]


def _build_matrix(
    n_models: int, n_classes: int, cell_expr_fn: Callable[[int, int], str]
) -> Column:
    row_exprs = (
        ", ".join(cell_expr_fn(m, k) for k in range(n_classes)) for m in range(n_models)
    )
    return F.array(*[F.expr(f"array({row_expr})") for row_expr in row_exprs])


def _map_cells(
    totals: ModelClassMatrix, fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``fn`` element-wise to the ``counts`` column and the ``totals`` matrix."""
    totals_literal = typed_literal(totals, "array<array<double>>")
    return F.zip_with(
        "counts", totals_literal, lambda counts, sums: F.zip_with(counts, sums, fn)
    )


def _log_priors(examples: Examples, held_out_folds: Sequence[int]) -> ModelClassMatrix:
    def compute_log_frequencies(class_sizes: list[int]) -> list[float]:
        if not any(class_sizes):
            return [0.0] * len(class_sizes)
        return [
            math.log(size / sum(class_sizes)) if size else -math.inf
            for size in class_sizes
        ]

    return [
        compute_log_frequencies(examples.training_sizes(fold))
        for fold in held_out_folds
    ]
