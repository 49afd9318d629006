"""Per-round evaluation metrics (learning curves) for monitoring boosting and early stopping."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitforge.learning.questions import answer_counts
from traitforge.learning.rounds import SCORE_DIGITS, rankings, summed_log_losses
from traitforge.learning.trees import Trees
from traitforge.operators.metrics import TPR_WEIGHTS

# Maps each metric name to its value after each boosting round.
Curves = Mapping[str, Sequence[float]]

LOG_LOSS, ROC_AUC, WEIGHTED_TPR = METRICS = ("log_loss", "roc_auc", "weighted_tpr")


@dataclass(frozen=True)
class Metric:
    """An evaluation metric from ``METRICS``.

    ROC AUC and weighted TPR require binary labels and break score ties by ``key``.
    """

    name: str = LOG_LOSS
    key: str | None = None

    def __post_init__(self) -> None:
        if self.name not in METRICS:
            raise ValueError(f"The metric must be one of {', '.join(METRICS)}.")

    def losses(self, curves: Curves) -> list[float]:
        """Return this metric's curve, negated if needed so that lower is better."""
        return [
            value if self.name == LOG_LOSS else -value for value in curves[self.name]
        ]

    def measure(
        self, trees: Trees, eval_df: DataFrame, class_sizes: Sequence[int]
    ) -> Curves:
        """Compute the metric curves of a full ensemble, given the number of examples per class."""
        if self.name == LOG_LOSS:
            scale = sum(map(sum, answer_counts(class_sizes))) / sum(class_sizes)
            return {LOG_LOSS: [loss * scale for loss in trees.log_losses(eval_df)[1:]]}
        return self.measure_further(
            trees[1:], trees[:1].with_margin(eval_df), class_sizes
        )

    def measure_further(
        self, new_trees: Trees, eval_df: DataFrame, class_sizes: Sequence[int]
    ) -> Curves:
        """Compute the metric curves for the additional boosting rounds in ``new_trees``.

        ``eval_df`` must contain the cumulative ``margin`` of all earlier rounds. ROC AUC and
        weighted TPR are computed from a single ranking, and both are 0 if a class is absent. Log
        loss is unweighted and averaged per original example, not per binary-label row.
        """
        leaves = vector_to_array("leaves").cast("array<int>").alias("leaves")
        leaves_df = new_trees.with_leaves(eval_df)
        n_rounds = len(new_trees)
        if self.name == LOG_LOSS:
            losses = summed_log_losses(
                leaves_df.select("label", "margin", leaves), new_trees.leaf_steps()
            )
            return {LOG_LOSS: [loss / sum(class_sizes) for loss in losses]}
        if not all(class_sizes):
            return {ROC_AUC: [0.0] * n_rounds, WEIGHTED_TPR: [0.0] * n_rounds}

        n_negatives, n_positives = class_sizes
        # Convert each false-positive rate to the nearest count of negatives, rounding ties down.
        fp_cutoffs = [
            (n_negatives * per_mille + 499) // 1000 for per_mille in TPR_WEIGHTS
        ]
        keyed_df = leaves_df.select(
            "label", "margin", leaves, F.col(self.key).alias("key")
        )
        concordant_pairs, true_positives = zip(
            *rankings(keyed_df, new_trees.leaf_steps(), sum(class_sizes), fp_cutoffs)
        )
        # Weights are multiples of 0.1, so scale them to integers to make equal rates tie exactly.
        int_weights = [round(10 * weight) for weight in TPR_WEIGHTS.values()]
        return {
            ROC_AUC: [
                n_pairs / (n_positives * n_negatives) for n_pairs in concordant_pairs
            ],
            WEIGHTED_TPR: [
                math.sumprod(int_weights, tp_counts) / (10 * n_positives)
                for tp_counts in true_positives
            ],
        }


def round_score(probability: Column) -> Column:
    """Round a score so that ties do not depend on the order in which tree outputs are summed."""
    return F.rint(probability * 10**SCORE_DIGITS) / 10**SCORE_DIGITS


def best_round(losses: Sequence[float], patience: int) -> int:
    """Return the 1-based round with the lowest loss under early stopping.

    The search stops after ``patience`` rounds without improvement.
    """
    best_index = 0
    for index, loss in enumerate(losses):
        if index - best_index > patience:
            break
        if loss < losses[best_index]:
            best_index = index
    return best_index + 1
