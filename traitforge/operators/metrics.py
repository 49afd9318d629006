"""Exact binary and multiclass evaluation metrics that scale to any number of rows and groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitforge.functions.aggregates import total
from traitforge.functions.arrays import argmax
from traitforge.operators.ordering import running_totals

# Maps each target false-positive rate (per mille) to the weight of its true-positive rate.
TPR_WEIGHTS = {1: 0.4, 5: 0.3, 10: 0.3}
PROBABILITY_FLOOR = 1e-15
DECISION_THRESHOLD = 0.5


def rate_curve(
    scored_df: DataFrame, key: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ROC curve for a 0/1 label. Rank by descending ``score``, break ties by key, and
    add the cumulative ``cum_positives``, ``cum_negatives``, ``tpr`` and ``fpr``.
    """
    indicators = {"positives": F.col(label), "negatives": 1 - F.col(label)}
    return running_totals(
        scored_df, [F.desc("score"), key], indicators, by
    ).withColumns(
        {
            "score_rank": F.col("cum_positives") + F.col("cum_negatives"),
            "tpr": F.try_divide("cum_positives", "total_positives"),
            "fpr": F.try_divide("cum_negatives", "total_negatives"),
        }
    )


def operating_points(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``rate_curve`` rank closest to each target FPR in ``TPR_WEIGHTS``, with the
    ``weighted_tpr`` across all targets. Metrics are null if either class is missing.
    """
    points = curve.groupBy(*by).agg(
        *[F.min(point).alias(name) for name, point in _operating_point_candidates()]
    )
    structs = [
        F.struct(
            F.lit(target).alias("target_per_mille"),
            *[
                F.col(f"at_{target}")[field].alias(field)
                for field in ("score_rank", "tpr", "fpr")
            ],
        )
        for target in TPR_WEIGHTS
    ]
    return points.select(
        *by, F.inline(F.array(*structs)), _weighted_tpr().alias("weighted_tpr")
    )


def ranking_metrics(
    scored_df: DataFrame, key: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``roc_auc`` and ``weighted_tpr`` for ``score``, or nulls if a class is missing."""
    curve = rate_curve(scored_df.select(*by, key, label, "score"), key, label, by)
    score_counts = curve.groupBy(*by, "score").agg(
        F.sum(label).alias("positives"),
        F.sum(1 - F.col(label)).alias("negatives"),
        F.max("cum_positives").alias("cum_positives"),
        *[F.min(point).alias(name) for name, point in _operating_point_candidates()],
    )
    summary = score_counts.groupBy(*by).agg(
        _roc_auc().alias("roc_auc"),
        *[F.min(name).alias(name) for name, _ in _operating_point_candidates()],
    )
    return summary.select(*by, "roc_auc", _weighted_tpr().alias("weighted_tpr"))


def binary_metrics(
    scored_df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute class counts, exact ROC AUC, accuracy and log loss for ``score`` and a 0/1 label."""
    score = F.col("score")
    positives = F.col("positives")
    negatives = F.col("negatives")
    score_counts = scored_df.groupBy(*by, "score").agg(
        F.sum(label).alias("positives"), F.sum(1 - F.col(label)).alias("negatives")
    )
    cum_counts = running_totals(
        score_counts, [F.desc("score")], {"positives": positives}, by
    )
    n_correct = F.when(score >= DECISION_THRESHOLD, positives).otherwise(negatives)
    loss = positives * clipped_log_loss(score) + negatives * clipped_log_loss(1 - score)
    return cum_counts.groupBy(*by).agg(
        total(positives).alias("n_positives"),
        total(negatives).alias("n_negatives"),
        _roc_auc().alias("roc_auc"),
        (F.sum(n_correct) / F.sum(positives + negatives)).alias("accuracy"),
        (F.sum(loss) / F.sum(positives + negatives)).alias("log_loss"),
    )


def binary_accuracy(label: Column, score: Column) -> Column:
    """Return an aggregate expression for accuracy at a decision threshold of 0.5."""
    return F.avg(((score >= DECISION_THRESHOLD) == (label == 1)).cast("double"))


def class_metrics(target: Column, probabilities: Column) -> list[Column]:
    """Return n_users, accuracy, label_mse and log_loss aggregates for a 0-based ordinal target."""
    error = argmax(probabilities) - 1 - target
    return [
        F.count("*").alias("n_users"),
        F.avg((error == 0).cast("double")).alias("accuracy"),
        F.avg(F.pow(error, 2)).alias("label_mse"),
        F.avg(clipped_log_loss(probabilities[target])).alias("log_loss"),
    ]


def prediction_report(predictions: DataFrame, label: str) -> DataFrame:
    """Compute ``class_metrics`` of ``probabilities`` per 1-based label and overall (label 0)."""
    df = predictions.withColumn("_target", F.col(label) - 1)
    report = df.rollup(label).agg(
        *class_metrics(F.col("_target"), F.col("probabilities"))
    )
    return report.fillna(0, [label])


def clipped_log_loss(probability: Column) -> Column:
    """Return the log loss of one outcome, clipping its probability to [PROBABILITY_FLOOR, 1]."""
    return -F.log(
        F.least(F.greatest(probability, F.lit(PROBABILITY_FLOOR)), F.lit(1.0))
    )


def _operating_point_candidates() -> list[tuple[str, Column]]:
    """Build a struct per target FPR whose minimum is the operating point, by integer distance."""
    has_both_classes = (F.col("total_positives") > 0) & (F.col("total_negatives") > 0)

    def build_candidate(target: int) -> Column:
        distance = F.abs(
            F.col("cum_negatives") * 1000 - F.col("total_negatives") * target
        )
        return F.when(has_both_classes, F.struct(distance, "score_rank", "tpr", "fpr"))

    return [(f"at_{target}", build_candidate(target)) for target in TPR_WEIGHTS]


def _weighted_tpr() -> Column:
    return sum(
        F.col(f"at_{target}.tpr") * weight for target, weight in TPR_WEIGHTS.items()
    )


def _roc_auc() -> Column:
    """Compute AUC from per-score counts as the fraction of concordant pairs; ties count as half."""
    concordant = F.col("negatives") * (F.col("cum_positives") - F.col("positives") / 2)
    return F.try_divide(
        F.sum(concordant), F.sum("positives").cast("double") * F.sum("negatives")
    )
