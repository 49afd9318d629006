"""Hyperparameter tuning jobs for the baseline booster. Each saves its selection as ``report``.

The searches record every completed fit in ``fits`` and skip those fits when rerun with the same
output folder. If there are more than ``max_fit_rows`` labelled users, trees are fitted on a seeded,
stratified sample of that size. Evaluation uses all held-out users.
"""

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal
from functools import partial
from statistics import fmean, median_low

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.catalog import job
from traitforge.learning import search
from traitforge.learning.base import ALL_FOLDS, HOLDOUT_FOLD
from traitforge.learning.boosting import Booster, learning_curve
from traitforge.learning.crossfit import (
    cross_fit,
    assign_stratified_folds,
    assign_holdout_split,
)
from traitforge.learning.curves import ROC_AUC, WEIGHTED_TPR, Metric
from traitforge.learning.sampling import MAX_FIT_ROWS
from traitforge.operators.metrics import ranking_metrics
from traitforge.operators.reshape import union_with_source
from traitforge.operators.splits import SEED, assign_ordered_halves
from traitforge.plans.risk.baseline import baseline_table
from traitforge.plans.risk.examples import (
    build_examples,
    read_users_with_targets,
    with_score,
)
from traitforge.plans.risk.scoring import (
    BASELINE_BOOSTER,
    BASELINE_FOLDS,
    build_baseline_examples,
)
from traitforge.runtime import materialize, resolve_output_folder, create_small_table
from traitforge.sources.store import new_version, save_report


def _decimal_range(first: str, last: str, step: str) -> list[Decimal]:
    count = int((Decimal(last) - Decimal(first)) / Decimal(step)) + 1
    return [Decimal(first) + Decimal(step) * i for i in range(count)]


RATE_BOOSTER = Booster(
    rate=0.1, max_rounds=1000, depth=5, row_sample=0.8, column_sample=0.8
)
RATE_FOLDS = 5
LEARNING_RATES = tuple(_decimal_range("0", "0.09", "0.01"))

SWEEP_BOOSTER = Booster(rate=0.01, max_rounds=500)
SWEEPS = {
    "depth": _decimal_range("3", "10", "1"),
    "child_weight": _decimal_range("1", "10", "1"),
    "split_gain": _decimal_range("0", "1", "0.1"),
    "row_sample": _decimal_range("0.5", "1", "0.05"),
    "column_sample": _decimal_range("0.5", "1", "0.05"),
    "l1": _decimal_range("0.01", "0.1", "0.01"),
    "l2": _decimal_range("0.01", "0.1", "0.01"),
}
# Child weight is the sum of log-loss Hessians in a leaf, and each row contributes at most 1/4.
ROWS_PER_CHILD_WEIGHT = 4

STOPPING_BOOSTER = Booster(
    rate=0.05,
    max_rounds=5000,
    patience=30,
    depth=3,
    min_leaf_rows=16,
    row_sample=0.8,
    column_sample=0.8,
)
MIN_STOPPING_ROUNDS = 40
POOLED_BOOSTER = replace(BASELINE_BOOSTER, max_rounds=10_000, patience=200, pooled=True)


@job
def risk_random_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rates: Sequence[Decimal | float] = LEARNING_RATES,
    draws: int = 10,
    seed: int = SEED,
    max_rounds: int | None = None,
    max_fit_rows: int | None = MAX_FIT_ROWS,
) -> DataFrame:
    """Run a random search over learning ``rates`` using five-fold accuracy; one row per trial.

    All trials use the number of rounds at which the loss plateaus for the median non-zero rate.
    The lower median is used because a lower learning rate needs more rounds.
    """
    if any(not 0 <= rate <= 1 or round(rate, 2) != rate for rate in rates):
        raise ValueError(
            "Learning rates must lie between 0 and 1 and have at most two decimals."
        )
    users = assign_stratified_folds(
        read_users_with_targets(spark, input_dir), "uid", RATE_FOLDS, seed
    )
    examples = build_examples(
        users.filter(F.isnotnull("target")), input_dir, baseline_table
    )
    folder = resolve_output_folder(spark, output_dir)
    queue = search.FitQueue(examples, f"{folder}/fits")
    booster = replace(RATE_BOOSTER.limited_to(max_rounds, max_fit_rows), seed=seed)
    search_space = {"rate": sorted(map(float, rates))}
    median_rate = median_low([rate for rate in search_space["rate"] if rate] or [0.0])
    n_rounds = queue.plateau(replace(booster, rate=median_rate), ALL_FOLDS)
    build_booster = partial(replace, booster, max_rounds=n_rounds)
    trials = search.random_search(
        build_booster, search_space, queue, RATE_FOLDS, draws, seed
    )

    best = search.best_trial(trials)
    n_users = sum(examples.sizes.values())
    search_stats = {"rounds": n_rounds, "fits": queue.tally()}
    save_report(
        spark, folder, settings=best.settings, accuracy=best.accuracy, **search_stats
    )
    return create_small_table(
        spark,
        [
            (
                Decimal(str(t.settings["rate"])),
                n_users,
                t.accuracies,
                t.accuracy,
                t is best,
            )
            for t in trials
        ],
        "learning_rate decimal(3,2), n_users bigint, fold_accuracies array<double>,"
        " mean_accuracy double, is_best boolean",
    )


@job
def risk_coordinate_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_rounds: int | None = None,
    max_fit_rows: int | None = MAX_FIT_ROWS,
    reuse: bool = True,
) -> DataFrame:
    """Tune seven hyperparameters in turn, training on the lower half of uids; one row per trial.

    All trials use the number of rounds at which the loss plateaus for the initial settings.
    MLlib's trees have no L1 or L2 regularisation, so the last two sweeps are no-ops.
    With ``reuse``, a fit is skipped if it is guaranteed to give the same trees as an earlier one.
    """
    labelled = read_users_with_targets(spark, input_dir).filter(F.isnotnull("target"))
    fold = F.when(F.col("half") == 2, HOLDOUT_FOLD).otherwise(HOLDOUT_FOLD + 1)
    users = assign_ordered_halves(labelled, "uid", "target").withColumn("fold", fold)
    examples = build_examples(users, input_dir, baseline_table)

    def build_booster(
        n_rounds, depth, child_weight, split_gain, row_sample, column_sample, **_
    ) -> Booster:
        return replace(
            SWEEP_BOOSTER.limited_to(n_rounds, max_fit_rows),
            depth=int(depth),
            min_leaf_rows=int(child_weight * ROWS_PER_CHILD_WEIGHT),
            min_split_gain=float(split_gain),
            row_sample=float(row_sample),
            column_sample=float(column_sample),
        )

    folder = resolve_output_folder(spark, output_dir)
    queue = search.FitQueue(examples, f"{folder}/fits", reuse)
    initial_booster = build_booster(
        max_rounds, **{name: candidates[0] for name, candidates in SWEEPS.items()}
    )
    n_rounds = queue.plateau(initial_booster, HOLDOUT_FOLD)
    sweeps = search.coordinate_search(partial(build_booster, n_rounds), SWEEPS, queue)
    best = search.best_trial(sweeps[-1])
    n_holdout = sum(examples.validation_sizes(HOLDOUT_FOLD))
    settings = {name: float(value) for name, value in best.settings.items()}
    search_stats = {"rounds": n_rounds, "fits": queue.tally()}
    save_report(
        spark, folder, settings=settings, accuracy=best.accuracy, **search_stats
    )
    return create_small_table(
        spark,
        [
            (
                sweep_no,
                name,
                t.settings[name],
                n_holdout,
                t.accuracy,
                t is search.best_trial(trials),
            )
            for sweep_no, (name, trials) in enumerate(zip(SWEEPS, sweeps), start=1)
            for t in trials
        ],
        "sweep_no int, setting string, candidate decimal(4,2), n_holdout bigint, accuracy double,"
        " is_best boolean",
    )


@job
def risk_early_stopping(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_rounds: int = STOPPING_BOOSTER.max_rounds,
    max_fit_rows: int | None = MAX_FIT_ROWS,
) -> DataFrame:
    """Train with early stopping on the holdout and return training and holdout loss per round.

    Saves the trees up to the best round as ``best_model``.
    """
    if not MIN_STOPPING_ROUNDS <= max_rounds <= STOPPING_BOOSTER.max_rounds:
        raise ValueError(
            f"max_rounds must be from {MIN_STOPPING_ROUNDS} to {STOPPING_BOOSTER.max_rounds:,}."
        )
    users = assign_holdout_split(
        read_users_with_targets(spark, input_dir), "uid"
    ).filter("role <> 'test'")
    examples = build_examples(users, input_dir, baseline_table)
    booster = STOPPING_BOOSTER.limited_to(max_rounds, max_fit_rows)
    models = booster.fit(examples, [HOLDOUT_FOLD])
    if not models.ensembles:
        raise ValueError("At least two users need tag 0 or 1.")
    ensemble = models.ensembles[HOLDOUT_FOLD]
    folder = resolve_output_folder(spark, output_dir)
    with new_version(spark, f"{folder}/best_model") as version:
        ensemble.best.save(version.path("trees"))
    save_report(spark, folder, models=models.summary())

    split_sizes = sum(examples.training_sizes(HOLDOUT_FOLD)), sum(
        examples.validation_sizes(HOLDOUT_FOLD)
    )
    get_curve = partial(
        learning_curve, examples, HOLDOUT_FOLD, ensemble, booster.metric
    )
    round_losses = zip(get_curve(held_out=False), get_curve(held_out=True))
    return create_small_table(
        spark,
        [
            (
                round_no,
                booster.max_rounds,
                *split_sizes,
                *losses,
                round_no == ensemble.best_round,
            )
            for round_no, losses in enumerate(round_losses, start=1)
        ],
        "round_no int, max_rounds int, n_fit bigint, n_holdout bigint, fit_loss double,"
        " holdout_loss double, is_best boolean",
    )


@job
def risk_pooled_cross_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    metric: str = ROC_AUC,
    max_fit_rows: int | None = MAX_FIT_ROWS,
) -> DataFrame:
    """Select the baseline booster's round count by early stopping on the three-fold mean metric.

    Returns each fold's ROC AUC and weighted true-positive rate after every round (0 for a fold that
    lacks a class), and every labelled user's out-of-fold score at the best round. ``metric`` may
    also be 'weighted_tpr' or 'log_loss'.
    """
    booster = replace(
        POOLED_BOOSTER, metric=Metric(metric, "uid"), max_fit_rows=max_fit_rows
    )
    examples = build_baseline_examples(spark, input_dir)
    cv_result = cross_fit(
        booster, replace(examples, rows=examples.labelled), BASELINE_FOLDS
    )
    evaluated = {
        fold: ensemble
        for fold, ensemble in cv_result.models.ensembles.items()
        if ensemble.curves
    }
    best_round = max(
        (ensemble.best_round for ensemble in evaluated.values()), default=1
    )
    n_rounds = min(best_round + booster.patience, booster.max_rounds)
    user_scores = materialize(
        with_score(cv_result.out_of_fold()).select("uid", "tag", "fold", "score")
    )

    def get_validation_curve(name: str, fold: int) -> Sequence[float]:
        if fold in evaluated:
            return learning_curve(
                cv_result.examples, fold, evaluated[fold], Metric(name, "uid"), True
            )
        # A fold with no training or validation rows has a constant metric across rounds.
        fold_metrics = ranking_metrics(
            user_scores.filter(F.col("fold") == fold), "uid", "tag"
        ).first()
        return [fold_metrics[name] or 0.0] * n_rounds

    aucs, tprs = (
        list(zip(*[get_validation_curve(name, fold) for fold in range(BASELINE_FOLDS)]))
        for name in (ROC_AUC, WEIGHTED_TPR)
    )
    means = {
        "mean_auc": fmean(aucs[best_round - 1]),
        "mean_tpr": fmean(tprs[best_round - 1]),
    }
    save_report(
        spark,
        resolve_output_folder(spark, output_dir),
        metric=metric,
        best_round=best_round,
        **means,
    )
    round_metrics = create_small_table(
        spark,
        [
            (round_no, *metrics, *map(fmean, metrics))
            for round_no, metrics in enumerate(zip(aucs, tprs), 1)
        ],
        "row_id bigint, fold_aucs array<double>, fold_tprs array<double>, mean_auc double,"
        " mean_tpr double",
    )
    results_by_kind = {
        "round": round_metrics,
        "user": user_scores.withColumnRenamed("uid", "row_id"),
    }
    return union_with_source(results_by_kind, "row_kind")
