"""End-to-end jobs that train models on the two logs and write a score file.

Each saves ``report`` with its validation metrics, then ``scores``, a CSV of fraud probabilities for
the unlabelled users. If there are more than ``max_fit_rows`` labelled users, trees are fitted on a
seeded, stratified sample of that size; all users are scored. Use ``max_rounds`` to shorten a trial
run.

Given an output folder, a job checkpoints its complete and partially trained models in ``fits``. A
rerun with the same features and labels resumes from those checkpoints.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.catalog import job
from traitforge.learning.base import HOLDOUT_FOLD, Examples
from traitforge.learning.boosting import BoostedModels, Booster, learning_curve
from traitforge.learning.crossfit import (
    CrossFit,
    cross_fit,
    assign_stratified_folds,
    score_with_model,
    assign_holdout_split,
)
from traitforge.learning.curves import WEIGHTED_TPR, Metric
from traitforge.learning.sampling import MAX_FIT_ROWS
from traitforge.operators.metrics import ranking_metrics
from traitforge.operators.reshape import union_with_source
from traitforge.plans.risk.baseline import baseline_table
from traitforge.plans.risk.examples import (
    FeatureBuilder,
    with_balanced_weights,
    build_examples,
    read_users_with_targets,
    with_score,
)
from traitforge.plans.risk.features import (
    behaviour_table,
    graph_table,
    propagation_table,
)
from traitforge.plans.risk.score_files import blend_score_files
from traitforge.runtime import (
    parallel_map,
    materialize,
    resolve_output_folder,
    create_small_table,
)
from traitforge.sources.delimited import save_scores
from traitforge.sources.store import latest, new_version, save_report, list_versions

BASELINE_BOOSTER = Booster(
    rate=0.01,
    max_rounds=3000,
    to_plateau=True,
    depth=3,
    row_sample=0.5,
    column_sample=0.5,
)
# Depth 4 gives 16 leaves, and depth 7 about 100.
BEHAVIOUR_BOOSTER = Booster(
    rate=0.05,
    max_rounds=400,
    patience=50,
    depth=4,
    min_leaf_rows=50,
    row_sample=0.8,
    column_sample=0.8,
)
BEHAVIOUR_POSITIVE_WEIGHT = 0.3
LINK_BOOSTER = Booster(
    rate=0.05,
    max_rounds=5000,
    patience=30,
    depth=7,
    min_leaf_rows=16,
    row_sample=0.9,
    column_sample=0.77,
)
BASELINE_FOLDS = 3
LINK_FOLDS = 5


@job
def risk_baseline_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_rounds: int | None = None,
    max_fit_rows: int | None = MAX_FIT_ROWS,
) -> DataFrame:
    """Score users on the baseline features, with balanced class weights.

    Labelled users get out-of-fold scores from three folds. Unlabelled users are scored by a model
    refitted on all labelled users.
    """
    examples = _with_fit_checkpoints(
        build_baseline_examples(spark, input_dir), output_dir
    )
    booster = BASELINE_BOOSTER.limited_to(max_rounds, max_fit_rows)
    return _save_cross_fit_results(
        cross_fit(booster, examples, BASELINE_FOLDS, refit=True), output_dir
    )


@job
def risk_propagation_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_rounds: int | None = None,
    max_fit_rows: int | None = MAX_FIT_ROWS,
) -> DataFrame:
    """Score users on statistics propagated through shared values, with five-fold cross-fitting."""
    booster = LINK_BOOSTER.limited_to(max_rounds, max_fit_rows)
    return _score_on_links(spark, input_dir, output_dir, booster, propagation_table)


@job
def risk_graph_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_rounds: int | None = None,
    max_fit_rows: int | None = MAX_FIT_ROWS,
) -> DataFrame:
    """Score users on the 883 graph features, with five-fold cross-fitting."""
    booster = LINK_BOOSTER.limited_to(max_rounds, max_fit_rows)
    return _score_on_links(spark, input_dir, output_dir, booster, graph_table)


@job
def risk_behaviour_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_rounds: int | None = None,
    max_fit_rows: int | None = MAX_FIT_ROWS,
) -> DataFrame:
    """Score users on categories, movement and popularity, with one model and a 30% holdout."""
    examples = _with_fit_checkpoints(
        _build_behaviour_examples(spark, input_dir), output_dir
    )
    models = BEHAVIOUR_BOOSTER.limited_to(max_rounds, max_fit_rows).fit(
        examples, [HOLDOUT_FOLD]
    )
    return _save_holdout_results(
        models, examples, resolve_output_folder(spark, output_dir)
    )


@job
def risk_tpr_stopping(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    metric: str = WEIGHTED_TPR,
    max_fit_rows: int | None = MAX_FIT_ROWS,
) -> DataFrame:
    """Train the behaviour model with early stopping on weighted TPR, its evaluation metric.

    Returns the weighted true-positive rate after each round and every user's score at the best
    round. The trees up to that round are saved as ``best_model``. ``metric`` may also be 'log_loss'
    or 'roc_auc'.
    """
    booster = replace(
        BEHAVIOUR_BOOSTER, metric=Metric(metric, "uid"), max_fit_rows=max_fit_rows
    )
    folder = resolve_output_folder(spark, output_dir)
    examples = _with_fit_checkpoints(
        _build_behaviour_examples(spark, input_dir), output_dir
    )
    models, round_tprs = booster.fit(examples, [HOLDOUT_FOLD]), []
    if ensemble := models.ensembles.get(HOLDOUT_FOLD):
        with new_version(spark, f"{folder}/best_model") as version:
            ensemble.best.save(version.path("trees"))
        get_curve = partial(
            learning_curve,
            examples,
            HOLDOUT_FOLD,
            ensemble,
            Metric(WEIGHTED_TPR, "uid"),
        )
        round_tprs = zip(get_curve(held_out=False), get_curve(held_out=True))
    round_metrics = create_small_table(
        spark,
        [(round_no, *tprs) for round_no, tprs in enumerate(round_tprs, start=1)],
        "row_id bigint, fit_tpr double, holdout_tpr double",
    )
    user_scores = _save_holdout_results(models, examples, folder).withColumnRenamed(
        "uid", "row_id"
    )
    return union_with_source({"round": round_metrics, "user": user_scores}, "row_kind")


@job
def risk_ensemble_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_rounds: int | None = None,
    refresh: bool = False,
    max_fit_rows: int | None = MAX_FIT_ROWS,
) -> DataFrame:
    """Blend the behaviour and graph models' scores into the final score file.

    The models run as the stages ``behaviour`` and ``graph``; a rerun reuses a completed stage's
    output unless ``refresh`` is set.
    """
    folder = resolve_output_folder(spark, output_dir)
    stages = {"behaviour": risk_behaviour_scores, "graph": risk_graph_scores}

    def get_or_create_score_file(name: str) -> str:
        if refresh or not list_versions(spark, f"{folder}/{name}/scores"):
            stages[name](spark, input_dir, f"{folder}/{name}", max_rounds, max_fit_rows)
        return latest(spark, f"{folder}/{name}/scores").path()

    score_paths = parallel_map(spark, get_or_create_score_file, stages)
    blended = blend_score_files(spark, *score_paths, folder, same_users=True)
    return blended.selectExpr(
        "uid", "p1 AS behaviour_score", "p2 AS graph_score", "score"
    )


def build_baseline_examples(spark: SparkSession, input_dir: str) -> Examples:
    """Build examples for all users with baseline features, three folds and balanced weights."""
    users = assign_stratified_folds(
        read_users_with_targets(spark, input_dir), "uid", BASELINE_FOLDS
    )
    return build_examples(with_balanced_weights(users), input_dir, baseline_table)


def _build_behaviour_examples(spark: SparkSession, input_dir: str) -> Examples:
    weight = F.when(F.col("target") == 1, BEHAVIOUR_POSITIVE_WEIGHT).otherwise(1.0)
    users = assign_holdout_split(
        read_users_with_targets(spark, input_dir), "uid"
    ).withColumn("weight", weight)
    return build_examples(users, input_dir, behaviour_table)


def _with_fit_checkpoints(examples: Examples, output_dir: str | None) -> Examples:
    return examples.with_ledger(f"{output_dir}/fits") if output_dir else examples


def _save_holdout_results(
    models: BoostedModels, examples: Examples, folder: str
) -> DataFrame:
    predictions = with_score(score_with_model(models, HOLDOUT_FOLD, examples.rows))
    scores = materialize(predictions.select("uid", "tag", "role", "score"))
    holdout_metrics = ranking_metrics(scores.filter("role = 'holdout'"), "uid", "tag")
    save_report(
        examples.spark, folder, holdout=holdout_metrics, models=models.summary()
    )
    save_scores(scores.filter("role = 'test'"), f"{folder}/scores")
    return scores


def _score_on_links(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    booster: Booster,
    build_features: FeatureBuilder,
) -> DataFrame:
    users = assign_stratified_folds(
        read_users_with_targets(spark, input_dir), "uid", LINK_FOLDS
    )
    examples = _with_fit_checkpoints(
        build_examples(users, input_dir, build_features), output_dir
    )
    return _save_cross_fit_results(cross_fit(booster, examples, LINK_FOLDS), output_dir)


def _save_cross_fit_results(cv_result: CrossFit, output_dir: str | None) -> DataFrame:
    spark = cv_result.examples.spark
    folder = resolve_output_folder(spark, output_dir)
    scores = materialize(
        with_score(cv_result.out_of_fold()).select("uid", "tag", "fold", "score")
    )
    labelled = scores.filter(F.isnotnull("fold"))
    oof_metrics, fold_metrics = parallel_map(
        spark,
        lambda group_keys: ranking_metrics(labelled, "uid", "tag", group_keys),
        ([], ["fold"]),
    )
    save_report(
        spark,
        folder,
        out_of_fold=oof_metrics,
        folds=fold_metrics,
        models=cv_result.models.summary(),
    )
    save_scores(scores.filter(F.isnull("fold")), f"{folder}/scores")
    return scores
