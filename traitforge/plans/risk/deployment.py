"""Jobs that train and save a risk model, and load it for batch scoring in a separate run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.catalog import job
from traitforge.learning.base import ALL_FOLDS
from traitforge.learning.boosting import BoostedModels, Ensemble
from traitforge.learning.crossfit import assign_single_fold, score_with_model
from traitforge.learning.sampling import MAX_FIT_ROWS
from traitforge.learning.trees import Trees
from traitforge.plans.risk.baseline import baseline_table, fit_category_lists
from traitforge.plans.risk.examples import (
    as_examples,
    with_balanced_weights,
    read_users_with_targets,
    with_score,
    with_vectors,
)
from traitforge.plans.risk.logs import SPLIT_USER_KEYS, read_logs
from traitforge.plans.risk.scoring import BASELINE_BOOSTER
from traitforge.runtime import materialize, resolve_output_folder
from traitforge.sources.delimited import save_scores
from traitforge.sources.store import latest, new_version
from traitforge.sources.tables import read_table


@job
def train_risk_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    max_rounds: int | None = None,
    max_fit_rows: int | None = MAX_FIT_ROWS,
) -> DataFrame:
    """Fit the baseline booster on all labelled users and return scores for unlabelled users.

    Saves ``model`` with its feature order and the category lists fitted on the training split. With
    more than ``max_fit_rows`` labelled users, the trees are fitted on a seeded, stratified sample.
    """
    operations, transactions = read_logs(spark, input_dir)
    category_lists = fit_category_lists(transactions.rows.filter("split = 'train'"))
    users = with_balanced_weights(
        assign_single_fold(read_users_with_targets(spark, input_dir))
    )
    feature_table = baseline_table(users, operations, transactions, category_lists)
    examples = as_examples(feature_table)
    models = BASELINE_BOOSTER.limited_to(max_rounds, max_fit_rows).fit(
        examples, [ALL_FOLDS]
    )
    if not models.ensembles:
        raise ValueError("No user has tag 0 or 1, so there is no model to save.")
    with new_version(spark, f"{output_dir}/model") as version:
        models.ensembles[ALL_FOLDS].best.save(version.path("trees"))
        version.write_note(
            {"features": feature_table.names, "category_lists": category_lists}
        )
    predictions = score_with_model(
        models, ALL_FOLDS, examples.rows.filter(F.isnull("target"))
    )
    return with_score(predictions).select(*SPLIT_USER_KEYS, "score")


@job
def apply_risk_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str | None = None,
    users: DataFrame | None = None,
) -> DataFrame:
    """Score users using only the logs and a saved model, and write the ``scores`` file.

    Defaults to the model in ``output_dir`` and to all users in ``risk_users``. Labels are
    not read.
    """
    version = latest(spark, model_dir or f"{output_dir}/model")
    metadata = version.read_note()
    if users is None:
        users = read_table(spark, input_dir, "risk_users")
    logs = read_logs(spark, input_dir)
    feature_table = baseline_table(
        users.select(*SPLIT_USER_KEYS), *logs, metadata["category_lists"]
    )
    if list(feature_table.names) != metadata["features"]:
        raise ValueError(
            f"The model in {version.folder} was trained on other features."
        )

    ensemble = Ensemble.of(Trees.load(spark, version.path("trees")))
    models = BoostedModels({ALL_FOLDS: ensemble}, 2, len(feature_table.names))
    predictions = with_score(
        score_with_model(models, ALL_FOLDS, with_vectors(feature_table))
    )
    scores = materialize(predictions.select("uid", "score"))
    save_scores(scores, f"{output_dir}/scores")
    return scores


@job
def risk_saved_model_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_rounds: int | None = None,
    max_fit_rows: int | None = MAX_FIT_ROWS,
) -> DataFrame:
    """Train and save a model, and return unlabelled users' scores before and after reloading it."""
    resolved_dir = resolve_output_folder(spark, output_dir)
    original_scores = train_risk_model(
        spark, input_dir, resolved_dir, max_rounds, max_fit_rows
    )
    reloaded_scores = apply_risk_model(
        spark, input_dir, resolved_dir, users=original_scores
    )
    return original_scores.drop("split").join(
        reloaded_scores.toDF("uid", "reloaded_score"), "uid"
    )
