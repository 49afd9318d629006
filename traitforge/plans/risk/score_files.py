"""Evaluate and blend score files, which are CSV files with the header ``UID,Tag``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.catalog import job
from traitforge.functions.fields import typed_field
from traitforge.operators import metrics
from traitforge.operators.blending import geometric_blend, count_key_mismatches
from traitforge.plans.risk.logs import read_labelled_users
from traitforge.runtime import (
    parallel_map,
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from traitforge.sources.delimited import read_scores, save_scores
from traitforge.sources.schemas import DOUBLE, LONG, SCORE_FILE_SCHEMA
from traitforge.sources.store import save_report, save_table
from traitforge.sources.tables import read_table


@job
def evaluate_score_file(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each model's score files against the labels and report data quality counts.

    Valid lines are deduplicated per model and user, keeping the highest score. Invalid lines are
    saved as ``quarantine``.
    """
    lines = materialize(_parse_scores(read_table(spark, input_dir, "score_lines")))
    invalid_lines = lines.filter("is_invalid").select(
        "model", "file_name", "line_no", "line_text"
    )
    save_table(invalid_lines, f"{resolve_output_folder(spark, output_dir)}/quarantine")
    max_scores = (
        lines.filter("is_valid")
        .groupBy("model", "uid")
        .agg(F.max("score").alias("score"))
    )
    tags = read_labelled_users(spark, input_dir).select("uid", "tag")
    scores = materialize(max_scores.join(tags, "uid", "left"))
    labelled = scores.filter(F.isnotnull("tag"))

    report = lines.groupBy("model").agg(
        F.count_if("is_invalid").alias("n_invalid"),
        F.count_if("is_valid").alias("n_valid"),
    )
    for model_metrics in run_concurrently(
        spark,
        lambda: scores.groupBy("model").agg(F.count("*").alias("n_users")),
        lambda: metrics.ranking_metrics(labelled, "uid", "tag", ["model"]).drop(
            "roc_auc"
        ),
        lambda: metrics.binary_metrics(labelled, "tag", ["model"]),
    ):
        report = report.join(model_metrics, "model", "left")
    return report.fillna(0, ["n_users", "n_positives", "n_negatives"]).selectExpr(
        "model",
        "n_invalid",
        "n_valid - n_users AS n_repeated",
        f"{tags.count()} - n_positives - n_negatives AS n_missing",
        "n_users - n_positives - n_negatives AS n_unlabelled",
        *(
            "n_positives",
            "n_negatives",
            "weighted_tpr",
            "roc_auc",
            "accuracy",
            "log_loss",
        ),
    )


@job
def rate_score_file(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, path: str
) -> DataFrame:
    """Evaluate the score file at ``path`` against the labels by AUC, accuracy and log loss.

    Also saves ``rate_curve``, and a ``report`` with the weighted true-positive rate and its
    operating points.
    """
    tags = read_labelled_users(spark, input_dir).select("uid", "tag")
    scored = materialize(tags.join(read_scores(spark, path), "uid"))
    folder = resolve_output_folder(spark, output_dir)
    curve = save_table(metrics.rate_curve(scored, "uid", "tag"), f"{folder}/rate_curve")
    save_report(spark, folder, operating_points=metrics.operating_points(curve))
    return metrics.binary_metrics(scored, "tag")


def blend_score_files(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    output_dir: str,
    same_users: bool = False,
) -> DataFrame:
    """Blend two score files for the users present in both and save the result as ``scores``.

    Users found in only one file are counted in ``report``, or raise ``ValueError`` if
    ``same_users`` is set. Duplicate users always raise.
    """
    score_dfs = parallel_map(
        spark, lambda path: read_scores(spark, path), (left_path, right_path)
    )
    mismatches = count_key_mismatches(*score_dfs, "uid")
    if mismatches["repeated"] or (same_users and any(mismatches.values())):
        raise ValueError(
            f"The users of {left_path} and {right_path} do not match: {mismatches}"
        )
    blended = geometric_blend(*score_dfs, "uid")
    save_report(spark, output_dir, users=mismatches)
    save_scores(blended, f"{output_dir}/scores")
    return blended


def _parse_scores(lines: DataFrame) -> DataFrame:
    """Parse ``uid`` and ``score``. Empty lines and headers are marked neither valid nor invalid."""
    text = F.col("line_text")
    fields = F.split(text, ",", 2)
    uid = typed_field(F.get(fields, 0), LONG)
    score = typed_field(F.get(fields, 1), DOUBLE)
    is_valid = uid.isNotNull() & score.isNotNull()
    is_invalid = ~is_valid & ~text.isin("", ",".join(SCORE_FILE_SCHEMA.names))
    return lines.withColumns(
        {
            "uid": uid,
            # Adding zero normalises -0.0 to 0.0, so that the two rank as a tie.
            "score": score + 0.0,
            "is_valid": is_valid,
            "is_invalid": is_invalid,
            "line_text": F.when(is_invalid, text),
        }
    )
