"""Streaming jobs that incrementally update a stored table and return it.

Each job processes all available input and stops; the next run with the same ``output_dir``
resumes from the checkpoint. It reads the Parquet files that arrive in ``feed_dir`` if given, and
otherwise replays the table in the input folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.catalog import job
from traitforge.functions.aggregates import total
from traitforge.functions.arrays import argmax
from traitforge.functions.text import word_tokens
from traitforge.functions.times import hour_of_day
from traitforge.learning.base import ALL_FOLDS
from traitforge.learning.bayes import MultinomialBayes
from traitforge.learning.crossfit import assign_single_fold, score_with_model
from traitforge.learning.weights import TokenWeights
from traitforge.operators.reshape import melt
from traitforge.plans.demographics.examples import (
    read_users_with_targets,
    word_examples,
)
from traitforge.plans.risk.columns import OPERATION_COLUMNS, TRANSACTION_COLUMNS
from traitforge.plans.risk.events import (
    EVENT_COLUMNS,
    attach_popularity,
    build_popularity_dictionary,
)
from traitforge.plans.risk.logs import SPLIT_USER_KEYS, read_log
from traitforge.runtime import resolve_output_folder
from traitforge.sources.incremental import AppendTable, KeyedTable
from traitforge.sources.store import Version, get_or_build_stage, load_or_compute_table
from traitforge.streaming.sinks import append_stream, upsert_stream
from traitforge.streaming.sources import read_parquet_stream, replay_table_as_stream
from traitforge.streaming.totals import compute_running_aggregates


@job
def stream_usage_by_day(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Upsert each user's daily usage totals into ``usage_by_day``, including late-arriving rows."""
    folder = resolve_output_folder(spark, output_dir)
    keys = ["uid", "use_date"]
    usage = _read_stream(
        spark, "app_usage", input_dir, folder, feed_dir, order_by="shard"
    )
    total_duration = total("duration").alias("total_duration")
    dated_usage = usage.filter(F.isnotnull("use_date"))
    daily_usage = compute_running_aggregates(
        dated_usage, keys, {"n_apps": "appid"}, [total_duration]
    ).select(
        *keys,
        F.weekday("use_date").alias("weekday_no"),
        "total_duration",
        "n_rows",
        "n_apps",
    )
    return upsert_stream(daily_usage, KeyedTable(spark, f"{folder}/usage_by_day", keys))


@job
def stream_operation_profile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Upsert each user's baseline operation features into ``operation_profiles``."""
    folder = resolve_output_folder(spark, output_dir)
    mode = F.col("mode_code")
    success = F.col("success")
    profiles = compute_running_aggregates(
        _read_stream(spark, OPERATION_COLUMNS.table, input_dir, folder, feed_dir),
        SPLIT_USER_KEYS,
        distinct={"n_ips": "ip1", "n_devices": "device1"},
        aggregates=[
            F.count(F.when(success == 0, mode)).alias("n_failed"),
            F.count(F.when(success == 1, mode)).alias("n_succeeded"),
            F.min("day_no").alias("first_day"),
            F.max("day_no").alias("last_day"),
            F.avg(hour_of_day(F.col("time_of_day"))).alias("mean_hour"),
        ],
    )
    return upsert_stream(
        profiles, KeyedTable(spark, f"{folder}/operation_profiles", SPLIT_USER_KEYS)
    )


@job
def stream_shared_values(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Upsert the devices and networks shared by two or more users into ``shared_values``."""
    folder = resolve_output_folder(spark, output_dir)
    keys = ["split", "link", "link_value"]
    operations = _read_stream(
        spark, OPERATION_COLUMNS.table, input_dir, folder, feed_dir
    )
    user_links = melt(
        operations,
        SPLIT_USER_KEYS,
        OPERATION_COLUMNS.sharing_links,
        "link",
        "link_value",
    )
    counts = compute_running_aggregates(
        user_links.filter(F.isnotnull("link_value")), keys, {"n_users": "uid"}
    )
    shared_values = counts.filter("n_users >= 2").select(*keys, "n_users", "n_rows")
    return upsert_stream(
        shared_values, KeyedTable(spark, f"{folder}/shared_values", keys)
    )


@job
def stream_transaction_popularity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Enrich transactions with user counts per link value and append to ``enriched_transactions``.

    The counts come from the ``popularity`` lookup table, which is computed from the full log on
    the first run and on ``refresh``.
    """
    folder = resolve_output_folder(spark, output_dir)
    links = TRANSACTION_COLUMNS.popularity_links
    history = read_log(spark, input_dir, TRANSACTION_COLUMNS)
    popularity = load_or_compute_table(
        spark,
        f"{folder}/popularity",
        lambda: build_popularity_dictionary(history, links),
        refresh,
    )
    transactions = _read_stream(
        spark, TRANSACTION_COLUMNS.table, input_dir, folder, feed_dir
    )
    return append_stream(
        transactions.select(*EVENT_COLUMNS, "trans_amt", *links),
        AppendTable(spark, f"{folder}/enriched_transactions"),
        # Drop the historical row counts: a micro-batch may have different hot keys.
        lambda batch_df: attach_popularity(batch_df, popularity.drop("n_rows"), links),
    )


@job
def stream_age_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Append the most probable age for each incoming app list to ``age_predictions``.

    The stream only loads ``age_model``, which is trained on the first run and on ``refresh``.
    """
    folder = resolve_output_folder(spark, output_dir)

    def train(version: Version) -> None:
        # Include every user with an app list so the model covers the full vocabulary.
        users = assign_single_fold(read_users_with_targets(spark, input_dir))
        examples = word_examples(users, input_dir, how="full")
        MultinomialBayes().fit(examples, [ALL_FOLDS]).save(version)

    model = TokenWeights.load(
        get_or_build_stage(spark, f"{folder}/age_model", train, refresh)
    )

    def predict(batch_df: DataFrame) -> DataFrame:
        probabilities = F.col("probabilities")
        return score_with_model(model, ALL_FOLDS, batch_df).select(
            "uid",
            argmax(probabilities).alias("label"),
            F.array_max(probabilities).alias("probability"),
        )

    app_lists = _read_stream(spark, "user_apps", input_dir, folder, feed_dir)
    app_tokens = app_lists.select("uid", word_tokens(F.col("apps")).alias("features"))
    return append_stream(
        app_tokens, AppendTable(spark, f"{folder}/age_predictions"), predict
    )


def _read_stream(
    spark: SparkSession,
    table_name: str,
    input_dir: str,
    folder: str,
    feed_dir: str | None,
    order_by: str | None = None,
) -> DataFrame:
    if feed_dir:
        return read_parquet_stream(spark, feed_dir, table_name)
    return replay_table_as_stream(
        spark, input_dir, table_name, f"{folder}/replay/{table_name}", order_by=order_by
    )
