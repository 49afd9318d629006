"""Jobs that traverse the shared-device graph across both logs and both splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.catalog import job
from traitforge.functions.values import sentinel_to_null
from traitforge.operators import traversal
from traitforge.operators.reshape import melt, union_all
from traitforge.operators.skew import skew_aware_lookup
from traitforge.plans.risk.columns import (
    DEVICE_IDS,
    PLACEHOLDER_DEVICE_CODE,
    PLACEHOLDER_MAC,
)
from traitforge.plans.risk.logs import USER_KEYS, read_labelled_users, read_logs
from traitforge.runtime import materialize


@job
def shared_device_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group users into connected components by shared device and count the fraudsters in each."""
    users, edges = _build_device_graph(spark, input_dir)
    members = materialize(
        users.join(traversal.connected_components(edges), "uid", "left")
        .join(read_labelled_users(spark, input_dir), "uid", "left")
        .select("uid", F.coalesce("group_uid", "uid").alias("group_uid"), "tag")
    )
    group_stats = members.groupBy("group_uid").agg(
        F.count("*").alias("group_size"),
        F.count_if(F.col("tag") == 1).alias("n_tagged"),
    )
    joined = skew_aware_lookup(
        members, materialize(group_stats), ["group_uid"], load="group_size"
    )
    return joined.select("uid", "group_uid", "group_size", "n_tagged")


@job
def hops_to_tagged_user(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each user's distance to the nearest known fraudster in the shared-device graph."""
    users, edges = _build_device_graph(spark, input_dir)
    fraudsters = read_labelled_users(spark, input_dir).filter("tag = 1")
    return users.join(traversal.find_nearest_sources(edges, fraudsters), "uid", "left")


@job
def tag_spread_scores(
    spark: SparkSession, input_dir: str, steps: int = 10
) -> DataFrame:
    """Score unlabelled users by label propagation over the shared-device graph.

    Scores are initialised to the overall fraud rate; users with no shared device keep that score.
    """
    users, edges = _build_device_graph(spark, input_dir)
    labels = read_labelled_users(spark, input_dir).select(
        "uid", F.col("tag").alias("label")
    )
    base_rate = labels.agg(F.avg("label")).first()[0] or 0.0
    propagated_scores = traversal.propagate_labels(edges, labels, base_rate, steps)
    return (
        users.join(labels, "uid", "left")
        .join(propagated_scores, "uid", "left")
        .select(
            "uid",
            F.isnotnull("label").alias("is_labelled"),
            F.coalesce("label", "score", F.lit(base_rate)).alias("score"),
        )
    )


def _build_device_graph(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return all users in either log and their user-device edges, excluding placeholder IDs."""
    device_ids = union_all(
        melt(log.rows, USER_KEYS, DEVICE_IDS) for log in read_logs(spark, input_dir)
    )
    valid_id = sentinel_to_null(
        F.col("value"), [PLACEHOLDER_MAC, PLACEHOLDER_DEVICE_CODE]
    )
    device = F.concat("column_name", F.lit("="), valid_id)
    user_devices = materialize(
        device_ids.select("uid", device.alias("device")).distinct()
    )
    return user_devices.select("uid").distinct(), user_devices.filter(
        F.isnotnull("device")
    )
