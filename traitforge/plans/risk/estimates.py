"""Jobs that approximate log statistics with sketches, at a fraction of the cost of exact results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.catalog import job
from traitforge.operators import sketches
from traitforge.plans.risk.columns import OPERATION_VALUE_LINKS
from traitforge.runtime import ensure_parallelism
from traitforge.sources.tables import read_table

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
MONITORED_COLUMNS = (
    "device1",
    "device2",
    "device_code3",
    "mac1",
    "mac2",
    "ip1",
    "ip1_sub",
    "wifi",
)


@job
def approx_value_popularity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct user count of each device and network value in the operation log."""
    operations = ensure_parallelism(read_table(spark, input_dir, "operation_log"))
    return sketches.approx_distinct_users(
        operations, "uid", OPERATION_VALUE_LINKS, scope=["split"]
    )


@job
def approx_merchant_medians(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the quartiles of amounts and balances per merchant."""
    transactions = read_table(spark, input_dir, "transaction_log").filter(
        F.isnotnull("merchant")
    )
    return sketches.approx_quantiles(
        transactions, ["split", "merchant"], ["trans_amt", "bal"], QUARTILES
    )


@job
def approx_frequent_values(
    spark: SparkSession, input_dir: str, share: float = 0.002
) -> DataFrame:
    """Find frequent device, network and placeholder values (heavy hitters) in the operation log."""
    operations = read_table(spark, input_dir, "operation_log")
    return sketches.frequent_values(operations, MONITORED_COLUMNS, share)
