"""SparkSession setup for the CLI; the library itself accepts any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "traitforge", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master and resources come from ``settings`` or ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
