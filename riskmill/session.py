"""Spark session setup tuned for these jobs. The settings never affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Applied only if not already set by the caller or spark-submit.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use RocksDB because streaming state (one row per customer or request) outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "riskmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; ``settings`` extend and override the defaults."""
    startup_conf = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=startup_conf).getOrCreate()
    )
    existing_conf = spark.conf.getAll
    for name, value in SQL_DEFAULTS.items():
        if name not in existing_conf:
            spark.conf.set(name, value)
    return spark
