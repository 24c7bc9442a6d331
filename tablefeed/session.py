"""SparkSession setup for the CLI. Library functions work with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_SPARK_CONF = {
    _ALLOW_DUPLICATE_KEYS_CONF: "true",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Capturing each column's Python call site costs several JVM calls, and a feed builds a new plan for every batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The monitors never drop late data, so keep their state on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tablefeed", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for feeds. The master and cluster size come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SPARK_CONF, **(extra_conf or {})})
        .getOrCreate()
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure an existing session to accept duplicate JSON keys, as :func:`build_session` does."""
    spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
