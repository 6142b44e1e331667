"""SparkSession factory with default configuration tuned for the project's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # A refresh compiles several hundred codegen fragments, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, using the launcher's master unless ``master`` is given."""
    builder = SparkSession.builder.appName("milemarker")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SPARK_CONF, **(conf_overrides or {})}).getOrCreate()
