"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

# The jobs run on any session; these settings only improve performance and cleanup.
SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A release uses more generated classes than the default codegen cache holds, and runs many of them twice.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The cleaning plans are large, so rendering them for the UI or capturing each expression's call site is slow.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session() -> SparkSession:
    """Return the active session or create one. Master, memory and `spark.checkpoint.dir` are left to spark-submit."""
    builder = SparkSession.builder.appName("weirline").config(map=SPARK_CONF)
    return SparkSession.getActiveSession() or builder.getOrCreate()
