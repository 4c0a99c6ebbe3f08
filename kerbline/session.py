"""Optional Spark session tuning for these jobs. The settings do not affect results."""

from pyspark.sql import SparkSession

TUNING_CONFIG = {
    # Recording the Python call site costs a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full pipeline run generates several hundred classes; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def session_builder(app_name: str = "kerbline") -> SparkSession.Builder:
    """Return a builder with ``TUNING_CONFIG``. The cluster sets master, memory and shared folder."""
    return SparkSession.builder.appName(app_name).config(map=TUNING_CONFIG)
