"""SparkSession setup for command-line jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def get_or_create_session(app_name: str, enable_ui: bool = False) -> SparkSession:
    """Return the active session unchanged, or create a new one.

    A new session uses ``DEFAULT_SPARK_CONF`` for any keys the cluster does not set, and starts
    the Spark UI only if ``enable_ui`` is true.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", enable_ui)
        .getOrCreate()
    )
    submitted_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SPARK_CONF.items():
        if not submitted_conf.contains(key):
            spark.conf.set(key, value)
    return spark
