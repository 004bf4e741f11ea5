"""Spark session setup."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Performance tuning only: these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has the statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JVM lowercasing also handles Unicode, and saves each executor seconds of building ICU tables.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A warehouse build generates more classes than the default cache limit of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, query compilation makes a network request for every referenced class.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; `settings` and spark-submit override them."""
    overrides = {**({"spark.master": master} if master else {}), **(settings or {})}
    # spark-submit settings are only visible once the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(overrides.items())))
    conf = SparkConf().setAll(list(overrides.items()))
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
