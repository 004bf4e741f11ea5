"""Ingestion log of all files and API requests in a load, including those that produced no rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, when

from tallyard.sources.csv_exports import CsvExports
from tallyard.sources.health_api import OK_STATUS, HealthPull
from tallyard.sources.usage_log import UsageLog

HEALTH_API = "cs_health_api"
LOG_COLUMNS = [
    "source_name",
    "request",
    "walk_id",
    "step",
    "status",
    "row_count",
    "detail",
]


def csv_log(exports: CsvExports) -> DataFrame:
    """Return one log row per CSV file."""
    return _file_log(exports.files, col("source_name"), col("row_count"), col("reason"))


def usage_file_log(usage: UsageLog) -> DataFrame:
    """Return one log row per event file."""
    rejection_reason = when(
        col("bad_lines") > 0, format_string("bad_lines=%d", "bad_lines")
    )
    return _file_log(
        usage.files, lit("product_usage_events"), col("lines"), rejection_reason
    )


def request_log(pull: HealthPull) -> DataFrame:
    """Return one log row per health API request."""
    return pull.requests.withColumn("source_name", lit(HEALTH_API)).select(*LOG_COLUMNS)


def _file_log(
    files: DataFrame, source_name: Column, row_count: Column, rejection_reason: Column
) -> DataFrame:
    return files.select(
        source_name.alias("source_name"),
        col("file_name").alias("request"),
        lit(None).cast("long").alias("walk_id"),
        lit(None).cast("int").alias("step"),
        when(rejection_reason.isNull(), OK_STATUS)
        .otherwise("rejected")
        .alias("status"),
        when(rejection_reason.isNull(), row_count).otherwise(0).alias("row_count"),
        rejection_reason.alias("detail"),
    )
