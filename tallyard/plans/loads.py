"""Load jobs that parse source text into typed raw tables, an ingestion log and rejected records.

Each job writes its tables under one folder, overwriting the previous run's output, and returns them
keyed by name.
"""

from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyard.concurrency import run_concurrently, map_concurrently
from tallyard.sources.csv_exports import CsvExports
from tallyard.sources.health_api import HealthPull
from tallyard.sources.ingestion_log import csv_log, request_log, usage_file_log
from tallyard.sources.landed import LandedSources
from tallyard.sources.schemas import CSV_SOURCES
from tallyard.sources.tables import Table
from tallyard.sources.usage_log import UsageLog

Delivery = CsvExports | UsageLog | HealthPull
LoadedTables = dict[str, DataFrame]

# Log table for each load job, in `Deliveries` field order.
LOG_TABLES = ("csv_file_log", "usage_file_log", "health_request_log")


class Deliveries(NamedTuple):
    """Source data pending ingestion."""

    exports: CsvExports
    usage: UsageLog
    pull: HealthPull

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> "Deliveries":
        """Read deliveries from Parquet tables containing their raw text."""
        tables = LandedSources(spark, folder)
        return cls(
            CsvExports.from_documents(tables["csv_export_files"]),
            UsageLog(tables["usage_log_lines"]),
            HealthPull(tables["cs_health_responses"]),
        )

    @classmethod
    def from_files(cls, spark: SparkSession, folder: str) -> "Deliveries":
        """Read deliveries from the CSV files, JSON Lines files and stored API responses under `folder`."""
        readers = [
            partial(source_cls.from_folder, spark, folder)
            for source_cls in (CsvExports, UsageLog, HealthPull)
        ]
        return cls(*run_concurrently(spark, *readers))


def load_csv_exports(
    spark: SparkSession, exports: CsvExports, folder: str
) -> LoadedTables:
    """Write the output of `csv_tables` under `folder`."""
    return _write_tables(spark, folder, csv_tables(exports))


def load_usage_log(spark: SparkSession, usage: UsageLog, folder: str) -> LoadedTables:
    """Write the output of `usage_tables` under `folder`."""
    return _write_tables(spark, folder, usage_tables(usage))


def load_health_pull(
    spark: SparkSession, pull: HealthPull, folder: str
) -> LoadedTables:
    """Write the output of `health_tables` under `folder`."""
    return _write_tables(spark, folder, health_tables(pull))


def csv_tables(exports: CsvExports) -> LoadedTables:
    """Return the parsed records for each CSV source, plus `csv_file_log`."""
    return {source: exports.records(source) for source in CSV_SOURCES} | {
        "csv_file_log": with_run_timestamp(csv_log(exports))
    }


def usage_tables(usage: UsageLog) -> LoadedTables:
    """Return events from valid files, invalid lines from rejected files, and the file log."""
    return {
        "product_usage_events": usage.events,
        "refused_usage_lines": usage.bad_lines,
        "usage_file_log": with_run_timestamp(usage_file_log(usage)),
    }


def health_tables(pull: HealthPull) -> LoadedTables:
    """Return snapshots from successful pagination runs, the failed runs, and the request log."""
    return {
        "cs_health_snapshots": pull.snapshots,
        "failed_health_walks": pull.failed_walks,
        "health_request_log": with_run_timestamp(request_log(pull)),
    }


def with_run_timestamp(log_df: DataFrame) -> DataFrame:
    """Add an `ingested_at_utc` column set to the current UTC time."""
    return log_df.withColumn("ingested_at_utc", lit(datetime.now(UTC)))


def _write_tables(
    spark: SparkSession, folder: str, tables: LoadedTables
) -> LoadedTables:
    return map_concurrently(
        spark,
        tables,
        lambda name: Table(spark, f"{folder}/{name}").replace(tables[name]),
    )
