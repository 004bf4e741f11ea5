"""Queries that load pending deliveries and merge them into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.concurrency import run_concurrently
from tallyard.operators.frames import union_by_name
from tallyard.periods import REPORTING_DATE
from tallyard.plans import loads, merges
from tallyard.plans.warehouse import Warehouse
from tallyard.scratch import scratch_folder
from tallyard.sources.csv_exports import CsvExports
from tallyard.sources.health_api import HealthPull
from tallyard.sources.ingestion_log import (
    LOG_COLUMNS,
    csv_log,
    request_log,
    usage_file_log,
)
from tallyard.sources.landed import LandedSources
from tallyard.sources.schemas import CSV_SOURCES
from tallyard.sources.tables import Table
from tallyard.sources.usage_log import UsageLog
from tallyard.transforms.escalations import delivery_key_report


def load_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV exports into raw tables and return each file's load status and any rejection reason."""
    exports = CsvExports.from_documents(
        LandedSources(spark, data_dir)["csv_export_files"]
    )
    loads.load_csv_exports(spark, exports, output_dir or scratch_folder(spark, "raw"))
    return exports.files


def load_opportunity_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed records from the accepted opportunity export files."""
    files_df = LandedSources(spark, data_dir)["csv_export_files"]
    deal_files_df = files_df.filter(files_df["source_name"] == "crm_opportunities")
    return CsvExports.from_documents(deal_files_df).records("crm_opportunities")


def load_usage_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load event files with no invalid lines into a raw table and return the table."""
    tables = loads.load_usage_log(
        spark,
        _load_usage_log(spark, data_dir),
        output_dir or scratch_folder(spark, "raw"),
    )
    return tables["product_usage_events"]


def refused_usage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid lines that caused event files to be rejected, so the producer can fix them."""
    return _load_usage_log(spark, data_dir).bad_lines


def cursor_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request in each health API pagination run, with the run's outcome."""
    return _load_health_pull(spark, data_dir).requests


def load_health_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load records from successful pagination runs into a raw table and return the table."""
    tables = loads.load_health_pull(
        spark,
        _load_health_pull(spark, data_dir),
        output_dir or scratch_folder(spark, "raw"),
    )
    return tables["cs_health_snapshots"]


def failed_health_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed health API pagination runs with the reason. These load no records and must be retried."""
    return _load_health_pull(spark, data_dir).failed_walks


def ingestion_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a combined log of all delivered files and API requests, with their status and row count."""
    exports, usage, pull = loads.Deliveries.from_tables(spark, data_dir)
    logs = run_concurrently(
        spark,
        lambda: csv_log(exports),
        lambda: usage_file_log(usage),
        lambda: request_log(pull),
    )
    table = Table(spark, output_dir or scratch_folder(spark, "ingestion-log"))
    return table.replace(loads.with_run_timestamp(union_by_name(logs))).select(
        LOG_COLUMNS
    )


def check_delivery_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blank and duplicate keys in each source's incoming records before they are merged."""
    exports, usage, pull = loads.Deliveries.from_tables(spark, data_dir)
    csv_dfs, events_df, snapshots_df = run_concurrently(
        spark,
        lambda: {source: exports.records(source) for source in CSV_SOURCES},
        lambda: usage.events,
        lambda: pull.snapshots,
    )
    return delivery_key_report(
        csv_dfs
        | {"product_usage_events": events_df, "cs_health_snapshots": snapshots_df}
    )


def merge_usage_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the landed events, merge incoming events and return the full table."""
    warehouse = Warehouse.over(spark, data_dir)
    staging_table = Table(spark, output_dir or scratch_folder(spark, "staged-events"))
    _, incoming_df = run_concurrently(
        spark,
        lambda: staging_table.replace(
            merges.with_origin(warehouse.clean_usage_events, "landed")
        ),
        lambda: _load_usage_log(spark, data_dir).events,
    )
    return merges.merge_usage_events(staging_table, incoming_df, warehouse.as_of)


def merge_health_pull(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the landed health snapshots, merge incoming API snapshots and return the full table."""
    warehouse = Warehouse.over(spark, data_dir)
    staging_table = Table(spark, output_dir or scratch_folder(spark, "staged-health"))
    _, incoming_df = run_concurrently(
        spark,
        lambda: staging_table.replace(
            merges.with_origin(warehouse.clean_health_snapshots, "landed")
        ),
        lambda: _load_health_pull(spark, data_dir).snapshots,
    )
    return merges.merge_health_snapshots(staging_table, incoming_df)


def upsert_opportunity_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize a table from the landed deals, upsert the daily exports and return the full table."""
    deals = merges.CurrentDeals(spark, output_dir or scratch_folder(spark, "deals"))
    _, incoming_df = run_concurrently(
        spark,
        lambda: deals.start_from(LandedSources(spark, data_dir)["crm_opportunities"]),
        lambda: load_opportunity_exports(spark, data_dir),
    )
    deals.apply(incoming_df)
    return deals.read()


def opportunity_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each deal's stage, amount, close date and forecast category."""
    versions = merges.DealVersions(
        spark, output_dir or scratch_folder(spark, "deal-versions")
    )
    _, incoming_df = run_concurrently(
        spark,
        lambda: versions.start_from(
            LandedSources(spark, data_dir)["crm_opportunities"], REPORTING_DATE
        ),
        lambda: load_opportunity_exports(spark, data_dir),
    )
    versions.apply(incoming_df)
    return versions.read()


def _load_usage_log(spark: SparkSession, data_dir: str) -> UsageLog:
    return UsageLog(LandedSources(spark, data_dir)["usage_log_lines"])


def _load_health_pull(spark: SparkSession, data_dir: str) -> HealthPull:
    return HealthPull(LandedSources(spark, data_dir)["cs_health_responses"])
