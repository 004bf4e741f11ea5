"""Queries for product usage, telemetry completeness and customer health."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.periods import OutageWindows
from tallyard.plans.warehouse import Warehouse
from tallyard.scratch import scratch_folder
from tallyard.sources.tables import Table
from tallyard.transforms import telemetry, usage


def usage_account_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, users and sessions per account and month."""
    return Warehouse.over(spark, data_dir).usage_account_monthly


def usage_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's monthly usage before and after the month of the telemetry outage."""
    return Warehouse.over(spark, data_dir).usage_run_rate


def engagement_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily event counts and exact distinct counts of accounts, users and sessions."""
    return Warehouse.over(spark, data_dir).engagement_daily


def approx_engagement_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily engagement from sketches, shuffling one sketch per day instead of every value."""
    return Warehouse.over(spark, data_dir).approx_engagement_daily


def approx_active_users_by_period(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate weekly, monthly and quarterly active users and accounts using only stored daily sketches."""
    sketches_df = Warehouse.over(spark, data_dir).daily_sketches
    table = Table(spark, output_dir or scratch_folder(spark, "daily-sketches"))
    return usage.approx_engagement_by_period(
        table.replace(sketches_df.drop("sessions"))
    )


def engagement_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and observed days in each comparison window of the engagement study."""
    return telemetry.window_stats(
        Warehouse.over(spark, data_dir).engagement_daily, vars(OutageWindows())
    )


def capture_loss_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of events lost during the outage, overall, by event name and by region."""
    warehouse = Warehouse.over(spark, data_dir)
    return telemetry.capture_loss_by_slice(
        warehouse.clean_usage_events, warehouse.clean_accounts, OutageWindows()
    )


def completeness_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily events, accounts and event mix with the previous four weeks and flag anomalies."""
    return Warehouse.over(spark, data_dir).completeness_monitor


def health_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean health score and high-risk account count per month."""
    return Warehouse.over(spark, data_dir).health_monthly


def latest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest health snapshot as of the reporting month."""
    return Warehouse.over(spark, data_dir).latest_health


def health_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing monthly health scores for scored or paying accounts over the last twelve months."""
    return Warehouse.over(spark, data_dir).health_coverage_gaps
