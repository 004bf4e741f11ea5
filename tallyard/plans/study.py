"""Engagement study job: assess whether an outage explains a drop in usage, and identify at-risk accounts."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.concurrency import run_concurrently
from tallyard.periods import OutageWindows
from tallyard.plans.warehouse import Warehouse
from tallyard.scratch import materialize
from tallyard.sources.reports import (
    read_json_summary,
    write_csv_report,
    write_json_summary,
)
from tallyard.sources.schemas import COUNT, NUMBER, schema_of
from tallyard.transforms.telemetry import engagement_summary

SUMMARY_SCHEMA = schema_of(
    pre_daily_events=NUMBER,
    incident_daily_events=NUMBER,
    post_daily_events=NUMBER,
    capture_loss_pct=NUMBER,
    missing_events=COUNT,
    jan_feb_daily_events=NUMBER,
    apr_jun_daily_events=NUMBER,
    apr_jun_vs_jan_feb_pct=NUMBER,
    targeted_accounts=COUNT,
    targeted_arr_usd=NUMBER,
)


def run_engagement_study(
    spark: SparkSession,
    warehouse: Warehouse,
    folder: str,
    outage_windows: OutageWindows = OutageWindows(),
    summary_name: str = "summary",
) -> DataFrame:
    """Write three CSV reports and a JSON summary under `folder`, then read back and return the summary."""
    daily_df, shortlist_df, _ = run_concurrently(
        spark,
        lambda: materialize(warehouse.engagement_daily),
        lambda: warehouse.reengagement_shortlist,
        lambda: write_csv_report(
            warehouse.health_monthly, f"{folder}/health_monthly", ["snapshot_month"]
        ),
    )
    run_concurrently(
        spark,
        lambda: write_csv_report(
            daily_df, f"{folder}/engagement_daily", ["event_date"]
        ),
        lambda: write_csv_report(
            shortlist_df, f"{folder}/reengagement_shortlist", ["list_rank"]
        ),
        lambda: write_json_summary(
            engagement_summary(daily_df, shortlist_df, outage_windows),
            f"{folder}/{summary_name}",
        ),
    )
    return read_json_summary(spark, f"{folder}/{summary_name}", SUMMARY_SCHEMA)


def read_study_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest engagement study summary under `folder`."""
    return read_json_summary(spark, f"{folder}/summary", SUMMARY_SCHEMA)
