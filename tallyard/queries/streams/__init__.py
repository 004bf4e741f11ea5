"""Streaming jobs that replay a stored source in several batches, restarting between batches.

Pass the `output_dir` of a stopped run to resume it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyard.periods import REPORTING_DATE
from tallyard.scratch import scratch_folder
from tallyard.sources.landed import LandedSources
from tallyard.streaming.backfill import backfill
from tallyard.streaming.deal_stages import DealStages
from tallyard.streaming.events import CuratedEvents, RunningCounts
from tallyard.streaming.landing import UsageLanding
from tallyard.transforms.staging import ARRIVAL_ORDER


def stream_land_usage_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the event log stream, quarantining invalid lines, and return every line with its status."""
    stream_dir = output_dir or scratch_folder(spark, "stream")
    landing = UsageLanding(spark, stream_dir)
    backfill(
        LandedSources(spark, data_dir)["usage_log_lines"],
        col("line_id"),
        stream_dir,
        landing.start,
    )
    return landing.read()


def stream_dedup_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the event stream into a table, excluding future-dated events."""
    return _curate_events(
        spark, data_dir, output_dir or scratch_folder(spark, "stream")
    ).read()


def stream_engagement_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily engagement metrics from the event stream."""
    stream_dir = output_dir or scratch_folder(spark, "stream")
    return _count_events(
        spark, data_dir, stream_dir, RunningCounts.per_day(spark, stream_dir)
    )


def stream_usage_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly usage per account from the event stream, including past months."""
    stream_dir = output_dir or scratch_folder(spark, "stream")
    return _count_events(
        spark, data_dir, stream_dir, RunningCounts.per_account_month(spark, stream_dir)
    )


def stream_deal_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each deal's stage and first close from out-of-order transitions."""
    stream_dir = output_dir or scratch_folder(spark, "stream")
    stages = DealStages(spark, stream_dir, REPORTING_DATE)
    backfill(
        LandedSources(spark, data_dir)["crm_stage_history"],
        F.hash("history_id"),
        stream_dir,
        stages.start,
    )
    return stages.read()


def _curate_events(
    spark: SparkSession, data_dir: str, stream_dir: str, *counts: RunningCounts
) -> CuratedEvents:
    curated = CuratedEvents(spark, stream_dir, REPORTING_DATE, counts)
    backfill(
        LandedSources(spark, data_dir)["product_usage_events"],
        col(ARRIVAL_ORDER),
        stream_dir,
        curated.start,
    )
    return curated


def _count_events(
    spark: SparkSession, data_dir: str, stream_dir: str, counts: RunningCounts
) -> DataFrame:
    """Run the count query concurrently with the curated table backfill and return the counts."""
    count_query = counts.start({"processingTime": "250 milliseconds"})
    try:
        _curate_events(spark, data_dir, stream_dir, counts)
        count_query.processAllAvailable()
    finally:
        count_query.stop()
    return counts.read()
