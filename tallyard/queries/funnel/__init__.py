"""Queries for deals, bookings and win rates."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyard.forecast.panel import build_open_deal_snapshots
from tallyard.operators.frames import cast_money_to_double
from tallyard.plans.warehouse import Warehouse
from tallyard.transforms import funnel
from tallyard.transforms.deals import CLOSE_COLUMNS, STAGE_COLUMNS

# Quarterly growth bookings targets in USD, keyed by quarter start date.
BOOKINGS_TARGETS = {date(2026, 7, 1): 25_000_000.0}


def deal_close_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal's first transition to a closed stage, corrected close date and end of its open period."""
    return Warehouse.over(spark, data_dir).deal_timelines.select(
        "opportunity_id", *CLOSE_COLUMNS
    )


def deal_stage_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal's stage as of the reporting date, ignoring later transitions."""
    timelines_df = Warehouse.over(spark, data_dir).deal_timelines
    return timelines_df.select("opportunity_id", *STAGE_COLUMNS, "history_rows")


def enrich_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deal fact table: account flags, close dates, stage and USD amounts at two FX rates."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).enrich_opportunities)


def open_deals_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of open growth deals by stage."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).open_deals_by_stage)


def open_deal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals whose open status or stage differs between the headline metrics and the forecast."""
    warehouse = Warehouse.over(spark, data_dir)
    raw_dfs = [
        warehouse.sources[name]
        for name in ("crm_opportunities", "crm_accounts", "crm_stage_history")
    ]
    forecast_deals_df = build_open_deal_snapshots(*raw_dfs, [warehouse.as_of])
    return funnel.open_deal_reconciliation(
        warehouse.enrich_opportunities, forecast_deals_df, warehouse.as_of
    )


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of board KPIs: ARR, customers, new business won, win rate and open deals."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).headline_metrics)


def won_bookings_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate won bookings by quarter and deal type, using the FX rate on each close date."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).won_bookings_quarterly)


def win_rate_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing-year New Business win rate, overall and by region, segment and lead source."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).win_rate_by_slice)


def bookings_coverage(
    spark: SparkSession, data_dir: str, targets: Mapping[date, float] = BOOKINGS_TARGETS
) -> DataFrame:
    """Return open pipeline coverage of each quarter's bookings target."""
    warehouse = Warehouse.over(spark, data_dir)
    return cast_money_to_double(
        funnel.bookings_coverage(
            warehouse.enrich_opportunities, warehouse.as_of, targets
        )
    )


def sales_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales cycle length in days by deal type, segment and outcome."""
    return Warehouse.over(spark, data_dir).sales_cycle


def stage_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deal transitions and time in stage for each stage."""
    return Warehouse.over(spark, data_dir).stage_conversion


def rep_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the headline sales metrics by deal owner."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).rep_scorecard)


def open_deal_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly changes in open growth deals (created, won and lost) for the last twelve months."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).open_deal_bridge)


def bookings_billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile won deals with their contracts to find unbilled wins, billing without a win and discrepancies."""
    return cast_money_to_double(
        Warehouse.over(spark, data_dir).bookings_billing_reconciliation
    )
