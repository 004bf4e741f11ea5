"""Bookings forecast job: train, backtest, score open deals and estimate next quarter's bookings range."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.concurrency import run_concurrently
from tallyard.forecast.bookings import BookingsForecast
from tallyard.sources.reports import (
    read_json_summary,
    write_csv_report,
    write_json_summary,
)
from tallyard.sources.schemas import COUNT, NUMBER, TEXT, schema_of
from tallyard.sources.tables import Table

SUMMARY_SCHEMA = schema_of(
    forecast_quarter=TEXT,
    holdout=TEXT,
    open_usd=NUMBER,
    expected_usd=NUMBER,
    p10_usd=NUMBER,
    p50_usd=NUMBER,
    p90_usd=NUMBER,
    holdout_auc=NUMBER,
    holdout_average_precision=NUMBER,
    holdout_brier=NUMBER,
    holdout_expected_usd=NUMBER,
    holdout_actual_usd=NUMBER,
    holdout_error_pct=NUMBER,
    training_rows=COUNT,
    holdout_rows=COUNT,
    scored_opportunities=COUNT,
)


def run_bookings_forecast(
    spark: SparkSession,
    forecast: BookingsForecast,
    folder: str,
    summary_name: str = "summary",
) -> DataFrame:
    """Write the model, the ranked scores and a JSON summary, then read back and return the summary."""
    run_concurrently(
        spark,
        lambda: forecast.model.save(Table(spark, f"{folder}/win_model")),
        lambda: write_csv_report(
            forecast.ranked_scores(), f"{folder}/score_open_deals", ["score_rank"]
        ),
        lambda: write_json_summary(forecast.summary(), f"{folder}/{summary_name}"),
    )
    return read_json_summary(spark, f"{folder}/{summary_name}", SUMMARY_SCHEMA)


def read_forecast_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest forecast summary under `folder`."""
    return read_json_summary(spark, f"{folder}/summary", SUMMARY_SCHEMA)
