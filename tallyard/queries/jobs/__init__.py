"""End-to-end jobs that write their outputs and return a summary of what was written."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.forecast.bookings import BookingsForecast
from tallyard.operators.frames import cast_money_to_double
from tallyard.plans.build import build_warehouse
from tallyard.plans.catalog import catalog_inventory, register_warehouse
from tallyard.plans.dashboard import publish_dashboard
from tallyard.plans.exports import export_reports, read_exported_records
from tallyard.plans.forecast import run_bookings_forecast
from tallyard.plans.loads import Deliveries
from tallyard.plans.publish import SHARED_MODELS, publish_reports, published_totals
from tallyard.plans.refresh import refresh_warehouse
from tallyard.plans.restatements import preview_restatements
from tallyard.plans.stored import StoredWarehouse
from tallyard.plans.study import run_engagement_study
from tallyard.plans.warehouse import Warehouse
from tallyard.scratch import scratch_folder
from tallyard.sources.landed import LandedSources


def warehouse_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all layers, reports and assertions, and return each table's row count and USD total."""
    build = build_warehouse(
        spark, data_dir, output_dir or scratch_folder(spark, "warehouse")
    )
    return cast_money_to_double(build.warehouse.inventory())


def warehouse_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and merge pending deliveries, rebuild, and return the same summary as `warehouse_build`."""
    sources = LandedSources(spark, data_dir)
    deliveries = Deliveries.from_tables(spark, data_dir)
    build = refresh_warehouse(
        spark, sources, deliveries, output_dir or scratch_folder(spark, "warehouse")
    )
    return cast_money_to_double(build.warehouse.inventory())


def report_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export five marts as sorted CSV files, then read them back and return each record's key."""
    target_dir = output_dir or scratch_folder(spark, "reports")
    warehouse = Warehouse.over(
        spark,
        data_dir,
        reuse=["effective_terms", "enrich_opportunities", "usage_run_rate"],
    )
    export_reports(spark, warehouse, target_dir)
    return read_exported_records(spark, warehouse, target_dir)


def engagement_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quantify the telemetry outage, the sustained change in usage and the accounts actually at risk."""
    warehouse = Warehouse.over(spark, data_dir, reuse=["session_days"])
    return run_engagement_study(
        spark, warehouse, output_dir or scratch_folder(spark, "study")
    )


def bookings_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast next quarter's growth bookings, with a prediction interval and backtest metrics."""
    forecast = BookingsForecast(LandedSources(spark, data_dir))
    summary_df = run_bookings_forecast(
        spark, forecast, output_dir or scratch_folder(spark, "forecast")
    )
    return summary_df.drop("forecast_quarter", "holdout")


def dashboard_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the datasets for both dashboard views and return each dataset's row count and USD total."""
    target_dir = output_dir or scratch_folder(spark, "dashboard")
    return cast_money_to_double(
        publish_dashboard(
            StoredWarehouse(spark, target_dir, LandedSources(spark, data_dir))
        )
    )


def warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "tallyard",
) -> DataFrame:
    """Build the warehouse, register it as a database and return the catalog inventory from a new session."""
    target_dir = output_dir or scratch_folder(spark, "warehouse")
    build_warehouse(spark, data_dir, target_dir)
    register_warehouse(spark, target_dir, database)
    return cast_money_to_double(catalog_inventory(spark.newSession(), database))


def publish_current_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all eleven reports to fixed paths and return the totals read back from those paths."""
    target_dir = output_dir or scratch_folder(spark, "reports")
    publish_reports(
        spark, Warehouse.over(spark, data_dir, reuse=SHARED_MODELS), target_dir
    )
    return cast_money_to_double(published_totals(spark, target_dir))


def refresh_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how pending deliveries would restate monthly ARR, bookings and usage per account."""
    return cast_money_to_double(
        preview_restatements(
            Warehouse.over(spark, data_dir), Deliveries.from_tables(spark, data_dir)
        )
    )
