"""Publish the datasets for the dashboard's two views. Visualization is left to a BI tool."""

from pyspark.sql import DataFrame

from tallyard.concurrency import run_concurrently, map_concurrently
from tallyard.forecast.bookings import BookingsForecast
from tallyard.operators.frames import union_by_name
from tallyard.periods import OutageWindows
from tallyard.plans.forecast import read_forecast_summary, run_bookings_forecast
from tallyard.plans.stored import StoredWarehouse, control_totals
from tallyard.plans.study import read_study_summary, run_engagement_study
from tallyard.sources.sql_catalog import Database
from tallyard.sources.tables import Table

# Dashboard view -> {dataset: column summed for its control total}.
VIEWS = {
    "executive": {
        "headline_metrics": "active_arr_usd",
        "retention_metrics": "net_new_arr_usd",
        "arr_trend": "arr_usd",
        "open_deals_by_stage": "open_usd",
        "engagement_study": "targeted_arr_usd",
        "bookings_forecast": "open_usd",
    },
    "sales_manager": {
        "open_deals_by_stage": "open_usd",
        "reengagement_shortlist": "arr_usd",
        "parent_child_arr": "child_arr_usd",
    },
}
_SUMMARY_READERS = {
    "engagement_study": read_study_summary,
    "bookings_forecast": read_forecast_summary,
}
_MART_DATASETS = sorted(
    {name for datasets in VIEWS.values() for name in datasets} - _SUMMARY_READERS.keys()
)


def publish_dashboard(
    warehouse: StoredWarehouse,
    windows: OutageWindows = OutageWindows(),
    database: str | None = None,
) -> DataFrame:
    """Build the dashboard marts, run the engagement study and bookings forecast, then publish.

    The forecast does not depend on any mart, so it runs concurrently with the first two steps.
    Nothing is published unless all three succeed. Returns the control totals from `publish_datasets`.
    """
    spark, folder = warehouse.spark, warehouse.folder
    forecast = BookingsForecast(
        warehouse.sources, warehouse.calendar, warehouse.internal_domains
    )

    def build_marts_and_study() -> None:
        warehouse.obtain(_MART_DATASETS)
        run_engagement_study(spark, warehouse, f"{folder}/engagement_study", windows)

    run_concurrently(
        spark,
        build_marts_and_study,
        lambda: run_bookings_forecast(spark, forecast, f"{folder}/bookings_forecast"),
    )
    return publish_datasets(warehouse, database)


def publish_datasets(
    warehouse: StoredWarehouse, database: str | None = None
) -> DataFrame:
    """Publish the dashboard datasets from the stored marts and the stored study and forecast summaries.

    Each dataset is written as a table under `<folder>/dashboard` and registered under its name as a
    temporary view, and also as a persistent view if `database` is given. Returns the control totals
    of each dashboard view's datasets, computed from the published tables.
    """
    spark, folder = warehouse.spark, warehouse.folder
    summaries = {
        name: reader(spark, f"{folder}/{name}")
        for name, reader in _SUMMARY_READERS.items()
    }
    source_dfs = warehouse.obtain(_MART_DATASETS) | summaries
    db = Database(spark, database) if database else None

    def publish_dataset(name: str) -> DataFrame:
        table = Table(spark, f"{folder}/dashboard/{name}")
        df = table.replace(source_dfs[name])
        df.createOrReplaceTempView(name)
        if db:
            db.publish(name, table.current_folders(), df.schema)
        return df

    published_dfs = map_concurrently(spark, source_dfs, publish_dataset)
    return union_by_name(
        control_totals(published_dfs[name], usd_column, view_name=view, dataset=name)
        for view, datasets in VIEWS.items()
        for name, usd_column in datasets.items()
    )
