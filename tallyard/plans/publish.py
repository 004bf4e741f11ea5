"""Publish all reports. Each has a `<folder>/<report>/_CURRENT` manifest listing its files in order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyard.concurrency import run_concurrently, map_concurrently
from tallyard.forecast.bookings import BookingsForecast
from tallyard.operators.frames import union_by_name
from tallyard.plans.exports import REPORT_KEYS, export_reports
from tallyard.plans.forecast import run_bookings_forecast
from tallyard.plans.stored import control_totals
from tallyard.plans.study import run_engagement_study
from tallyard.plans.warehouse import Warehouse
from tallyard.sources.folders import Folder
from tallyard.sources.reports import CSV, JSON
from tallyard.sources.tables import CURRENT_POINTER

_ANALYSIS_REPORTS = [
    "engagement_daily",
    "reengagement_shortlist",
    "health_monthly",
    "score_open_deals",
]
REPORTS = dict.fromkeys([*REPORT_KEYS, *_ANALYSIS_REPORTS], CSV) | {
    "engagement_study": JSON,
    "bookings_forecast": JSON,
}
_CONTROL_COLUMNS = (
    "arr_usd",
    "active_arr_usd",
    "targeted_arr_usd",
    "open_usd",
    "amount_usd",
)

# Models read by multiple reports. The warehouse should `reuse` these to avoid recomputation.
SHARED_MODELS = (
    "session_days",
    "usage_run_rate",
    "effective_terms",
    "account_arr",
    "enrich_opportunities",
    "clean_health_snapshots",
    "latest_health",
)


def publish_reports(spark: SparkSession, warehouse: Warehouse, folder: str) -> None:
    """Write the mart, study and forecast reports. Each becomes current only once it is fully written."""
    forecast = BookingsForecast(
        warehouse.sources, warehouse.calendar, warehouse.internal_domains
    )
    run_concurrently(
        spark,
        lambda: export_reports(spark, warehouse, folder),
        lambda: run_engagement_study(
            spark, warehouse, folder, summary_name="engagement_study"
        ),
        lambda: run_bookings_forecast(
            spark, forecast, folder, summary_name="bookings_forecast"
        ),
    )


def published_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each report's `record_count` and `usd_total`, reading through its manifest as a consumer would."""

    def compute_totals(report: str) -> DataFrame:
        file_format = REPORTS[report]
        path = f"{folder}/{report}"
        files = [
            f"{path}/{name}"
            for name in Folder(spark, path).read_text(CURRENT_POINTER).splitlines()
        ]
        report_df = spark.read.load(files, file_format.name, **file_format.read_options)
        usd_column = next(
            (col(name) for name in _CONTROL_COLUMNS if name in report_df.columns),
            lit(None),
        )
        with_usd_df = report_df.withColumn("usd", usd_column.try_cast("decimal(38,12)"))
        return control_totals(
            with_usd_df, "usd", report=report, file_format=file_format.name
        )

    return union_by_name(
        map_concurrently(spark, REPORTS, compute_totals).values()
    ).withColumnRenamed("row_count", "record_count")
