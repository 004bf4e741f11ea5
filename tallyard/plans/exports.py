"""Export the sorted CSV reports produced by every build."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, coalesce, col, concat_ws, desc, lit

from tallyard.concurrency import map_concurrently
from tallyard.operators.frames import union_by_name
from tallyard.operators.ordering import with_row_number
from tallyard.plans.warehouse import Warehouse
from tallyard.sources.reports import read_csv_report, write_csv_report

# Primary key columns for each report.
REPORT_KEYS = {
    "headline_metrics": ["as_of_date"],
    "data_quality_audit": ["issue"],
    "account_360": ["account_id"],
    "arr_account_monthly": ["snapshot_date", "account_id"],
    "open_deals_by_stage": ["stage_asof"],
}


def report_order(report: str) -> list[Column | str]:
    """Return a report's sort order: any report-specific columns, then the primary key as a tiebreaker."""
    leading_sort_columns = {
        "data_quality_audit": [desc("severity_rank")],
        "account_360": [desc("arr_usd")],
        "open_deals_by_stage": [asc("stage_order")],
    }
    return [*leading_sort_columns.get(report, []), *REPORT_KEYS[report]]


def export_reports(spark: SparkSession, warehouse: Warehouse, folder: str) -> None:
    """Write each report to its own subfolder, replacing the previous export."""

    def export_report(report: str) -> None:
        write_csv_report(
            getattr(warehouse, report), f"{folder}/{report}", report_order(report)
        )

    map_concurrently(spark, REPORT_KEYS, export_report)


def read_exported_records(
    spark: SparkSession, warehouse: Warehouse, folder: str
) -> DataFrame:
    """Read the exported reports and return each record's `report`, `record_no` and `row_key`."""
    records_df = union_by_name(
        read_csv_report(
            spark, f"{folder}/{report}", getattr(warehouse, report).schema
        ).select(
            lit(report).alias("report"),
            col("_metadata.file_name").alias("file_name"),
            concat_ws(
                "|", *(coalesce(col(name).cast("string"), lit("")) for name in keys)
            ).alias("row_key"),
        )
        for report, keys in REPORT_KEYS.items()
    )
    numbered_df = with_row_number(
        records_df, ["file_name"], "record_no", within=["report"]
    )
    return numbered_df.select("report", "record_no", "row_key")
