"""Full warehouse build: reads the sources and writes the table layers, CSV reports and run status.

<folder>/staging, intermediate, mart    Parquet tables
<folder>/reports                        sorted CSV reports
<folder>/quality                        assertion report and run status
<folder>/finished_build                 manifest of table folders from the last completed build
"""

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from tallyard.concurrency import run_concurrently
from tallyard.operators.checks import get_failed_checks
from tallyard.operators.frames import union_by_name
from tallyard.operators.ordering import with_rank
from tallyard.periods import REPORTING_DATE, Calendar
from tallyard.plans import loads
from tallyard.plans.assertions import assertion_report
from tallyard.plans.exports import export_reports
from tallyard.plans.stored import LAYERS, StoredWarehouse
from tallyard.sources.landed import LandedSources
from tallyard.sources.reports import write_json_summary
from tallyard.sources.tables import Table
from tallyard.transforms.staging import ARRIVAL_ORDER
from tallyard.vocabulary import INTERNAL_DOMAINS


class Build(NamedTuple):
    """Result of a completed build. Tables are published whether or not the assertions `passed`."""

    warehouse: StoredWarehouse
    assertions: DataFrame
    passed: bool


def build_warehouse(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    as_of: date = REPORTING_DATE,
    from_files: bool = False,
    internal_domains: Collection[str] = INTERNAL_DOMAINS,
) -> Build:
    """Rebuild the warehouse from landed Parquet sources, or from raw files if `from_files` is set."""
    if from_files:
        sources = land_files(spark, input_folder, f"{output_folder}/loaded")
    else:
        sources = LandedSources(spark, input_folder)
    options = {"calendar": Calendar(as_of), "internal_domains": internal_domains}
    return rebuild(StoredWarehouse(spark, output_folder, sources, **options))


def rebuild(warehouse: StoredWarehouse) -> Build:
    """Write all tables and reports, run assertions on the stored tables, and record the run status.

    The status stays 'unfinished' until the end, so an interrupted run is not mistaken for the previous one.
    """
    spark, folder = warehouse.spark, warehouse.folder
    _record_status(warehouse, "unfinished")
    *_, assertions = run_concurrently(
        spark,
        lambda: warehouse.obtain(LAYERS),
        lambda: export_reports(spark, warehouse, f"{folder}/reports"),
        lambda: Table(spark, f"{folder}/quality/assertion_report").replace(
            assertion_report(warehouse)
        ),
    )
    failed_checks, *_ = run_concurrently(
        spark,
        lambda: get_failed_checks(assertions),
        warehouse.record_as_finished,
        warehouse.register_views,
    )
    _record_status(warehouse, "failed" if failed_checks else "passed", failed_checks)
    return Build(warehouse, assertions, passed=not failed_checks)


def _record_status(
    warehouse: StoredWarehouse, status: str, failed_checks: Collection[str] = ()
) -> None:
    status_df = warehouse.spark.range(1, numPartitions=1).select(
        lit(warehouse.as_of).alias("as_of_date"),
        current_timestamp().alias("recorded_at"),
        lit(status).alias("status"),
        lit(list(failed_checks)).cast("array<string>").alias("failed_checks"),
    )
    write_json_summary(status_df, f"{warehouse.folder}/quality/run_status")


def land_files(
    spark: SparkSession, input_folder: str, raw_folder: str
) -> dict[str, DataFrame]:
    """Ingest a folder of raw files into tables that can be used in place of the landed sources."""
    csv_exports, usage_log, health_pull = loads.Deliveries.from_files(
        spark, input_folder
    )
    export_tables, usage_tables, health_tables = run_concurrently(
        spark,
        lambda: loads.load_csv_exports(spark, csv_exports, raw_folder),
        lambda: loads.load_usage_log(spark, usage_log, raw_folder),
        lambda: loads.load_health_pull(spark, health_pull, raw_folder),
    )
    tables = export_tables | usage_tables | health_tables
    Table(spark, f"{raw_folder}/ingestion_log").replace(
        union_by_name(tables[name] for name in loads.LOG_TABLES)
    )
    return tables | {
        "product_usage_events": tables["product_usage_events"].withColumnRenamed(
            "line_id", ARRIVAL_ORDER
        ),
        "cs_health_snapshots": with_rank(
            tables["cs_health_snapshots"], ["walk_id", "arrival_no"], ARRIVAL_ORDER
        ),
    }
