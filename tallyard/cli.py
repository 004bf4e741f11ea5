"""Command-line interface: `python -m tallyard <job> ...`."""

import argparse
import sys
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyard.forecast.bookings import BookingsForecast
from tallyard.operators.checks import ChecksFailed, assert_checks_passed
from tallyard.periods import REPORTING_DATE, Calendar, OutageWindows, Span
from tallyard.plans.assertions import assertion_report
from tallyard.plans.build import Build, build_warehouse, land_files
from tallyard.plans.catalog import register_warehouse
from tallyard.plans.dashboard import publish_dashboard
from tallyard.plans.forecast import run_bookings_forecast
from tallyard.plans.loads import Deliveries
from tallyard.plans.refresh import refresh_warehouse
from tallyard.plans.stored import StoredWarehouse
from tallyard.plans.study import run_engagement_study
from tallyard.queries.catalog import named_queries
from tallyard.scratch import materialize, release_scratch
from tallyard.session import build_session
from tallyard.sources.landed import LandedSources
from tallyard.sources.tables import Table
from tallyard.vocabulary import INTERNAL_DOMAINS

_MAX_DISPLAY_ROWS = 40


def build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild all tables and reports from the sources, then run the assertions."""
    result = build_warehouse(
        spark,
        options.sources,
        options.output,
        options.as_of,
        options.from_files,
        options.internal_domains,
    )
    _output_result(result, options)


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new deliveries, merge them into the stored sources, and rebuild."""
    read_deliveries = (
        Deliveries.from_files if options.from_files else Deliveries.from_tables
    )
    landed_sources = LandedSources(spark, options.sources)
    deliveries = read_deliveries(spark, options.deliveries)
    result = refresh_warehouse(
        spark,
        landed_sources,
        deliveries,
        options.output,
        options.as_of,
        options.internal_domains,
    )
    _output_result(result, options)


def check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the assertions on a built warehouse."""
    report_df = materialize(
        assertion_report(StoredWarehouse.open(spark, options.warehouse))
    )
    report_df.orderBy("passed", "check_name").show(_MAX_DISPLAY_ROWS, truncate=False)
    assert_checks_passed(report_df)


def register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the tables of a built warehouse as a database of the catalog."""
    register_warehouse(spark, options.warehouse, options.database)


def study(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the engagement study on a built warehouse."""
    warehouse = StoredWarehouse.open(spark, options.warehouse)
    run_engagement_study(
        spark, warehouse, options.output, _build_outage_windows(options)
    ).show(vertical=True)


def forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    """Forecast next quarter's bookings from the sources."""
    bookings = BookingsForecast(
        _sources(spark, options), Calendar(options.as_of), options.internal_domains
    )
    run_bookings_forecast(spark, bookings, options.output).show(
        truncate=False, vertical=True
    )


def dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the marts, run the study and the forecast, and publish the dashboard's datasets."""
    settings = {
        "calendar": Calendar(options.as_of),
        "internal_domains": options.internal_domains,
    }
    warehouse = StoredWarehouse(
        spark, options.output, _sources(spark, options), **settings
    )
    publish_dashboard(warehouse, _build_outage_windows(options), options.database).show(
        truncate=False
    )


def derive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute one more model from a built warehouse, as of its date; store it and show the first rows."""
    model_df = getattr(StoredWarehouse.open(spark, options.warehouse), options.model)
    Table(spark, options.output).replace(model_df).show()


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one named query, store its result, and show the first rows."""
    Table(spark, options.output).replace(
        named_queries()[options.name](spark, options.sources)
    ).show()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job. Return exit status 1 if an assertion fails; the job's tables are still written."""
    options = _build_parser().parse_args(argv)
    session = spark or build_session(options.master)
    try:
        options.job(session, options)
    except ChecksFailed as error:
        print(error, file=sys.stderr)
        return 1
    finally:
        if spark is None:
            release_scratch(session)
            session.stop()
    return 0


def _output_result(result: Build, options: argparse.Namespace) -> None:
    if options.database:
        register_warehouse(result.warehouse.spark, options.output, options.database)
    result.warehouse.inventory().show(_MAX_DISPLAY_ROWS, truncate=False)
    assert_checks_passed(result.assertions)


def _sources(
    spark: SparkSession, options: argparse.Namespace
) -> Mapping[str, DataFrame]:
    if options.from_files:
        return land_files(spark, options.sources, f"{options.output}/loaded")
    return LandedSources(spark, options.sources)


def _build_outage_windows(options: argparse.Namespace) -> OutageWindows:
    return OutageWindows(
        **{name: Span(*getattr(options, name)) for name in vars(OutageWindows())}
    )


def _build_parser() -> argparse.ArgumentParser:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    window_args = {
        f"--{name}": {
            **date_kwargs,
            "nargs": 2,
            "default": span,
            "help": f"first and last day of the {name} window",
        }
        for name, span in vars(OutageWindows()).items()
    }
    arg_specs = {
        "name": {
            "choices": named_queries(),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "model": {
            "choices": StoredWarehouse.derivable(),
            "metavar": "model",
            "help": "one of: %(choices)s",
        },
        "sources": {"help": "folder of the sources"},
        "deliveries": {
            "help": "folder of the deliveries; those applied before are skipped"
        },
        "warehouse": {"help": "output folder of an earlier build"},
        "database": {"help": "name of the database"},
        "output": {"help": "folder to write to"},
        "--from-files": {
            "action": "store_true",
            "help": "read CSV, JSON Lines and API files, not Parquet",
        },
        "--as-of": {
            **date_kwargs,
            "default": REPORTING_DATE,
            "help": "reporting date (default: %(default)s)",
        },
        "--internal-domains": {
            "nargs": "+",
            "default": INTERNAL_DOMAINS,
            "help": "domains of non-customers",
        },
        "--database": {
            "help": "database of the catalog in which to publish the tables as views"
        },
        **window_args,
    }
    common_args = ["--from-files", "--as-of", "--internal-domains"]
    job_args = {
        build: ["sources", "output", *common_args, "--database"],
        refresh: ["sources", "deliveries", "output", *common_args, "--database"],
        check: ["warehouse"],
        register: ["warehouse", "database"],
        study: ["warehouse", "output", *window_args],
        forecast: ["sources", "output", *common_args],
        dashboard: ["sources", "output", *common_args, "--database", *window_args],
        derive: ["model", "warehouse", "output"],
        query: ["name", "sources", "output"],
    }
    parser = argparse.ArgumentParser(
        prog="tallyard", description="Revenue and funnel analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, arg_names in job_args.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in arg_names:
            subparser.add_argument(name, **arg_specs[name])
    return parser
