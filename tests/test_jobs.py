"""End-to-end tests for the jobs."""

import csv
import gzip
import json
from pathlib import Path

from tallyard import cli
from tallyard.operators.frames import cast_money_to_double
from tallyard.plans.dashboard import VIEWS
from tallyard.plans.exports import REPORT_KEYS
from tallyard.plans.publish import REPORTS
from tallyard.plans.stored import MART_VIEWS, StoredWarehouse
from tallyard.queries import jobs
from tallyard.sources.schemas import CSV_SOURCES, EVENT_SCHEMA
from tests.support import assert_same_rows, read_source, sql_records, sql_values, values


def write_raw_files(data_dir: str, output_dir: Path) -> None:
    """Write the landed tables in the raw file formats of their source systems."""
    for source, schema in CSV_SOURCES.items():
        with open(
            output_dir / f"{source}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(file)
            writer.writerow(schema.names)
            for row in read_source(data_dir, source):
                writer.writerow(
                    "" if value is None else str(value).removesuffix("+00:00")
                    for value in row.values()
                )
    with gzip.open(output_dir / "events.jsonl.gz", "wt") as file:
        for row in sorted(
            read_source(data_dir, "product_usage_events"),
            key=lambda row: row["ingestion_row_id"],
        ):
            print(
                json.dumps(
                    {name: row[name] for name in EVENT_SCHEMA.names},
                    default=lambda ts: ts.isoformat(),
                ),
                file=file,
            )
    snapshots = sorted(
        read_source(data_dir, "cs_health_snapshots"),
        key=lambda row: row["ingestion_row_id"],
    )
    (output_dir / "health").mkdir()
    (output_dir / "health" / "cursor_01.json").write_text(
        json.dumps({"page": 1, "results": snapshots}, default=str)
    )


def test_build_from_raw_files_writes_tables_and_reports_failed_checks(
    spark, tiny_data, tmp_path, capsys
):
    (tmp_path / "in").mkdir()
    write_raw_files(tiny_data, tmp_path / "in")
    output_dir = tmp_path / "out"
    failed_checks = sorted(
        row["check_name"]
        for row in sql_records("assertion_report", tiny_data)
        if not row["passed"]
    )

    assert (
        cli.main(
            [
                "build",
                f"{tmp_path}/in",
                str(output_dir),
                "--from-files",
                "--database",
                "revenue",
            ],
            spark,
        )
        == 1
    )
    stderr = capsys.readouterr().err
    assert failed_checks and all(name in stderr for name in failed_checks)
    current_version = (output_dir / "quality/run_status/_CURRENT").read_text().strip()
    status = json.loads(
        (output_dir / "quality/run_status" / current_version).read_text()
    )
    assert (status["status"], status["failed_checks"]) == ("failed", failed_checks)
    assert {path.name for path in (output_dir / "reports").iterdir()} == set(
        REPORT_KEYS
    )

    warehouse = StoredWarehouse.open(spark, str(output_dir))
    assert_same_rows(
        cast_money_to_double(warehouse.inventory()),
        sql_values("warehouse_build", tiny_data),
    )
    assert_same_rows(
        cast_money_to_double(warehouse.account_360),
        sql_values("account_360", tiny_data),
    )
    assert_same_rows(
        spark.sql("SELECT * FROM mart_fct_subscription_terms"),
        sql_values("effective_terms", tiny_data),
    )
    new_session = spark.newSession()
    assert_same_rows(
        new_session.table("revenue.fct_subscription_terms"),
        sql_values("effective_terms", tiny_data),
    )
    assert_same_rows(
        new_session.table("revenue.clean_usage_events"),
        sql_values("clean_usage_events", tiny_data),
    )
    assert cli.main(["check", str(output_dir)], spark) == 1
    assert capsys.readouterr().err == stderr


def test_exported_reports_preserve_sort_order(spark, awkward_data, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "40"})
    records = values(jobs.report_exports(spark, awkward_data))

    def get_exported_keys(report: str) -> list[str]:
        row_numbers, keys = zip(
            *(record[1:] for record in records if record[0] == report)
        )
        assert row_numbers == tuple(range(1, len(keys) + 1))
        return list(keys)

    def get_expected_keys(report: str, sort_key) -> list[str]:
        key_cols = REPORT_KEYS[report]
        sorted_by_key = sorted(
            sql_records(report, awkward_data),
            key=lambda row: (row[key_cols[-1]] is not None, row[key_cols[-1]]),
        )
        rows = sorted(sorted_by_key, key=sort_key)
        return ["|".join(str(row[name] or "") for name in key_cols) for row in rows]

    assert get_exported_keys("headline_metrics") == ["2026-06-30"]
    assert get_exported_keys("data_quality_audit")[::7] == [
        "amended_terms",
        "future_active_successors",
        "missing_segment",
    ]
    assert get_exported_keys("account_360") == get_expected_keys(
        "account_360", lambda row: (row["arr_usd"] is None, -(row["arr_usd"] or 0))
    )
    assert get_exported_keys("arr_account_monthly") == get_expected_keys(
        "arr_account_monthly", lambda row: row["snapshot_date"]
    )
    assert get_exported_keys("open_deals_by_stage") == get_expected_keys(
        "open_deals_by_stage", lambda row: row["stage_order"]
    )


def test_catalog_exposes_every_table_and_its_grain_to_a_new_session(spark, tiny_data):
    catalog_rows = jobs.warehouse_catalog(spark, tiny_data).collect()
    expected_tables = {
        row["table_name"]: tuple(row.values())
        for row in sql_records("warehouse_build", tiny_data)
    }
    expected_views = [
        (name, "mart", *expected_tables[base_table][2:])
        for name, (base_table, _) in MART_VIEWS.items()
    ]
    assert_same_rows(
        [row[:4] for row in catalog_rows], [*expected_tables.values(), *expected_views]
    )
    assert all(row.grain.startswith("One row") for row in catalog_rows)


def test_published_reports_match_query_row_counts_and_totals(spark, awkward_data):
    open_deals = [
        row
        for row in sql_records("forecast_panel", awkward_data)
        if row["split"] == "current"
    ]
    forecast = {"open_usd": round(sum(row["amount_usd"] or 0 for row in open_deals), 2)}
    model_reports = {"score_open_deals": open_deals, "bookings_forecast": [forecast]}
    expected = []
    for report, file_format in REPORTS.items():
        rows = model_reports.get(report) or sql_records(
            report.replace("data_quality_audit", "audit_counts"), awkward_data
        )
        amount_cols = (
            "arr_usd",
            "active_arr_usd",
            "targeted_arr_usd",
            "open_usd",
            "amount_usd",
        )
        amounts = [
            float(row[name])
            for row in rows
            for name in amount_cols
            if row.get(name) is not None
        ]
        expected.append(
            (report, file_format.name, len(rows), sum(amounts) if amounts else None)
        )
    assert_same_rows(jobs.publish_current_reports(spark, awkward_data), expected)


def test_dashboard_datasets_match_query_results(spark, tiny_data):
    published_df = jobs.dashboard_datasets(spark, tiny_data)
    open_amounts = [
        row["amount_usd"] or 0
        for row in sql_records("forecast_panel", tiny_data)
        if row["split"] == "current"
    ]
    expected = []
    for view, datasets in VIEWS.items():
        for name, column in datasets.items():
            rows = (
                [{column: round(sum(open_amounts), 2)}]
                if name == "bookings_forecast"
                else sql_records(name, tiny_data)
            )
            expected.append(
                (
                    view,
                    name,
                    len(rows),
                    sum(row[column] or 0 for row in rows) if rows else None,
                )
            )
    assert_same_rows(published_df, expected)
    assert_same_rows(
        cast_money_to_double(spark.sql("SELECT * FROM arr_trend")),
        sql_values("arr_trend", tiny_data),
    )
