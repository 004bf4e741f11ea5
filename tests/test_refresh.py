"""Nightly refresh tests: exactly-once file ingestion, failure recovery and incremental processing."""

import os
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tallyard import Calendar, Warehouse
from tallyard.operators.frames import cast_money_to_double
from tallyard.plans import refresh
from tallyard.plans.loads import Deliveries
from tallyard.plans.stored import StoredWarehouse
from tallyard.queries import jobs
from tallyard.sources.schemas import CSV_SOURCES, LANDED_SOURCES, SCHEMAS
from tallyard.sources.tables import Table
from tests.plain_python import exported_records, record_key, trim_value
from tests.rows import account, event_line, term
from tests.support import (
    assert_same_rows,
    day,
    parse_timestamp,
    read_source,
    sources,
    sql_records,
    sql_values,
    values,
    write_sources,
)


def build_expected_tables(data_dir: str) -> dict[str, list[dict]]:
    tables = {name: read_source(data_dir, name) for name in SCHEMAS}
    for source, schema in CSV_SOURCES.items():
        rows = [*tables[source], *exported_records(tables["csv_export_files"], source)]
        latest = {
            record_key(source, row): {
                name: trim_value(row[name]) for name in schema.names
            }
            for row in rows
        }
        tables[source] = [row for key, row in latest.items() if key]
    load_queries = {
        "product_usage_events": "load_usage_log",
        "cs_health_snapshots": "load_health_responses",
    }
    for source, query_name in load_queries.items():
        existing_rows = sorted(tables[source], key=lambda row: row["ingestion_row_id"])
        new_rows = sorted(
            sql_records(query_name, data_dir), key=lambda row: list(row.values())[:2]
        )
        tables[source] = [
            {"ingestion_row_id": n}
            | {name: trim_value(row[name]) for name in LANDED_SOURCES[source].names[1:]}
            for n, row in enumerate([*existing_rows, *new_rows])
            if record_key(source, row)
        ]
    return tables


def test_refresh_resumes_without_reprocessing_or_duplicates(
    spark, awkward_data, tmp_path, monkeypatch
):
    def fail_upsert(*_):
        raise SystemError("stopped while merging")

    output = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(SystemError):
        patch.setattr(refresh, "_upsert", fail_upsert)
        jobs.warehouse_refresh(spark, awkward_data, str(output))
    committed_paths = {
        *output.glob("deliveries/*/*/*"),
        *output.glob("raw/product_usage_events/*"),
    }

    inventory = jobs.warehouse_refresh(spark, awkward_data, str(output))
    assert {
        *output.glob("deliveries/*/*/*"),
        *output.glob("raw/product_usage_events/*"),
    } == committed_paths
    merged_dir = write_sources(
        tmp_path / "merged", **build_expected_tables(awkward_data)
    )
    assert_same_rows(inventory, sql_values("warehouse_build", merged_dir))
    stored = StoredWarehouse.open(spark, str(output))
    assert_same_rows(
        stored.clean_usage_events, sql_values("clean_usage_events", merged_dir)
    )
    assert_same_rows(
        cast_money_to_double(stored.account_360), sql_values("account_360", merged_dir)
    )
    assert_same_rows(
        stored.data_quality_audit.select("issue", "affected_rows"),
        sql_values("audit_counts", merged_dir),
    )


def test_restatements_match_diff_between_full_recomputations(
    spark, awkward_data, tmp_path
):
    def compute_monthly_totals(data_dir: str) -> Counter:
        won_deals = [
            row
            for row in sql_records("commercial_deals", data_dir)
            if row["is_won"]
            and (row["resolved_close_date"] or date.max) <= day("2026-06-30")
        ]
        measures = {
            "arr_usd": (
                sql_records("arr_account_monthly", data_dir),
                "snapshot_date",
                "arr_usd",
            ),
            "won_usd": (won_deals, "resolved_close_date", "amount_usd_at_close"),
            "event_count": (
                sql_records("usage_account_monthly", data_dir),
                "usage_month",
                "event_count",
            ),
        }
        totals = Counter()
        for measure, (rows, date_col, value_col) in measures.items():
            for row in rows:
                totals[
                    measure,
                    row[date_col] and row[date_col].replace(day=1),
                    row["account_id"],
                ] += float(row[value_col] or 0)
        return totals

    before = compute_monthly_totals(awkward_data)
    after = compute_monthly_totals(
        write_sources(tmp_path, **build_expected_tables(awkward_data))
    )
    pairs = (
        (key, float(before[key]), float(after[key]))
        for key in before.keys() | after.keys()
    )
    changed = [
        (*key, old, new, new - old) for key, old, new in pairs if abs(new - old) > 1e-7
    ]
    assert {row[0] for row in changed} == {"arr_usd", "won_usd", "event_count"}
    assert_same_rows(jobs.refresh_restatements(spark, awkward_data), changed)


@pytest.fixture
def landed(spark):
    timestamps = dict(
        january="2026-01-05",
        may="2026-05-05",
        tomorrow="2026-07-01",
        far="2031-01-01",
        timeless=None,
    )
    events = [
        (36 + n, event_id, "A", "ann", None, ts, None)
        for n, (event_id, ts) in enumerate(timestamps.items())
    ]
    return sources(
        spark,
        crm_accounts=[account("A", region="AMER")],
        product_usage_events=events,
        billing_subscriptions=[term("1", "A", 100)],
        fx_rates_daily=[
            (rate_date, "USD", 1) for rate_date in ("2026-03-31", "2026-07-01")
        ],
    )


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def apply(spark, landed, tmp_path):
    def ingest_directory(input_dir: Path):
        return refresh.apply_deliveries(
            spark,
            landed,
            Deliveries.from_files(spark, str(input_dir)),
            f"{tmp_path}/out",
        )

    return ingest_directory


def logged(spark, tmp_path) -> list[str]:
    return [
        name
        for name, in values(
            Table(spark, f"{tmp_path}/out/raw/ingestion_log").read(), "request"
        )
    ]


def test_nightly_batches_are_applied_exactly_once_in_any_order(spark, tmp_path, apply):
    for batch_date, region in {"2026-07-01": "EMEA", "2026-07-02": "APAC"}.items():
        (tmp_path / batch_date).mkdir()
        (tmp_path / batch_date / f"crm_accounts-{batch_date}.csv").write_text(
            f"account_id,region\n A,{region}\n,{region}\n"
        )
        (tmp_path / batch_date / "usage.jsonl").write_text(event_line(event_id=region))

    for batch_date in ("2026-07-02", "2026-07-01", "2026-07-02"):
        merged = apply(tmp_path / batch_date)
    assert values(merged["crm_accounts"], "account_id", "region") == [("A", "APAC")]
    events = values(merged["product_usage_events"], "ingestion_row_id", "event_id")
    assert events[4:] == [(40, "timeless"), (41, "APAC"), (42, "EMEA")]
    assert len(logged(spark, tmp_path)) == 4


def test_new_and_reverted_files_are_ingested_after_failures(
    spark, tmp_path, inbox, apply, monkeypatch
):
    original_append = Table.append

    def make_failing_append(path_fragment: str):
        def append_or_fail(table, *args):
            if path_fragment in table.path:
                raise SystemError("stopped")
            return original_append(table, *args)

        return append_or_fail

    for run, (region, failing_path) in enumerate(
        [("EMEA", "/ledger/"), ("APAC", "/ingestion_log"), ("EMEA", None)], 1
    ):
        (inbox / "crm_accounts.csv").write_text(f"account_id,region\nA,{region}\n")
        os.utime(
            inbox / "crm_accounts.csv",
            (0, parse_timestamp(f"2026-07-0{run}T12:00Z").timestamp()),
        )
        (inbox / f"night{run}.jsonl").write_text(event_line(event_id=f"night {run}"))
        if failing_path:
            with monkeypatch.context() as patch, pytest.raises(SystemError):
                patch.setattr(Table, "append", make_failing_append(failing_path))
                apply(inbox)
            (inbox / f"after{run}.jsonl").write_text(
                event_line(event_id=f"after stop {run}")
            )
        merged = apply(inbox)
        assert values(merged["crm_accounts"], "region") == [(region,)]

    event_ids = [
        event_id
        for _, event_id in values(
            merged["product_usage_events"], "ingestion_row_id", "event_id"
        )
    ]
    assert event_ids[5:] == [
        "night 1",
        "after stop 1",
        "night 2",
        "after stop 2",
        "night 3",
    ]
    event_files = [file.name for file in inbox.glob("*.jsonl")]
    assert logged(spark, tmp_path) == sorted(event_files + ["crm_accounts.csv"] * 3)


def test_incremental_refresh_skips_unchanged_partitions_and_matches_full_build(
    spark, tmp_path, landed, inbox, written
):
    def refresh_as_of(as_of: str) -> StoredWarehouse:
        deliveries = Deliveries.from_files(spark, str(inbox))
        return refresh.refresh_warehouse(
            spark, landed, deliveries, f"{tmp_path}/out", day(as_of)
        ).warehouse

    past_dir = tmp_path / "out/staging/clean_usage_events/past"
    refresh_as_of("2026-06-30")
    files_before = set(past_dir.rglob("*.parquet"))
    dates = dict(
        belated="2026-05-09",
        january="2026-02-01",
        far="2026-03-01",
        next_week="2026-07-08",
        unreadable="",
    )
    lines = [
        event_line(event_id=event_id, account_id="A", event_ts=f"{dt}T00:00:00")
        for event_id, dt in dates.items()
    ]
    (inbox / "usage.jsonl").write_text("\n".join(lines * 2))
    (inbox / "crm_users.csv").write_text("user_id,full_name\nU1,Made Up\n")
    written.clear()
    refreshed = refresh_as_of("2026-07-01")

    record_columns = {"event_ts", "full_name", "cell_1", "line_text", "text", "content"}
    written_contents = [
        str(df.collect()) for df in written if record_columns & set(df.columns)
    ]
    assert [
        sum(value in text for text in written_contents)
        for value in ("belated", "Made Up")
    ] == [3, 3]
    updated_partitions = {
        file.parent.name.removeprefix("event_month=")
        for file in set(past_dir.rglob("*.parquet")) - files_before
    }
    assert updated_partitions == {
        "2026-05-01",
        "2026-07-01",
        "__HIVE_DEFAULT_PARTITION__",
    }
    full_build = Warehouse(refreshed.sources, refreshed.calendar)
    stored = StoredWarehouse.open(spark, f"{tmp_path}/out")
    expected = {
        name: values(getattr(full_build, name))
        for name in ("clean_usage_events", "usage_account_monthly")
    }
    assert {name: values(getattr(stored, name)) for name in expected} == expected

    # Simulate a rebuild for another as-of date that is interrupted after a few tables.
    interrupted = StoredWarehouse(
        spark,
        f"{tmp_path}/out",
        refreshed.sources,
        calendar=Calendar(day("2026-03-31")),
    )
    interrupted.obtain([*expected, "retention_metrics"])
    reopened = StoredWarehouse.open(spark, f"{tmp_path}/out")
    assert {name: values(getattr(reopened, name)) for name in expected} == expected
    assert values(reopened.retention_metrics, "period_name") == [("Q3 2026",), ("TTM",)]
    resumed = StoredWarehouse(
        spark,
        f"{tmp_path}/out",
        refreshed.sources,
        events_only_grow=True,
        calendar=refreshed.calendar,
    )
    assert {name: values(getattr(resumed, name)) for name in expected} == expected


def test_open_raises_without_completed_build(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No finished build"):
        StoredWarehouse.open(spark, str(tmp_path))
