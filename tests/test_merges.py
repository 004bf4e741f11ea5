"""Test batch merges into stored tables against a record-by-record reference implementation."""

from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest

from tallyard.periods import REPORTING_DATE
from tallyard.plans import merges
from tallyard.queries import ingestion
from tallyard.queries.catalog import build_sql_statement
from tallyard.sources.landed import LandedSources
from tallyard.sources.schemas import CSV_SOURCES, SOURCE_KEYS
from tallyard.sources.tables import Table
from tests.plain_python import exported_records, read_csv_file, record_key, trim_value
from tests.support import assert_same_rows, read_source, run_sql, sql_records

DEALS_SOURCE = "crm_opportunities"


@pytest.fixture(scope="module")
def files(awkward_data) -> list[dict]:
    return read_source(awkward_data, "csv_export_files")


@pytest.fixture(scope="module")
def records(spark, awkward_data):
    return ingestion.load_opportunity_exports(spark, awkward_data)


def split_into_reversed_overlapping_batches(df) -> list:
    return [
        df.filter("exported_on >= '2026-07-02'"),
        df.filter("exported_on <= '2026-07-02'"),
    ]


def test_upsert_keeps_latest_deal_record_regardless_of_batch_order(
    spark, awkward_data, files, records, tmp_path
):
    landed_by_id = {
        trim_value(row["opportunity_id"]): row
        for row in read_source(awkward_data, DEALS_SOURCE)
    }
    latest_by_id = {
        trim_value(row["opportunity_id"]): row
        for row in exported_records(files, DEALS_SOURCE)
    }
    expected = [
        (
            key,
            *(row[name] for name in CSV_SOURCES[DEALS_SOURCE].names[1:]),
            (
                "landed"
                if key not in latest_by_id
                else "replaced" if key in landed_by_id else "new"
            ),
            row.get("exported_on"),
        )
        for key, row in (landed_by_id | latest_by_id).items()
        if key
    ]
    assert_same_rows(
        ingestion.upsert_opportunity_exports(spark, awkward_data), expected
    )

    deals = merges.CurrentDeals(spark, str(tmp_path))
    deals.start_from(LandedSources(spark, awkward_data)[DEALS_SOURCE])
    for batch_df in split_into_reversed_overlapping_batches(records):
        deals.apply(batch_df)
    assert_same_rows(deals.read(), expected)


def test_deal_versions_follow_export_dates_regardless_of_batch_order(
    spark, awkward_data, files, records, tmp_path
):
    history_by_id = defaultdict(dict)
    for row in [
        *read_source(awkward_data, DEALS_SOURCE),
        *exported_records(files, DEALS_SOURCE),
    ]:
        if key := trim_value(row["opportunity_id"]):
            tracked_values = [
                trim_value(row[name]) for name in merges.DealVersions.TRACKED
            ]
            history_by_id[key][row.get("exported_on", REPORTING_DATE)] = tracked_values
    expected = []
    for key, history in history_by_id.items():
        start_dates = [
            next(dates) for _, dates in groupby(sorted(history), history.get)
        ]
        expected += [
            (key, n, start, end, *history[start])
            for n, (start, end) in enumerate(pairwise([*start_dates, None]), 1)
        ]
    assert_same_rows(ingestion.opportunity_versions(spark, awkward_data), expected)

    versions = merges.DealVersions(spark, str(tmp_path))
    versions.start_from(
        LandedSources(spark, awkward_data)[DEALS_SOURCE], REPORTING_DATE
    )
    for batch_df in split_into_reversed_overlapping_batches(records):
        versions.apply(batch_df)
    assert_same_rows(versions.read(), expected)


def test_merge_usage_events_is_idempotent(spark, awkward_data, tmp_path):
    first_merge_df = ingestion.merge_usage_deliveries(
        spark, awkward_data, str(tmp_path)
    )
    batch_df = ingestion.load_usage_log(spark, awkward_data)
    assert_same_rows(
        merges.merge_usage_events(
            Table(spark, str(tmp_path)), batch_df, REPORTING_DATE
        ),
        first_merge_df,
    )


def test_merge_health_snapshots_is_idempotent(spark, awkward_data, tmp_path):
    first_merge_df = ingestion.merge_health_pull(spark, awkward_data, str(tmp_path))
    batch_df = ingestion.load_health_responses(spark, awkward_data)
    assert_same_rows(
        merges.merge_health_snapshots(Table(spark, str(tmp_path)), batch_df),
        first_merge_df,
    )


def test_key_check_counts_blank_and_duplicate_keys_per_source(
    spark, awkward_data, files
):
    records_by_source = {
        source: exported_records(files, source) for source in CSV_SOURCES
    }
    records_by_source["product_usage_events"] = sql_records(
        "load_usage_log", awkward_data
    )
    records_by_source["cs_health_snapshots"] = sql_records(
        "load_health_responses", awkward_data
    )
    expected = []
    for source in SOURCE_KEYS:
        key_counts = Counter(
            record_key(source, row) for row in records_by_source[source]
        )
        blank_count = key_counts.pop(None, 0)
        duplicate_key_count = sum(count > 1 for count in key_counts.values())
        expected.append(
            (
                source,
                len(records_by_source[source]),
                blank_count,
                len(key_counts),
                duplicate_key_count,
                key_counts.total() - len(key_counts),
            )
        )
    assert_same_rows(ingestion.check_delivery_keys(spark, awkward_data), expected)


def test_ingestion_log_includes_every_file_and_request(spark, awkward_data, files):
    _, requests = run_sql(build_sql_statement("cursor_chain"), awkward_data)
    expected = [
        ("cs_health_api", request, walk_id, step, *response)
        for walk_id, step, request, *response, _ in requests
    ]
    for file in files:
        rejection_reason, rows = read_csv_file(file["source_name"], file["content"])
        status = "rejected" if rejection_reason else "200"
        expected.append(
            (
                file["source_name"],
                file["file_name"],
                None,
                None,
                status,
                len(rows),
                rejection_reason,
            )
        )
    bad_line_counts = Counter(
        row["file_name"] for row in sql_records("refused_usage_lines", awkward_data)
    )
    for name, line_count in Counter(
        row["file_name"] for row in read_source(awkward_data, "usage_log_lines")
    ).items():
        outcome = (
            ("rejected", 0, f"bad_lines={bad_line_counts[name]}")
            if bad_line_counts[name]
            else ("200", line_count, None)
        )
        expected.append(("product_usage_events", name, None, None, *outcome))
    assert_same_rows(ingestion.ingestion_log(spark, awkward_data), expected)
