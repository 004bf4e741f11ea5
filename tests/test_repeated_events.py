"""Tests for deduplicating usage events without shuffling the unique ones."""

import pytest

from tallyard.operators import keyed
from tallyard.plans.publish import SHARED_MODELS
from tallyard.plans.stored import StoredWarehouse
from tallyard.plans.warehouse import Warehouse
from tallyard.transforms import audit, staging, usage
from tests.support import by_key, day, frame, sources, values

AS_OF = day("2026-06-30")
PAST = "2026-06-30T23:59:59"
FUTURE = "2026-07-01T00:00:00"
DUPLICATE_EVENTS = [
    ("a", PAST),
    ("a", FUTURE),
    ("b", FUTURE),
    ("b", PAST),
    ("b", None),
    (None, FUTURE),
    (None, PAST),
]
UNIQUE_EVENTS = [
    (" a", FUTURE),
    ("undated", None),
    *((f"e{n}", f"2026-0{1 + n % 7}-03T0{n % 9}:00:00") for n in range(300)),
]


@pytest.fixture
def landed(spark):
    # Synthetic user emails.
    users = ["u@acme.example", " U@acme.example", "v@acme.example", None]
    events = [
        (
            n,
            event_id,
            ["A", "B", None][n % 3],
            users[n % 4],
            "search.run",
            event_ts,
            ["s", None][n % 2],
        )
        for n, (event_id, event_ts) in enumerate(DUPLICATE_EVENTS + UNIQUE_EVENTS)
    ]
    return sources(spark, product_usage_events=events[::-1])


@pytest.fixture
def ranked(monkeypatch) -> list[int]:
    """Record the row count of each DataFrame that staging shuffles for deduplication."""
    row_counts = []

    def spy_first_per_key(df, *args):
        row_counts.append(df.count())
        return keyed.first_per_key(df, *args)

    monkeypatch.setattr(staging, "first_per_key", spy_first_per_key)
    return row_counts


def test_storing_events_shuffles_only_duplicates(
    spark, tmp_path, landed, plain_shuffles, ranked
):
    stored_df = StoredWarehouse(spark, str(tmp_path), landed).clean_usage_events
    assert ranked == [len(DUPLICATE_EVENTS)]
    assert values(stored_df) == values(
        staging.clean_usage_events(landed["product_usage_events"], AS_OF)
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_undersized_filter_never_marks_duplicate_keys_as_unique(spark, monkeypatch):
    monkeypatch.setattr(keyed, "_FILTER_WORDS", 2)
    df = frame(
        spark, "key long", [(key,) for key in [*range(500), *range(100), None, None]]
    )
    unique_df, candidates_df = keyed.split_duplicate_candidates(df, ["key"])
    assert values(unique_df.union(candidates_df)) == values(df)
    assert set() < {key for key, in values(unique_df)} < set(range(100, 500))


def test_reports_aggregate_usage_without_shuffling_or_materializing_all_events(
    landed, ranked, written
):
    warehouse = Warehouse(landed, reuse=SHARED_MODELS)
    daily = warehouse.engagement_daily
    monthly = warehouse.usage_account_monthly
    assert ranked == [len(DUPLICATE_EVENTS)]
    assert max(df.count() for df in written) < len(UNIQUE_EVENTS) / 3

    events = staging.clean_usage_events(landed["product_usage_events"], AS_OF)
    for actual, expected in [
        (daily, usage.engagement_daily(events)),
        (monthly, usage.usage_account_monthly(events)),
    ]:
        assert (actual.schema, values(actual)) == (expected.schema, values(expected))


def test_rebuild_audit_groups_only_duplicate_events(
    spark, tmp_path, landed, monkeypatch, written
):
    audited_row_counts = []
    original_audit = audit.data_quality_audit

    def spy_audit(**tables):
        audited_row_counts.append(tables["raw_events"].count())
        return original_audit(**tables)

    monkeypatch.setattr(audit, "data_quality_audit", spy_audit)
    warehouse = StoredWarehouse(spark, str(tmp_path), landed, events_only_grow=True)
    warehouse.obtain(["clean_usage_events", "data_quality_audit"])
    assert audited_row_counts == [len(DUPLICATE_EVENTS)]
    assert sum("_bits" in df.columns for df in written) == 1
    issue_counts = by_key(warehouse.data_quality_audit, "issue", "affected_rows")
    # 'a', 'b', ' a' and the 42 July events each have a future-dated record.
    assert (issue_counts["duplicate_events"], issue_counts["future_events"]) == (4, 45)
