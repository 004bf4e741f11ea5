"""Streaming tests for failure recovery, replays and late data. The cross-checks compare final results with SQL."""

import pytest
from pyspark.errors import StreamingQueryException

from tallyard.periods import REPORTING_DATE
from tallyard.queries.catalog import build_sql_statement
from tallyard.queries.streams import stream_deal_stage
from tallyard.sources.folders import Folder
from tallyard.sources.schemas import SCHEMAS
from tallyard.streaming import events, landing
from tallyard.streaming.runtime import UpsertSink, append_once
from tests.rows import event_line
from tests.support import assert_same_rows, day, frame, run_sql, values


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends source rows to an input directory and reads it as a stream."""

    def append_and_read_stream(source: str, *rows: tuple):
        frame(spark, source, rows).write.parquet(f"{tmp_path}/inbox", mode="append")
        return spark.readStream.schema(SCHEMAS[source]).parquet(f"{tmp_path}/inbox")

    return append_and_read_stream


def test_failure_between_write_and_commit_causes_no_duplicates_or_data_loss(
    spark, tmp_path, deliver, monkeypatch
):
    def publish_events(*records: tuple):
        rows = [
            (n, event_id, "A", user, None, f"{dt} 12:00:00", None)
            for n, event_id, user, dt in records
        ]
        return deliver("product_usage_events", *rows)

    def append_then_fail(*args):
        append_once(*args)
        raise SystemError("stopped before the batch was committed")

    counts = events.RunningCounts.per_account_month(spark, str(tmp_path))
    curated = events.CuratedEvents(spark, str(tmp_path), REPORTING_DATE, [counts])
    stream = publish_events(
        (2, "a", "second", "2026-06-01"),
        (1, "a", "Ann", "2025-01-05"),
        (3, "future", "x", "2031-01-01"),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(events, "append_once", append_then_fail)
        curated.start(stream).awaitTermination()
    curated.start(stream).awaitTermination()
    counts.start().awaitTermination()
    assert values(counts.read()) == [("A", day("2025-01-01"), 1, 1, 0)]

    stream = publish_events(
        (4, "a", "third", "2026-06-01"),
        (5, "future", "x", "2026-06-01"),
        (6, "late", " ANN", "2025-01-01"),
    )
    curated.start(stream).awaitTermination()
    counts.start().awaitTermination()
    assert values(curated.read(), "event_id", "user_email") == [
        ("a", "ann"),
        ("late", "ann"),
    ]
    assert values(counts.read()) == [("A", day("2025-01-01"), 2, 1, 0)]
    counted_df = spark.read.parquet(
        f"{tmp_path}/sightings/usage_account_monthly/counted", recursiveFileLookup=True
    )
    assert values(counted_df.filter("measure = 0"), "value") == [("0",)]


def test_batch_replay_does_not_duplicate_events_or_quarantined_rows(
    spark, tmp_path, deliver
):
    job = landing.UsageLanding(spark, str(tmp_path))
    # These lines are intentionally malformed.
    malformed_lines = [
        "{cut",
        f"{event_line()},{event_line()}]",
        f"{event_line()},null] junk",
    ]
    lines = [event_line(event_id="@").replace('"@"', "1.10"), *malformed_lines]
    stream = deliver(
        "usage_log_lines", *((n, "file", line) for n, line in enumerate(lines))
    )
    job.start(stream).awaitTermination()
    # Simulate a failure after the batch is written but before it is committed.
    for commit in (tmp_path / "checkpoints" / "usage_lines" / "commits").iterdir():
        commit.unlink()
    job.start(
        deliver("usage_log_lines", (9, "file", event_line(event_id="b")))
    ).awaitTermination()

    assert values(job.events(), "line_id", "event_id") == [(0, "1.10"), (9, "b")]
    assert values(job.quarantine()) == [
        (n, "file", "not_json", line) for n, line in enumerate(malformed_lines, 1)
    ]


def test_interrupted_backfill_resumes_remaining_batches(
    spark, awkward_data, tmp_path, monkeypatch
):
    original_write = UpsertSink.write

    def fail_on_second_batch(sink, batch_df, batch_id):
        original_write(sink, batch_df, batch_id)
        if batch_id == 1:
            raise SystemError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertSink, "write", fail_on_second_batch)
        stream_deal_stage(spark, awkward_data, str(tmp_path))
    _, expected = run_sql(build_sql_statement("stream_deal_stage"), awkward_data)
    assert_same_rows(stream_deal_stage(spark, awkward_data, str(tmp_path)), expected)


def test_upsert_sink_handles_replays_and_compaction_and_lists_only_one_generation(
    spark, tmp_path, monkeypatch
):
    batches = [[("a", 1), (None, 1)], [("a", 2)], [(None, 3), ("b", 3)], [], [("b", 4)]]
    batch_dfs = [frame(spark, "key string, total long", rows) for rows in batches]
    sink = UpsertSink(
        spark, str(tmp_path), batch_dfs[0].schema, ["key"], compact_every=2
    )
    assert values(sink.read()) == []

    listings, list_names = [], Folder.names
    with monkeypatch.context() as patch:
        patch.setattr(
            Folder,
            "names",
            lambda folder: listings.append(sorted(list_names(folder))) or listings[-1],
        )
        for batch_id in (0, 1, 1, 2, 2, 3, 4):
            sink.write(batch_dfs[batch_id], batch_id)
    assert listings == [["batch_id=0", "batch_id=1"]] * 2 + [
        ["batch_id=2", "batch_id=3"]
    ]

    (tmp_path / "generation=3" / "_writing-stopped").mkdir(parents=True)
    assert values(sink.read()) == [(None, 3), ("a", 2), ("b", 4)]
