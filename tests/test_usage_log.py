"""Tests for usage log ingestion. All lines are synthetic, and many are intentionally malformed."""

import gzip
import json

from tallyard.plans.loads import load_usage_log
from tallyard.sources.usage_log import UsageLog, validate_lines
from tests.rows import event_line
from tests.support import frame, parse_timestamp, values


def get_validated_values(spark, lines, column: str) -> list:
    lines_df = frame(
        spark, "usage_log_lines", [(n, "file", line) for n, line in enumerate(lines)]
    )
    return [value for _, value in values(validate_lines(lines_df), "line_id", column)]


def test_line_must_be_single_json_object_with_all_required_keys(spark):
    cases = {
        event_line(): "landed",
        f' {event_line(client={"tags": ["a"]})}\r': "landed",
        "{}": "missing_key",
        event_line().replace("event_id", "Event_Id"): "missing_key",
        json.dumps({"nested": json.loads(event_line())}): "missing_key",
        "": "not_json",
        "null": "not_json",
        f"[{event_line()}]": "not_json",
        event_line()[:-1]: "not_json",
        event_line() + event_line(): "not_json",
        f"{event_line()},{event_line()}": "not_json",
        event_line() + " trailing": "not_json",
        f"{event_line()},{event_line()}]": "not_json",
        f"{event_line()},null] junk": "not_json",
        f'{event_line()},{{"_seal": null}}]': "not_json",
        event_line(_seal={"any": "key is fine"}): "landed",
        event_line()[:-1] + ', "x": 01.5}': "not_json",
        event_line(x=1.5)[:-1] + ", 1.5: 2}": "not_json",
        event_line().replace('"', "'"): "not_json",
    }
    assert get_validated_values(spark, cases, "status") == list(cases.values())


def test_timestamps_parse_as_iso_8601_or_null(spark):
    cases = {
        "2026-06-30T23:30:00": parse_timestamp("2026-06-30 23:30"),
        "2026-06-30T23:30:00-02:00": parse_timestamp("2026-07-01 01:30"),
        "2026-06-30T23:30:00.1234567Z": parse_timestamp("2026-06-30 23:30:00.123456"),
        "2026-06-30 23:30:00": None,
        "2026-06-30": None,
        "2026-06-31T00:00:00Z": None,
        "2026-06-30T25:00:00Z": None,
        1782862200: None,
    }
    assert get_validated_values(
        spark, [event_line(event_ts=ts) for ts in cases], "event_ts"
    ) == list(cases.values())


def test_strings_are_unescaped_but_not_normalized(spark):
    lines = [
        event_line(user_email=" É@x "),
        event_line(user_email=17),
        event_line(user_email=""),
    ]
    assert get_validated_values(spark, lines, "user_email") == [" É@x ", "17", ""]


def test_numeric_literals_are_preserved_verbatim(spark):
    numbers = [
        "10000000.5",
        "1.10",
        "1e3",
        "-0",
        "-2.50E-07",
        "12345678901234567890.123456789",
        "7",
    ]
    json_like_id = 'say \\"x": 1.50, '
    lines = [
        event_line(
            event_id=json_like_id, session_id="@", extra=[1.0, {"a": 2.0}]
        ).replace('"@"', number)
        for number in numbers
    ]
    assert get_validated_values(spark, lines, "session_id") == numbers
    assert set(get_validated_values(spark, lines, "event_id")) == {json_like_id}


def test_directory_load_preserves_order_rejects_malformed_files_and_is_idempotent(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    ids = [f"e{n}" for n in range(90)]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "1.jsonl.gz").write_bytes(
        gzip.compress(
            "".join(f"{event_line(event_id=n)}\r\n" for n in ids[:10]).encode()
        )
    )
    (inbox / "2.jsonl").write_text(f"{event_line(event_id='lost')}\n\n")
    (inbox / "3.jsonl").write_text("\n".join(event_line(event_id=n) for n in ids[10:]))
    (inbox / "4 empty+.jsonl").touch()
    (inbox / "5.jsonl.gz").write_bytes(gzip.compress(b""))
    (inbox / "6.jsonl").write_text(
        f"{event_line(event_id='a')},{event_line(event_id='b')}]"
    )
    (inbox / "7.jsonl").write_text(event_line(event_id="@").replace('"@"', "1.10"))

    usage_log = UsageLog.from_folder(spark, str(inbox))
    for _ in range(2):
        loaded = load_usage_log(spark, usage_log, str(tmp_path / "raw"))
    assert [
        event_id
        for _, event_id in values(loaded["product_usage_events"], "line_id", "event_id")
    ] == [*ids, "1.10"]
    assert values(loaded["refused_usage_lines"]) == [
        ("2.jsonl", 12, "not_json", ""),
        ("6.jsonl", 93, "not_json", (inbox / "6.jsonl").read_text()),
    ]
    assert values(
        loaded["usage_file_log"], "request", "status", "row_count", "detail"
    ) == [
        ("1.jsonl.gz", "200", 10, None),
        ("2.jsonl", "rejected", 0, "bad_lines=1"),
        ("3.jsonl", "200", 80, None),
        ("4 empty+.jsonl", "200", 0, None),
        ("5.jsonl.gz", "200", 0, None),
        ("6.jsonl", "rejected", 0, "bad_lines=1"),
        ("7.jsonl", "200", 1, None),
    ]
