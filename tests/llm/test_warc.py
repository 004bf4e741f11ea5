"""Tests for WARC writing and recovery, using synthetic pages and deliberately corrupted archives."""

import gzip
import random
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm.warc import SalvagedArchives, write_warc
from tallyard.llm.warc_format import (
    Gap,
    Record,
    serialize_record,
    salvage_records,
    sha1_base32,
)
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.support import assert_same_rows, by_key, frame, values

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2026, 6, 30, 12, tzinfo=UTC)


def make_record(record_id: int, compress: bool, block: bytes | None = None) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2026-06-30T12:00:00Z",
    }
    return serialize_record(
        fields,
        random_text(record_id, 30).encode() if block is None else block,
        compress,
    )


def summarize_archive(archive: bytes, max_member_bytes: int = 10**6) -> list[str | int]:
    """Return the error code of each gap and the numeric ID of each record, in archive order."""
    return [
        (
            entry.problem
            if isinstance(entry, Gap)
            else int(entry.fields["warc-record-id"][10:-1])
        )
        for entry in salvage_records([archive], max_member_bytes)
    ]


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (make_record(1, True)[:-6] + b"\xff" * 6, "corrupt_member"),
        (b"\x1f\x8b\x08 stray bytes WARC/1.0\r\n", "corrupt_member"),
        (b"stray bytes", "no_version_line"),
        (
            make_record(1, False).replace(b"Content-Length: ", b"Content-Length: 99"),
            "truncated_record",
        ),
        (
            make_record(1, False).replace(b"Content-Length: ", b"Content-Length: -"),
            "bad_header",
        ),
        (make_record(1, False)[:-30], "wrong_length"),
        (make_record(1, False)[:45], "bad_header"),
        (make_record(1, False)[:25], "bad_header"),
        (make_record(1, False)[:-9] + b"?????\r\n\r\n", "wrong_digest"),
        (gzip.compress(make_record(1, False)[:-9] + b"?????\r\n\r\n"), "wrong_digest"),
        (make_record(1, True, bytes(2 * 10**6)), "oversized_member"),
        (
            make_record(1, False, gzip.compress(b"a compressed payload"))[5:],
            "no_version_line",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
@pytest.mark.parametrize("compress", [True, False])
def test_reports_corruption_as_single_gap_between_valid_records(
    damaged, problem, compress
):
    first_record = make_record(0, compress)
    archive = first_record + damaged + make_record(2, compress)
    assert summarize_archive(archive) == [0, problem, 2]
    assert list(salvage_records([archive], 10**6))[1] == Gap(
        len(first_record), len(damaged), problem
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.booleans(), st.integers(0, 2_000), st.integers(0, 500), st.binary(max_size=20)
)
def test_recovers_all_intact_records_and_accounts_for_every_byte(
    compress, start, num_deleted, inserted
):
    original = b"".join(make_record(record_id, compress) for record_id in range(8))
    archive = original[:start] + inserted + original[start + num_deleted :]
    entries = list(salvage_records([archive], 10**6))
    assert list(salvage_records((bytes([byte]) for byte in archive), 10**6)) == entries
    original_records = salvage_records([original], 10**6)
    intact = [
        rec
        for rec in original_records
        if rec.offset >= start + num_deleted or rec.offset + rec.length <= start
    ]
    assert {rec.payload for rec in intact} <= {
        e.payload for e in entries if isinstance(e, Record)
    }
    assert [e.offset for e in entries] + [len(archive)] == [0] + [
        e.offset + e.length for e in entries
    ]


def test_recovers_record_after_truncated_gzip_member():
    for num_deleted in range(1, 30):
        assert (
            summarize_archive(
                make_record(0, True)[:-num_deleted] + make_record(1, True)
            )[-1]
            == 1
        )


def test_reads_nested_and_whole_file_gzip_archives():
    assert summarize_archive(
        make_record(0, False, make_record(1, False) + make_record(2, True))
    ) == [0]
    assert summarize_archive(
        gzip.compress(make_record(0, False) + b"junk" + make_record(1, False))
    ) == [0, "no_version_line", 1]
    assert summarize_archive(make_record(0, True) + make_record(1, True)[:50]) == [
        0,
        "truncated_member",
    ]
    assert summarize_archive(b"") == []


def test_parses_folded_mixed_case_headers_in_older_warc_version():
    header = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-RECORD-ID:<a>\r\nWARC-Date: d\r\nNote: one\r\n\ttwo\r\n"
    (record,) = salvage_records([header, b"Content-Length: 2\r\n\r\nhi\r\n\r\n"], 1_000)
    assert (record.fields["note"], record.payload) == ("one two", b"hi")


@pytest.mark.parametrize("compress", [True, False])
def test_round_trips_edge_case_pages(spark, tmp_path, compress):
    large_html = "é" * 9_000_000
    adversarial_html = "a\r\n\r\nWARC/1.1\r\n\x00😀\n"
    rows = [
        (1, "http://a.test/1", "same"),
        (7, None, "same"),
        (7, None, "same"),
        (None, "http://a.test/", "same"),
    ]
    rows += [
        (2, "http://a.test/ x\r\nWARC-Type: y", None),
        (3, "", ""),
        (4, "http://é.test", large_html),
        (-5, "u", adversarial_html),
    ]
    write_warc(
        with_conflicting_columns(frame(spark, PAGES_SCHEMA, rows)),
        str(tmp_path / "out"),
        NOON,
        compress=compress,
    )
    archives = SalvagedArchives(spark, str(tmp_path / "out"))
    assert archives.gaps.isEmpty()
    expected = [
        (
            page_id,
            "revisit" if refers_to else "response",
            refers_to,
            len(payload),
            sha1_base32(payload),
            payload,
        )
        for (page_id, _, html), refers_to in zip(
            rows, [7, None, None, 7, 3, None, None, None]
        )
        for payload in [(html or "").encode()]
    ]
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert_same_rows(archives.captures().select(*columns), expected)
    assert (
        archives.records.filter("page_id = 2").first().url
        == "http://a.test/%20x%0D%0AWARC-Type:%20y"
    )
    files = (tmp_path / "out").glob("[!.]*.warc.gz" if compress else "[!.]*.warc")
    uncompressed = b"".join(
        gzip.decompress(file.read_bytes()) if compress else file.read_bytes()
        for file in files
    )
    assert uncompressed.count(b"WARC-Date: 2026-06-30T12:00:00Z\r\n") == len(rows)


def test_keeps_revisit_with_missing_response_and_does_not_deduplicate_small_payloads(
    spark, tmp_path
):
    html = random.Random(1).randbytes(2_000).hex()
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [(1, "u", html), (2, "u", html), (3, "u", "tiny"), (4, "u", "tiny")],
    ).coalesce(1)
    write_warc(pages_df, str(tmp_path / "whole"), NOON, smallest_revisit=10)
    content = next((tmp_path / "whole").glob("part*.warc.gz")).read_bytes()
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / "a.warc.gz").write_bytes(content[:1_500] + content[1_600:])

    response = (
        SalvagedArchives(spark, str(tmp_path / "whole"))
        .records.filter("page_id = 2")
        .first()
    )
    archives = SalvagedArchives(spark, str(tmp_path / "cut"))
    assert values(archives.gaps, "offset", "length") == [
        (response.offset, response.length - 100)
    ]
    assert by_key(
        archives.captures(), "page_id", "record_type", "payload_bytes", "payload_digest"
    ) == {
        1: ("revisit", None, sha1_base32(html.encode())),
        3: ("response", 4, sha1_base32(b"tiny")),
        4: ("response", 4, sha1_base32(b"tiny")),
    }


def test_streams_archives_losslessly_with_small_input_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    blocks = [b"\r\r\n\r\n\r\n\n\r\n\r", b"", random.Random(1).randbytes(300_000)] * 5
    raw, gzipped = (
        b"".join(make_record(0, compress, block) for block in blocks)
        for compress in (False, True)
    )
    contents = {
        "a.warc": raw,
        "b.warc.gz": gzipped,
        "c.warc": gzipped + raw[:-2],
        "d.warc.gz": raw + b"\r\n\r\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)

    archives = SalvagedArchives(spark, str(tmp_path))
    entries = [
        entry
        for content in contents.values()
        for entry in salvage_records([content], 10**6)
    ]
    assert_same_rows(
        archives.gaps.drop("archive"),
        [entry for entry in entries if isinstance(entry, Gap)],
    )
    records = [
        (entry.offset, entry.payload) for entry in entries if isinstance(entry, Record)
    ]
    assert_same_rows(archives.records.select("offset", "payload"), records)
    assert len(records) == 74


def test_handles_empty_input(spark, tmp_path):
    write_warc(frame(spark, PAGES_SCHEMA, []), str(tmp_path / "out"), NOON)
    assert SalvagedArchives(spark, str(tmp_path / "out")).captures().collect() == []
