"""Tests for CSV ingestion. All files are synthetic, and many are deliberately malformed."""

from decimal import Decimal
from random import Random

import pytest

from tallyard.queries import ingestion
from tallyard.sources import csv_exports, csv_records
from tallyard.sources.csv_exports import LARGE_FILE_BYTES, CsvExports
from tallyard.sources.schemas import CSV_SOURCES
from tallyard.sources.tables import Table
from tests.plain_python import exported_records, read_csv_file
from tests.support import assert_same_rows, by_key, day, frame, read_source, values

DEALS_SOURCE = "crm_opportunities"


def make_deal_exports(spark, contents: dict[str, str]) -> CsvExports:
    files = [
        (name, DEALS_SOURCE, "2026-07-01", content)
        for name, content in contents.items()
    ]
    return CsvExports.from_documents(frame(spark, "csv_export_files", files))


def expected_load_result(source: str, content: str) -> tuple:
    reason, records = read_csv_file(source, content)
    return reason, len(records)


def test_rejects_file_with_first_applicable_reason(spark):
    cases = {
        "empty": ("", None, 0),
        "header only": ("amount\r\n", None, 0),
        "empty lines": ("\namount\n\n1\r\n\r\n2", None, 2),
        "one empty quoted field": ('amount\n""\n', None, 1),
        "largest amount": ("amount\n9999999999999999.994\n", None, 1),
        "unknown column": ("amount,notes\nx\n", "bad_header", 0),
        "repeated column": ("amount,amount\n1,1\n", "bad_header", 0),
        "padded column": ("amount, currency\n", "bad_header", 0),
        "short record": ("amount,currency\nx,USD\n1\n", "bad_record", 0),
        "long record": ("amount,currency\n1,USD,\n", "bad_record", 0),
        "open quote": ('amount,currency\n1,"USD\n', "bad_record", 0),
        "open after a doubled quote": ('amount,currency\n1,"USD""', "bad_record", 0),
        "thousands": ('amount\n"1,000"\n', "bad_number", 0),
        "blank number": ("amount\n \n", "bad_number", 0),
        "not a number": ("amount\nNaN\n", "bad_number", 0),
        "too large once rounded": ("amount\n9999999999999999.995\n", "bad_number", 0),
    }
    files_df = make_deal_exports(
        spark, {name: content for name, (content, *_) in cases.items()}
    ).files
    assert by_key(files_df, "file_name", "reason", "row_count") == {
        name: case[1:] for name, case in cases.items()
    }


def test_rejects_file_from_unknown_source(spark):
    files_df = frame(
        spark,
        "csv_export_files",
        [("a", "crm_leads", "2026-07-01", "account_id\nA1\n")],
    )
    assert values(CsvExports.from_documents(files_df).files, "loaded", "reason") == [
        (False, "bad_header")
    ]


def test_maps_columns_by_name_and_casts_strictly(spark):
    content = (
        "is_won,close_date,opportunity_name,amount\r\n"
        ' TRUE ,2026-07-01 10:00:00," a ""b"",\r\n\\c ", 1.005 \r\n'
        'yes,2026-02-30,5" disk,-1.005\r\n'
        '"",2026-7-1,"",\r\n'
    )
    records_df = make_deal_exports(spark, {"a": content}).records(DEALS_SOURCE)
    assert by_key(
        records_df,
        "record_no",
        "is_won",
        "close_date",
        "opportunity_name",
        "amount",
        "currency",
    ) == {
        1: (True, day("2026-07-01"), ' a "b",\r\n\\c ', Decimal("1.01"), None),
        2: (False, None, '5" disk', Decimal("-1.01"), None),
        3: (None, None, None, None, None),
    }


def test_preserves_record_order_when_repartitioning_large_file(spark):
    ids = [f"O{n:030}" for n in range(LARGE_FILE_BYTES // 30)]
    exports = make_deal_exports(
        spark, {"large": "\n".join(["opportunity_id", *ids]), "small": "amount\n1"}
    )
    large_file_df = exports.records(DEALS_SOURCE).filter("file_name = 'large'")
    assert values(large_file_df, "record_no", "opportunity_id") == list(
        enumerate(ids, 1)
    )
    assert by_key(exports.files, "file_name", "row_count") == {
        "large": len(ids),
        "small": 1,
    }


def test_does_not_truncate_large_field(spark):
    name = 'say "x",\n' * 100_000
    escaped = name.replace('"', '""')
    records_df = make_deal_exports(
        spark, {"a": f'opportunity_name,amount\n"{escaped}",1\n'}
    ).records(DEALS_SOURCE)
    assert values(records_df, "opportunity_name") == [(name,)]


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_ingestion_matches_python_csv_module(spark, tmp_path, request, data):
    data_dir = request.getfixturevalue(data)
    files = read_source(data_dir, "csv_export_files")
    load_results_df = ingestion.load_csv_exports(spark, data_dir, str(tmp_path))
    assert by_key(load_results_df, "file_name", "reason", "row_count") == {
        file["file_name"]: expected_load_result(file["source_name"], file["content"])
        for file in files
    }
    for source in CSV_SOURCES:
        stored_rows = Table(spark, f"{tmp_path}/{source}").read().toArrow().to_pylist()
        assert_same_rows(
            map(dict.values, stored_rows),
            map(dict.values, exported_records(files, source)),
        )
    deals_df = ingestion.load_opportunity_exports(spark, data_dir)
    assert_same_rows(deals_df, map(dict.values, exported_records(files, DEALS_SOURCE)))


@pytest.mark.parametrize("large_from", [0, 700])
def test_files_split_across_tasks_yield_same_records(
    spark, tmp_path, monkeypatch, configure, large_from
):
    monkeypatch.setattr(csv_exports, "LARGE_FILE_BYTES", large_from)
    monkeypatch.setattr(csv_records, "LINES_PER_CHUNK", 2)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = Random(2)
    fields = [
        "plain",
        "",
        '5" disk',
        '"a,b"',
        '"\n"',
        '"\n\n\n\n\n"',
        '"x\r\n""y"",\nz"',
        '"é\n,"',
        '""""',
    ]

    def generate_csv(num_records: int) -> str:
        lines = [
            ",".join(rng.choices(fields, k=2)) + rng.choice(["\n", "\r\n", "\n\n"])
            for _ in range(num_records)
        ]
        return "opportunity_name,lead_source\n" + "".join(lines)

    contents = {
        f"2026-07-0{n}/{DEALS_SOURCE} +{n}%.csv": generate_csv(20 * n)
        for n in range(1, 5)
    }
    contents[f"2026-07-05/{DEALS_SOURCE}.csv"] = (
        generate_csv(3) + 'x,"never closed\n' + "a,b\n" * 9
    )
    contents[f"2026-07-06/{DEALS_SOURCE}.csv"] = "\n\n"
    contents[f"2026-07-07/{DEALS_SOURCE} +empty%.csv"] = ""
    input_dir = tmp_path / "in box"
    for name, text in contents.items():
        (input_dir / name).parent.mkdir(parents=True)
        (input_dir / name).write_bytes(
            text.encode("utf-8-sig" if "+1" in name else "utf-8")
        )

    exports = CsvExports.from_folder(spark, str(input_dir))
    assert by_key(exports.files, "file_name", "reason", "row_count") == {
        name: expected_load_result(DEALS_SOURCE, text)
        for name, text in contents.items()
    }
    files = [
        {
            "file_name": name,
            "source_name": DEALS_SOURCE,
            "exported_on": day(name[:10]),
            "content": text,
        }
        for name, text in contents.items()
    ]
    assert_same_rows(
        exports.records(DEALS_SOURCE),
        map(dict.values, exported_records(files, DEALS_SOURCE)),
    )
