"""Tests for stored tables, CSV reports and the scratch directory."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, lit, raise_error

from tallyard import scratch
from tallyard.sources.reports import (
    read_csv_report,
    read_json_summary,
    write_csv_report,
    write_json_summary,
)
from tallyard.sources.tables import Table
from tests.awkward_sources import NAMES
from tests.support import assert_same_rows, frame, values


def test_table_reads_latest_overwrite_and_subsequent_appends(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(0, 2))
    table.append(spark.range(2, 3), label="night1")
    table.replace(table.read().filter("id > 0"))
    table.append(spark.range(3, 4))

    assert values(table.read()) == [(1,), (2,), (3,)]
    assert table.holds("night1") and not table.holds("night")
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "000001-all",
        "000002-add-night1",
    ]


def test_failed_or_uncommitted_write_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).select(raise_error("lost").cast("long").alias("id")),
            label="night1",
        )
    writer_without_marker = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(f"{tmp_path}/000007-all-night1")

    assert values(table.read()) == [(0,)] and not table.holds("night1")
    assert values(table.replace(spark.range(4, 5))) == [(4,)]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, f"{tmp_path}/nothing").read()


def test_csv_report_round_trip_preserves_values(spark, tmp_path):
    texts = [
        *NAMES,
        None,
        "",
        " padded ",
        '"',
        '""',
        "#hash",
        "\r",
        "\\",
        'ends\\"',
        "x" * 50_000,
    ]
    amounts = [0, "123456789012.12345678", None]
    df = frame(
        spark,
        "text string, n int, usd decimal(34,8), ratio double, day date",
        [
            (text, n, amounts[n % 3], 1 / (n + 3), "2026-06-30")
            for n, text in enumerate(texts)
        ],
    )
    write_csv_report(df, str(tmp_path), ["n"])
    assert values(read_csv_report(spark, str(tmp_path), df.schema)) == values(df)


def test_report_part_files_are_globally_sorted_standard_csv(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(300).select(
        col("id").cast("decimal(34,8)"), lit('a "b"').alias("name")
    )
    write_csv_report(df, str(tmp_path), [desc("id")])

    files = sorted(tmp_path.glob("*/*.csv"))
    records = [
        record
        for file in files
        for record in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1
    assert records == [
        {"id": f"{n}.00000000", "name": 'a "b"'} for n in reversed(range(300))
    ]


def test_current_manifest_lists_latest_export_files(spark, tmp_path):
    for row_count in (1, 2):
        write_csv_report(spark.range(row_count), str(tmp_path), ["id"])
    files = [tmp_path / name for name in (tmp_path / "_CURRENT").read_text().split()]
    assert [
        record["id"]
        for file in files
        for record in csv.DictReader(file.read_text().splitlines())
    ] == ["0", "1"]


def test_json_summary_preserves_nulls(spark, tmp_path):
    summary = frame(spark, "loss double, accounts long", [(None, 3)])
    write_json_summary(summary, str(tmp_path))
    assert [file.read_text() for file in tmp_path.glob("*/*.json")] == [
        '{"loss":null,"accounts":3}\n'
    ]
    assert_same_rows(read_json_summary(spark, str(tmp_path), summary.schema), summary)


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_runs(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "_RUN_FOLDER", "this-run")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "another-run").mkdir()
    assert all(
        f"{checkpoint_dir}/this-run/" in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )

    scratch.release_scratch(spark)
    assert (checkpoint_dir / "another-run").exists() and not (
        checkpoint_dir / "this-run"
    ).exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "frame")
