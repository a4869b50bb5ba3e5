"""Tests for ingesting untrusted CSV files. The malformed lines here are synthetic."""

from pathlib import Path

from tests.support import assert_rows_equal, make_line_rows, make_df
from tillcast.jobs.intake import load_weather
from tillcast.operators import csv_intake
from tillcast.schemas import FILE_LINES, WEATHER
from tillcast.session import session_settings
from tillcast.sources.dropped_files import (
    write_dropped_files,
    read_dropped_files,
    watch_dropped_files,
)
from tillcast.sources.file_streams import Inbox
from tillcast.streaming.csv_drops import CsvIngestionJob

HEADER = "wthr_date,lat,lng,avg_tmpr_c"
SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def test_rerun_overwrites_table_and_quarantine(spark, tmp_path):
    files = {
        "a": ["lng,LAT,x,avg_tmpr_c,wthr_date", "2,1,?,warm,20220230", "2,1"],
        "b": ["lat,lng", "1,2"],
    }
    for _ in range(2):
        loaded_df = load_weather(
            make_df(spark, FILE_LINES, make_line_rows(files)), str(tmp_path)
        )
    assert_rows_equal(loaded_df, [("a", 2, 20220230, 1.0, 2.0, None, None, 1)])
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_rows_equal(
        quarantine_df, [("a", 3, "field_count", "2,1"), ("b", 2, "bad_header", "1,2")]
    )


def test_file_missing_first_line_is_treated_as_headerless(spark):
    lines_df = make_df(
        spark, FILE_LINES, [("a", 2, HEADER), ("a", 3, "20220701,1,2,3")]
    )
    assert_rows_equal(
        csv_intake.check_headers(lines_df, WEATHER),
        [("a", "unusable", HEADER, "", 0, 2)],
    )
    classified_df = csv_intake.classify_lines(lines_df, WEATHER)
    ledger_df = csv_intake.build_file_ledger(
        lines_df,
        csv_intake.get_loaded_rows(classified_df),
        csv_intake.get_rejected_lines(classified_df),
    )
    assert_rows_equal(ledger_df, [("a", 2, 0, 2, 0, 0)])
    assert csv_intake.infer_column_types(lines_df).collect() == []


def test_single_incompatible_value_widens_inferred_type(spark):
    timestamp = "2022-07-01 12:00:00"
    files = {
        "a": [
            "a,b,c,d,e,f,g",
            f"1,1,1,1,{timestamp},{timestamp},",
            f",3000000000,0.5,n/a,{timestamp},1,",
        ]
    }
    types_df = csv_intake.infer_column_types(
        make_df(spark, FILE_LINES, make_line_rows(files))
    ).orderBy("field_no")
    expected = ["int", "bigint", "double", "string", "timestamp", "string", "string"]
    assert [row.inferred_type for row in types_df.collect()] == expected


def test_file_names_and_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = make_line_rows(
        {"big.csv": [f"line {i}" * (i % 3) for i in range(900)], "_odd/na me": ["x"]}
    )
    write_dropped_files(make_df(spark, FILE_LINES, reversed(lines)), str(tmp_path))
    (tmp_path / "by+hand %.csv").write_text("first\r\nsecond")
    with session_settings(spark, SMALL_PARTITION_CONF):
        actual_df = read_dropped_files(spark, str(tmp_path))
    assert_rows_equal(
        actual_df, lines + make_line_rows({"by+hand %.csv": ["first", "second"]})
    )


def test_same_named_files_are_distinguished_by_relative_path(spark, tmp_path):
    files = {"north/day.csv": ["a", "b"], "south east/day.csv": ["c"]}
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("\n".join(lines))
    assert_rows_equal(
        read_dropped_files(spark, f"file://{tmp_path}/"), make_line_rows(files)
    )
    assert_rows_equal(
        read_dropped_files(spark, str(tmp_path / "south east/day.csv")),
        [("day.csv", 1, "c")],
    )


def test_stream_ingests_files_exactly_once_and_archives_them(spark, tmp_path):
    inbox = Inbox(str(tmp_path / "inbox"), archive=str(tmp_path / "archive"))
    Path(inbox.path).mkdir()
    job = CsvIngestionJob(spark, str(tmp_path / "job"), WEATHER)
    files = {
        "a.csv": [HEADER, *(f"{line_no},1,2,3" for line_no in range(2, 300))],
        "b.csv": [HEADER, "", "1,2", "4,x,2,3"],
    }
    for name, lines in files.items():
        Path(inbox.path, name).write_text("\n".join(lines))
        with session_settings(spark, SMALL_PARTITION_CONF):
            job.run(watch_dropped_files(spark, inbox))

    assert_rows_equal(
        job.result(), [("a.csv", 299, 298, 0, 1, 0), ("b.csv", 4, 1, 1, 2, 1)]
    )
    assert (
        job.loaded.read().filter("wthr_date = line_no").count()
        == job.loaded.read().count()
        == 299
    )
    assert_rows_equal(job.quarantine.read(), [("b.csv", 3, "field_count", "1,2")])
    assert "a.csv" in [file.name for file in Path(inbox.archive).rglob("*.csv")]
    assert not Path(inbox.path, "a.csv").exists()
