"""Tests for the CLI, run in the shared test Spark session."""

import os

import pytest

from tests.awkward_tables import RECEIPT_HEADER, RECEIPT_LINE
from tests.support import (
    assert_matches_reference_sql,
    assert_rows_equal,
    parse_ts,
    make_reading,
    make_receipt,
    write_part_files,
)
from tillcast.cli import main
from tillcast.plans import get_all_plans
from tillcast.schemas import RECEIPTS, WEATHER, WEATHER_REVISIONS
from tillcast.streaming.csv_drops import CsvIngestionJob
from tillcast.streaming.promotion import read_promotions
from tillcast.streaming.receipts import PromotionMatches
from tillcast.streaming.weather import WeatherUpserts
from tillcast.streaming.words import ArrivalWordCounts, FileWordCounts

WEATHER_CSV = "wthr_date,lat,lng,avg_tmpr_c\n20220701,10.03,20,22.5\n"


@pytest.fixture
def inputs(tmp_path) -> list[str]:
    (tmp_path / "receipts.csv").write_text(f"{RECEIPT_HEADER}\n{RECEIPT_LINE}\n")
    (tmp_path / "weather.csv").write_text(WEATHER_CSV)
    return [
        f"--receipts={tmp_path}/receipts.csv",
        f"--weather={tmp_path}/weather.csv",
        "--decimals=1",
        "--csv-files=1",
    ]


def test_run_executes_batch_and_stream_with_given_rules(
    spark, tmp_path, inputs, caplog
):
    assert (
        main(["run", *inputs, f"--output={tmp_path}/out", "--promo-temperature=22"])
        == 0
    )
    assert_rows_equal(
        read_promotions(spark, f"{tmp_path}/out/promotions").select(
            "promo_cold_drinks"
        ),
        [(True,)],
    )
    assert "1 receipts and 1 weather rows belong to 2022" in caplog.text


def test_enrich_and_promote_run_batch_and_stream_separately(spark, tmp_path, inputs):
    assert main(["enrich", *inputs, f"--output={tmp_path}/out"]) == 0
    assert not (tmp_path / "out/promotions").exists()
    assert main(["promote", f"--output={tmp_path}/out"]) == 0
    assert_rows_equal(
        read_promotions(spark, f"{tmp_path}/out/promotions").select(
            "promo_cold_drinks"
        ),
        [(False,)],
    )


def test_compact_partitions_promotion_output_by_month(spark, tmp_path, inputs):
    assert main(["run", *inputs, f"--output={tmp_path}/out"]) == 0
    assert main(["compact", f"--output={tmp_path}/out"]) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/out/compacted/month_start=2022-07-01").count()
        == 1
    )


def test_stream_passes_inboxes_and_rules_to_job(spark, tmp_path, caplog):
    receipts_path = write_part_files(
        tmp_path / "receipts", RECEIPTS, [[make_receipt()]]
    )
    weather_path = write_part_files(
        tmp_path / "weather", WEATHER, [[make_reading(avg_tmpr_c=21.0)]]
    )
    command = [
        "stream",
        "promotion-matches",
        f"--output={tmp_path}/out",
        f"--inbox={receipts_path}",
    ]
    assert main(command) == 1
    assert "promotion-matches takes 2 --inbox, not 1" in caplog.text
    assert main([*command, f"--inbox={weather_path}", "--promo-temperature=20"]) == 0
    assert PromotionMatches(spark, f"{tmp_path}/out").result().count() == 1


def test_stream_passes_static_weather_table_to_job(spark, tmp_path, caplog):
    weather_path = write_part_files(tmp_path / "weather", WEATHER, [[make_reading()]])
    revisions_path = write_part_files(
        tmp_path / "in",
        WEATHER_REVISIONS,
        [[make_reading(revision_id=1, issued_at=parse_ts("2022-07-02"))]],
    )
    command = [
        "stream",
        "weather-upserts",
        f"--output={tmp_path}/out",
        f"--inbox={revisions_path}",
    ]
    assert main(command) == 1
    assert "weather-upserts needs --weather" in caplog.text
    assert main([*command, f"--weather={weather_path}"]) == 0
    assert_rows_equal(
        WeatherUpserts(spark, f"{tmp_path}/out").result().select("origin"),
        [("updated",)],
    )


def test_words_counts_per_one_second_arrival_window(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, text, mtime in [
        ("a", "hot tea hot\n", 7.1),
        ("b", "hot\n", 7.9),
        ("c", "tea\n", 8.0),
    ]:
        (tmp_path / "in" / name).write_text(text)
        os.utime(tmp_path / "in" / name, (mtime, mtime))
    assert main(["words", f"--inbox={tmp_path}/in", f"--output={tmp_path}/out"]) == 0
    counts_df = ArrivalWordCounts(spark, f"{tmp_path}/out").result()
    per_second_df = counts_df.selectExpr("second(batch_start)", "word", "occurrences")
    assert_rows_equal(per_second_df, [(7, "hot", 3), (7, "tea", 1), (8, "tea", 1)])


def test_intake_loads_selected_feed(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/weather.csv").write_text(WEATHER_CSV)
    assert (
        main(
            [
                "intake",
                "--feed=weather",
                f"--inbox={tmp_path}/in",
                f"--output={tmp_path}/out",
            ]
        )
        == 0
    )
    assert_rows_equal(
        CsvIngestionJob(spark, f"{tmp_path}/out").result(),
        [("weather.csv", 2, 1, 0, 1, 0)],
    )


def test_missing_source_exits_with_clear_error(spark, tmp_path, caplog):
    assert (
        main(["words", f"--inbox={tmp_path}/absent", f"--output={tmp_path}/out"]) == 1
    )
    assert f"Cannot find the folder to watch at {tmp_path}/absent" in caplog.text
    assert not (tmp_path / "out").exists()


def test_plan_writes_result_and_fails_if_output_exists(spark, tmp_path, awkward_tables):
    command = [
        "plan",
        "revenue_rollup",
        f"--tables={awkward_tables}",
        f"--output={tmp_path}/report",
    ]
    assert main(command) == 0
    assert main(command) == 1
    assert_matches_reference_sql(
        spark.read.parquet(f"{tmp_path}/report"), "revenue_rollup", awkward_tables
    )


def test_plans_lists_every_plan(capsys):
    assert main(["plans"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_plans()
    )


def test_header_check_and_word_count_run_without_ingesting_files(spark, tmp_path):
    (tmp_path / "drops").mkdir()
    (tmp_path / "drops/day.csv").write_text(WEATHER_CSV)
    assert (
        main(
            [
                "headers",
                f"--folder={tmp_path}/drops",
                "--feed=weather",
                f"--output={tmp_path}/report",
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/report").select("file_name", "status"),
        [("day.csv", "exact")],
    )
    assert (
        main(
            [
                "words",
                f"--inbox={tmp_path}/drops",
                f"--output={tmp_path}/words",
                "--per-file",
            ]
        )
        == 0
    )
    assert_rows_equal(
        FileWordCounts(spark, f"{tmp_path}/words").result().drop("word"),
        [("day.csv", 1)] * 2,
    )


def test_parquet_files_option_accepts_per_task(spark, tmp_path, inputs):
    assert (
        main(
            ["enrich", *inputs, f"--output={tmp_path}/out", "--parquet-files=per-task"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out/enriched").count() == 1
