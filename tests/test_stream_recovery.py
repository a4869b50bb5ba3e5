"""Tests that streaming results are unaffected by arrival order or a crash between write and commit."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import generate_edge_case_rows
from tests.support import (
    assert_matches_reference_sql,
    assert_rows_equal,
    parse_ts,
    make_df,
    make_reading,
    make_receipt,
    write_part_files,
)
from tillcast.schemas import RECEIPTS, TEXT_LINES, WEATHER, WEATHER_REVISIONS
from tillcast.sources.batch_tables import KeyedTable
from tillcast.sources.dropped_files import watch_dropped_files
from tillcast.sources.file_streams import Inbox, watch_parquet, watch_text
from tillcast.sources.tables import TABLE_SCHEMAS, read_table
from tillcast.streaming.csv_drops import CsvIngestionJob
from tillcast.streaming.receipts import (
    LiveEnrichment,
    LiveOrderStats,
    PromotionMatches,
    ReceiptDeduplication,
)
from tillcast.streaming.replay import replay
from tillcast.streaming.service_periods import ServicePeriods
from tillcast.streaming.weather import PromotionSwitches, WeatherUpserts
from tillcast.streaming.word_sketches import FrequentWords, VocabularyGrowth
from tillcast.streaming.words import (
    ArrivalWordCounts,
    FileWordCounts,
    RunningWordTotals,
    SendingWordCounts,
    SlidingTopWords,
)

# Maps each reference SQL query name to its job class and streaming input tables.
JOBS = {
    "stream_enrich_receipts": (LiveEnrichment, ["receipts"]),
    "stream_order_size_stats": (LiveOrderStats, ["receipts"]),
    "stream_dedupe_receipts": (ReceiptDeduplication, ["receipts"]),
    "stream_service_periods": (ServicePeriods, ["receipts"]),
    "stream_receipt_weather_join": (PromotionMatches, ["receipts", "weather"]),
    "stream_promo_switches": (PromotionSwitches, ["weather"]),
    "upsert_weather_revisions": (WeatherUpserts, ["weather_revisions"]),
    "word_count_stream": (ArrivalWordCounts, ["text_lines"]),
    "word_count_event_time": (SendingWordCounts, ["text_lines"]),
    "word_count_running_total": (RunningWordTotals, ["text_lines"]),
    "top_words_sliding": (SlidingTopWords, ["text_lines"]),
}


def feed(job, tmp_path, schema, *batches) -> None:
    """Add ``batches`` to the inbox and run ``job`` to process each as a micro-batch."""
    job.run(
        watch_parquet(
            job.spark,
            Inbox(write_part_files(tmp_path / "inbox", schema, batches)),
            schema,
        )
    )


def crash_after_second_batch(job, *streams) -> None:
    """Run ``job`` and inject a failure after it writes its second micro-batch but before Spark commits it."""
    original_apply_batch = job.apply_batch

    def apply_and_crash(batch_df, batch_id):
        original_apply_batch(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(job, "apply_batch", apply_and_crash)
        job.run(*streams)
    assert not job.spark.streams.active


def make_text_line(
    line: str, received_at: str = "12:00:00", sent_at: str | None = None
) -> dict:
    times = {"received_at": received_at, "sent_at": sent_at}
    return {"line": line} | {
        name: parse_ts(f"2022-07-01 {time}") for name, time in times.items() if time
    }


@pytest.mark.parametrize("name", JOBS)
def test_written_but_uncommitted_batch_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, awkward_tables, name
):
    job_type, table_names = JOBS[name]
    weather = read_table(spark, awkward_tables, "weather")
    job = job_type(
        spark,
        str(tmp_path / "job"),
        *([weather] if job_type in (LiveEnrichment, LiveOrderStats) else []),
    )
    if job_type is WeatherUpserts:
        job.start_from(weather)
    streams = []
    for table_name in table_names:
        rows, schema = generate_edge_case_rows()[table_name], TABLE_SCHEMAS[table_name]
        inbox = Inbox(
            write_part_files(
                tmp_path / table_name, schema, [rows[start::3] for start in range(3)]
            )
        )
        streams.append(watch_parquet(spark, inbox, schema))

    crash_after_second_batch(job, *streams)
    # Force the last batch to also compact the earlier ones into a full snapshot.
    monkeypatch.setattr(KeyedTable, "FULL_EVERY", 2)
    job.run(*streams)
    assert_matches_reference_sql(job.result(), name, awkward_tables)


@pytest.mark.parametrize(
    ("job_type", "expected"),
    [
        (FrequentWords, [("tea", 3, 5), ("hot", 1, 5), ("iced", 1, 5)]),
        (
            VocabularyGrowth,
            [
                (parse_ts("2022-07-01 12:00"), 2, 2, 2),
                (parse_ts("2022-07-01 12:01"), 1, 2, 3),
            ],
        ),
    ],
)
def test_replayed_batch_updates_sketch_exactly_once(
    spark, tmp_path, job_type, expected
):
    batches = [
        [make_text_line("tea")],
        [make_text_line("hot tea")],
        [make_text_line("iced tea", "12:01:00")],
    ]
    lines = watch_parquet(
        spark,
        Inbox(write_part_files(tmp_path / "inbox", TEXT_LINES, batches)),
        TEXT_LINES,
    )
    job = job_type(spark, str(tmp_path / "job"))
    crash_after_second_batch(job, lines)
    job.run(lines)
    assert_rows_equal(job.result(), expected)


def test_replayed_file_is_ingested_exactly_once(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name in "ab":
        (tmp_path / "inbox" / name).write_text(
            "wthr_date,lat,lng,avg_tmpr_c\n20220701,1,2,3\ntoo short\n"
        )
    lines = watch_dropped_files(
        spark, Inbox(str(tmp_path / "inbox"), archive=str(tmp_path / "archive"))
    )
    job = CsvIngestionJob(spark, str(tmp_path / "job"), WEATHER)
    crash_after_second_batch(job, lines)
    job.run(lines)
    assert_rows_equal(job.result(), [(name, 3, 1, 1, 1, 0) for name in "ab"])
    assert job.loaded.read().count() == job.quarantine.read().count() == 2


def test_enrichment_uses_weather_written_between_batches(spark, tmp_path):
    weather_path = write_part_files(tmp_path / "weather", WEATHER, [[make_reading()]])
    job = LiveEnrichment(
        spark,
        str(tmp_path / "job"),
        lambda: spark.read.schema(WEATHER).parquet(weather_path),
    )
    feed(job, tmp_path, RECEIPTS, [make_receipt(id=1)])
    write_part_files(
        tmp_path / "weather",
        WEATHER,
        [[make_reading(wthr_date=20220702, avg_tmpr_c=9.0)]],
    )
    feed(
        job, tmp_path, RECEIPTS, [make_receipt(id=2, date_time=parse_ts("2022-07-02"))]
    )
    assert_rows_equal(
        job.result().select("id", "promo_cold_drinks"), [(1, True), (2, False)]
    )


def test_late_receipt_merges_two_service_periods(spark, tmp_path):
    def make_receipts(*timestamps):
        return [make_receipt(date_time=parse_ts(ts)) for ts in timestamps]

    job = ServicePeriods(spark, str(tmp_path / "job"))
    feed(
        job,
        tmp_path,
        RECEIPTS,
        make_receipts("2022-07-01 23:30", "2022-07-02 00:30", "2022-07-02 01:00:01"),
    )
    assert job.result().count() == 3

    feed(job, tmp_path, RECEIPTS, make_receipts("2022-07-02 00:00"))
    merged_period = (
        "R1",
        parse_ts("2022-07-01 23:30"),
        parse_ts("2022-07-02 00:30"),
        3,
        54.0,
    )
    assert_rows_equal(
        job.result(),
        [
            merged_period,
            (
                "R1",
                parse_ts("2022-07-02 01:00:01"),
                parse_ts("2022-07-02 01:00:01"),
                1,
                18.0,
            ),
        ],
    )


def test_service_periods_are_extended_when_batch_spans_many_years(spark, tmp_path):
    first_batch = [
        make_receipt(date_time=parse_ts(f"{year}-12-31 23:50"))
        for year in range(2000, 2020)
    ]
    second_batch = [
        make_receipt(date_time=parse_ts(f"{year}-01-01 00:10"))
        for year in range(2001, 2021)
    ]
    job = ServicePeriods(spark, str(tmp_path / "job"))
    feed(job, tmp_path, RECEIPTS, first_batch, second_batch)
    assert_rows_equal(job.result().select("receipt_rows"), [(2,)] * 20)


def test_late_reading_retracts_promotion_switches(spark, tmp_path):
    def make_readings(**temps_by_day):
        return [
            make_reading(wthr_date=20220700 + int(day[-1]), avg_tmpr_c=temp)
            for day, temp in temps_by_day.items()
        ]

    job = PromotionSwitches(spark, str(tmp_path / "job"))
    feed(
        job,
        tmp_path,
        WEATHER,
        make_readings(day1=26.0, day2=20.0, day4=27.0, day6=25.0),
    )
    assert job.result().count() == 4

    feed(job, tmp_path, WEATHER, make_readings(day2=25.5))
    switches = job.result().select("date", "promo_cold_drinks", "previous_switch")
    assert_rows_equal(
        switches,
        [(date(2022, 7, 1), True, None), (date(2022, 7, 6), False, date(2022, 7, 1))],
    )


def test_older_revision_does_not_overwrite_newer_revision(spark, tmp_path):
    job = WeatherUpserts(spark, str(tmp_path / "job"))
    job.start_from(make_df(spark, WEATHER, [make_reading()]))
    newer_revision = make_reading(
        revision_id=1, issued_at=parse_ts("2022-07-09"), avg_tmpr_c=None
    )
    feed(
        job,
        tmp_path,
        WEATHER_REVISIONS,
        [newer_revision],
        [make_reading(revision_id=2, issued_at=parse_ts("2022-07-03"))],
    )
    assert_rows_equal(job.result(), [(20220701, 10.0, 20.0, None, 1, "updated")])


def test_deduplicates_across_batches_and_keeps_near_duplicates(spark, tmp_path):
    rows = [
        make_receipt(lat=0.0),
        make_receipt(date_time=None),
        make_receipt(city=None),
        make_receipt(city="Port Ash "),
    ]
    job = ReceiptDeduplication(spark, str(tmp_path / "job"))
    feed(job, tmp_path, RECEIPTS, rows[:3], [*rows, *rows, make_receipt(lat=-0.0)])
    assert_rows_equal(job.result(), [row.values() for row in rows])


def test_new_checkpoint_is_rejected_for_table_with_one_batch(spark, tmp_path):
    job = ArrivalWordCounts(spark, str(tmp_path / "job"))
    feed(job, tmp_path, TEXT_LINES, [make_text_line("first")])
    job.checkpoint = str(tmp_path / "fresh")
    with pytest.raises(StreamingQueryException, match="checkpoint lost"):
        feed(job, tmp_path, TEXT_LINES, [make_text_line("second")])


def test_replay_stops_midway_when_partitions_share_file_names(spark, tmp_path):
    (tmp_path / "lines").mkdir()
    for sender in ("a b", "c,d", "e%3A", "f", "g"):
        write_part_files(
            tmp_path / "lines" / f"sender={sender}",
            TEXT_LINES,
            [[make_text_line("tea")]],
        )
    job = ArrivalWordCounts(spark, str(tmp_path / "job"))
    replay(job, str(tmp_path / "lines"))
    assert_rows_equal(
        job.counts.scan(job.counts.batches()).select("batch", "occurrences"),
        [(0, 2), (1, 3)],
    )


def test_raw_text_is_counted_per_file_exactly_once(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, text in {
        "a.txt": "\ufefftea tea\r\n\rhot",
        "b.txt": "tea\n",
        "c.txt": "  \n",
    }.items():
        (tmp_path / "inbox" / name).write_bytes(text.encode())
    job = FileWordCounts(spark, str(tmp_path / "job"))
    lines = watch_text(spark, Inbox(str(tmp_path / "inbox")))
    crash_after_second_batch(job, lines)
    job.run(lines)
    assert_rows_equal(
        job.result(),
        [
            ("a.txt", "tea", 2),
            ("a.txt", "", 1),
            ("a.txt", "hot", 1),
            ("b.txt", "tea", 1),
        ],
    )


def test_late_lines_and_lines_without_event_time_are_quarantined(spark, tmp_path):
    lines = [
        make_text_line("kept", "12:00:10", "12:00"),
        make_text_line("late", "12:00:10.001", "12:00"),
        make_text_line("untimed"),
    ]
    job = SendingWordCounts(spark, str(tmp_path / "job"))
    feed(job, tmp_path, TEXT_LINES, lines)
    assert_rows_equal(job.result(), [(parse_ts("2022-07-01 12:00:00"), "kept", 1)])
    assert_rows_equal(job.set_aside.read().select("line"), [("late",), ("untimed",)])


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path):
    class FileAppendingJob(ArrivalWordCounts):
        def apply_batch(self, batch_df, batch_id):
            super().apply_batch(batch_df, batch_id)
            if batch_id:
                raise RuntimeError("seen enough")
            write_part_files(
                tmp_path / "inbox", TEXT_LINES, [[make_text_line("second")]]
            )

    job = FileAppendingJob(spark, str(tmp_path / "job"))
    inbox = Inbox(
        write_part_files(tmp_path / "inbox", TEXT_LINES, [[make_text_line("first")]])
    )
    with pytest.raises(StreamingQueryException, match="seen enough"):
        job.run(watch_parquet(spark, inbox, TEXT_LINES), every="100 milliseconds")
    assert_rows_equal(job.result().select("word"), [("first",), ("second",)])


def test_multi_file_table_is_replayed_in_place_regardless_of_mtime(spark, tmp_path):
    table_path = tmp_path / "lines"
    write_part_files(table_path, TEXT_LINES, [[make_text_line("tea")]] * 5)
    (table_path / "part-000.parquet").touch()
    job = ArrivalWordCounts(spark, str(tmp_path / "job"))

    assert_rows_equal(replay(job, str(table_path)).select("occurrences"), [(5,)])

    assert_rows_equal(
        job.counts.scan([0, 1]).select("batch", "occurrences"), [(0, 2), (1, 3)]
    )
    assert str(table_path) in (tmp_path / "job/checkpoint/sources/0/0").read_text()
    assert len(list(table_path.iterdir())) == 5


def test_inbox_delete_and_archive_are_mutually_exclusive():
    with pytest.raises(ValueError, match="not both"):
        Inbox("inbox", delete_consumed=True, archive="archive")
