"""Integration tests for the batch job and the promotion stream, using real files."""

from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import EDGE_CASE_TEXTS, RECEIPT_HEADER, RECEIPT_LINE
from tests.support import (
    assert_matches_reference_sql,
    assert_rows_equal,
    parse_ts,
    make_df,
    make_reading,
    make_receipt,
    write_tables,
)
from tillcast.functions.dates import to_date_key
from tillcast.jobs.application import Application, BatchReport, Folders, Settings
from tillcast.jobs.maintenance import compact_promotions
from tillcast.operators.enrichment import enrich_receipts
from tillcast.plans.application import (
    compact_promo_output,
    drain_promo_inbox,
    promo_app_second_run,
    promo_cold_drinks_stream,
    promo_stream_restart,
    receipts_to_promo_app,
)
from tillcast.schemas import RECEIPTS, WEATHER
from tillcast.session import session_settings
from tillcast.sources.csv_files import read_csv, write_csv
from tillcast.sources.file_streams import Inbox
from tillcast.sources.workspace import COMPACT_PARQUET_OPTIONS
from tillcast.streaming.promotion import read_promotions, run_promotion_stream

# Ten sales with expected results. Input: date, lat, lng, total cost, discount, item count and temperature.
# Expected: grid cell (lat, lng), net cost, order size and promotion flag.
WORKED_EXAMPLE = [
    (
        ("2022-05-16", 40.7128, -74.0060, 42.5, 0.05, 2, 21.3),
        (40.71, -74.01, 40.375, "Small", False),
    ),
    (
        ("2022-05-17", 40.7128, -74.0060, 68.0, 0.10, 4, 23.7),
        (40.71, -74.01, 61.2, "Medium", False),
    ),
    (
        ("2022-06-21", 51.5074, -0.1278, 24.5, 0.00, 1, 17.8),
        (51.51, -0.13, 24.5, "Tiny", False),
    ),
    (
        ("2022-06-22", 51.5074, -0.1278, 55.0, 0.20, 6, 19.5),
        (51.51, -0.13, 44.0, "Medium", False),
    ),
    (
        ("2022-07-10", 48.8566, 2.3522, 90.0, 0.15, 5, 28.4),
        (48.86, 2.35, 76.5, "Medium", True),
    ),
    (
        ("2022-07-11", 48.8566, 2.3522, 37.5, 0.10, 3, 26.9),
        (48.86, 2.35, 33.75, "Small", True),
    ),
    (
        ("2022-08-05", 35.6762, 139.6503, 120.0, 0.00, 8, 31.2),
        (35.68, 139.65, 120.0, "Medium", True),
    ),
    (
        ("2022-08-06", 35.6762, 139.6503, 65.5, 0.10, 4, 30.5),
        (35.68, 139.65, 58.95, "Medium", True),
    ),
    (
        ("2022-09-15", 41.9028, 12.4964, 48.0, 0.05, 3, 24.7),
        (41.9, 12.5, 45.6, "Small", False),
    ),
    (
        ("2022-09-16", 41.9028, 12.4964, 72.0, 0.20, 5, 25.3),
        (41.9, 12.5, 57.6, "Medium", True),
    ),
]


@pytest.fixture
def export(spark, tmp_path):
    """Provide a function that writes receipts and weather as CSV and returns their two directories."""

    def write_inputs(receipts, weather=(make_reading(),)):
        folders = str(tmp_path / "receipts"), str(tmp_path / "weather")
        write_csv(make_df(spark, RECEIPTS, receipts), folders[0], 1)
        write_csv(make_df(spark, WEATHER, weather), folders[1], 1)
        return folders

    return write_inputs


@pytest.fixture
def plan_folders(tmp_path, monkeypatch) -> Folders:
    """Redirect the application plans' working directories to ``tmp_path`` and return them."""
    monkeypatch.setattr(
        "tillcast.plans.application.session_folder",
        lambda _, purpose: str(tmp_path / purpose),
    )
    return Folders.under(str(tmp_path / "application"))


@pytest.fixture
def summer_tables(tmp_path) -> str:
    """Write input tables with twenty sales on each of three warm days in May, June and July."""
    days = [
        parse_ts("2022-05-31 23:59:59"),
        parse_ts("2022-06-30 23:59:59"),
        parse_ts("2022-07-01"),
    ]
    receipts = [make_receipt(id=i, date_time=day) for i, day in enumerate(days * 20)]
    return write_tables(
        tmp_path,
        receipts=receipts,
        weather=[make_reading(wthr_date=to_date_key(day)) for day in days],
    )


def is_compressed(folder: str) -> bool:
    return {content[:2] for content in read_part_files(folder).values()} == {
        b"\x1f\x8b"
    }


def application(spark, tmp_path, **settings) -> Application:
    return Application(
        spark, Folders.under(str(tmp_path / "out")), Settings(**settings)
    )


def read_part_files(folder: str) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in Path(folder).glob("part-*")}


def list_commits(app: Application) -> list[Path]:
    return sorted(Path(app.folders.checkpoint, "commits").glob("[0-9]*"))


def test_worked_example_with_default_settings(spark, tmp_path, export):
    receipts = [make_receipt(date_time=parse_ts("2021-12-31"))]
    weather = [make_reading(wthr_date=20211231), make_reading(wthr_date=202207)]
    for (day, lat, lng, cost, discount, items, temperature), _ in WORKED_EXAMPLE:
        order = {"total_cost": cost, "discount": discount, "items_count": items}
        receipts.append(
            make_receipt(date_time=parse_ts(day), lat=lat, lng=lng, **order)
        )
        weather.append((to_date_key(date.fromisoformat(day)), lat, lng, temperature))
    app = application(spark, tmp_path)

    assert app.run(*export(receipts, weather)) == BatchReport(
        receipt_rows=10, weather_rows=11, enriched_rows=10
    )

    promotions_df = app.promotions()
    actual_df = promotions_df.select(
        "lat", "lng", "real_total_cost", "order_size", "promo_cold_drinks"
    )
    assert_rows_equal(actual_df, [expected for _, expected in WORKED_EXAMPLE])
    for row in promotions_df.collect():
        assert (
            row[f"{row.order_size.lower()}_orders"],
            row.most_popular_order_type,
        ) == (1, row.order_size)
    assert len(read_part_files(app.folders.enriched)) <= 4
    assert 1 < len(read_part_files(app.folders.handover)) == len(list_commits(app)) <= 8
    assert not spark.streams.active


def test_edge_case_strings_round_trip_through_pipeline(spark, tmp_path, export):
    app = application(spark, tmp_path, files_per_batch=8, multiline_input=True)
    app.run(
        *export(
            [
                make_receipt(franchise_name=text, receipt_id=text)
                for text in EDGE_CASE_TEXTS
            ]
        )
    )
    assert_rows_equal(
        app.promotions().select("franchise_name", "receipt_id"),
        zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
    )


def test_input_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "receipts.csv").write_text(f"till,{RECEIPT_HEADER}\n9,{RECEIPT_LINE}\n")
    (tmp_path / "weather.csv").write_text(
        "AVG_TMPR_C,lng,lat,wthr_date\r\n26.5,20,10,20220701"
    )
    app = application(spark, tmp_path)
    app.run_batch(str(tmp_path / "receipts.csv"), str(tmp_path / "weather.csv"))
    assert_rows_equal(
        app.enriched().select("id", "lat", "lng", "avg_tmpr_c"), [(1, 10.0, 20.0, 26.5)]
    )


def test_types_are_inferred_if_no_schema_is_given(spark, tmp_path):
    (tmp_path / "weather.csv").write_text("wthr_date,lat,note\n20220701,10.5,dry\n")
    assert read_csv(spark, str(tmp_path)).dtypes == [
        ("wthr_date", "int"),
        ("lat", "double"),
        ("note", "string"),
    ]


def test_failed_batch_preserves_previous_output_and_does_not_start_stream(
    spark, tmp_path, export
):
    app = application(spark, tmp_path)
    receipts_path, weather_path = export([make_receipt()])
    app.run_batch(receipts_path, weather_path)

    with pytest.raises(ValueError, match="wthr_date, avg_tmpr_c"):
        app.run(receipts_path, receipts_path)
    with pytest.raises(FileNotFoundError, match="the receipts"):
        app.run(str(tmp_path / "absent"), weather_path)
    Path(weather_path, "turned.csv").write_text(
        "wthr_date,lng,lat,avg_tmpr_c\n20220701,20,10,5\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        app.run(receipts_path, weather_path)

    assert app.enriched().count() == 1
    assert not Path(app.folders.checkpoint).exists()


def test_stream_fails_on_header_mismatch(spark, tmp_path, export):
    app = application(spark, tmp_path, csv_files=1, files_per_batch=8)
    app.run_batch(*export([make_receipt()]))
    (valid_csv,) = read_part_files(app.folders.handover).values()
    Path(app.folders.handover, "turned.csv").write_bytes(
        valid_csv.replace(b"lat,lng", b"lng,lat")
    )

    with pytest.raises(StreamingQueryException, match="turned.csv"):
        app.run_stream()

    assert app.promotions().count() == 0
    assert not spark.streams.active


def test_restart_replays_only_the_uncommitted_batch(spark, tmp_path, export):
    app = application(spark, tmp_path, csv_files=2)
    app.run(*export([make_receipt(id=i) for i in range(6)]))
    files_before = read_part_files(app.folders.promotions)
    # Simulate a crash: the second batch wrote its file but is missing from both the commit log and the sink log.
    for log_dir in (
        Path(app.folders.checkpoint, "commits"),
        Path(app.folders.promotions, "_spark_metadata"),
    ):
        (log_dir / "1").unlink()
        (log_dir / ".1.crc").unlink(missing_ok=True)
    first_batch_log = Path(app.folders.checkpoint, "sources/0/0").read_text()
    (first_batch_csv,) = (
        content
        for name, content in read_part_files(app.folders.handover).items()
        if name in first_batch_log
    )
    assert app.promotions().count() == len(first_batch_csv.splitlines()) - 1 < 6

    app.run_stream()
    app.run_stream()

    assert_rows_equal(app.promotions().select("id"), [(str(i),) for i in range(6)])
    files_after = read_part_files(app.folders.promotions)
    assert files_before.items() < files_after.items() and len(files_after) == 3


def test_run_first_streams_backlog_from_interrupted_run(spark, tmp_path, export):
    app = application(spark, tmp_path, csv_files=1)
    app.run_batch(*export([make_receipt(id=1)]))
    app.run(*export([make_receipt(id=2)]))
    assert_rows_equal(app.enriched().select("id"), [(2,)])
    assert_rows_equal(app.promotions().select("id"), [("1",), ("2",)])


def test_consumed_files_are_deleted_when_configured(spark, tmp_path, export):
    app = application(spark, tmp_path, csv_files=3, delete_consumed=True)
    app.run(*export([make_receipt(id=i) for i in range(6)]))
    assert app.promotions().count() == 6
    assert len(read_part_files(app.folders.handover)) <= 1


def test_stream_supports_parquet_output(spark, tmp_path, export):
    app = application(spark, tmp_path, csv_files=1)
    app.run(*export([make_receipt(), make_receipt(restaurant_franchise_id=None)]))
    output_path = str(tmp_path / "parquet")
    run_promotion_stream(
        spark,
        Inbox(app.folders.handover),
        output_path,
        str(tmp_path / "progress"),
        as_parquet=True,
    )
    assert_rows_equal(
        read_promotions(spark, output_path, as_parquet=True), app.promotions().collect()
    )


def test_output_file_count_is_as_configured_or_one_per_task(spark, tmp_path, export):
    input_paths = export([make_receipt(id=i) for i in range(2500)])
    app = application(spark, tmp_path)
    app.run_batch(*input_paths)
    assert (
        len(read_part_files(app.folders.enriched)),
        len(read_part_files(app.folders.handover)),
    ) == (4, 8)

    app = application(spark, tmp_path, parquet_files=3, csv_files=None)
    app.run_batch(*input_paths)
    assert (
        len(read_part_files(app.folders.enriched)),
        len(read_part_files(app.folders.handover)),
    ) == (3, 3)


def test_large_output_is_written_without_repartitioning(
    spark, tmp_path, export, monkeypatch
):
    # Use long random receipt IDs so that row data, not footers, dominates file size, as in a large run.
    input_paths = export(
        [
            make_receipt(id=i, receipt_id=Random(i).randbytes(300).hex())
            for i in range(3200)
        ]
    )
    app = application(spark, tmp_path)
    monkeypatch.setitem(COMPACT_PARQUET_OPTIONS, "parquet.block.row.count.limit", "50")
    monkeypatch.setattr(
        type(spark.range(0)),
        "repartition",
        lambda *_: pytest.fail("the result was shuffled"),
    )
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        app.run_batch(*input_paths)
    assert (
        len(read_part_files(app.folders.enriched)),
        len(read_part_files(app.folders.handover)),
    ) == (4, 8)
    assert_rows_equal(
        read_csv(spark, app.folders.handover).select("id"), [(i,) for i in range(3200)]
    )


def test_drain_processes_and_deletes_one_file_per_batch_oldest_first(
    spark, awkward_tables
):
    batches_df = drain_promo_inbox(spark, awkward_tables)
    assert_matches_reference_sql(
        batches_df.drop("file_deleted"), "promo_inbox_batches", awkward_tables
    )
    deleted_flags = [row.file_deleted for row in sorted(batches_df.collect())]
    assert len(deleted_flags) > 4 and all(deleted_flags[:-1])


def test_compaction_reads_only_committed_rows_and_can_be_rerun(spark, tmp_path, export):
    app = application(spark, tmp_path, csv_files=2)
    input_paths = export([make_receipt(id=i) for i in range(6)])
    app.run(*input_paths)
    Path(app.folders.promotions, "part-uncommitted.csv").write_bytes(
        read_part_files(app.folders.promotions).popitem()[1]
    )

    def run_compaction():
        return compact_promotions(
            spark, app.folders.promotions, str(tmp_path / "compacted"), rows_per_file=4
        )

    assert_rows_equal(run_compaction(), [(date(2022, 7, 1), 6, 6, 1, 108.0, 2)])
    app.run(*input_paths)
    assert_rows_equal(run_compaction(), [(date(2022, 7, 1), 12, 12, 1, 216.0, 3)])


def test_compaction_preserves_all_rows(spark, awkward_tables):
    monthly_df = compact_promo_output(spark, awkward_tables)
    assert_matches_reference_sql(
        monthly_df.filter("file_count = 1").drop("file_count"),
        "promotions_per_month",
        awkward_tables,
    )


def test_unsplittable_files_are_compressed_or_row_limited(
    spark, summer_tables, plan_folders, monkeypatch
):
    monkeypatch.setattr("tillcast.streaming.promotion.ROWS_PER_CSV_FILE", 3)
    assert_rows_equal(
        receipts_to_promo_app(spark, summer_tables).drop("date"),
        [(20, 20, 20, 360.0, 360.0)] * 3,
    )
    assert is_compressed(plan_folders.handover)
    rows_per_file_df = (
        read_promotions(spark, plan_folders.promotions)
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(count for _, count in rows_per_file_df.collect()) == 3


def test_second_run_appends_to_compressed_output(spark, summer_tables, plan_folders):
    expected = [
        (date(2022, 5, 31), 0, 20, 20),
        (date(2022, 6, 30), 20, 40, 40),
        (date(2022, 7, 1), 20, 20, 20),
    ]
    assert_rows_equal(promo_app_second_run(spark, summer_tables), expected)
    assert is_compressed(plan_folders.promotions)


@pytest.mark.parametrize("line_end", ["", "\n", "\r"])
def test_drain_splits_file_across_tasks_unless_a_field_is_multiline(
    spark, tmp_path, plan_folders, line_end
):
    texts = [text for text in EDGE_CASE_TEXTS if len(text.splitlines()) == 1] + [
        f"Fish{line_end}Bar"
    ]
    receipts = [make_receipt(franchise_name=text) for text in texts * 3]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        batches_df = drain_promo_inbox(
            spark, write_tables(tmp_path, receipts=receipts, weather=[make_reading()])
        )
    assert_rows_equal(
        batches_df.drop("file_deleted"),
        [(0, "part-6.csv", len(receipts), len(receipts))],
    )
    assert_rows_equal(
        read_promotions(spark, plan_folders.promotions).select("franchise_name"),
        zip(texts * 3),
    )
    assert (len(read_part_files(plan_folders.promotions)) == 1) == bool(line_end)


def test_compaction_plan_uses_compressed_intermediate_files(
    spark, summer_tables, plan_folders
):
    monthly_df = compact_promo_output(spark, summer_tables)
    assert_rows_equal(
        monthly_df, [(date(2022, month, 1), 20, 20, 1, 360.0, 1) for month in (5, 6, 7)]
    )
    assert is_compressed(plan_folders.handover) and is_compressed(
        plan_folders.promotions
    )


def test_each_receipt_batch_joins_only_weather_for_its_dates(
    spark, summer_tables, monkeypatch
):
    joined_dates = []

    def enrich_receipts_spy(receipts, weather, rules):
        joined_dates.append(sorted(row.wthr_date for row in weather.collect()))
        return enrich_receipts(receipts, weather, rules)

    monkeypatch.setattr(
        "tillcast.plans.application.enrich_receipts", enrich_receipts_spy
    )
    assert_rows_equal(
        promo_stream_restart(spark, summer_tables).select("id"),
        [(str(i),) for i in range(60)],
    )
    assert joined_dates == [[20220531, 20220630], [20220701]]


def test_edge_case_strings_round_trip_through_compressed_stream_files(
    spark, tmp_path, plan_folders
):
    receipts = [make_receipt(franchise_name=text) for text in EDGE_CASE_TEXTS]
    promotions_df = promo_cold_drinks_stream(
        spark, write_tables(tmp_path, receipts=receipts, weather=[make_reading()])
    )
    assert_rows_equal(promotions_df.select("franchise_name"), zip(EDGE_CASE_TEXTS))
    assert is_compressed(plan_folders.handover) and is_compressed(
        plan_folders.promotions
    )
