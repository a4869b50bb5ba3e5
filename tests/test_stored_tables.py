"""Tests for persisted tables, scratch directories and table maintenance jobs."""

import re
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_rows_equal,
    parse_ts,
    make_df,
    make_reading,
    make_receipt,
)
from tillcast.jobs.maintenance import (
    OrderStatsStore,
    ReceiptHistory,
    ReceiptStore,
    backfill_month,
)
from tillcast.operators.corrections import corrected_receipts
from tillcast.operators.enrichment import enrich_receipts
from tillcast.operators.order_stats import compute_daily_order_stats
from tillcast.schemas import (
    ENRICHED,
    INT,
    RECEIPT_CORRECTIONS,
    RECEIPTS,
    STRING,
    WEATHER,
    build_schema,
)
from tillcast.sources import workspace
from tillcast.sources.batch_tables import INITIAL_BATCH, BatchTable, KeyedTable
from tillcast.sources.parquet_files import MonthlyTable
from tillcast.sources.tables import read_tables

KEY_VALUE_SCHEMA = build_schema(key=STRING, value=INT)


def make_correction(
    change_id: int, changed_at: str = "2022-07-05", voided: bool = False, **overrides
) -> dict:
    return make_receipt(
        change_id=change_id, changed_at=parse_ts(changed_at), voided=voided, **overrides
    )


def test_batch_writes_are_idempotent_and_incomplete_batches_are_ignored(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.write(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), 0)
    table.write(make_df(spark, KEY_VALUE_SCHEMA, [("cut off", 2)]), 1)
    (tmp_path / "batch=1/_SUCCESS").unlink()
    assert_rows_equal(table.read(), [("a", 1)])

    table.write(make_df(spark, KEY_VALUE_SCHEMA, [("again", 1)]), 0)
    table.write(make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]), 1)
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])
    assert_rows_equal(table.read(before=1), [("a", 1)])


def test_write_rejects_batch_id_reset_on_existing_table(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    for batch_id in (INITIAL_BATCH, 0, 1, INITIAL_BATCH, 1):
        table.write(df, batch_id)
    with pytest.raises(RuntimeError, match="checkpoint lost"):
        table.write(df, 0)


def test_append_raises_when_success_marker_is_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="marker"):
        BatchTable(
            spark, str(tmp_path / "reads [as] a pattern"), KEY_VALUE_SCHEMA
        ).append(make_df(spark, KEY_VALUE_SCHEMA, []))


def test_date_partitioned_table_scans_only_requested_dates(spark, tmp_path, capsys):
    table = BatchTable(spark, str(tmp_path), RECEIPTS, dated_by=col("date_time"))
    requested_times = [
        parse_ts("2000-01-01 09:00"),
        parse_ts("2022-07-02 23:59:59"),
        None,
    ]
    excluded_times = [
        parse_ts("2022-06-30"),
        parse_ts("2022-07-01 23:59:59"),
        parse_ts("2022-07-03"),
    ]
    table.write(
        make_df(
            spark,
            RECEIPTS,
            [make_receipt(date_time=ts) for ts in requested_times + excluded_times],
        ),
        0,
    )

    df = table.read(
        dates=table.dates_of(
            make_df(
                spark, RECEIPTS, [make_receipt(date_time=ts) for ts in requested_times]
            )
        )
    )

    assert_rows_equal(df.select("date_time"), zip(requested_times))
    df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*month.*\nPushedFilters: .*date_time",
        capsys.readouterr().out,
    )


def test_upserts_and_deletes_persist_across_full_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "FULL_EVERY", 3)
    table, expected = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]), {}
    for changes in [
        {"a": 1, "b": 1, None: 1},
        {"a": -1, "b": None},
        {"c": 3},
        {"c": -1, None: 4},
        {"a": 5},
    ]:
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, changes.items()),
            table.changes.next_batch(),
            deleted=col("value") < 0,
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value != -1
        }
        assert_rows_equal(table.read(), expected.items())
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def test_stream_reads_keyed_table_without_listing_all_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "FULL_EVERY", 3)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for batch_id, key in {0: "a", 3: "b", 5: "a", 7: "c"}.items():
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(key, batch_id)]), batch_id)
    # Batch 6 was never written, so the read has to search for the latest full snapshot.
    assert_rows_equal(table.read(before=8), [("a", 5), ("b", 3), ("c", 7)])
    monkeypatch.delattr(BatchTable, "batches")
    assert_rows_equal(table.read(before=4), [("a", 0), ("b", 3)])
    assert_rows_equal(table.read(before=6), [("a", 5), ("b", 3)])


def test_load_or_compute_reuses_only_complete_output_and_deletes_intermediates(
    spark, tmp_path
):
    incomplete_dir = tmp_path / "attempt-0"
    intermediate_files = []
    spark.range(9).write.parquet(str(incomplete_dir))
    (incomplete_dir / "_SUCCESS").unlink()

    def compute():
        df = workspace.materialize(spark.range(2), "working")
        intermediate_files.extend(Path(urlparse(file).path) for file in df.inputFiles())
        return df

    assert_rows_equal(
        workspace.load_or_compute(spark, str(tmp_path), compute), [(0,), (1,)]
    )
    assert_rows_equal(
        workspace.load_or_compute(spark, str(tmp_path), pytest.fail), [(0,), (1,)]
    )
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
    assert any(incomplete_dir.glob("*.parquet"))


def test_scratch_folder_is_under_shared_folder_and_deletes_only_its_own_files(spark):
    retained_df = workspace.materialize(spark.range(3), "kept")
    with pytest.raises(RuntimeError, match="stop"), workspace.scratch_folder(
        spark, "test"
    ) as scratch_dir:
        spark.range(1).write.mode("append").parquet(scratch_dir)
        raise RuntimeError("stop")
    assert scratch_dir.startswith(workspace.get_shared_folder(spark) + "/")
    assert not Path(scratch_dir.removeprefix("file:")).exists()
    assert retained_df.count() == 3


def test_temporary_results_are_deleted_when_their_context_exits(spark):
    def exists_on_disk(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    with workspace.temporary_results():
        with workspace.temporary_results():
            inner_df = workspace.materialize(spark.range(1), "inner")
        outer_df = workspace.materialize(spark.range(1), "outer")
        assert (exists_on_disk(inner_df), exists_on_disk(outer_df)) == (False, True)
    unscoped_df = workspace.materialize(spark.range(1), "lasting")
    assert (exists_on_disk(outer_df), exists_on_disk(unscoped_df)) == (False, True)


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.checkpoint.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        workspace.get_shared_folder(spark)


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    store = ReceiptStore(spark, str(tmp_path))
    store.start_from(
        make_df(spark, RECEIPTS, [make_receipt(id=i) for i in (1, 1, 2, 3, None)])
    )
    changes = [
        make_correction(1, id=1, total_cost=5.0),
        make_correction(2, voided=True, id=2),
        make_correction(3, id=4),
        make_correction(4, id=None),
    ]
    corrections = make_df(spark, RECEIPT_CORRECTIONS, changes)

    def fail_before_committing(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr("tillcast.sources.filesystem.create_file", fail_before_committing)
        store.merge(
            make_df(
                spark,
                RECEIPT_CORRECTIONS,
                [make_correction(8, voided=True, id=3), make_correction(9, id=None)],
            )
        )
    assert store.read().count() == 5

    expected = [
        (1, 5.0, "updated"),
        (3, 20.0, "original"),
        (4, 20.0, "inserted"),
        (None, 20.0, "original"),
    ]
    for _ in range(2):
        assert_rows_equal(
            store.merge(corrections).select("id", "total_cost", "origin"), expected
        )
    assert_rows_equal(store.quarantine().select("change_id"), [(4,)])


def test_merge_rewrites_only_affected_bucket(spark, tmp_path):
    store = ReceiptStore(spark, str(tmp_path), buckets=4)
    store.start_from(make_df(spark, RECEIPTS, [make_receipt(id=i) for i in range(50)]))
    files_before = set(store.read().inputFiles())
    files_after = set(
        store.merge(
            make_df(spark, RECEIPT_CORRECTIONS, [make_correction(1, id=7)])
        ).inputFiles()
    )
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        4,
        4,
        3,
    )


def test_history_orders_late_changes_and_ignores_duplicates(spark, tmp_path):
    history = ReceiptHistory(spark, str(tmp_path))
    history.start_from(make_df(spark, RECEIPTS, [make_receipt(), make_receipt()]))
    void_change = make_correction(1, "2022-07-09", voided=True)
    late_change = make_correction(2, "2022-07-05")
    for changes in (
        [void_change],
        [void_change, late_change, late_change, make_correction(3, id=None)],
    ):
        history.record(make_df(spark, RECEIPT_CORRECTIONS, changes))
    updated_at = parse_ts("2022-07-05")
    voided_at = parse_ts("2022-07-09")
    versions = history.read().select("version", "voided", "valid_from", "valid_to")
    assert_rows_equal(
        versions,
        [
            (0, False, None, updated_at),
            (1, False, updated_at, voided_at),
            (2, True, voided_at, None),
        ],
    )


def test_out_of_order_merge_does_not_overwrite_newer_changes(spark, tmp_path):
    store = ReceiptStore(spark, str(tmp_path))
    store.start_from(make_df(spark, RECEIPTS, [make_receipt(id=1), make_receipt(id=2)]))
    newer_changes = [
        make_correction(3, "2022-07-09", id=1, total_cost=9.0),
        make_correction(4, "2022-07-09", voided=True, id=2),
    ]
    store.merge(make_df(spark, RECEIPT_CORRECTIONS, newer_changes))
    merged = store.merge(
        make_df(
            spark,
            RECEIPT_CORRECTIONS,
            [make_correction(1, id=1, total_cost=5.0), make_correction(2, id=2)],
        )
    )
    assert_rows_equal(merged.select("id", "total_cost"), [(1, 9.0)])


def test_receipt_store_is_initialized_only_once(spark, tmp_path):
    store = ReceiptStore(spark, str(tmp_path))
    for i in (1, 2):
        store.start_from(make_df(spark, RECEIPTS, [make_receipt(id=i)]))
    assert_rows_equal(store.read().select("id"), [(1,)])


def test_stats_refresh_matches_full_recompute_and_is_idempotent(
    spark, tmp_path, awkward_tables
):
    receipts, corrections, weather = read_tables(
        spark, awkward_tables, "receipts", "receipt_corrections", "weather"
    )
    store = OrderStatsStore(spark, str(tmp_path))
    store.start_from(receipts, weather)

    assert store.refresh(receipts, corrections, weather).count() > 0
    assert store.refresh(receipts, corrections, weather).count() == 0
    assert_rows_equal(
        store.table.read(),
        compute_daily_order_stats(
            corrected_receipts(receipts, corrections), weather
        ).collect(),
    )


def test_backfill_overwrites_only_target_month_partition(spark, tmp_path):
    date_keys = {"2022-06-30": 20220630, "2022-07-01": 20220701, "2022-07-31": 20220731}
    receipts = make_df(
        spark, RECEIPTS, [make_receipt(date_time=parse_ts(day)) for day in date_keys]
    )
    table = MonthlyTable(spark, str(tmp_path), ENRICHED)
    weather = make_df(
        spark, WEATHER, [make_reading(wthr_date=day) for day in date_keys.values()]
    )
    table.replace_all(enrich_receipts(receipts, weather))
    june_mtimes = {
        file: file.stat().st_mtime_ns
        for file in (tmp_path / "month_start=2022-06-01").iterdir()
    }

    def run_backfill(*weather_dates):
        revised_weather = make_df(
            spark,
            WEATHER,
            [make_reading(wthr_date=day, avg_tmpr_c=5.0) for day in weather_dates],
        )
        backfill_month(table, date(2022, 7, 15), receipts, revised_weather)
        return table.read().select("wthr_date", "avg_tmpr_c")

    for _ in range(2):
        assert_rows_equal(
            run_backfill(20220630, 20220731), [(20220630, 28.0), (20220731, 5.0)]
        )
    assert_rows_equal(run_backfill(20220630), [(20220630, 28.0)])
    assert june_mtimes == {file: file.stat().st_mtime_ns for file in june_mtimes}


def test_backfill_uses_year_of_target_month(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path), ENRICHED)
    receipts = make_df(
        spark, RECEIPTS, [make_receipt(date_time=parse_ts("2023-12-31 23:59"))]
    )
    backfill_month(
        table,
        date(2023, 12, 1),
        receipts,
        make_df(spark, WEATHER, [make_reading(wthr_date=20231231)]),
    )
    assert_rows_equal(table.read().select("month_start"), [(date(2023, 12, 1),)])
