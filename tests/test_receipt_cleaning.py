"""Tests for receipt validation and repair against hand-computed results."""

from datetime import date, timedelta

from tests.support import assert_rows_equal, parse_ts, make_df, make_receipt
from tillcast.operators import feed_audit, receipt_quality, receipt_repair
from tillcast.schemas import RECEIPTS


def test_deduplication_keeps_latest_version_intact(spark):
    latest = make_receipt(id=2, city="Z", total_cost=None)
    null_id_receipt = make_receipt(receipt_id=None)
    other = null_id_receipt | {"id": 9}
    rows = [
        make_receipt(id=None),
        make_receipt(id=1),
        make_receipt(id=2, city="A"),
        latest,
        null_id_receipt,
        null_id_receipt,
        other,
    ]
    expected = [
        (*latest.values(), 4),
        (*null_id_receipt.values(), 2),
        (*other.values(), 1),
    ]
    assert_rows_equal(
        receipt_quality.get_latest_versions(make_df(spark, RECEIPTS, rows)), expected
    )


def test_restaurant_directory_takes_mode_of_each_attribute_independently(spark):
    rows = [
        make_receipt(city="B", country=None),
        make_receipt(city="A", country=None, lat=10.004),
        make_receipt(city=None, lat=3.0),
    ]
    directory_df = receipt_quality.build_restaurant_directory(
        make_df(spark, RECEIPTS, rows)
    )
    actual_df = directory_df.select(
        "city", "country", "lat", "cell_count", "receipt_rows"
    )
    assert_rows_equal(actual_df, [("A", "Norland", 10.0, 2, 3)])


def test_aliases_map_to_most_frequent_spelling_and_are_accent_sensitive(spark):
    canonical, decomposed = "Café", "CAFE\u0301 "
    rows = [
        make_receipt(restaurant_franchise_id=name)
        for name in (canonical, canonical, decomposed, "Cafe", None)
    ]
    aliases_df = receipt_repair.find_restaurant_aliases(make_df(spark, RECEIPTS, rows))
    assert_rows_equal(
        aliases_df,
        [(canonical, canonical, 2), (decomposed, canonical, 1), ("Cafe", "Cafe", 1)],
    )


def test_positions_are_repaired_only_for_restaurants_with_fixed_location(spark):
    faults = {
        "missing": (None, 20.0),
        "zero": (0.0, 0.0),
        "swapped": (20.0, 10.001),
        "drifted": (10.02, 20.0),
    }
    rows = [make_receipt(lat=10.001)] * 3 + [
        make_receipt(lat=lat, lng=lng) for lat, lng in faults.values()
    ]
    truck_rows = [
        make_receipt(restaurant_franchise_id="truck", lat=lat) for lat in (1.0, 2.0)
    ]
    repaired_df = receipt_repair.repair_positions(
        make_df(spark, RECEIPTS, rows + truck_rows)
    )
    unchanged = [(lat, 20.0, None) for lat in (10.001, 10.001, 10.001, 1.0, 2.0)]
    assert_rows_equal(
        repaired_df.select("lat", "lng", "position_fault"),
        unchanged + [(10.0, 20.0, fault) for fault in faults],
    )


def test_name_history_detects_late_rename_and_ignores_typos_and_clock_resets(spark):
    observed_names = [
        (parse_ts("2022-12-01") + timedelta(days=day), "Old" if day < 19 else "New")
        for day in range(62)
    ]
    observed_names += (
        [(parse_ts("2022-12-05"), "OLD ")] * 2
        + [(parse_ts("2000-01-01"), "New")] * 9
        + [(parse_ts("2000-01-01"), "Old")] * 10
    )
    rows = [
        make_receipt(date_time=ts, franchise_name=name) for ts, name in observed_names
    ]
    old_period = (date(2022, 12, 1), date(2022, 12, 19), 18)
    new_period = (date(2022, 12, 20), date(2023, 1, 31), 43)
    history_df = receipt_repair.build_franchise_name_history(
        make_df(spark, RECEIPTS, rows)
    )
    assert_rows_equal(
        history_df, [("F1", 1, "Old", *old_period), ("F1", 2, "New", *new_period)]
    )


def test_sequence_gaps_account_for_null_ids_and_report_unparseable_ids(spark):
    def make_ts(hour: int):
        return parse_ts(f"2022-07-01 {hour:02}:00")

    hour_by_id = {
        "A-008": 8,
        "A-009": 9,
        "A-013": 12,
        "A-015": 15,
        "B-20": 9,
        "B-21": 10,
        "no number": 7,
        "C" + "9" * 20: 7,
    }
    rows = [
        make_receipt(receipt_id=receipt_id, date_time=make_ts(hour))
        for receipt_id, hour in hour_by_id.items()
    ]
    null_id_sales = [
        ("R1", 10),
        ("R1", 10),
        ("r1 ", 13),
        ("R1", 14),
        ("R1", 16),
        ("R2", 11),
    ]
    rows += [
        make_receipt(
            receipt_id=None, restaurant_franchise_id=name, date_time=make_ts(hour)
        )
        for name, hour in null_id_sales
    ]
    gaps = [
        ("gap", "A-", 10, 12, 3, "R1", make_ts(9), make_ts(12), 1, 2),
        ("gap", "A-", 14, 14, 1, "R1", make_ts(12), make_ts(15), 1, 0),
    ]
    unparseable = [
        ("unreadable", receipt_id, None, None, None, "R1", None, make_ts(7), None, None)
        for receipt_id in list(hour_by_id)[-2:]
    ]
    assert_rows_equal(
        feed_audit.find_sequence_gaps(make_df(spark, RECEIPTS, rows)),
        gaps + unparseable,
    )


def test_clock_errors_are_counted_separately_and_do_not_affect_lateness(spark):
    timestamps = [
        parse_ts("2022-07-01 12:00") + timedelta(minutes=minute)
        for minute in range(102)
    ]
    timestamps[50] -= timedelta(minutes=40)
    timestamps[80] -= timedelta(days=3)
    timestamps[5], timestamps[25] = parse_ts("2032-01-01"), parse_ts("2000-01-01")
    rows = [make_receipt(id=i, date_time=ts) for i, ts in enumerate(timestamps)]
    lateness_df = feed_audit.measure_lateness(
        make_df(spark, RECEIPTS, [*rows, make_receipt(id=None)]), [1, 60, 10_080]
    )
    assert_rows_equal(
        lateness_df,
        [(1, 2, 0.02, 36.0, 2), (60, 1, 0.01, 18.0, 2), (10_080, 0, 0.0, 0.0, 2)],
    )
