"""Tests for reports against hand-computed results."""

from datetime import date

from tests.support import (
    assert_rows_equal,
    parse_ts,
    make_df,
    make_reading,
    make_receipt,
)
from tillcast.operators import promo_reports, sales_reports, weather_series
from tillcast.operators.corrections import compute_revenue_restatement
from tillcast.operators.word_counts import detect_word_bursts
from tillcast.schemas import RECEIPT_CORRECTIONS, RECEIPTS, TEXT_LINES, WEATHER


def july(day: int) -> date:
    return date(2022, 7, day)


def sales(spark, orders_by_day: dict[int, int], *extra_rows: dict):
    """Build a DataFrame with the given number of receipts (18.0 net each) per day of July, plus any extra rows."""
    rows = [
        make_receipt(date_time=parse_ts(f"{july(day)} 12:00"), receipt_id=f"{day}/{i}")
        for day, count in orders_by_day.items()
        for i in range(count)
    ]
    return make_df(spark, RECEIPTS, [*rows, *extra_rows])


def highs(spark, temperatures: dict[int, float]):
    rows = [
        make_reading(wthr_date=20220700 + day, avg_tmpr_c=high)
        for day, high in temperatures.items()
    ]
    return make_df(spark, WEATHER, rows)


def test_rollup_distinguishes_subtotal_from_null_city(spark):
    rollup_df = sales_reports.revenue_rollup(
        sales(spark, {1: 2}, make_receipt(city=None, discount=None))
    )
    expected = [(0, None, 3, 60.0, 36.0), (1, None, 3, 60.0, 36.0)]
    expected += [
        row
        for depth in (2, 3)
        for row in ((depth, "Port Ash", 2, 40.0, 36.0), (depth, None, 1, 20.0, None))
    ]
    assert_rows_equal(
        rollup_df.select(
            "depth", "city", "receipt_rows", "gross_revenue", "net_revenue"
        ),
        expected,
    )


def test_monthly_revenue_compares_only_with_previous_calendar_month(spark):
    extra_rows = make_receipt(date_time=parse_ts("2022-06-30")), make_receipt(
        date_time=parse_ts("2022-09-01")
    )
    monthly_df = sales_reports.compute_monthly_revenue(
        sales(spark, {1: 3}, *extra_rows)
    )
    expected = [
        (date(2022, 6, 1), 18.0, None),
        (july(1), 54.0, 3.0),
        (date(2022, 9, 1), 18.0, None),
    ]
    assert_rows_equal(
        monthly_df.select("month_start", "net_revenue", "revenue_ratio"), expected
    )


def test_rolling_window_spans_seven_calendar_days(spark):
    rolling_df = sales_reports.compute_rolling_revenue(sales(spark, {1: 1, 7: 2, 8: 4}))
    expected = [(july(1), 1, 18.0, 1), (july(7), 3, 54.0, 2), (july(8), 6, 108.0, 2)]
    assert_rows_equal(
        rolling_df.select("date", "orders_7d", "net_revenue_7d", "trading_days_7d"),
        expected,
    )


def test_outlier_days_use_same_weekday_baseline(spark):
    receipts_df = sales(spark, {1: 2, 8: 4, 15: 6, 22: 4, 29: 14, 2: 14, 9: 14})
    assert_rows_equal(
        sales_reports.find_outlier_days(receipts_df).select(
            "date", "median_orders", "score"
        ),
        [(july(29), 4.0, 5.0)],
    )
    hourly_df = sales_reports.compute_hourly_order_mix(receipts_df).select(
        "day_of_week", "small_orders", "trading_days"
    )
    assert_rows_equal(hourly_df, [(5, 30, 5), (6, 28, 2)])


def test_promo_days_are_compared_and_grouped_into_streaks(spark):
    receipts_df = sales(spark, {1: 5, 2: 7, 3: 2, 5: 9})
    weather_df = highs(spark, {1: 26.0, 2: 31.0, 3: 25.0, 4: 27.0})
    assert_rows_equal(
        promo_reports.compare_promo_days(receipts_df, weather_df),
        [("R1", 2, 1, 6.0, 2.0, 3.0)],
    )
    assert_rows_equal(
        promo_reports.get_top_restaurants(receipts_df, weather_df),
        [("Norland", "Port Ash", 1, "R1", 12, 2)],
    )
    streaks_df = promo_reports.find_promo_streaks(receipts_df, weather_df).drop(
        "lat", "lng"
    )
    assert_rows_equal(
        streaks_df, [(july(1), july(2), 2, 31.0, 12), (july(4), july(4), 1, 27.0, 0)]
    )


def test_weather_gaps_are_interpolated_and_readings_expire_after_seven_days(spark):
    weather_df = highs(spark, {1: 20.0, 4: 26.0})
    filled_df = weather_series.fill_gaps(weather_df).drop("lat", "lng")
    assert_rows_equal(
        filled_df,
        [
            (july(1), 1, 20.0),
            (july(2), 0, 22.0),
            (july(3), 0, 24.0),
            (july(4), 1, 26.0),
        ],
    )
    matched_df = weather_series.last_known_weather(
        sales(spark, {3: 1, 11: 1, 12: 1}), weather_df
    )
    expected = [(july(3), 2, False), (july(11), 7, True), (july(12), None, False)]
    assert_rows_equal(
        matched_df.select("date", "age_days", "promo_cold_drinks"), expected
    )


def test_revenue_restatement_applies_corrections_before_deduplication(spark):
    null_id_receipt = make_receipt(id=5, receipt_id=None)
    receipts = [
        make_receipt(id=1),
        make_receipt(id=2, discount=0.5),
        null_id_receipt,
        null_id_receipt,
    ]
    receipts += [
        make_receipt(id=3, receipt_id="T3"),
        make_receipt(id=4, receipt_id="T4"),
    ]
    change_metadata = {"change_id": 1, "changed_at": parse_ts("2022-07-05")}
    corrections = [
        {"id": 3, "voided": True} | change_metadata,
        make_receipt(
            id=4, receipt_id="T4", discount=0.0, voided=False, **change_metadata
        ),
    ]
    restated_df = compute_revenue_restatement(
        make_df(spark, RECEIPTS, receipts),
        make_df(spark, RECEIPT_CORRECTIONS, corrections),
    )
    assert_rows_equal(
        restated_df, [("Norland", july(1), 6, 3, 100.0, -16.0, -36.0, 48.0)]
    )


def test_detects_word_burst_in_minute_with_frequency_spike(spark):
    lines = [
        {"received_at": parse_ts(f"2022-07-01 12:0{minute}"), "line": "tea " * 10}
        for minute in range(9)
    ]
    lines.append(
        {"received_at": parse_ts("2022-07-01 12:00:59"), "line": "storm " * 10}
    )
    assert_rows_equal(
        detect_word_bursts(make_df(spark, TEXT_LINES, lines)),
        [(parse_ts("2022-07-01 12:00"), "storm", 10, 2.0, 5.0)],
    )
