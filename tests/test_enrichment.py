"""Tests for the enrichment rules, with hand-calculated expected results."""

from tests.support import (
    assert_rows_equal,
    parse_ts,
    make_df,
    make_reading,
    make_receipt,
)
from tillcast.operators.enrichment import enrich_receipts, aggregate_mean_weather
from tillcast.operators.match_audit import find_dropped_receipts
from tillcast.rules import Rules
from tillcast.schemas import ENRICHED, RECEIPTS, WEATHER

STATS_COLUMNS = (
    "Erroneous",
    "Tiny",
    "Small",
    "Medium",
    "Large",
    "most_popular_order_type",
)


def enriched(spark, receipts, weather, *rules):
    return enrich_receipts(
        make_df(spark, RECEIPTS, receipts), make_df(spark, WEATHER, weather), *rules
    )


def test_output_matches_declared_schema(spark):
    assert enriched(spark, [], []).schema.simpleString() == ENRICHED.simpleString()


def test_two_readings_in_one_grid_cell_double_rows_and_counts(spark):
    weather = [
        make_reading(),
        make_reading(lat=10.004, avg_tmpr_c=20.0),
        make_reading(avg_tmpr_c=0.0),
        make_reading(lat=10.005),
    ]
    enriched_df = enriched(spark, [make_receipt()], weather).select(
        "avg_tmpr_c", *STATS_COLUMNS
    )
    assert_rows_equal(
        enriched_df, [(28.0, 0, 0, 2, 0, 0, "Small"), (20.0, 0, 0, 2, 0, 0, "Small")]
    )


def test_daily_counts_aggregate_across_grid_cells_with_weather(spark):
    receipts = [
        make_receipt(id=1),
        make_receipt(id=2, lat=11.0, items_count=11),
        make_receipt(id=3, lat=12.0, items_count=1),
    ]
    enriched_df = enriched(
        spark, receipts, [make_reading(), make_reading(lat=11.0)]
    ).select("id", *STATS_COLUMNS)
    assert_rows_equal(
        enriched_df, [(1, 0, 0, 1, 0, 1, "Large"), (2, 0, 0, 1, 0, 1, "Large")]
    )


def test_rows_missing_restaurant_or_receipt_id_are_retained_but_not_counted(spark):
    receipts = [
        make_receipt(id=1, restaurant_franchise_id=None),
        make_receipt(id=2, restaurant_franchise_id=""),
        make_receipt(id=3, receipt_id=None),
        make_receipt(id=4, receipt_id=""),
    ]
    null_stats = (None,) * 6
    zero_stats = (0, 0, 0, 0, 0, "Erroneous")
    enriched_df = enriched(spark, receipts, [make_reading()]).select(
        "id", *STATS_COLUMNS
    )
    assert_rows_equal(
        enriched_df,
        [(1, *null_stats), (2, *null_stats), (3, *zero_stats), (4, *zero_stats)],
    )


def test_null_coordinates_do_not_match_in_join(spark):
    assert (
        enriched(spark, [make_receipt(lat=None)], [make_reading(lat=None)]).collect()
        == []
    )


def test_year_cell_size_and_minimum_temperature_are_configurable(spark):
    receipts = [
        make_receipt(id=1),
        make_receipt(id=2, date_time=parse_ts("2021-07-01 12:00"), lat=10.04),
    ]
    weather = [
        make_reading(),
        make_reading(wthr_date=20210701, avg_tmpr_c=-4.0),
        make_reading(wthr_date=20210701, avg_tmpr_c=-5.0),
    ]
    enriched_df = enriched(
        spark, receipts, weather, Rules(year=2021, decimals=1, min_temperature=-5)
    )
    assert_rows_equal(enriched_df.select("id", "lat", "avg_tmpr_c"), [(2, 10.0, -4.0)])


def test_mean_weather_includes_cold_and_duplicate_readings(spark):
    weather = [make_reading(avg_tmpr_c=value) for value in (-3.0, 6.0, 6.0, None)] + [
        make_reading(lat=5.0, avg_tmpr_c=None)
    ]
    assert_rows_equal(
        aggregate_mean_weather(make_df(spark, WEATHER, weather)),
        [(20220701, 10.0, 20.0, 3.0)],
    )


def test_dropped_receipts_report_first_applicable_reason(spark):
    receipts_by_reason = {
        "no_time": make_receipt(date_time=None, lat=None),
        "other_year": make_receipt(date_time=parse_ts("2023-01-01"), lat=None),
        "no_position": make_receipt(lng=None),
        "no_weather": make_receipt(lat=1.0),
        "no_temperature": make_receipt(lat=2.0),
        "too_cold": make_receipt(lat=3.0),
    }
    receipts = [
        make_receipt(),
        *(row | {"receipt_id": reason} for reason, row in receipts_by_reason.items()),
    ]
    weather = [
        make_reading(),
        make_reading(lat=2.0, avg_tmpr_c=None),
        make_reading(lat=3.0, avg_tmpr_c=0.0),
    ]
    dropped_df = find_dropped_receipts(
        make_df(spark, RECEIPTS, receipts), make_df(spark, WEATHER, weather)
    )
    assert_rows_equal(
        dropped_df.select("receipt_id", "reason"),
        zip(receipts_by_reason, receipts_by_reason),
    )
