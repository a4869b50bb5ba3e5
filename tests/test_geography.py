"""Check nearest-station search and warm-region detection against brute force on adversarial spatial layouts."""

from datetime import date
from random import Random

import pytest

from tests.support import (
    assert_matches_reference_sql,
    assert_rows_equal,
    make_df,
    make_reading,
    make_receipt,
    write_tables,
)
from tillcast.operators.nearest_station import join_nearest_readings
from tillcast.operators.regions import warm_regions
from tillcast.schemas import RECEIPTS, WEATHER
from tillcast.sources.tables import read_table, read_tables


@pytest.mark.parametrize("crowd", [3, 1000])
def test_finds_nearest_station_at_any_station_density(spark, tmp_path, crowd):
    rng = Random(1)

    def sample_coordinates() -> dict:
        base_lat, base_lng = rng.choice([(0, 0), (48, 11), (-20, 180), (89.95, 0)])
        spread = rng.choice([0.0002, 0.01, 0.15])
        lat = base_lat + rng.uniform(-spread, spread)
        lng = base_lng + rng.uniform(-spread, spread)
        return {"lat": round(lat, 5), "lng": round((lng + 180) % 360 - 180, 5)}

    receipts = [make_receipt(id=i, **sample_coordinates()) for i in range(400)]
    weather = [
        make_reading(avg_tmpr_c=float(rng.randrange(-5, 30)), **sample_coordinates())
        for _ in range(300)
    ]
    tables = write_tables(tmp_path, receipts=receipts, weather=weather)
    matched_df = join_nearest_readings(
        *read_tables(spark, tables, "receipts", "weather"), crowd=crowd
    )
    assert_matches_reference_sql(matched_df, "nearest_weather_match", tables)


def test_search_radius_is_inclusive_after_rounding_to_metres(spark):
    # Measured along a meridian.
    degrees_per_metre = 1 / 111_194.926_645
    receipts = [
        make_receipt(id=1, lat=10_000.49 * degrees_per_metre),
        make_receipt(id=2, lat=-10_000.51 * degrees_per_metre),
    ]
    matched_df = join_nearest_readings(
        make_df(spark, RECEIPTS, receipts),
        make_df(spark, WEATHER, [make_reading(lat=0.0)]),
    )
    assert_rows_equal(matched_df.select("id", "distance_m"), [(1, 10_000), (2, None)])


def test_warm_regions_match_reference_sql_on_random_grid(spark, tmp_path):
    rng = Random(2)
    cells = [
        (day, lat_idx, lng_idx)
        for day in (20220701, 20220702)
        for lat_idx in range(-12, 12)
        for lng_idx in range(-12, 12)
    ]
    weather = [
        (day, lat_idx / 100, lng_idx / 100, rng.choice([20.0, 25.0, 30.0]))
        for day, lat_idx, lng_idx in cells
    ]
    tables = write_tables(tmp_path, weather=weather)
    assert_matches_reference_sql(
        warm_regions(read_table(spark, tables, "weather")), "warm_regions", tables
    )


def test_long_chain_of_diagonally_adjacent_cells_forms_one_region(spark):
    readings = [
        make_reading(lat=step % 2 / 100, lng=step / 100) for step in range(1, 1501)
    ]
    regions_df = warm_regions(make_df(spark, WEATHER, readings)).drop("lat", "lng")
    assert_rows_equal(regions_df, [(date(2022, 7, 1), 0.0, 0.02, 1500)] * 1500)
