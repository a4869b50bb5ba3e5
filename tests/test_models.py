"""Tests for model accuracy on held-out data and recovery of known effects from synthetic data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, explode, expr, lit, sequence, when

from tests.support import (
    assert_rows_equal,
    parse_ts,
    make_df,
    make_receipt,
    run_reference_sql,
)
from tillcast.functions.dates import to_date_key
from tillcast.models import (
    anomalies,
    controls,
    demand,
    order_size,
    promo_effect,
    promo_forecast,
    segments,
)
from tillcast.plans import models as plans
from tillcast.schemas import INT, RECEIPTS, WEATHER, build_schema
from tillcast.sources.tables import read_table, read_tables

AUGUST = date(2022, 8, 1)
OCTOBER = date(2022, 10, 1)


def mean_squared_error(pairs) -> float:
    return fmean((predicted - actual) ** 2 for predicted, actual in pairs)


def test_order_forecast_beats_restaurant_mean_baseline(spark, sample_tables):
    restaurant_days = run_reference_sql("restaurant_days", sample_tables).fetchall()
    history = defaultdict(list)
    for restaurant_id, day, _, orders in restaurant_days:
        if day < OCTOBER:
            history[restaurant_id].append(orders)
    pooled_history = [
        orders for daily_orders in history.values() for orders in daily_orders
    ]

    rows = plans.forecast_daily_orders(spark, sample_tables).collect()

    assert_rows_equal(
        [row[:4] for row in rows], [row for row in restaurant_days if row[1] >= OCTOBER]
    )
    baseline_mse = mean_squared_error(
        (fmean(history.get(row.restaurant_franchise_id, pooled_history)), row.orders)
        for row in rows
    )
    assert (
        mean_squared_error((row.predicted_orders, row.orders) for row in rows)
        < 0.95 * baseline_mse
    )


def test_order_forecast_has_no_target_leakage(spark, awkward_tables):
    receipts_df, weather_df = read_tables(spark, awkward_tables, "receipts", "weather")
    extra_df = receipts_df.filter("month(date_time) >= 8").withColumn(
        "receipt_id", concat("receipt_id", lit("+"))
    )
    original_df, perturbed_df = (
        demand.forecast_orders(df, weather_df, AUGUST)
        for df in (receipts_df, receipts_df.union(extra_df))
    )
    rows = original_df.drop("orders").collect()
    assert rows and all(0 <= row.predicted_orders < math.inf for row in rows)
    assert_rows_equal(perturbed_df.drop("orders"), rows)


def test_size_imputation_beats_majority_class_baseline(spark, sample_tables):
    receipt_sizes = (
        run_reference_sql("placed_receipts", sample_tables)
        .select("date, order_size")
        .fetchall()
    )
    train_counts = Counter(
        size
        for day, size in receipt_sizes
        if day and day < OCTOBER and size != "Erroneous"
    )

    rows = plans.impute_order_size(spark, sample_tables).collect()

    assert len(rows) == len(receipt_sizes) - train_counts.total()
    labelled_rows = [row for row in rows if row.order_size != "Erroneous"]
    baseline_accuracy = fmean(
        row.order_size == train_counts.most_common(1)[0][0] for row in labelled_rows
    )
    assert (
        fmean(row.order_size == row.predicted_size for row in labelled_rows)
        >= baseline_accuracy + 0.2
    )


def test_size_imputation_has_no_target_leakage(spark, awkward_tables):
    receipts_df = read_table(spark, awkward_tables, "receipts")
    masked_df = receipts_df.withColumn(
        "items_count", when(col("date_time").cast("date") < OCTOBER, col("items_count"))
    )
    rows = order_size.impute_sizes(receipts_df, OCTOBER).drop("order_size").collect()
    assert {row.predicted_size for row in rows} <= {"Tiny", "Small", "Medium", "Large"}
    assert_rows_equal(
        order_size.impute_sizes(masked_df, OCTOBER).drop("order_size"), rows
    )


def test_promotion_forecast_beats_persistence_baseline(spark, sample_tables):
    promo_flags = {
        (lat, lng, day): high > 25
        for day, lat, lng, high in run_reference_sql(
            "daily_highs", sample_tables
        ).fetchall()
    }
    lagged_flags = {
        (lat, lng, day + timedelta(days=1)): flag
        for (lat, lng, day), flag in promo_flags.items()
    }

    rows = plans.forecast_promo_days(spark, sample_tables).collect()

    expected = [
        (*key, lagged_flags[key], promo_flags[key])
        for key in promo_flags.keys() & lagged_flags
        if key[2] >= AUGUST
    ]
    assert_rows_equal([row[:5] for row in rows], expected)
    baseline_mse = mean_squared_error(
        (row.promo_day_before, row.promo_cold_drinks) for row in rows
    )
    assert (
        mean_squared_error((row.probability, row.promo_cold_drinks) for row in rows)
        < 0.8 * baseline_mse
    )


def test_promotion_forecast_uses_only_past_readings(spark, awkward_tables):
    weather_df = read_table(spark, awkward_tables, "weather")
    heatwave_df = weather_df.withColumn(
        "avg_tmpr_c", expr("avg_tmpr_c + if(wthr_date >= 20220801, 20, 0)")
    )
    original_df, perturbed_df = (
        promo_forecast.forecast_promotion(df, AUGUST)
        .filter(col("date") == AUGUST)
        .drop("promo_cold_drinks")
        for df in (weather_df, heatwave_df)
    )
    rows = original_df.collect()
    assert rows and all(0 <= row.probability <= 1 for row in rows)
    assert_rows_equal(perturbed_df, rows)


def test_models_predict_without_training_data(spark, awkward_tables):
    receipts_df, weather_df = read_tables(spark, awkward_tables, "receipts", "weather")
    early_cutoff = date(1990, 1, 1)
    for predictions_df in (
        demand.forecast_orders(receipts_df, weather_df, early_cutoff),
        order_size.impute_sizes(receipts_df, early_cutoff),
        promo_forecast.forecast_promotion(weather_df, early_cutoff),
    ):
        predictions = [row[-1] for row in predictions_df.collect()]
        assert predictions and None not in predictions


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_restaurants_are_assigned_to_nearest_centroid(spark, request, tables):
    rows = sorted(
        plans.order_mix_segments(spark, request.getfixturevalue(tables)).collect()
    )
    assert list(dict.fromkeys(row.segment for row in rows)) == [1, 2, 3, 4]
    centroids = {
        segment: np.mean([row[2:6] for row in rows if row.segment == segment], axis=0)
        for segment in (1, 2, 3, 4)
    }
    for row in rows:
        assert sum(row[2:6]) == pytest.approx(1)
        assert row.distance == pytest.approx(
            math.dist(row[2:6], centroids[row.segment])
        )
        assert (
            row.distance
            <= min(math.dist(row[2:6], centroid) for centroid in centroids.values())
            + 0.01
        )


def test_one_segment_per_order_mix_when_fewer_mixes_than_clusters(spark):
    item_counts = {
        "A": [1, 2, 2],
        "B": [11],
        "C": [1, 1, 2, 2, 3, 3, 0],
        "D": [0, None],
    }
    receipts = [
        make_receipt(restaurant_franchise_id=name, items_count=count)
        for name in item_counts
        for count in item_counts[name]
    ]
    segments_df = segments.segment_restaurants(make_df(spark, RECEIPTS, receipts))
    mixed_shares = (1 / 3, 2 / 3, 0.0, 0.0)
    large_only_shares = (0.0, 0.0, 0.0, 1.0)
    assert_rows_equal(
        segments_df,
        [
            ("A", 3, *mixed_shares, 1, 0.0),
            ("B", 1, *large_only_shares, 2, 0.0),
            ("C", 6, *mixed_shares, 1, 0.0),
        ],
    )


def test_injected_anomalies_rank_first_against_per_restaurant_baselines(spark):
    rng = np.random.default_rng(4)

    def make_sale(restaurant_id: str, item_price: float, start_hour: int) -> dict:
        items_count = int(rng.integers(2, 6))
        return make_receipt(
            restaurant_franchise_id=restaurant_id,
            date_time=parse_ts(f"2022-07-01 {start_hour + rng.integers(3):02}:00"),
            total_cost=items_count * item_price * rng.uniform(0.9, 1.1),
            items_count=items_count,
        )

    inliers = [make_sale("cafe", 4, 8) for _ in range(500)] + [
        make_sale("club", 90, 21) for _ in range(500)
    ]
    outliers = [
        make_sale("cafe", 90, 8) | {"receipt_id": "item_price"},
        make_sale("cafe", 4, 21) | {"receipt_id": "hour"},
        make_sale("club", 90, 21) | {"receipt_id": "discount", "discount": 0.9},
    ]
    cold_start_rows = [
        make_sale("new", 4, 8),
        make_sale(None, 4, 8) | {"total_cost": None},
    ]

    rows = anomalies.score_receipts(
        make_df(spark, RECEIPTS, inliers + outliers + cold_start_rows)
    ).collect()

    assert len(rows) == 1005
    top_anomalies = [
        (row.receipt_id, row.main_reason) for row in rows if row.anomaly_rank <= 3
    ]
    assert_rows_equal(top_anomalies, [(row["receipt_id"],) * 2 for row in outliers])
    scores = np.array([row.anomaly_score for row in rows])
    assert [row.anomaly_rank for row in rows] == [
        1 + (scores > score).sum() for score in scores
    ]


def test_invalid_values_are_anomalous_even_when_frequent(spark):
    rows = [
        make_receipt(),
        make_receipt(discount=15.0),
        make_receipt(items_count=0),
    ] * 40
    anomalies_df = anomalies.score_receipts(make_df(spark, RECEIPTS, rows)).filter(
        "anomaly_score >= 10"
    )
    reasons_df = anomalies_df.select("discount", "items_count", "main_reason")
    assert_rows_equal(reasons_df, [(15.0, 2, "discount"), (0.1, 0, "items")] * 40)


def test_promotion_effect_controls_for_temperature_season_and_weekday(spark):
    rng = np.random.default_rng(5)
    # Franchise ID -> (true promotion effect, mean temperature at its restaurants).
    franchises = {"helped": (5, 23), "unmoved": (0, 23), "arctic": (5, -10)}
    restaurant_days, weather = [], []
    for i in range(18):
        franchise_id, (effect, mean_temperature) = list(franchises.items())[i % 3]
        for offset in range(365):
            day = parse_ts("2022-01-01 12:00") + timedelta(days=offset)
            seasonality = -math.cos(offset * 2 * math.pi / 365)
            temperature = round(
                mean_temperature + 5 * seasonality + rng.normal(0, 4), 1
            )
            mean_orders = (
                20
                + i
                + 0.7 * temperature
                + 3 * seasonality
                + 6 * (day.weekday() > 4)
                + effect * (temperature > 25)
            )
            restaurant = {
                "franchise_id": franchise_id,
                "restaurant_franchise_id": f"R{i}",
                "lat": i + 1.0,
            }
            restaurant_days.append(
                make_receipt(
                    date_time=day,
                    orders=max(round(rng.normal(mean_orders, 2)), 1),
                    **restaurant,
                )
            )
            weather.append((to_date_key(day), i + 1.0, 20.0, temperature))
    receipts_df = make_df(spark, build_schema(RECEIPTS, orders=INT), restaurant_days)
    receipts_df = receipts_df.withColumn(
        "receipt_id", explode(sequence(lit(1), "orders").cast("array<string>"))
    )

    effects = promo_effect.estimate_promotion_effects(
        receipts_df, make_df(spark, WEATHER, weather)
    ).collect()

    effects_by_franchise = {row.franchise_id: row for row in effects}
    for franchise_id in ("helped", "unmoved"):
        row = effects_by_franchise[franchise_id]
        assert row.ci_low < franchises[franchise_id][0] < row.ci_high < row.ci_low + 1.5
        assert row.extra_orders == pytest.approx(
            row.extra_orders_per_day * row.promo_days
        )
    assert (
        effects_by_franchise["arctic"].promo_days,
        effects_by_franchise["arctic"].extra_orders_per_day,
    ) == (0, None)
    assert [
        effects_by_franchise[franchise_id].status for franchise_id in franchises
    ] == ["sound", "sound", "unidentified"]


def test_promotion_effect_includes_low_volume_franchise_and_does_not_count_id_aliases(
    spark,
):
    receipts_df = make_df(
        spark,
        RECEIPTS,
        [
            make_receipt(restaurant_franchise_id=name)
            for name in ("R1", "R1", "r1 ", "R2")
        ],
    )
    effects_df = promo_effect.estimate_promotion_effects(
        receipts_df, make_df(spark, WEATHER, [(20220701, 10.0, 20.0, 28.0)])
    )
    assert_rows_equal(
        effects_df.select("franchise_id", "restaurants", "promo_days", "status"),
        [("F1", 2, 2, "unidentified")],
    )


def test_anomaly_scores_decrease_smoothly_as_restaurant_history_grows(spark):
    expensive_receipts = [
        make_receipt(restaurant_franchise_id=str(count), total_cost=40.0)
        for count in range(28, 32)
        for _ in range(count)
    ]
    scored_df = anomalies.score_receipts(
        make_df(spark, RECEIPTS, expensive_receipts + [make_receipt()] * 2000)
    ).filter("total_cost = 40")
    weights, scores = np.array(
        sorted(scored_df.select("own_weight", "anomaly_score").distinct().collect())
    ).T
    assert weights == pytest.approx([count / (count + 30) for count in range(28, 32)])
    assert scores[1:] / scores[:-1] == pytest.approx([0.983] * 3, abs=0.003)


@pytest.mark.parametrize("block_size", [2, 500])
def test_controls_are_most_correlated_restaurants_in_same_franchise(spark, block_size):
    daily_orders = {
        "A": [1, 2, 3, 9],
        "B": [2, 4, 6],
        "C": [3, 4, 5],
        "D": [1, 3, 2],
        "flat": [2, 2, 2],
        "young": [1, 2],
    }
    receipts = [
        make_receipt(
            restaurant_franchise_id=name,
            date_time=parse_ts(f"2022-07-0{day}"),
            receipt_id=str(i),
        )
        | ({"franchise_id": "F2"} if name == "rival" else {})
        for name, counts in (
            daily_orders | {"rival": [1, 2, 3], "opposite": [3, 2, 1]}
        ).items()
        for day, count in enumerate(counts, 1)
        for i in [0, *range(count)]
    ]
    matched_df = controls.match_controls(
        make_df(spark, RECEIPTS, receipts), 2, min_shared_days=3, block_size=block_size
    )
    top_controls = {"A": "BC", "B": "AC", "C": "AB", "D": "AB"}
    expected = [
        (name, rank, top_controls[name][rank - 1], 3, 0.5 if name == "D" else 1.0)
        for name in top_controls
        for rank in (1, 2)
    ]
    unmatched = [
        (name, 0, None, None, None) for name in ("flat", "young", "rival", "opposite")
    ]
    assert_rows_equal(matched_df.drop("franchise_id"), expected + unmatched)
