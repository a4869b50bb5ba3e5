"""Models of a restaurant's daily orders as a function of temperature and weekday.

Both models start from one row per restaurant and day, so a window partition holds at most a year of daily rows.
"""

from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    weekday,
    when,
    zeroifnull,
)

from tillcast.functions.numbers import clamp
from tillcast.operators.order_stats import restaurant_days
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import RESTAURANT_COLUMN, RESTAURANT_DAY_KEY
from tillcast.sources.workspace import materialize

_FIT_DECIMALS = 9

_BAND_WIDTH_C = 4
_NUM_BANDS = 10
# Prior strengths as pseudo-counts: the number of orders at which the data and the prior have equal weight.
_POOLED_PRIOR_ORDERS = 200
_WEEKDAY_PRIOR_ORDERS = 20
# Prior precision (inverse variance) of a restaurant's sensitivity to the pooled temperature curve.
_SENSITIVITY_PRIOR = 2.0


def fit_temperature_regression(
    receipts: DataFrame, weather: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fit ``orders = intercept + slope * max_tmpr_c`` per restaurant by least squares, and report ``r_squared``.

    All three outputs are null if the temperature is constant. ``r_squared`` is also null if orders are constant.
    """
    temperature_varies = F.min("max_tmpr_c") < F.max("max_tmpr_c")
    orders_vary = F.min("orders") < F.max("orders")
    fit = {
        "slope": regr_slope("orders", "max_tmpr_c"),
        "intercept": regr_intercept("orders", "max_tmpr_c"),
        "r_squared": when(orders_vary, regr_r2("orders", "max_tmpr_c")),
    }
    rounded = [
        when(temperature_varies, F.round(value, _FIT_DECIMALS)).alias(name)
        for name, value in fit.items()
    ]
    return (
        restaurant_days(receipts, weather, rules)
        .groupBy(RESTAURANT_COLUMN)
        .agg(count("*").alias("day_count"), *rounded)
    )


def forecast_orders(
    receipts: DataFrame, weather: DataFrame, cutoff: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``predicted_orders`` for each restaurant day on or after ``cutoff``, training on the days before it.

    A prediction is the restaurant's mean orders times a weekday factor times a temperature factor. Both
    factors are first estimated across all restaurants, then adjusted per restaurant with shrinkage towards
    the pooled estimates. A restaurant without history gets the pooled factors and the global daily mean.
    """
    daily_orders = materialize(
        restaurant_days(receipts, weather, rules), "restaurant-days"
    )
    restaurant_window = Window.partitionBy(RESTAURANT_COLUMN)
    weekday_window = Window.partitionBy(RESTAURANT_COLUMN, "weekday")
    # `observed` is null on the days to predict, which excludes them from every sum that uses it.
    observed = col("seen")
    mean_orders = col("level")
    daily_orders = daily_orders.withColumns(
        {
            "seen": when(col("date") < lit(cutoff), col("orders")),
            "weekday": weekday("date"),
            "band": clamp(floor(col("max_tmpr_c") / _BAND_WIDTH_C), 0, _NUM_BANDS - 1),
        }
    ).withColumn("level", avg(observed).over(restaurant_window))

    # The pooled factors need one total per weekday and temperature band, so at most 70 rows are collected.
    training_groups = daily_orders.filter(observed.isNotNull()).groupBy(
        "weekday", "band"
    )
    totals = training_groups.agg(
        F.sum(observed).alias("seen"),
        F.sum(mean_orders).alias("level"),
        count("*").alias("days"),
    ).collect()
    global_mean = sum(row.seen for row in totals) / max(
        sum(row.days for row in totals), 1
    )

    def sum_training_rows(value: Column, window: Window) -> Column:
        return zeroifnull(F.sum(when(observed.isNotNull(), value)).over(window))

    pooled_weekday = _pooled_factor(totals, "weekday", 7)
    temperature_factor = _pooled_factor(totals, "band", _NUM_BANDS)
    weekday_factor = (
        sum_training_rows(observed, weekday_window)
        + pooled_weekday * _WEEKDAY_PRIOR_ORDERS
    ) / (sum_training_rows(mean_orders, weekday_window) + _WEEKDAY_PRIOR_ORDERS)
    mean_temperature_factor = coalesce(
        avg(when(observed.isNotNull(), temperature_factor)).over(restaurant_window),
        lit(1.0),
    )
    daily_orders = daily_orders.withColumns(
        {
            "base": coalesce(mean_orders, lit(global_mean)) * weekday_factor,
            "lift": temperature_factor / mean_temperature_factor - 1,
        }
    )

    baseline, lift = col("base"), col("lift")
    sensitivity = (
        sum_training_rows((observed - baseline) * lift, restaurant_window)
        + _SENSITIVITY_PRIOR
    ) / (
        sum_training_rows(baseline * lift * lift, restaurant_window)
        + _SENSITIVITY_PRIOR
    )
    predictions = daily_orders.withColumn(
        "predicted_orders", greatest(baseline * (sensitivity * lift + 1), lit(0.0))
    )
    return predictions.filter(observed.isNull()).select(
        *RESTAURANT_DAY_KEY, "max_tmpr_c", "orders", "predicted_orders"
    )


def _pooled_factor(totals: list[Row], group_column: str, num_groups: int) -> Column:
    """Return the smoothed ratio of observed to expected orders for each row's ``group_column`` value.

    Expected orders are based on the restaurants' means.
    """
    observed, expected = Counter(), Counter()
    for row in totals:
        observed[row[group_column]] += row.seen
        expected[row[group_column]] += row.level
    prior = _POOLED_PRIOR_ORDERS
    return lit(
        [
            (observed[group] + prior) / (expected[group] + prior)
            for group in range(num_groups)
        ]
    )[col(group_column)]
