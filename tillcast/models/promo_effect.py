"""Estimate the promotion's effect on order volume, controlling for the temperature that triggers it.

The promotion starts at a sharp temperature threshold, whereas temperature affects demand continuously. Days just
above and just below the threshold differ mainly in the promotion, so a jump in orders there is the treatment
effect. This is a sharp regression discontinuity design (Imbens and Lemieux, 2008). For each franchise, daily
orders near the threshold are regressed on

* a promotion indicator and a temperature slope on each side of the threshold,
* annual Fourier terms for seasonality, shifted by half a year in the southern hemisphere,
* and restaurant-by-weekday fixed effects.

A triangular kernel gives more weight to days closer to the threshold. The estimate is local to the threshold;
extrapolating it to all promotion days assumes that the effect is the same in hotter weather.
"""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    cos,
    count_distinct,
    count_if,
    dayofyear,
    explode,
    expr,
    greatest,
    lit,
    nullifzero,
    sequence,
    signum,
    sin,
    trunc,
    weekday,
    when,
)

from tillcast.functions.orders import promo_applies
from tillcast.joins import null_safe_join
from tillcast.operators import placing
from tillcast.operators.receipt_quality import build_restaurant_directory
from tillcast.operators.receipt_repair import with_canonical_restaurant_id
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import (
    LOCATION_KEY,
    LOCATION_DAY_KEY,
    RESTAURANT_COLUMN,
    RESTAURANT_DAY_KEY,
)
from tillcast.sources.workspace import materialize

# The solver expects the treatment indicator first and the outcome last.
_TERMS = ("promotion", "warmth", "warmth_above", "season_sin", "season_cos", "orders")
# Minimum number of weeks on each side of the threshold for a reliable confidence interval.
_MIN_WEEKS = 5


def estimate_promotion_effects(
    receipts: DataFrame,
    weather: DataFrame,
    bandwidth_c: float = 8.0,
    confidence: float = 0.95,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per franchise with the promotion's estimated ``extra_orders_per_day`` per restaurant.

    ``ci_low`` and ``ci_high`` give the confidence interval. ``extra_orders`` and its bounds scale the estimate
    to all ``promo_days`` across the franchise's restaurants. Standard errors use a leave-one-week-out
    jackknife, because restaurants share weather and consecutive days are autocorrelated.

    ``status`` is ``few_weeks`` if one side of the threshold has too few weeks (the interval is null if it has
    only one), ``unidentified`` if the promotion cannot be separated from temperature, season and weekday (the
    estimate is null), and ``sound`` otherwise.

    Args:
        bandwidth_c: Only days within this many degrees of the threshold are compared.
    """
    panel = materialize(trading_days(receipts, weather, rules), "trading-days")
    is_promo = promo_applies("max_tmpr_c", rules)
    margin = col("max_tmpr_c") - rules.promo_temperature
    in_bandwidth = F.abs(margin) < bandwidth_c
    franchise_counts = panel.groupBy("franchise_id").agg(
        count_distinct(RESTAURANT_COLUMN).alias("restaurants"),
        count_if(is_promo).alias("promo_days"),
        count_if(in_bandwidth & ~is_promo).alias("days_just_below"),
        count_if(in_bandwidth & is_promo).alias("days_just_above"),
    )

    season_angle = dayofyear("date") * (2 * math.pi / 365.25)
    hemisphere = signum("lat")
    terms = panel.where(in_bandwidth).withColumns(
        {
            "weight": 1 - F.abs(margin) / bandwidth_c,
            "promotion": is_promo.cast("double"),
            "warmth": margin,
            "warmth_above": greatest(margin, lit(0.0)),
            "season_sin": sin(season_angle) * hemisphere,
            "season_cos": cos(season_angle) * hemisphere,
        }
    )
    effects = null_safe_join(
        franchise_counts,
        _fit_effects(_aggregate_weekly_cross_products(terms)),
        ["franchise_id"],
        "left",
    )

    effect = col("extra_orders_per_day")
    ci_half_width = col("std_error") * _student_t_quantile(
        (1 + confidence) / 2, nullifzero(col("weeks") - 1)
    )
    status = (
        when(effect.isNull(), "unidentified")
        .when(col("weeks") < _MIN_WEEKS, "few_weeks")
        .otherwise("sound")
    )
    with_ci = effects.withColumns(
        {
            "status": status,
            "ci_low": effect - ci_half_width,
            "ci_high": effect + ci_half_width,
        }
    )
    totals = {
        "extra_orders": effect,
        "extra_orders_low": col("ci_low"),
        "extra_orders_high": col("ci_high"),
    }
    return with_ci.withColumns(
        {name: per_day * col("promo_days") for name, per_day in totals.items()}
    ).drop("weeks")


def trading_days(
    receipts: DataFrame, weather: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each restaurant's distinct ``orders`` for every day with weather between its first and last sale.

    Days without sales are zero-filled, since dropping them would overstate demand in low-traffic weather.
    Franchise and grid cell come from the restaurant directory, so coordinate drift cannot match a sale to
    another cell's weather. Misspelt ids are mapped to their canonical restaurant id.
    """
    sales = with_canonical_restaurant_id(
        placing.filter_receipts_by_year(receipts, rules)
    )
    directory = build_restaurant_directory(sales, rules).dropna(subset=["franchise_id"])
    date_range = sequence(col("first_sale").cast("date"), col("last_sale").cast("date"))
    calendar = directory.select(
        "franchise_id",
        RESTAURANT_COLUMN,
        *LOCATION_KEY,
        explode(date_range).alias("date"),
    )
    with_weather = null_safe_join(
        calendar,
        placing.daily_highs(placing.filter_weather_by_year(weather, rules), rules),
        LOCATION_DAY_KEY,
    )
    orders = (
        placing.with_receipt_date(sales)
        .groupBy(*RESTAURANT_DAY_KEY)
        .agg(count_distinct("receipt_id").alias("orders"))
    )
    return null_safe_join(with_weather, orders, RESTAURANT_DAY_KEY, "left").fillna(
        {"orders": 0}
    )


def _aggregate_weekly_cross_products(terms: DataFrame) -> DataFrame:
    """Sum the weighted cross products (the sufficient statistics for least squares) per franchise and week.

    Terms are first demeaned by restaurant and weekday, which is equivalent to fitting those fixed effects.
    """
    weight = col("weight")
    fixed_effect_window = Window.partitionBy(RESTAURANT_COLUMN, "weekday")
    demeaned = terms.withColumn("weekday", weekday("date")).select(
        "franchise_id",
        trunc("date", "week").alias("week"),
        "weight",
        (col("promotion") == 1).alias("above"),
        *(
            (
                col(term)
                - F.sum(weight * col(term)).over(fixed_effect_window)
                / F.sum(weight).over(fixed_effect_window)
            ).alias(term)
            for term in _TERMS
        ),
    )
    products = ", ".join(f"sum(weight * {a} * {b})" for a in _TERMS for b in _TERMS)
    return demeaned.groupBy("franchise_id", "week").agg(
        expr(f"array({products})").alias("products"),
        bool_or("above").alias("has_above"),
        bool_or(~col("above")).alias("has_below"),
    )


def _fit_effects(weekly_products: DataFrame) -> DataFrame:
    """Estimate each franchise's effect and jackknife standard error from its weekly rows (at most 54)."""
    num_terms = len(_TERMS)

    def fit_franchise(weekly_pdf: pd.DataFrame) -> pd.DataFrame:
        weekly_grams = np.stack(weekly_pdf["products"]).reshape(
            -1, num_terms, num_terms
        )
        gram = weekly_grams.sum(axis=0)
        systems = np.concatenate([gram[None], gram - weekly_grams])
        effects = (
            np.linalg.pinv(systems[:, :-1, :-1], 1e-10, hermitian=True)
            @ systems[:, :-1, -1:]
        )[:, 0, 0]
        # The effect is only identified if the promotion is not collinear with the controls.
        control_gram = gram[1:-1, 1:-1]
        cross_products = gram[0, 1:-1]
        is_identified = (
            gram[0, 0]
            - cross_products
            @ np.linalg.pinv(control_gram, 1e-10, hermitian=True)
            @ cross_products
            > 1e-6
        )
        usable_weeks = min(weekly_pdf["has_above"].sum(), weekly_pdf["has_below"].sum())
        result = pd.DataFrame(
            {
                "franchise_id": weekly_pdf["franchise_id"].iloc[:1],
                "weeks": usable_weeks,
                "extra_orders_per_day": effects[0],
                "std_error": effects[1:].std() * np.sqrt(len(weekly_pdf) - 1),
            }
        )
        return result if is_identified else result.iloc[:0]

    schema = (
        "franchise_id string, weeks long, extra_orders_per_day double, std_error double"
    )
    return weekly_products.groupBy("franchise_id").applyInPandas(fit_franchise, schema)


def _student_t_quantile(probability: float, degrees_of_freedom: Column) -> Column:
    """Approximate a Student's t quantile using Fisher's expansion (Abramowitz and Stegun, 26.7.5)."""
    z = NormalDist().inv_cdf(probability)
    g1 = (z**3 + z) / 4
    g2 = (5 * z**5 + 16 * z**3 + 3 * z) / 96
    g3 = (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384
    return (
        z
        + (g1 + (g2 + g3 / degrees_of_freedom) / degrees_of_freedom)
        / degrees_of_freedom
    )
