"""Day-ahead forecast of whether a location will exceed the promotion's temperature threshold."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, avg, col, exp, lit, rint, unix_date

from tillcast.functions.dates import to_date_key
from tillcast.functions.numbers import clamp
from tillcast.functions.orders import promo_applies
from tillcast.operators.placing import daily_highs
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import LOCATION_KEY
from tillcast.sources.workspace import materialize

# Each feature is the mean daily high over this many preceding days, minus the promotion threshold.
_LOOKBACK_DAYS = {"last_day": 1, "last_days": 3, "last_weeks": 14}
# Clip features to this margin: beyond it the outcome is near certain, and faulty readings must not skew the fit.
_MAX_MARGIN_C = 12


def forecast_promotion(
    weather: DataFrame, cutoff: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the promotion ``probability`` and actual outcome for each grid cell and date from ``cutoff`` onwards.

    Only dates with readings on both that day and the previous day are scored, using earlier readings only.
    The model is a logistic regression on recent daily highs, trained on dates before ``cutoff``.
    """
    date_key = col("wthr_date")
    lookback_start = cutoff - timedelta(days=max(_LOOKBACK_DAYS.values()))
    log_odds = _fit_log_odds(
        _build_lag_features(weather.filter(date_key < to_date_key(cutoff)), rules)
    )
    scoring_data = _build_lag_features(
        weather.filter(date_key >= to_date_key(lookback_start)), rules
    ).filter(col("date") >= cutoff)
    return scoring_data.withColumn("probability", 1 / (1 + exp(-log_odds))).drop(
        *_LOOKBACK_DAYS
    )


def _build_lag_features(weather: DataFrame, rules: Rules) -> DataFrame:
    """Build the label and lag features for each grid cell and date with readings on that day and the previous day."""
    location_window = Window.partitionBy(*LOCATION_KEY).orderBy("day_number")
    margins = {
        name: avg("max_tmpr_c").over(location_window.rangeBetween(-lookback, -1))
        - rules.promo_temperature
        for name, lookback in _LOOKBACK_DAYS.items()
    }
    daily_features = (
        daily_highs(weather, rules)
        .withColumn("day_number", unix_date("date"))
        .withColumns(margins)
    )
    return daily_features.filter(col("last_day").isNotNull()).select(
        *LOCATION_KEY,
        "date",
        (col("last_day") > 0).alias("promo_day_before"),
        promo_applies("max_tmpr_c", rules).alias("promo_cold_drinks"),
        *(
            clamp(col(name), -_MAX_MARGIN_C, _MAX_MARGIN_C).alias(name)
            for name in margins
        ),
    )


def _fit_log_odds(training_data: DataFrame) -> Column:
    """Fit the logistic regression and return its log odds as a column expression.

    Features are rounded to whole degrees and identical examples are aggregated into counts, so the solver
    iterates over at most 2 x 25^3 weighted rows regardless of input size.
    """
    feature_names = list(_LOOKBACK_DAYS)
    binned = training_data.select(
        *(rint(name).alias(name) for name in feature_names), "promo_cold_drinks"
    )
    # One synthetic example per class (warm stays warm, cool stays cool) keeps the fit defined without any history.
    pseudo_observations = training_data.sparkSession.range(
        2, numPartitions=1
    ).selectExpr(
        *(f"id * 4D - 2 AS {name}" for name in feature_names),
        "id = 1 AS promo_cold_drinks",
    )
    counts = binned.unionByName(pseudo_observations).groupBy(*binned.columns).count()
    examples = counts.select(
        array_to_vector(array(*feature_names)).alias("features"),
        col("promo_cold_drinks").cast("double").alias("label"),
        "count",
    )
    regression = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4)
    model = regression.fit(materialize(examples, "promotion-days"))
    terms = (
        col(name) * float(coefficient)
        for name, coefficient in zip(feature_names, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
