"""Anomaly scoring and ranking of receipts against their restaurant's baseline.

Five features are each scored in units of standard deviations:

* ``cost``, ``items`` and ``item_price`` by a robust z-score: the distance from the restaurant's median, divided
  by its spread, on a log scale. Using quantiles prevents outliers from masking themselves.
* ``discount`` and ``hour``, which are multimodal, by how much rarer the receipt's value is than the
  restaurant's most common one.

A discount outside 0 to 1 and a positive cost with no items are invalid, so they score high regardless of frequency.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asinh,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    greatest,
    grouping,
    hour,
    lit,
    log,
    map_from_entries,
    map_values,
    octet_length,
    percentile,
    posexplode,
    rint,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillcast.functions.numbers import clamp
from tillcast.joins import broadcast_if_small, null_safe_join
from tillcast.schemas import RESTAURANT_COLUMN
from tillcast.sources.workspace import materialize

_NUMERIC_FEATURES = ("cost", "items", "item_price")
_CATEGORICAL_FEATURES = ("discount", "hour")
_FEATURES = _NUMERIC_FEATURES + _CATEGORICAL_FEATURES

# Bins are about 2% wide for numeric features and 5 percentage points wide for discounts.
_NUMERIC_BIN_WIDTH = 0.02
_DISCOUNT_BIN_WIDTH = 0.05
# A null discount or hour gets its own bin, so it is anomalous only if it is rare.
_MISSING_BIN = -2

# In a normal distribution, the outer two quantiles are two standard deviations apart.
_QUANTILES = [0.16, 0.5, 0.84]
# Even if all receipts are identical, a 5% difference counts as at most one standard deviation.
_MIN_SPREAD = 0.05 / _NUMERIC_BIN_WIDTH
_INVALID_VALUE_SCORE = 10.0
# Scores are rounded to two decimals to keep their cardinality low.
_SCORE_SCALE = 100

# Upper bounds on the in-memory size of one row of each lookup table.
_PROFILE_BYTES = 1_200
_RANK_BYTES = 64

_OUTPUT_COLUMNS = (
    "id",
    "receipt_id",
    RESTAURANT_COLUMN,
    "date_time",
    "total_cost",
    "discount",
    "items_count",
)


def score_receipts(receipts: DataFrame, prior_weight: int = 30) -> DataFrame:
    """Return every receipt with per-feature scores, a combined ``anomaly_score`` and an ``anomaly_rank``.

    ``main_reason`` is the highest-scoring feature. Rank 1 is the most anomalous, and equal scores share a rank.
    Each feature score is a weighted average of the scores against the restaurant's profile and against the pooled
    profile of all restaurants, which counts as ``prior_weight`` receipts. ``own_weight`` is the weight of the
    restaurant's profile: 0 for an unknown restaurant, approaching 1 as its receipt count grows.
    """
    binned = receipts.select(*_OUTPUT_COLUMNS, _bin_features().alias("steps"))
    profiles = materialize(_build_profiles(binned), "receipt-profiles")
    num_receipts = col("history")
    weight = zeroifnull("own_weight")
    restaurant_profiles = profiles.dropna(subset=[RESTAURANT_COLUMN]).withColumn(
        "own_weight", num_receipts / (num_receipts + prior_weight)
    )
    restaurant_profiles = broadcast_if_small(
        restaurant_profiles.drop("pooled"),
        octet_length(RESTAURANT_COLUMN) + _PROFILE_BYTES,
    )
    pooled_profile = profiles.filter("pooled").select("profile").scalar()
    joined = null_safe_join(
        binned, restaurant_profiles, [RESTAURANT_COLUMN], "left"
    ).withColumn("pool", pooled_profile)

    def blend_scores(feature: str) -> Column:
        score_fn = _robust_z_score if feature in _NUMERIC_FEATURES else _rarity_score
        return weight * zeroifnull(score_fn("profile", feature)) + (
            1 - weight
        ) * score_fn("pool", feature)

    scores = {name: blend_scores(name) for name in _FEATURES}
    for name, is_invalid in _invalid_value_conditions().items():
        scores[name] = greatest(scores[name], when(is_invalid, _INVALID_VALUE_SCORE))
    score_exprs = [score.alias(f"{name}_score") for name, score in scores.items()]
    scored = materialize(
        joined.select(*_OUTPUT_COLUMNS, weight.alias("own_weight"), *score_exprs),
        "receipt-scores",
    )
    columns = {name: col(f"{name}_score") for name in scores}
    max_score = greatest(*columns.values())
    overall_score = sqrt(sum(score * score for score in columns.values()))
    combined = scored.withColumns(
        {
            "main_reason": coalesce(
                *(when(score == max_score, name) for name, score in columns.items())
            ),
            "anomaly_score": rint(overall_score * _SCORE_SCALE) / _SCORE_SCALE,
        }
    )
    return _with_rank(combined)


def _bin_features() -> Column:
    """Return an array of a receipt's bin for each feature, in ``_FEATURES`` order."""
    cost = col("total_cost")
    items = col("items_count")
    discount = col("discount")
    # asinh acts as a log transform that also handles zero and the negative amounts of refunds.
    numeric_bins = [
        floor(asinh(amount) / _NUMERIC_BIN_WIDTH)
        for amount in (cost, items, try_divide(cost, items))
    ]
    # Out-of-range discounts are clamped into one overflow bin on each side.
    categorical_bins = [
        floor(
            clamp(discount, -_DISCOUNT_BIN_WIDTH, 1 + _DISCOUNT_BIN_WIDTH)
            / _DISCOUNT_BIN_WIDTH
            + 0.5
        ),
        hour("date_time"),
    ]
    return array(
        *numeric_bins,
        *(coalesce(bin_id, lit(_MISSING_BIN)) for bin_id in categorical_bins),
    )


def _build_profiles(binned: DataFrame) -> DataFrame:
    """Build one ``profile`` per restaurant and a ``pooled`` one, from bin counts rather than individual receipts."""
    bin_key = (RESTAURANT_COLUMN, "trait", "step")
    counts = (
        binned.select(RESTAURANT_COLUMN, posexplode("steps").alias("trait", "step"))
        .groupBy(*bin_key)
        .count()
    )
    grouped = counts.groupingSets([bin_key, ("trait", "step")], *bin_key)
    histograms = grouped.agg(
        (grouping(RESTAURANT_COLUMN) == 1).alias("pooled"), F.sum("count").alias("rows")
    )

    row_count, bin_id = col("rows"), col("step")
    is_feature = {name: col("trait") == index for index, name in enumerate(_FEATURES)}
    quantiles = [
        percentile(when(is_feature[name], bin_id), _QUANTILES, row_count).alias(name)
        for name in _NUMERIC_FEATURES
    ]
    frequencies = [
        map_from_entries(
            collect_list(when(is_feature[name], struct(bin_id, row_count)))
        ).alias(name)
        for name in _CATEGORICAL_FEATURES
    ]
    return histograms.groupBy(RESTAURANT_COLUMN, "pooled").agg(
        F.sum(when(is_feature["hour"], row_count)).alias("history"),
        struct(*quantiles, *frequencies).alias("profile"),
    )


def _feature_bin(feature: str) -> Column:
    return col("steps")[_FEATURES.index(feature)]


def _robust_z_score(profile: str, amount: str) -> Column:
    low, median, high = (
        col(f"{profile}.{amount}")[index] for index in range(len(_QUANTILES))
    )
    return zeroifnull(
        F.abs(_feature_bin(amount) - median)
        / greatest((high - low) / 2, lit(_MIN_SPREAD))
    )


def _rarity_score(profile: str, habit: str) -> Column:
    """Convert a bin's frequency relative to the most frequent bin into an equivalent z-score.

    This is the z-score at which a normal density drops to the same fraction of its peak.
    """
    bin_counts = col(f"{profile}.{habit}")
    return sqrt(
        log(
            (array_max(map_values(bin_counts)) + 1)
            / (bin_counts[_feature_bin(habit)] + 1)
        )
        * 2
    )


def _invalid_value_conditions() -> dict[str, Column]:
    return {
        "discount": ~col("discount").between(0, 1),
        "items": (col("items_count") <= 0) & (col("total_cost") > 0),
    }


def _with_rank(scored: DataFrame) -> DataFrame:
    """Add ``anomaly_rank`` from row counts per rounded score, so only that small table is sorted in a single task."""
    higher_scores = Window.orderBy(desc("anomaly_score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    counts = scored.groupBy("anomaly_score").count()
    ranks = counts.select(
        "anomaly_score",
        (zeroifnull(F.sum("count").over(higher_scores)) + 1).alias("anomaly_rank"),
    )
    return null_safe_join(
        scored,
        broadcast_if_small(materialize(ranks, "score-ranks"), lit(_RANK_BYTES)),
        ["anomaly_score"],
    )
