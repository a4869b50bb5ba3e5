"""Imputation of order size from total cost."""

import math
from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    get,
    lit,
    log2,
    percentile_approx,
)

from tillcast.functions.dates import midnight
from tillcast.functions.numbers import clamp
from tillcast.functions.orders import order_size
from tillcast.joins import null_safe_join
from tillcast.schemas import RESTAURANT_COLUMN
from tillcast.sources.workspace import materialize

# Costs are binned on a log scale, from a quarter of the item price to 64 times that price.
_BINS_PER_DOUBLING = 8
_MIN_BIN = -2 * _BINS_PER_DOUBLING
_MAX_BIN = 6 * _BINS_PER_DOUBLING

_MEDIAN_ACCURACY = 200
_FALLBACK_SIZE = "Small"


def impute_sizes(receipts: DataFrame, cutoff: date) -> DataFrame:
    """Return a ``predicted_size`` for every receipt that is Erroneous, undated, or dated on or after ``cutoff``.

    The remaining receipts form the training set. It provides each restaurant's median item price, which
    converts a cost into an estimated item count, and the most frequent size in each bin of that estimate.
    Refunds use their absolute cost, unseen restaurants use the typical price across restaurants, and receipts
    without a cost get the most frequent size overall.
    """
    is_training = (col("date_time") < midnight(cutoff)) & (col("items_count") > 0)
    labelled_df = receipts.withColumn("order_size", order_size())
    training_df = labelled_df.filter(is_training)
    inference_df = labelled_df.filter(~is_training.eqNullSafe(True))

    median_log2_price = percentile_approx(
        _log2_cost() - log2("items_count"), 0.5, _MEDIAN_ACCURACY
    )
    prices = materialize(
        training_df.groupBy(RESTAURANT_COLUMN).agg(
            median_log2_price.alias("log2_price")
        ),
        "item-prices",
    )
    default_log2_price = prices.agg(avg("log2_price")).first()[0] or 0.0

    log2_items = _log2_cost() - coalesce("log2_price", lit(default_log2_price))
    cost_bin = clamp(floor(log2_items * _BINS_PER_DOUBLING), _MIN_BIN, _MAX_BIN)
    # One count per bin and size, so only a few hundred rows are collected regardless of input size.
    size_counts = (
        null_safe_join(training_df, prices, [RESTAURANT_COLUMN], "left")
        .groupBy(cost_bin, "order_size")
        .count()
        .collect()
    )

    bins = range(_MIN_BIN, _MAX_BIN + 1)
    size_for_bin = get(
        lit([_most_likely_size_sql(size_counts, bin_id) for bin_id in bins]),
        (cost_bin - _MIN_BIN).cast("int"),
    )
    predicted_size = coalesce(
        size_for_bin, lit(_most_likely_size_sql(size_counts, None))
    )
    return null_safe_join(inference_df, prices, [RESTAURANT_COLUMN], "left").select(
        "id",
        "receipt_id",
        RESTAURANT_COLUMN,
        "total_cost",
        "order_size",
        predicted_size.alias("predicted_size"),
    )


def _log2_cost() -> Column:
    """Return log2 of the absolute cost, or null if the cost is null or 0."""
    return log2(F.abs("total_cost"))


def _most_likely_size_sql(size_counts: list[Row], target_bin: int | None) -> str:
    """Return the most frequent size, with counts decaying exponentially by distance from ``target_bin``.

    If ``target_bin`` is None, return the most frequent size overall.
    """
    votes = Counter()
    for bin_id, size, count in size_counts:
        if target_bin is None:
            votes[size] += count
        elif bin_id is not None:
            votes[size] += count * math.exp(-2 * abs(bin_id - target_bin))
    return max(sorted(votes), key=votes.get, default=_FALLBACK_SIZE)
