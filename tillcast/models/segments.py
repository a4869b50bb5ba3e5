"""Cluster restaurants into segments by their mix of order sizes.

Runs k-means on one row per restaurant. The custom implementation gives guarantees that MLlib's does not: no
cluster is empty, each centroid is exactly the mean of its members, and the result does not depend on
partitioning. Each iteration is one aggregation that returns at most one row per cluster.
"""

import logging
import math
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    expr,
    lit,
    max_by,
    when,
)

from tillcast.functions.orders import order_size_conditions
from tillcast.operators.placing import filter_receipts_by_year
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import RESTAURANT_COLUMN
from tillcast.sources.workspace import materialize

log = logging.getLogger(__name__)

Centroid = tuple[float, ...]

_SHARE_COLUMNS = {
    "Tiny": "tiny_share",
    "Small": "small_share",
    "Medium": "medium_share",
    "Large": "large_share",
}
# Floating-point tolerance: the mean of identical points can differ from them by this much.
_DISTANCE_EPSILON = 1e-12


def compute_order_mix(receipts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count each restaurant's non-Erroneous ``orders`` for the year and compute the share of each order size."""
    valid_receipts = filter_receipts_by_year(receipts, rules).dropna(
        subset=[RESTAURANT_COLUMN, "receipt_id"]
    )
    size_conditions = order_size_conditions()
    shares = [
        avg(size_conditions[size].cast("int")).alias(name)
        for size, name in _SHARE_COLUMNS.items()
    ]
    return (
        valid_receipts.filter(~size_conditions["Erroneous"])
        .groupBy(RESTAURANT_COLUMN)
        .agg(F.count("*").alias("orders"), *shares)
    )


def segment_restaurants(
    receipts: DataFrame,
    segments: int = 4,
    tolerance: float = 0.01,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each restaurant's order mix with its ``segment`` and ``distance`` to that segment's centroid.

    No other centroid is closer to a restaurant by more than ``tolerance``. Fewer segments are returned only if
    there are too few distinct mixes. Segments are numbered from 1, ordered by their lowest restaurant id.
    """
    order_mix = materialize(compute_order_mix(receipts, rules), "order-mix")
    centroids: list[Centroid] = []
    # The loop terminates because every non-final iteration reduces the total squared distance by a fixed amount.
    for iteration in count(1):
        centroids = _add_missing_centroids(order_mix, centroids, segments)
        if not centroids:
            return order_mix.withColumns({"segment": lit(1), "distance": lit(0.0)})
        assignments = order_mix.withColumn(
            "nearest", _nearest_centroid_index(centroids)
        )
        clusters = _collect_cluster_summaries(assignments)
        new_centroids = [tuple(cluster.mean) for cluster in clusters]
        max_shift = max(map(math.dist, new_centroids, centroids))
        log.info(
            "Pass %d has %d segments, whose centres moved by up to %.4f",
            iteration,
            len(new_centroids),
            max_shift,
        )
        # If all shifts are below half the tolerance, no centroid can be closer than the assigned one by the full tolerance.
        if len(new_centroids) == len(centroids) and max_shift < tolerance / 2:
            break
        centroids = new_centroids

    lowest_ids = sorted(cluster.lowest_id for cluster in clusters)
    segment_ids = lit([lowest_ids.index(cluster.lowest_id) + 1 for cluster in clusters])
    nearest = col("nearest")
    return assignments.withColumns(
        {
            "segment": segment_ids[nearest],
            "distance": _centroid_distances(new_centroids)[nearest],
        }
    ).drop("nearest")


def _centroid_distances(centroids: list[Centroid]) -> Column:
    def build_distance_sql(centroid: Centroid) -> str:
        squared_diffs = (
            f"pow({share} - {value!r}D, 2)"
            for share, value in zip(_SHARE_COLUMNS.values(), centroid)
        )
        return f"sqrt({' + '.join(squared_diffs)})"

    return expr(f"array({', '.join(map(build_distance_sql, centroids))})")


def _nearest_centroid_index(centroids: list[Centroid]) -> Column:
    distances = _centroid_distances(centroids)
    return array_position(distances, array_min(distances)) - 1


def _collect_cluster_summaries(assignments: DataFrame) -> list[Row]:
    mean = array(*map(avg, _SHARE_COLUMNS.values()))
    return sorted(
        assignments.groupBy("nearest")
        .agg(mean.alias("mean"), F.min(RESTAURANT_COLUMN).alias("lowest_id"))
        .collect()
    )


def _add_missing_centroids(
    order_mix: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Add centroids by k-means++ seeding until there are ``num_clusters`` or every distinct mix is a centroid.

    Sampling is weighted by squared distance to the nearest existing centroid. It is also weighted by order
    count, because the skewed mix of a mistyped id with a single receipt makes a poor seed.
    """
    centroids = list(centroids)
    while len(centroids) < num_clusters:
        min_distance = (
            array_min(_centroid_distances(centroids)) if centroids else lit(1.0)
        )
        uniform = (
            F.hash(RESTAURANT_COLUMN, lit(len(centroids))) + (2**31 + 0.5)
        ) / 2**32
        sampling_key = when(
            min_distance > _DISTANCE_EPSILON,
            min_distance * min_distance * col("orders") / -F.log(uniform),
        )
        sampled_mix = order_mix.agg(
            max_by(array(*_SHARE_COLUMNS.values()), sampling_key)
        ).first()[0]
        if sampled_mix is None:
            break
        centroids.append(tuple(sampled_mix))
    return centroids
