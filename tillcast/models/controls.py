"""Control selection for experiments: restaurants in the same franchise whose daily orders are most correlated.

All pairs within a franchise must be compared, but they are never materialized as rows. Each franchise is split into
blocks of bounded size. Each task correlates two blocks by matrix multiplication and emits the top k per restaurant.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    dayofyear,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tillcast.functions.numbers import weighted_mode
from tillcast.joins import null_safe_join
from tillcast.operators.placing import filter_receipts_by_year
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import RESTAURANT_COLUMN
from tillcast.sources.workspace import materialize

_FRANCHISE_COLUMN = "franchise_id"


def match_controls(
    receipts: DataFrame,
    top_k: int = 3,
    min_shared_days: int = 28,
    block_size: int = 500,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each restaurant's ``top_k`` controls, ranked by the correlation of distinct daily orders in the year.

    ``place`` is the rank, starting at 1. A control must share at least ``min_shared_days`` trading days and
    correlate positively over them. Ties are broken by lowest id. A restaurant with no controls or no franchise
    gets one row with ``place`` 0.
    """
    valid_receipts = receipts.dropna(subset=[RESTAURANT_COLUMN])
    year_receipts = filter_receipts_by_year(valid_receipts, rules).dropna(
        subset=["receipt_id"]
    )
    by_day = year_receipts.groupBy(
        RESTAURANT_COLUMN, dayofyear("date_time").alias("day")
    )
    daily_orders = by_day.agg(count_distinct("receipt_id").alias("orders"))
    series = daily_orders.groupBy(RESTAURANT_COLUMN).agg(
        collect_list(struct("day", "orders")).alias("series")
    )
    franchise_counts = valid_receipts.groupBy(
        RESTAURANT_COLUMN, _FRANCHISE_COLUMN
    ).count()
    franchises = franchise_counts.groupBy(RESTAURANT_COLUMN).agg(
        weighted_mode(_FRANCHISE_COLUMN, "count").alias(_FRANCHISE_COLUMN)
    )
    restaurants = materialize(
        series.join(franchises, RESTAURANT_COLUMN), "order-series"
    )

    candidates = _find_top_controls_by_block(
        restaurants.dropna(subset=[_FRANCHISE_COLUMN]),
        top_k,
        min_shared_days,
        block_size,
    )
    rank = row_number().over(
        Window.partitionBy(RESTAURANT_COLUMN).orderBy(desc("correlation"), "control_id")
    )
    ranked = candidates.withColumn("place", rank).where(col("place") <= top_k)
    matched = restaurants.join(ranked, RESTAURANT_COLUMN, "left").fillna({"place": 0})
    return matched.select(
        RESTAURANT_COLUMN,
        "place",
        _FRANCHISE_COLUMN,
        "control_id",
        "shared_days",
        "correlation",
    )


def _find_top_controls_by_block(
    restaurants: DataFrame, top_k: int, min_shared_days: int, block_size: int
) -> DataFrame:
    def to_matrix(block: pd.DataFrame) -> np.ndarray:
        matrix = np.zeros((len(block), 366))
        for row, days, orders in zip(matrix, block["day"], block["orders"]):
            row[days - 1] = orders
        return matrix

    def correlate_blocks(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        right = right.sort_values(RESTAURANT_COLUMN)
        x = to_matrix(left)
        y = to_matrix(right).T
        left_ids = left[RESTAURANT_COLUMN].values
        right_ids = right[RESTAURANT_COLUMN].values
        # Only days on which both restaurants have orders count, so mask each sum by the other side's trading days.
        x_open, y_open = np.sign(x), np.sign(y)
        shared_days = x_open @ y_open
        sum_x = x @ y_open
        sum_y = x_open @ y
        variance_product = (shared_days * (x**2 @ y_open) - sum_x**2) * (
            shared_days * (x_open @ y**2) - sum_y**2
        )
        is_valid = (
            (shared_days >= min_shared_days)
            & (variance_product > 0)
            & (left_ids[:, None] != right_ids)
        )
        correlation = (
            (shared_days * (x @ y) - sum_x * sum_y)
            / np.sqrt(np.where(is_valid, variance_product, np.inf))
        ).round(9)
        top_indices = np.argsort(-correlation, axis=1, kind="stable")[:, :top_k]
        row, rank = np.nonzero(np.take_along_axis(correlation, top_indices, axis=1) > 0)
        pairs = row, top_indices[row, rank]
        metrics = {
            "shared_days": shared_days[pairs].astype(np.int64),
            "correlation": correlation[pairs],
        }
        return pd.DataFrame(
            {RESTAURANT_COLUMN: left_ids[row], "control_id": right_ids[pairs[1]]}
            | metrics
        )

    block_counts = restaurants.groupBy(_FRANCHISE_COLUMN).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    block_id = pmod(xxhash64(RESTAURANT_COLUMN), "blocks")
    paired_block_id = explode(sequence(lit(0), col("blocks") - 1))
    joined = null_safe_join(restaurants, block_counts, [_FRANCHISE_COLUMN])
    series_columns = (RESTAURANT_COLUMN, "series.day", "series.orders")
    sides = [
        joined.select(
            *series_columns,
            col(_FRANCHISE_COLUMN).alias("chain"),
            left_block.alias("one"),
            right_block.alias("other"),
        )
        for left_block, right_block in (
            (block_id, paired_block_id),
            (paired_block_id, block_id),
        )
    ]
    left_groups, right_groups = (
        side.toDF(*side.columns).groupBy("chain", "one", "other") for side in sides
    )
    output_schema = f"{RESTAURANT_COLUMN} string, control_id string, shared_days long, correlation double"
    return left_groups.cogroup(right_groups).applyInPandas(
        correlate_blocks, output_schema
    )
