"""Single-pass approximate aggregations that shuffle mergeable sketches instead of rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from tillcast.functions.dates import month_start
from tillcast.functions.orders import net_cost, order_size
from tillcast.operators.placing import filter_receipts_by_year
from tillcast.rules import DEFAULT_RULES, Rules

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_LOG2_REGISTERS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch for ``hll_union_agg`` and related functions."""
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _LOG2_REGISTERS)


def distinct_receipts(receipts: DataFrame) -> DataFrame:
    """Estimate the distinct ``receipt_id`` count per country and month.

    Each country also gets a rollup row with a null ``month_start``, computed by merging its monthly sketches.
    """
    dated_receipts = receipts.filter(col("date_time").isNotNull())
    monthly_sketches = dated_receipts.groupBy(
        "country", month_start(col("date_time")).alias("month_start")
    ).agg(count("*").alias("rows"), distinct_sketch(col("receipt_id")).alias("sketch"))
    return monthly_sketches.groupingSets(
        [("country", "month_start"), ("country",)], "country", "month_start"
    ).agg(
        F.sum("rows").alias("receipt_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_receipts"),
    )


def estimate_net_cost_quantiles(
    receipts: DataFrame, rank_error: float = 0.001, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the p50, p90 and p99 of net cost per franchise and order size, within ``rank_error``."""
    priced_receipts = filter_receipts_by_year(receipts, rules).dropna(
        subset=["total_cost", "discount"]
    )
    aggregated = priced_receipts.groupBy(
        "franchise_id", order_size().alias("order_size")
    ).agg(
        count("*").alias("receipt_rows"),
        percentile_approx(
            net_cost(), list(_QUANTILES.values()), round(1 / rank_error)
        ).alias("quantiles"),
    )
    quantile_columns = {
        name: col("quantiles")[index] for index, name in enumerate(_QUANTILES)
    }
    return aggregated.withColumns(quantile_columns).drop("quantiles")
