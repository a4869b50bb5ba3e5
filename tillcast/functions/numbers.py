"""Small numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def weighted_mode(value_col: str, weight_col: str) -> Column:
    """Aggregate to the non-null ``value_col`` with the highest ``weight_col``, breaking ties by lowest value."""
    value = col(value_col)
    return min_by(value, when(value.isNotNull(), struct(-col(weight_col), value)))
