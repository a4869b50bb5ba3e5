"""Compute a running maximum over a globally ordered table without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, greatest, spark_partition_id

from tillcast.joins import null_safe_join
from tillcast.sources.workspace import materialize


def with_preceding_max(
    df: DataFrame, order_cols: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the maximum ``value`` over all preceding rows when sorted by ``order_cols``.

    Rows must be unique on ``order_cols``. The table is split into range partitions of similar size. Each computes
    its own running maximum, seeded with the maximum of the preceding ranges, which needs only one row per range.
    Range boundaries are sampled, so the partitioned data is materialized before it is reused.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_cols).withColumn("range_no", spark_partition_id()),
        "ranges",
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    range_maxima = partitioned.groupBy("range_no").agg(F.max(value).alias("peak"))
    prefix_maxima = range_maxima.select(
        "range_no",
        F.max("peak").over(preceding_window.orderBy("range_no")).alias("start"),
    )

    # Hash partitioning on the range number would give some partitions several ranges and leave others empty.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local_max = F.max(value).over(
        preceding_window.partitionBy("range_no").orderBy(*order_cols)
    )
    with_local_max = partitioned.repartitionById(num_partitions, "range_no").withColumn(
        output_col, local_max
    )
    # `prefix_maxima` is safe to broadcast: it has one row per shuffle partition, regardless of table size.
    joined = null_safe_join(
        with_local_max,
        broadcast(materialize(prefix_maxima, "range-starts")),
        ["range_no"],
    )
    return joined.withColumn(output_col, greatest(output_col, "start")).drop(
        "range_no", "start"
    )
