"""Join, grouping and union helpers that handle data skew."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
GROUPS_PER_TASK = 500_000


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality, keeping the columns of ``left`` first.

    Adaptive query execution (AQE) splits a skewed key of ``left`` across tasks only if both sides come directly
    from a shuffle. A plain equi-join to a table just grouped by the same keys reuses that partitioning,
    so the skewed key stays in one task. Null-safe keys are hashed differently, which forces another
    shuffle of the small aggregated side, so the skew join optimisation always applies.

    If null keys must not match, filter them out of ``right`` first.
    """
    aliases = {name: f"{name}_looked_up" for name in join_keys}
    join_condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`null_safe_join`, salting hot keys of ``left`` to handle skew regardless of session settings.

    A first pass counts rows per key. A key with more rows than the average partition gets one salt value per
    partition's worth of rows, and its rows in ``right`` are replicated for each salt. Hot keys cannot outnumber
    partitions, which bounds the list that is collected and broadcast. The salt is derived from a row's values
    and input partition ID, so duplicate rows are also distributed and task retries assign the same salts.
    """
    spark = left.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(
        *(col(name).cast(left.schema[name].dataType) for name in join_keys)
    )
    # The rollup's grand total has a null key and sorts first.
    key_counts = left.select(key_hash.alias("key_hash")).rollup("key_hash").count()
    top_keys = key_counts.orderBy(desc("count"), "key_hash").take(num_partitions + 1)
    salt_counts = [
        (hashed, math.ceil(count * num_partitions / top_keys[0]["count"]))
        for hashed, count in top_keys[1:]
    ]
    hot_keys = broadcast(
        create_literal_df(
            spark,
            [row for row in salt_counts if row[1] > 1],
            "key_hash long, parts int",
        )
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("key_hash", key_hash).join(
            hot_keys, "key_hash", "left"
        )
        return with_salt_counts.withColumn("salt", salt).drop("key_hash", "parts")

    num_salts = coalesce("parts", lit(1))
    salted_left = with_salt(
        left, pmod(F.hash(*left.columns, spark_partition_id()), num_salts)
    )
    replicated_right = with_salt(right, explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(
        salted_left, replicated_right, [*join_keys, "salt"], how
    ).drop("salt")


def repartition_and_group(
    df: DataFrame, group_keys: Sequence[str], max_groups: int
) -> GroupedData:
    """Group ``df`` by ``group_keys``, repartitioning so each task holds at most about ``GROUPS_PER_TASK`` groups.

    Use this for narrow rows with mostly unique keys. Map-side aggregation of such rows only consumes memory,
    and AQE sizes partitions by shuffle bytes, which greatly underestimate the size of the hash table.
    """
    num_partitions = max(
        max_groups // GROUPS_PER_TASK + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *group_keys).groupBy(*group_keys)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it requires no Python tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null.

    Grouping the result replaces a full outer join of aggregated tables with one shuffle of partial aggregates.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def broadcast_if_small(
    df: DataFrame, row_bytes: Column, max_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Measure ``df`` and hint a broadcast join if it fits in ``max_bytes``, or a sort-merge join otherwise.

    The planner estimates size from compressed files, which is unreliable for highly repetitive data.
    """
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return df.hint("broadcast" if total_bytes <= max_bytes else "merge")
