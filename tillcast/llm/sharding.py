"""Shuffle rows uniformly at random into shards whose row counts differ by at most one.

Implements the coarse-grained permutation of Gustedt (2008). The row counts sent from each input partition to each
reducer form a contingency table with fixed marginals, sampled from the hypergeometric distribution. Each partition
permutes its rows and distributes them according to its row of the table, and each reducer permutes its input. This
takes a single shuffle and needs no global sort or ranking.

A shard can span several reducers, so shard size does not limit parallelism. The table is never materialised in
full: each task derives the rows it needs from the seed. Input rows are identified by file path and row index, so
a retried task sends each row to the same reducer, even if the input splits change.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    floor,
    least,
    lit,
    row_number,
    xxhash64,
)

from tillcast.llm.columns import nest_row, unnest_row
from tillcast.llm.tasks import ship_library, get_shuffle_partitions
from tillcast.llm.texts import lengths_to_offsets
from tillcast.sources.workspace import materialize

ROWS_PER_REDUCER = 200_000

# NumPy's hypergeometric sampler only supports populations below this size.
_NUMPY_MAX_POPULATION = 10**9


def shard_rows(
    df: DataFrame, shards: int, seed: int = 0, receivers: int | None = None
) -> DataFrame:
    """Shard a DataFrame as :func:`shard_table` does, materialising it first so that row positions are stable."""
    return _shuffle_into_shards(materialize(df, "unsharded"), shards, seed, receivers)


def shard_table(
    spark: SparkSession,
    path: str,
    shards: int,
    seed: int = 0,
    receivers: int | None = None,
) -> DataFrame:
    """Assign each row of a Parquet table a ``shard`` and a ``slot`` within it, both numbered consecutively from 0.

    All permutations are equally likely. Row values are ignored, so nulls, duplicates and hot keys have no effect.
    The result is deterministic given the same files, ``seed`` and ``receivers`` (the reducer count). The latter
    defaults to the session's shuffle partition count, increased if needed so no reducer exceeds ``ROWS_PER_REDUCER``.
    """
    return _shuffle_into_shards(spark.read.parquet(path), shards, seed, receivers)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _shuffle_into_shards(
    scan_df: DataFrame, shards: int, seed: int, receivers: int | None
) -> DataFrame:
    if shards < 1:
        raise ValueError("There must be at least one shard")
    spark = scan_df.sparkSession
    metadata = scan_df.metadataColumn("_metadata")
    # Collects one row per file, comparable to the file listing Spark already holds to plan the scan.
    file_counts_df = scan_df.groupBy(metadata["file_path"].alias("path")).count()
    files = sorted(file_counts_df.select("path", xxhash64("path"), "count").collect())
    file_offsets = lengths_to_offsets([row_count for _, _, row_count in files]).tolist()
    broadcast_offsets = spark.sparkContext.broadcast(
        {path_hash: offset for (_, path_hash, _), offset in zip(files, file_offsets)}
    )
    total_rows = file_offsets[-1]
    receivers = shards * math.ceil(
        (receivers or max(get_shuffle_partitions(spark), total_rows / ROWS_PER_REDUCER))
        / shards
    )

    def route_rows(path_hashes: pa.Array, row_indices: pa.Array) -> pa.Array:
        unique_hashes, inverse = np.unique(path_hashes.to_numpy(), return_inverse=True)
        row_ids = (
            np.array(
                [broadcast_offsets.value[key] for key in unique_hashes.tolist()],
                np.int64,
            )[inverse]
            + row_indices.to_numpy()
        )
        return pa.StructArray.from_arrays(
            [row_ids, assign_reducers(row_ids, total_rows, receivers, seed)],
            ["number", "receiver"],
        )

    ship_library(spark)
    route_udf = arrow_udf(route_rows, "number long, receiver int")
    routed_df = nest_row(
        scan_df,
        address=route_udf(xxhash64(metadata["file_path"]), metadata["row_index"]),
    )
    shuffled_df = routed_df.select("row", "address.*").repartitionById(
        receivers, "receiver"
    )

    # Reducer r holds block r // shards of shard r % shards. The first `remainder` reducers get one extra row.
    base_size, remainder = divmod(total_rows, receivers)
    shard = col("receiver") % shards
    block = floor(col("receiver") / shards)
    first_slot = block * base_size + least(block, ceil((remainder - shard) / shards))
    random_order_window = Window.partitionBy("receiver").orderBy(
        xxhash64(lit(seed), "number"), "number"
    )
    return unnest_row(
        shuffled_df,
        {
            "shard": shard,
            "slot": first_slot + row_number().over(random_order_window) - 1,
        },
    )


def assign_reducers(
    row_ids: np.ndarray, total_rows: int, receivers: int, seed: int
) -> np.ndarray:
    """Return the reducer for each of ``row_ids``, splitting ``total_rows`` into as many partitions as reducers."""
    sizes = total_rows // receivers + (np.arange(receivers) < total_rows % receivers)
    offsets = lengths_to_offsets(sizes)
    partition_ids = np.searchsorted(offsets, row_ids, "right") - 1
    reducer_ids = np.empty(len(row_ids), np.int32)
    for partition_id in np.unique(partition_ids).tolist():
        assignments = np.repeat(
            np.arange(receivers),
            sample_contingency_row(sizes, sizes, partition_id, seed),
        )
        np.random.default_rng([seed, partition_id, partition_id]).shuffle(assignments)
        in_partition = partition_ids == partition_id
        reducer_ids[in_partition] = assignments[
            row_ids[in_partition] - offsets[partition_id]
        ]
    return reducer_ids


def sample_contingency_row(
    row_sums: np.ndarray, col_sums: np.ndarray, partition_id: int, seed: int
) -> np.ndarray:
    """Sample one row of a random contingency table with marginals ``row_sums`` and ``col_sums``.

    Repeatedly bisects the partition range, sampling the lower half's counts from the remaining column sums.
    Each sample is seeded by the range it splits, so all partitions get the same result for the splits they share.
    """
    low, high = 0, len(row_sums)
    while high - low > 1:
        middle = (low + high) // 2
        lower_sums = _sample_multivariate_hypergeometric(
            np.random.default_rng([seed, low, high]),
            col_sums,
            int(row_sums[low:middle].sum()),
        )
        low, high, col_sums = (
            (low, middle, lower_sums)
            if partition_id < middle
            else (middle, high, col_sums - lower_sums)
        )
    return col_sums


def _sample_multivariate_hypergeometric(
    rng: np.random.Generator, capacities: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` slots from ``capacities`` without replacement and return the count per reducer."""
    if len(capacities) == 1:
        return np.array([sample_size])
    if capacities.sum() < _NUMPY_MAX_POPULATION:
        return rng.multivariate_hypergeometric(capacities, sample_size)
    left, right = np.array_split(capacities, 2)
    left_count = _sample_large_hypergeometric(
        rng, int(left.sum()), int(right.sum()), sample_size
    )
    return np.concatenate(
        [
            _sample_multivariate_hypergeometric(rng, left, left_count),
            _sample_multivariate_hypergeometric(rng, right, sample_size - left_count),
        ]
    )


def _sample_large_hypergeometric(
    rng: np.random.Generator, num_good: int, num_bad: int, sample_size: int
) -> int:
    """Sample by inverse transform. By Hoeffding's bound, the truncated tails have total probability below 1e-21."""
    mean = sample_size * num_good // (num_good + num_bad)
    radius = 5 * math.isqrt(sample_size) + 10
    low = max(0, sample_size - num_bad, mean - radius)
    high = min(sample_size, num_good, mean + radius)
    values = np.arange(low, high, dtype=np.float64)
    ratios = (
        (num_good - values)
        * (sample_size - values)
        / ((values + 1) * (num_bad - sample_size + values + 1))
    )
    log_weights = np.concatenate([[0.0], np.cumsum(np.log(ratios))])
    weights = np.exp(log_weights - log_weights.max())
    return low + int(rng.choice(len(weights), p=weights / weights.sum()))
