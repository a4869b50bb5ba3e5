"""Readers for the input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tillcast import schemas
from tillcast.session import session_settings
from tillcast.sources import filesystem

TABLE_SCHEMAS = {
    "receipts": schemas.RECEIPTS,
    "weather": schemas.WEATHER,
    "receipt_corrections": schemas.RECEIPT_CORRECTIONS,
    "weather_revisions": schemas.WEATHER_REVISIONS,
    "receipt_csv": schemas.FILE_LINES,
    "weather_csv": schemas.FILE_LINES,
    "text_lines": schemas.TEXT_LINES,
    "documents": schemas.DOCUMENTS,
}

_SPLITS_PER_SHARE = 16


def get_table_path(spark: SparkSession, base_path: str, name: str) -> str:
    """Return the path of the named table under ``base_path``. Raises ``FileNotFoundError`` if it is missing."""
    path = f"{base_path}/{name}.parquet"
    filesystem.require_path(spark, path, f"the table {name}")
    return path


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read a table from ``base_path`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(spark, base_path, name)
    )


def read_tables(spark: SparkSession, base_path: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``base_path``, in the order given."""
    return [read_table(spark, base_path, name) for name in names]


def ensure_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a plain scan for expensive per-row work if it would leave at least half the cores idle.

    A large table already has enough partitions and is never shuffled.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores)
        if 2 * scan.rdd.getNumPartitions() <= num_cores
        else scan
    )


@contextmanager
def in_shares(scan: DataFrame, shares: int | None) -> Iterator[DataFrame]:
    """Yield a plain scan with exactly ``shares`` balanced partitions within the block, or unchanged if None.

    Each task reads its partition directly from the files, where the data is several times smaller than in a
    shuffle. The scan is only shuffled if its input splits are too few or too skewed to coalesce evenly.
    """
    if not shares:
        yield scan
        return
    with session_settings(
        scan.sparkSession,
        {"spark.sql.files.minPartitionNum": str(_SPLITS_PER_SHARE * shares)},
    ):
        coalesced_df = scan.coalesce(shares)
        partition_sizes = [
            size
            for _, size in coalesced_df.groupBy(spark_partition_id()).count().collect()
        ]
        is_balanced = len(partition_sizes) == shares and max(
            partition_sizes
        ) * shares <= 1.5 * sum(partition_sizes)
        yield coalesced_df if is_balanced else scan.repartition(shares)
