"""Parquet tables written in numbered batches and read by partition, such as a week or an ID bucket.

The directory layout is ``part=<number>/batch=<number>``. Partitioning by ``part`` first lets a job list and open only
the partitions it needs, regardless of the table's history. A batch is committed by a marker file in ``_complete``, so
all its partitions become visible atomically, and rewriting a committed batch is a no-op.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, unix_date
from pyspark.sql.types import StructType

from tillcast.schemas import LONG, build_schema
from tillcast.sources import filesystem


def week_number(date_col: Column) -> Column:
    """Return the number of whole weeks from the Unix epoch to a date or timestamp."""
    return floor(unix_date(date_col.cast("date")) / 7)


def get_latest_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each key's rows from the latest ``batch`` that contains that key."""
    with_latest_batch_df = df.withColumn(
        "newest", F.max("batch").over(Window.partitionBy(*key_cols))
    )
    return with_latest_batch_df.filter("batch = newest").drop("batch", "newest")


class PartitionedTable:
    """A table partitioned by ``part``, an integer expression that must not be null.

    Args:
        sorted_by: Columns to sort by within each file, so that filters on them can skip row groups.
        replacing: If True, a batch replaces each partition it has rows for instead of appending to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        part: Column,
        sorted_by: Sequence[str] = (),
        replacing: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.part = part
        self.sorted_by = sorted_by
        self.replacing = replacing

    def batches(self) -> list[int]:
        """Return the IDs of all committed batches."""
        return self._numbers("_complete/batch=*")

    def parts(self) -> list[int]:
        """Return all partition numbers."""
        return self._numbers("part=*")

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the partitions that ``df`` would be written to."""
        return [part for (part,) in df.select(self.part).distinct().collect()]

    def append(self, df: DataFrame) -> None:
        """Write ``df`` as a new batch, with an ID not used by any committed batch or failed attempt."""
        self.write(
            df, max([*self.batches(), *self._numbers("part=*/batch=*")], default=-1) + 1
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch, unless that batch is already committed."""
        commit_marker = f"_complete/batch={batch_id}"
        if self._numbers(commit_marker):
            return
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        rebalanced_df = df.select(*self.schema.names, self.part.alias("part")).hint(
            "rebalance", "part"
        )
        sorted_df = rebalanced_df.withColumn(
            "batch", lit(batch_id)
        ).sortWithinPartitions("part", "batch", *self.sorted_by)
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("part", "batch").parquet(self.path, compression="zstd")
        filesystem.create_file(self.spark, f"{self.path}/{commit_marker}")

    def read(
        self, partitions: Iterable[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given ``partitions`` (default: all), including the ``batch`` column.

        Args:
            before: For a stream, the exclusive upper bound on batch IDs. All earlier batches are assumed committed.
        """
        committed_batches = set(self.batches()) if before is None else range(before)
        selected_paths = {}
        for part in ["*"] if partitions is None else partitions:
            for batch_path in sorted(
                filesystem.glob(self.spark, f"{self.path}/part={part}/batch=*"),
                key=_parse_partition_number,
            ):
                if _parse_partition_number(batch_path) in committed_batches:
                    selected_paths[
                        batch_path.rpartition("/")[0] if self.replacing else batch_path
                    ] = batch_path
        reader = self.spark.read.schema(
            build_schema(self.schema, part=LONG, batch=LONG)
        )
        if not selected_paths:
            return reader.parquet().filter(lit(False)).drop("part")
        return (
            reader.option("basePath", self.path)
            .parquet(*selected_paths.values())
            .drop("part")
        )

    def _numbers(self, pattern: str) -> list[int]:
        return sorted(
            map(
                _parse_partition_number,
                filesystem.glob(self.spark, f"{self.path}/{pattern}"),
            )
        )


def _parse_partition_number(path: str) -> int:
    return int(path.rpartition("=")[2])
