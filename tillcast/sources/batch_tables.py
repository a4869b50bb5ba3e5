"""Parquet tables written incrementally in numbered batches.

Each batch is written to its own ``batch=<id>`` directory and is committed only once Spark writes the
``_SUCCESS`` marker. Partial writes are therefore invisible, and rewriting a committed batch is a no-op.
These atomic, idempotent writes give a ``foreachBatch`` sink exactly-once semantics on plain Parquet.
"""

from collections.abc import Sequence
from datetime import date
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tillcast.functions.dates import month_start
from tillcast.schemas import BOOLEAN, DATE, LONG, build_schema
from tillcast.sources import filesystem
from tillcast.sources.date_spans import DateSpans

# Batch ID for a table's initial load. It sorts before a stream's first micro-batch.
INITIAL_BATCH = -1

# Partition date for rows with a null date.
_NULL_DATE_SENTINEL = date(1970, 1, 1)


class BatchTable:
    """An append-only table containing the rows of all committed batches.

    Args:
        dated_by: A date or timestamp column. If given, batches are partitioned by its month, and
            reads can be pruned by date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        dated_by: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.dated_by = dated_by

    def batches(self, before: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order, optionally only those below ``before``."""
        return [
            batch_id
            for batch_id in self._marked(self._marker("*"))
            if before is None or batch_id < before
        ]

    def complete_among(self, batch_ids: Sequence[int]) -> list[int]:
        """Return the committed IDs in ``batch_ids``, checking their markers directly to avoid listing the table."""
        markers = ",".join(f"batch={batch_id}/_SUCCESS" for batch_id in batch_ids)
        return self._marked(f"{self.path}/{{{markers}}}") if batch_ids else []

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return bool(filesystem.glob(self.spark, self._marker(batch_id)))

    def next_batch(self) -> int:
        """Return the next batch ID for a non-streaming write."""
        return max(self.batches(), default=INITIAL_BATCH) + 1

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as a new batch."""
        self.write(df, self.next_batch())

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch, unless that batch is already committed."""
        if self.has(batch_id):
            # A stream only replays its last batch. An earlier ID means it is being reused for different data.
            if batch_id != INITIAL_BATCH and self.has(batch_id + 1):
                raise RuntimeError(
                    f"{self.path} is past batch {batch_id}; was the stream's checkpoint lost?"
                )
            return
        df = df.select(*self.schema.names)
        if self.dated_by is None:
            writer = df.write
        else:
            writer = df.withColumn(
                "month", month_start(self._filed_under())
            ).write.partitionBy("month")
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self._folder(batch_id)
        )
        filesystem.require_path(
            self.spark, self._marker(batch_id), "the marker of the batch just written"
        )

    def dates_of(self, df: DataFrame) -> DateSpans:
        """Return date ranges covering the partition dates of ``df``."""
        return DateSpans.of(df, self._filed_under())

    def scan(
        self, batch_ids: Sequence[int], dates: DateSpans | None = None
    ) -> DataFrame:
        """Read the given committed batches, including the ``batch`` column."""
        reader = self.spark.read.schema(
            build_schema(self.schema, batch=LONG, month=DATE)
        )
        if not batch_ids:
            return reader.parquet().filter(lit(False)).drop("month")
        df = reader.option("basePath", self.path).parquet(*map(self._folder, batch_ids))
        return (
            df if dates is None else df.filter(dates.any(self._filed_between))
        ).drop("month")

    def read(
        self, before: int | None = None, dates: DateSpans | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to batch IDs below ``before`` and to the given ``dates``."""
        return self.scan(self.batches(before), dates).drop("batch")

    def _filed_under(self) -> Column:
        return coalesce(self.dated_by.cast("date"), lit(_NULL_DATE_SENTINEL))

    def _filed_between(self, start_date: Column, end_date: Column) -> Column:
        """Build a date range filter that prunes partitions by month and row groups by date."""
        date_in_range = self.dated_by.cast("date").between(start_date, end_date)
        null_in_range = self.dated_by.isNull() & lit(_NULL_DATE_SENTINEL).between(
            start_date, end_date
        )
        return col("month").between(month_start(start_date), end_date) & (
            date_in_range | null_in_range
        )

    def _marked(self, pattern: str) -> list[int]:
        markers = filesystem.glob(self.spark, pattern)
        return sorted(
            int(PurePosixPath(marker).parent.name.removeprefix("batch="))
            for marker in markers
        )

    def _folder(self, batch_id: int | str) -> str:
        return f"{self.path}/batch={batch_id}"

    def _marker(self, batch_id: int | str) -> str:
        return f"{self._folder(batch_id)}/_SUCCESS"


class VersionedTable:
    """A table stored as full snapshots. Reads return the latest committed version; older ones are retained."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._versions = BatchTable(spark, path, schema)

    def publish(self, df: DataFrame) -> None:
        """Write ``df`` as the next version. It may be derived from the current version."""
        self._versions.append(df)

    def read(self) -> DataFrame:
        """Return the latest committed version, or an empty DataFrame if there is none."""
        return self._versions.scan(self._versions.batches()[-1:]).drop("batch")


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    Each batch stores only changed rows, and reads take each key from its latest batch. Every
    ``FULL_EVERY``-th batch stores a full snapshot instead, which bounds the number of batches to merge.
    Batches before the latest snapshot are never read again and may be expired.

    Args:
        dated_by: See :class:`BatchTable`. Must depend only on the key columns.
    """

    FULL_EVERY = 64

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        dated_by: Column | None = None,
    ):
        self.schema = schema
        self.key = list(key)
        self.changes = BatchTable(
            spark, path, build_schema(schema, deleted=BOOLEAN), dated_by
        )

    def upsert(
        self, df: DataFrame, batch_id: int, deleted: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have at most one row per key. Rows matching ``deleted`` delete their key."""
        is_deleted = lit(False) if deleted is None else deleted.eqNullSafe(True)
        batch_df = df.select(*self.schema.names, is_deleted.alias("deleted"))
        if self._is_full(batch_id):
            previous_df = self.changes.scan(self._needed_batches(before=batch_id))
            batch_df = self._newest(
                previous_df.unionByName(batch_df.withColumn("batch", lit(batch_id)))
            )
        self.changes.write(batch_df, batch_id)

    def read(
        self, before: int | None = None, dates: DateSpans | None = None
    ) -> DataFrame:
        """Read the merged table, optionally limited to batch IDs below ``before`` and to the given ``dates``."""
        batch_ids = self._needed_batches(before)
        changes_df = self.changes.scan(batch_ids, dates)
        current_df = (
            self._newest(changes_df)
            if len(batch_ids) > 1
            else changes_df.filter(~col("deleted"))
        )
        return current_df.select(*self.schema.names)

    def _is_full(self, batch_id: int) -> bool:
        return batch_id > 0 and batch_id % self.FULL_EVERY == 0

    def _needed_batches(self, before: int | None) -> list[int]:
        if before is not None and before > self.FULL_EVERY:
            # A stream can compute the expected ID of its latest snapshot, which avoids listing every batch.
            recent_ids = self.changes.complete_among(
                range(before - 1 - (before - 1) % self.FULL_EVERY, before)
            )
            if recent_ids and self._is_full(recent_ids[0]):
                return recent_ids
        batch_ids = self.changes.batches(before)
        snapshot_id = max(filter(self._is_full, batch_ids), default=INITIAL_BATCH)
        return [batch_id for batch_id in batch_ids if batch_id >= snapshot_id]

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        with_max_batch_df = changes_df.withColumn(
            "newest", F.max("batch").over(Window.partitionBy(*self.key))
        )
        return with_max_batch_df.filter("batch = newest AND NOT deleted")
