"""Base classes and helpers for starting, checkpointing and stopping streaming jobs."""

import logging
import time
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillcast.session import session_settings, get_unset_defaults
from tillcast.sources import filesystem

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.02
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_stream(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query from its checkpoint.

    Args:
        every: Processing-time trigger interval, such as ``"1 second"``. If set, the query runs until
            interrupted. By default it processes all available input and then stops.
    """
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint_path).start()


def await_stream(query: StreamingQuery) -> None:
    """Wait for a streaming query to terminate. Propagates failures and always stops the query."""
    try:
        # Poll, because Ctrl-C during a blocking call would break the JVM connection instead of ending the wait.
        while query.isActive:
            time.sleep(_POLL_SECONDS)
        query.awaitTermination()
    finally:
        query.stop()


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one ``folder``.

    Rows can arrive weeks late and must still be processed, so no watermark could safely evict state. These jobs
    therefore keep state in their own Parquet tables and read back only the data that a micro-batch
    affects. This also keeps adaptive query execution enabled, which Spark disables for stateful streams.
    """

    # The required columns of each input stream.
    inputs: tuple[StructType, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    def run(self, *streams: DataFrame, every: str | None = None) -> None:
        """Process ``streams``, resuming from the checkpoint. See :func:`start_stream` for ``every``."""
        # Cap listing parallelism: paths are listed for every batch, by default with one task per path.
        listing_settings = {
            _LISTING_PARALLELISM_KEY: str(self.spark.sparkContext.defaultParallelism)
        }
        with session_settings(
            self.spark, get_unset_defaults(self.spark, listing_settings)
        ):
            await_stream(self.start(*streams, every=every))

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the job like :meth:`run`, but without blocking, so one application can run several jobs."""
        projected_streams = (
            stream.select(*schema.names)
            for stream, schema in zip(streams, self.inputs, strict=True)
        )
        writer = (
            self.prepare(*projected_streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_and_log)
        )
        return start_stream(writer, self.checkpoint, every)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``. Only filters applied here are pushed down to the source."""
        return stream

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def _apply_and_log(self, batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        self._claim_tables()
        self.apply_batch(batch_df, batch_id)
        log.info(
            "%s stored batch %d in %.1f s",
            type(self).__name__,
            batch_id,
            time.monotonic() - start_time,
        )

    def _claim_tables(self) -> None:
        """Mark this query as the owner of the tables, or fail if another query owns them.

        A new checkpoint restarts batch IDs at 0, and the tables would skip those batches as already committed.
        """
        owner_marker = f"_query-{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        existing_markers = [
            path.rpartition("/")[2]
            for path in filesystem.glob(self.spark, f"{self.folder}/_query-*")
        ]
        if not existing_markers:
            filesystem.create_file(self.spark, f"{self.folder}/{owner_marker}")
        elif existing_markers != [owner_marker]:
            raise RuntimeError(
                f"{self.folder} holds the tables of another stream; was the checkpoint lost?"
            )


def consume_batch(batch_df: DataFrame) -> None:
    """Force evaluation of a micro-batch by writing it to the ``noop`` sink.

    Spark commits the state of a replayed batch only if its rows are read, even if they were already written.
    """
    batch_df.write.format("noop").mode("append").save()


class StatefulStreamJob(StreamJob):
    """A streaming job whose ``prepare`` keeps state in Spark's state store and emits the changed rows."""

    output_mode = "update"

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the job, defaulting to off-heap RocksDB state with one state partition per core."""
        defaults = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            ),
        }
        with session_settings(self.spark, get_unset_defaults(self.spark, defaults)):
            return super().start(*streams, every=every)
