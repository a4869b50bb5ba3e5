"""Exact word counts on a stream of ``line`` records, each with a ``received_at`` timestamp.

Jobs use record timestamps rather than processing time, so results do not depend on how the stream is split
into files or micro-batches.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, floor, lit, timestamp_add

from tillcast.functions.dates import floor_time, midnight
from tillcast.joins import null_safe_join
from tillcast.operators.word_counts import (
    merge_word_counts,
    count_words,
    get_top_words,
    aggregate_word_totals,
)
from tillcast.schemas import (
    INT,
    LONG,
    RECEIVED_LINES,
    STRING,
    TEXT_LINES,
    TIMESTAMP_NTZ,
    build_schema,
)
from tillcast.sources.batch_tables import BatchTable, KeyedTable
from tillcast.sources.partitioned_tables import PartitionedTable, get_latest_per_key
from tillcast.streaming.base import StatefulStreamJob, StreamJob, consume_batch

_COUNTS_SCHEMA = build_schema(word=STRING, occurrences=LONG)
_WINDOW_COUNTS_SCHEMA = build_schema(
    build_schema(window_start=TIMESTAMP_NTZ), _COUNTS_SCHEMA
)


class ArrivalWordCounts(StreamJob):
    """Counts words in tumbling arrival-time windows of length ``seconds``."""

    inputs = (RECEIVED_LINES,)

    def __init__(self, spark: SparkSession, folder: str, seconds: int = 1):
        super().__init__(spark, folder)
        self.seconds = seconds
        self.counts = BatchTable(
            spark,
            f"{folder}/counts",
            build_schema(build_schema(batch_start=TIMESTAMP_NTZ), _COUNTS_SCHEMA),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.write(
            count_words(
                batch_df, batch_start=floor_time(col("received_at"), self.seconds)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return one row per window and word, summing counts across micro-batches."""
        return merge_word_counts(self.counts.read(), "batch_start")


class FileWordCounts(StreamJob):
    """Counts words per incoming text file."""

    inputs = (build_schema(file_name=STRING, line=STRING),)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = BatchTable(
            spark,
            f"{folder}/counts",
            build_schema(build_schema(file_name=STRING), _COUNTS_SCHEMA),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.write(count_words(batch_df, file_name=col("file_name")), batch_id)

    def result(self) -> DataFrame:
        """Return one row per file and word. Files never span micro-batches, so counts need no merging."""
        return self.counts.read()


class SendingWordCounts(StreamJob):
    """Counts words in one-second event-time windows based on ``sent_at``.

    Lines with a null event time, or received more than ``max_delay_seconds`` after it, go to ``set_aside``.
    Unlike a watermark, this check is per record and does not depend on other records or their order.
    """

    inputs = (TEXT_LINES,)

    def __init__(self, spark: SparkSession, folder: str, max_delay_seconds: int = 10):
        super().__init__(spark, folder)
        self.patience_seconds = max_delay_seconds
        self.counts = BatchTable(spark, f"{folder}/counts", _WINDOW_COUNTS_SCHEMA)
        self.set_aside = BatchTable(spark, f"{folder}/set_aside", TEXT_LINES)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        sent_at = col("sent_at")
        is_on_time = col("received_at") <= timestamp_add(
            "SECOND", lit(self.patience_seconds), sent_at
        )
        self.counts.write(
            count_words(
                batch_df.filter(is_on_time), window_start=floor_time(sent_at, 1)
            ),
            batch_id,
        )
        self.set_aside.write(batch_df.filter(sent_at.isNull() | ~is_on_time), batch_id)

    def result(self) -> DataFrame:
        """Return one row per one-second window and word."""
        return merge_word_counts(self.counts.read(), "window_start")


class RunningWordTotals(StatefulStreamJob):
    """Maintains running totals for each word over the entire stream."""

    inputs = (RECEIVED_LINES,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = build_schema(
            _COUNTS_SCHEMA,
            line_count=LONG,
            first_seen=TIMESTAMP_NTZ,
            last_seen=TIMESTAMP_NTZ,
        )
        self.table = KeyedTable(spark, f"{folder}/totals", schema, ["word"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_word_totals(stream_df)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.changes.has(batch_id):
            consume_batch(batch_df)
        else:
            self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return one row per word."""
        return self.table.read()


class SlidingTopWords(StreamJob):
    """Maintains the ``top_n`` most frequent non-empty words per sliding window of ``steps * step_seconds`` seconds.

    Counts are pre-aggregated per step (slide interval) rather than per window, and partitioned by minute. Each
    micro-batch re-ranks only the windows containing its lines, by summing their per-step counts.
    """

    inputs = (RECEIVED_LINES,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        top_n: int = 10,
        step_seconds: int = 10,
        steps: int = 6,
    ):
        super().__init__(spark, folder)
        self.places = top_n
        self.step_seconds = step_seconds
        minute_partition = floor(
            (col("step_start") - midnight(date.min)).cast("long") / 60
        )
        self.counts = PartitionedTable(
            spark,
            f"{folder}/counts",
            build_schema(_COUNTS_SCHEMA, step_start=TIMESTAMP_NTZ),
            minute_partition,
        )
        ranking_schema = build_schema(
            build_schema(window_start=TIMESTAMP_NTZ, place=INT), _COUNTS_SCHEMA
        )
        self.table = BatchTable(spark, f"{folder}/top_words", ranking_schema)
        self._offsets = [
            expr(f"INTERVAL {step * step_seconds} SECONDS") for step in range(steps)
        ]

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        step_start = floor_time(col("received_at"), self.step_seconds)
        self.counts.write(
            count_words(batch_df, step_start=step_start).filter(col("word") != ""),
            batch_id,
        )

        window_starts = explode(
            array(*(col("step") - offset for offset in self._offsets))
        ).alias("window_start")
        windows_df = (
            batch_df.select(step_start.alias("step"))
            .distinct()
            .select(window_starts)
            .distinct()
        )
        window_steps = explode(
            array(*(col("window_start") + offset for offset in self._offsets))
        )
        window_steps_df = windows_df.withColumn("step_start", window_steps)
        step_counts_df = null_safe_join(
            self.counts.read(
                self.counts.parts_of(window_steps_df), before=batch_id + 1
            ),
            window_steps_df,
            ["step_start"],
        )
        self.table.write(
            get_top_words(
                merge_word_counts(step_counts_df, "window_start"),
                "window_start",
                self.places,
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return one row per window and rank."""
        return get_latest_per_key(
            self.table.scan(self.table.batches()), ["window_start"]
        )
