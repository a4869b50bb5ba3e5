"""Approximate word statistics on a text stream, using sketches whose size is independent of the vocabulary."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lag,
    posexplode_outer,
    zeroifnull,
)

from tillcast.functions.dates import floor_time
from tillcast.functions.words import split_words
from tillcast.joins import null_safe_join
from tillcast.operators.estimates import distinct_sketch
from tillcast.schemas import (
    BINARY,
    LONG,
    RECEIVED_LINES,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from tillcast.sources.batch_tables import BatchTable, VersionedTable
from tillcast.streaming.base import StatefulStreamJob, StreamJob

# The error of a frequent-items sketch with capacity n is at most (this factor / n) * total occurrences.
_SKETCH_ERROR_FACTOR = 3.5


class FrequentWords(StatefulStreamJob):
    """Finds all words with a relative frequency of at least ``min_share``, and none below half that threshold.

    The state consists of one frequent-items sketch and one count. Each task builds a partial sketch, so raw
    words are not shuffled. The estimation error is at most ``min_share / 4`` of the total word count.
    """

    inputs = (RECEIVED_LINES,)
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, min_share: float = 0.001):
        super().__init__(spark, folder)
        self.share = min_share
        schema = build_schema(word=STRING, occurrences=LONG, total_words=LONG)
        self.table = VersionedTable(spark, f"{folder}/frequent_words", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        error_bound = self.share / 4
        top_k = math.ceil(2 / self.share)
        max_items_tracked = math.ceil(_SKETCH_ERROR_FACTOR / error_bound)
        top_k_df = stream_df.select(
            explode(split_words(col("line"))).alias("word")
        ).agg(
            expr(f"approx_top_k(word, {top_k}, {max_items_tracked})").alias("top"),
            count("*").alias("total_words"),
        )
        words_df = top_k_df.select(
            inline("top").alias("word", "occurrences"), "total_words"
        )
        return words_df.filter(
            col("occurrences") >= col("total_words") * (self.share - error_bound)
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.publish(batch_df)

    def result(self) -> DataFrame:
        """Return one row per frequent word, with its estimated ``occurrences`` and the exact ``total_words``."""
        return self.table.read()


class VocabularyGrowth(StreamJob):
    """Estimates distinct word counts per minute and cumulatively since the start of the stream."""

    inputs = (RECEIVED_LINES,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = build_schema(
            minute_start=TIMESTAMP_NTZ, line_count=LONG, sketch=BINARY
        )
        self.sketches = BatchTable(spark, f"{folder}/sketches", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            floor_time(col("received_at"), 60).alias("minute_start"), "line"
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        words_df = batch_df.select(
            "minute_start",
            posexplode_outer(split_words(col("line"))).alias("index", "word"),
        )
        minute_sketches_df = words_df.groupBy("minute_start").agg(
            count_if(zeroifnull("index") == 0).alias("line_count"),
            distinct_sketch(col("word")).alias("sketch"),
        )
        self.sketches.write(minute_sketches_df, batch_id)

    def result(self) -> DataFrame:
        """Return one row per minute in which lines were received.

        The cumulative HLL union is computed within each day, then across days using one sketch per day.
        """
        sketch_union = hll_union_agg("sketch")
        minute_sketches_df = (
            self.sketches.read()
            .groupBy(col("minute_start").cast("date").alias("date"), "minute_start")
            .agg(F.sum("line_count").alias("line_count"), sketch_union.alias("sketch"))
        )
        daily_sketches_df = minute_sketches_df.groupBy("date").agg(
            sketch_union.alias("sketch")
        )
        date_window = Window.orderBy("date")
        cumulative_df = daily_sketches_df.withColumn(
            "sketch", sketch_union.over(date_window)
        )
        prior_days_df = cumulative_df.select(
            "date", lag("sketch").over(date_window).alias("before")
        )
        intraday_sketch = sketch_union.over(
            Window.partitionBy("date").orderBy("minute_start")
        )
        cumulative_sketch = coalesce(
            hll_union("before", intraday_sketch), intraday_sketch
        )
        return null_safe_join(minute_sketches_df, prior_days_df, ["date"]).select(
            "minute_start",
            "line_count",
            hll_sketch_estimate("sketch").alias("distinct_words"),
            hll_sketch_estimate(cumulative_sketch).alias("distinct_words_so_far"),
        )
