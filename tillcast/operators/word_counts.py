"""Word count aggregations for lines and documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    posexplode,
    row_number,
    size,
)

from tillcast.functions.dates import floor_time
from tillcast.functions.words import split_lines, split_words
from tillcast.joins import null_safe_join
from tillcast.sources.workspace import materialize


def count_words(lines: DataFrame, **group_cols: Column) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` in the ``line`` column, optionally grouped by ``group_cols``.

    Partial aggregation runs before the shuffle, so very common words do not cause skew.
    """
    words = lines.withColumns(group_cols).select(
        *group_cols, explode(split_words(col("line"))).alias("word")
    )
    return words.groupBy(*group_cols, "word").agg(count("*").alias("occurrences"))


def count_document_words(documents: DataFrame) -> DataFrame:
    """Split ``text`` into lines and count the ``occurrences`` of each ``word`` across all documents."""
    return count_words(
        documents.select(explode(split_lines(col("text"))).alias("line"))
    )


def merge_word_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Sum partial word counts by ``group_cols`` and word."""
    return counts.groupBy(*group_cols, "word").agg(
        F.sum("occurrences").alias("occurrences")
    )


def aggregate_word_totals(lines: DataFrame) -> DataFrame:
    """Compute each word's occurrences, line count, and first and last seen times from batch or streaming lines."""
    # Append each line's distinct words to its word array to count lines without grouping by line.
    words = col("words")
    exploded = lines.select(
        "received_at", split_words(col("line")).alias("words")
    ).select(
        "received_at",
        size(words).alias("length"),
        posexplode(concat(words, array_distinct(words))).alias("index", "word"),
    )
    is_occurrence = col("index") < col("length")
    return exploded.groupBy("word").agg(
        count_if(is_occurrence).alias("occurrences"),
        count_if(~is_occurrence).alias("line_count"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def get_top_words(counts: DataFrame, group_col: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent words per group, ranked in ``place``; ties sort by word ascending.

    Spark limits each task to ``top_n`` rows per group before the shuffle.
    """
    rank = row_number().over(
        Window.partitionBy(group_col).orderBy(desc("occurrences"), "word")
    )
    return counts.select(group_col, rank.alias("place"), "word", "occurrences").filter(
        col("place") <= top_n
    )


def detect_word_bursts(
    lines: DataFrame, min_lift: int = 5, min_occurrences: int = 10
) -> DataFrame:
    """Find minutes in which a word's relative frequency is at least ``min_lift`` times its feed-wide baseline.

    Lift surfaces trending words, whereas a frequency ranking is always dominated by the same common words.
    ``expected`` is the count the word would have in that minute at its baseline rate. Counts below
    ``min_occurrences`` are ignored as noise.
    """
    counts = materialize(
        count_words(lines, minute_start=floor_time(col("received_at"), 60)),
        "word-counts",
    )
    occurrences = col("occurrences")
    total_words = counts.agg(F.sum(occurrences).cast("double")).first()[0]
    word_totals = counts.groupBy("word").agg(
        F.sum(occurrences).cast("double").alias("of_word")
    )
    minute_totals = counts.groupBy("minute_start").agg(
        F.sum(occurrences).alias("of_minute")
    )
    candidates = counts.filter((occurrences >= min_occurrences) & (col("word") != ""))
    with_expected = null_safe_join(
        null_safe_join(candidates, word_totals, ["word"]),
        minute_totals,
        ["minute_start"],
    ).select(
        "minute_start",
        "word",
        occurrences,
        (col("of_word") * col("of_minute") / total_words).alias("expected"),
    )
    return with_expected.withColumn("lift", occurrences / col("expected")).filter(
        col("lift") >= min_lift
    )
