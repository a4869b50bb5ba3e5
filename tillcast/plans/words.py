"""Word count plans. The text feed is replayed as a stream, with a mid-stream stop and restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.functions.dates import format_time
from tillcast.operators.word_counts import count_document_words, detect_word_bursts
from tillcast.sources.deliveries import deliver_text
from tillcast.sources.file_streams import Inbox, watch_text
from tillcast.sources.tables import ensure_parallelism, read_table, get_table_path
from tillcast.sources.workspace import session_folder
from tillcast.streaming.base import StreamJob
from tillcast.streaming.replay import get_backlog_batch_size, replay
from tillcast.streaming.word_sketches import FrequentWords, VocabularyGrowth
from tillcast.streaming.words import (
    ArrivalWordCounts,
    FileWordCounts,
    RunningWordTotals,
    SendingWordCounts,
    SlidingTopWords,
)


def word_count_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Count words in the text feed in one-second tumbling windows by arrival time."""
    return _replay_feed(ArrivalWordCounts, spark, tables)


def word_count_text_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the text feed as one raw text file per minute and count the words in each file as it arrives."""
    work_dir = session_folder(spark, "words")
    inbox = Inbox(f"{work_dir}/inbox", get_backlog_batch_size(spark))
    job = FileWordCounts(spark, work_dir)
    file_name = format_time(col("received_at"), "yyyy-MM-dd-HHmm'.txt'")
    deliver_text(
        read_table(spark, tables, "text_lines"), file_name, "line_id", inbox.path
    )
    job.run(watch_text(spark, inbox))
    return job.result()


def word_count_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Count words in all stored documents using the same tokenization as the streaming jobs."""
    return count_document_words(
        ensure_parallelism(read_table(spark, tables, "documents"))
    )


def word_count_event_time(spark: SparkSession, tables: str) -> DataFrame:
    """Count words in one-second event-time windows, separating out lines more than ten seconds late."""
    return _replay_feed(SendingWordCounts, spark, tables)


def word_count_running_total(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain running totals per word across a stop and restart."""
    return _replay_feed(RunningWordTotals, spark, tables)


def top_words_sliding(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the ten most frequent words in one-minute windows that slide every ten seconds."""
    return _replay_feed(SlidingTopWords, spark, tables)


def trending_words(spark: SparkSession, tables: str) -> DataFrame:
    """Detect minutes in the stored feed where a word reaches five times its baseline frequency."""
    return detect_word_bursts(
        ensure_parallelism(read_table(spark, tables, "text_lines"))
    )


def approx_frequent_words(spark: SparkSession, tables: str) -> DataFrame:
    """Find words that make up at least 0.1% of the feed, using fixed-size state."""
    return _replay_feed(FrequentWords, spark, tables)


def approx_vocabulary_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate per-minute and cumulative distinct word counts for the feed."""
    return _replay_feed(VocabularyGrowth, spark, tables)


def _replay_feed(
    job_type: type[StreamJob], spark: SparkSession, tables: str
) -> DataFrame:
    return replay(
        job_type(spark, session_folder(spark, "words")),
        get_table_path(spark, tables, "text_lines"),
    )
