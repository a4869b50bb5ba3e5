"""Streaming sources that watch a directory for new Parquet, CSV or text files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillcast.sources import csv_files, filesystem

# By default, Spark silently skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Inbox:
    """A landing directory that receives fully written files.

    Attributes:
        path: The directory to watch.
        files_per_batch: Maximum number of files per micro-batch, or None for all available files.
        delete_consumed: Delete each file after its batch is committed.
        archive: Move each file under this directory after its batch is committed. Spark cleans up
            when the next batch starts, so with either option the last batch's files may remain.
        names: Glob pattern that file names must match, such as ``*.csv``.
    """

    path: str
    files_per_batch: int | None = 1
    delete_consumed: bool = False
    archive: str | None = None
    names: str = "*"

    def __post_init__(self) -> None:
        if self.delete_consumed and self.archive:
            raise ValueError("Consumed files can be deleted or archived, not both")

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader for this directory, failing fast with a clear error if it does not exist."""
        filesystem.require_path(spark, self.path, "the folder to watch")
        reader = spark.readStream.options(
            pathGlobFilter=self.names, maxFileAge=_MAX_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.delete_consumed:
            reader = reader.option("cleanSource", "delete")
        if self.archive:
            reader = reader.options(
                cleanSource="archive", sourceArchiveDir=self.archive
            )
        return reader


def watch_parquet(spark: SparkSession, inbox: Inbox, schema: StructType) -> DataFrame:
    """Stream rows from incoming Parquet files."""
    return inbox.reader(spark).schema(schema).parquet(inbox.path)


def watch_csv(
    spark: SparkSession, inbox: Inbox, schema: StructType, multiline: bool = True
) -> DataFrame:
    """Stream rows from incoming CSV files. The stream fails if a header or field does not match ``schema``.

    Args:
        multiline: Allow line breaks inside quoted fields. This makes files non-splittable.
    """
    reader = inbox.reader(spark).options(
        **csv_files.READ_OPTIONS, multiLine=multiline, mode="FAILFAST"
    )
    return reader.schema(schema).csv(inbox.path)


def watch_text(spark: SparkSession, inbox: Inbox) -> DataFrame:
    """Stream each ``line`` of incoming text files with its ``file_name``.

    ``received_at`` is the file's modification time in the session time zone, so all lines of a file share it.
    """
    received_at = (
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at")
    )
    return (
        inbox.reader(spark)
        .text(inbox.path)
        .select(received_at, col("value").alias("line"), "_metadata.file_name")
    )
