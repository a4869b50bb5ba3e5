"""Replay stored Parquet tables through a streaming job, for backfills or testing on historical data."""

import math
import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.sources import filesystem
from tillcast.sources.file_streams import Inbox, watch_parquet
from tillcast.sources.workspace import scratch_folder
from tillcast.streaming.base import StreamJob

_FILES_PER_CORE = 64
_MAX_TRIAL_FILES = 64


def replay(job: StreamJob, *tables: str) -> DataFrame:
    """Stream all rows of ``tables`` (one path per job input) through ``job`` and return its result.

    A trial run processes the first files of each table and stops. The job then resumes from its checkpoint
    for the remaining files, so a job that cannot run or resume fails before the bulk of the backfill.
    """
    with ExitStack() as stack:
        streams_per_table = [
            stack.enter_context(_open_trial_and_full_streams(job.spark, table, schema))
            for table, schema in zip(tables, job.inputs, strict=True)
        ]
        for streams in zip(*streams_per_table):
            job.run(*streams)
    return job.result()


def get_backlog_batch_size(spark: SparkSession) -> int:
    """Return the number of files per micro-batch, sized to keep all cores busy while processing a backlog."""
    return _FILES_PER_CORE * spark.sparkContext.defaultParallelism


@contextmanager
def _open_trial_and_full_streams(
    spark: SparkSession, table: str, schema: StructType
) -> Iterator[list[DataFrame]]:
    """Yield a trial stream over the table's first files and a full stream over all of its files."""
    with _ensure_multiple_files(spark, table, schema) as folder:
        source = Inbox(folder, get_backlog_batch_size(spark))
        reader = source.reader(spark).schema(schema).option("basePath", folder)
        yield [
            reader.parquet(_build_leading_files_glob(spark, folder, schema)),
            watch_parquet(spark, source, schema),
        ]


def _build_leading_files_glob(
    spark: SparkSession, folder: str, schema: StructType
) -> str:
    """Build a glob for up to half of a table's files, matching by path since file names can repeat across partitions."""
    df = spark.read.schema(schema).parquet(folder)
    depth = filesystem.depth(spark, folder)
    num_trial_files = min(_count_input_files(df) // 2, _MAX_TRIAL_FILES)
    trial_files = (
        df.select("_metadata.file_path")
        .distinct()
        .orderBy("file_path")
        .take(num_trial_files)
    )
    relative_paths = (
        unquote(urlparse(file_uri).path).split("/", depth + 1)[-1]
        for (file_uri,) in trial_files
    )
    patterns = ",".join(re.sub(r"[][{}*,:\\]", "?", path) for path in relative_paths)
    return f"{folder}/{{{patterns}}}" if trial_files else folder


def _count_input_files(df: DataFrame) -> int:
    """Count input files using Spark's existing file listing, without copying it out of the JVM."""
    return len(df._jdf.inputFiles())


@contextmanager
def _ensure_multiple_files(
    spark: SparkSession, table: str, schema: StructType
) -> Iterator[str]:
    """Yield the table's path if it has multiple files, otherwise the path of a temporary copy split into files.

    File streams consume whole files, so a single file cannot span multiple micro-batches.
    """
    df = spark.read.schema(schema).parquet(table)
    if _count_input_files(df) > 1:
        yield table
        return
    rows_per_file = math.ceil(
        df.count() / max(spark.sparkContext.defaultParallelism, 2)
    )
    with scratch_folder(spark, "replay") as folder:
        df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
            folder
        )
        yield folder
