"""Deliver rows to a watched directory as complete files with caller-defined names.

Spark writes the files to a staging directory, one task per file. They are then moved into place so that a stream
never sees a partial file. Modification times are set in file name order so that a stream reads them in that order.
"""

import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from tillcast.sources import filesystem
from tillcast.sources.csv_files import csv_writer, has_line_breaks
from tillcast.sources.workspace import COMPACT_PARQUET_OPTIONS, scratch_folder

_FILE_NAME_COLUMN = "deliver_as"


def deliver_csv(df: DataFrame, file_name: Column, folder: str) -> bool:
    """Write one CSV file per ``file_name`` value and return whether any field contains a line break.

    Rows are first written in parallel to Parquet partitioned by file name, which is more compact than a shuffle.
    Each partition is then converted to CSV by its own task, so no task writes more than one file.
    """
    spark = df.sparkSession
    with _stage_delivery(spark, folder) as staging_dir, scratch_folder(
        spark, "filed"
    ) as parquet_dir:
        df.withColumn(_FILE_NAME_COLUMN, file_name).write.mode("append").options(
            **COMPACT_PARQUET_OPTIONS
        ).partitionBy(_FILE_NAME_COLUMN).parquet(parquet_dir)

        def write_partition(path: str) -> None:
            partition_df = spark.read.schema(df.schema).parquet(path).coalesce(1)
            csv_writer(partition_df).option("maxRecordsPerFile", 0).save(
                f"{staging_dir}/{path.rpartition('/')[2]}"
            )

        with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
            partition_paths = filesystem.glob(
                spark, f"{parquet_dir}/{_FILE_NAME_COLUMN}=*"
            )
            for future in [
                pool.submit(inheritable_thread_target(spark)(write_partition), path)
                for path in partition_paths
            ]:
                future.result()
        return has_line_breaks(
            spark.read.schema(df.schema).parquet(parquet_dir).drop(_FILE_NAME_COLUMN)
        )


def deliver_text(
    lines_df: DataFrame, file_name: Column, sort_col: str, folder: str
) -> None:
    """Write the ``line`` column to one text file per ``file_name`` value, sorted by ``sort_col``."""
    sorted_df = (
        lines_df.withColumn(_FILE_NAME_COLUMN, file_name)
        .repartition(_FILE_NAME_COLUMN)
        .sortWithinPartitions(_FILE_NAME_COLUMN, sort_col)
    )
    writer = (
        sorted_df.select(_FILE_NAME_COLUMN, "line")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
    )
    with _stage_delivery(lines_df.sparkSession, folder) as staging_dir:
        writer.partitionBy(_FILE_NAME_COLUMN).text(staging_dir)


@contextmanager
def _stage_delivery(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging directory for one file per name, then move the files into ``folder`` on success."""
    fs, target_dir = filesystem.resolve_path(spark, folder)
    fs.mkdirs(target_dir)
    with scratch_folder(spark, "delivery") as staging_dir:
        yield staging_dir
        staged_files = filesystem.glob(
            spark, f"{staging_dir}/{_FILE_NAME_COLUMN}=*/part-*"
        )
        now = int(time.time())
        for mtime, path in enumerate(staged_files, now - len(staged_files)):
            _, source = filesystem.resolve_path(spark, path)
            target = (
                f"{folder}/{unquote(source.getParent().getName().partition('=')[2])}"
            )
            fs.setTimes(source, mtime * 1000, -1)
            if filesystem.glob(spark, target) or not fs.rename(
                source, filesystem.resolve_path(spark, target)[1]
            ):
                raise FileExistsError(f"Cannot deliver {target}")
