"""Convert between raw text files and numbered lines (``file_name``, ``line_no``, ``line``).

``file_name`` is the path relative to the input directory, so senders with separate subdirectories can use
the same base name. Empty files produce no rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    substring_index,
    unhex,
    url_decode,
    when,
)

from tillcast.joins import broadcast_if_small, null_safe_join
from tillcast.schemas import LONG, STRING, build_schema
from tillcast.sources import filesystem
from tillcast.sources.file_streams import Inbox
from tillcast.sources.workspace import materialize

# Raw lines before numbering, each with the byte offset of the file block it was read from.
BLOCK_LINES = build_schema(file_name=STRING, block_start=LONG, line=STRING)
_BLOCK_KEY = ("file_name", "block_start")
_BLOCK_OVERHEAD_BYTES = 64

# Spark generates its own output file names, so `write_dropped_files` encodes the intended name in the
# partition directory: `sent_as=x<hex-encoded name>`, which is safe on any file system.
_NAME_PARTITION_COLUMN = "sent_as"
_NAME_PREFIX = "x"


def read_dropped_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all text files under ``path`` as numbered lines."""
    lines_df = _with_file_metadata(
        spark.read.text(path, recursiveFileLookup=True), path
    )
    # Materialize first: unlike a micro-batch, a batch scan may be split differently each time it is planned.
    return _with_line_numbers(materialize(_with_position(lines_df), "lines"))


def watch_dropped_files(spark: SparkSession, inbox: Inbox) -> DataFrame:
    """Stream lines from incoming text files. Apply :func:`number_lines` to each micro-batch."""
    return _with_file_metadata(
        inbox.reader(spark).text(inbox.path, recursiveFileLookup=True), inbox.path
    )


def number_lines(batch_df: DataFrame) -> DataFrame:
    """Add 1-based line numbers per file to a micro-batch, without shuffling a whole file into one task.

    Spark reads a large file in blocks. Each task numbers the lines of its own blocks, and cumulative
    line counts give each block's offset within the file.
    """
    return _with_line_numbers(_with_position(batch_df))


def write_dropped_files(lines_df: DataFrame, path: str) -> None:
    """Reconstruct the original text files from numbered lines under ``path`` for re-ingestion.

    Each file is written by a single task, using a sort that can spill to disk.
    """
    encoded_df = lines_df.withColumn(
        _NAME_PARTITION_COLUMN, concat(lit(_NAME_PREFIX), F.hex("file_name"))
    )
    sorted_df = encoded_df.repartition(_NAME_PARTITION_COLUMN).sortWithinPartitions(
        _NAME_PARTITION_COLUMN, "line_no"
    )
    writer = (
        sorted_df.select(_NAME_PARTITION_COLUMN, "line")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
    )
    writer.partitionBy(_NAME_PARTITION_COLUMN).text(path)


def _with_file_metadata(text_df: DataFrame, root: str) -> DataFrame:
    return text_df.select(
        _extract_file_name(
            col("_metadata.file_path"), filesystem.depth(text_df.sparkSession, root)
        ).alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line"),
    )


def _extract_file_name(uri: Column, root_depth: int) -> Column:
    parent_dir = substring_index(substring_index(uri, "/", -2), "/", 1)
    original_name = unhex(substring_index(parent_dir, _NAME_PREFIX, -1)).cast("string")
    relative_path = regexp_replace(
        uri, rf"\A[^/]*(//[^/]*)?(/[^/]+){{0,{root_depth}}}/", ""
    )
    # A plus sign is literal in a URI, but `url_decode` would decode it as a space.
    decoded_path = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return when(
        parent_dir.startswith(f"{_NAME_PARTITION_COLUMN}={_NAME_PREFIX}"), original_name
    ).otherwise(decoded_path)


def _with_position(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("position", monotonically_increasing_id())


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    blocks_df = lines_df.groupBy(*_BLOCK_KEY).agg(
        F.max("position").alias("last_position"), count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets_df = blocks_df.select(
        *_BLOCK_KEY, (last_line_no - col("last_position")).alias("shift")
    )
    offsets_df = broadcast_if_small(
        materialize(offsets_df, "blocks"),
        octet_length("file_name") + _BLOCK_OVERHEAD_BYTES,
    )
    line_no = (col("position") + col("shift")).cast("int")
    return null_safe_join(lines_df, offsets_df, _BLOCK_KEY).select(
        "file_name", line_no.alias("line_no"), "line"
    )
