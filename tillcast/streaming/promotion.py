"""Streaming job that reads enriched receipts from CSV files and flags them for the cold drinks promotion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    sort_array,
)
from pyspark.sql.streaming import DataStreamWriter

from tillcast.functions.orders import promo_applies
from tillcast.joins import create_literal_df
from tillcast.operators.enrichment import flag_promotions
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import ENRICHED, PROMOTIONS
from tillcast.session import session_settings
from tillcast.sources import filesystem
from tillcast.sources.csv_files import (
    GZIP_OPTIONS,
    ROWS_PER_CSV_FILE,
    WRITE_OPTIONS,
    read_csv,
)
from tillcast.sources.file_streams import Inbox, watch_csv
from tillcast.streaming.base import await_stream, start_stream

_BATCH_AUDIT_SCHEMA = "batch_no long, file_name string, output_rows long, promo_rows long, file_deleted boolean"


def run_promotion_stream(
    spark: SparkSession,
    inbox: Inbox,
    output_path: str,
    checkpoint_path: str,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
    as_parquet: bool = False,
    compress_csv: bool = False,
) -> None:
    """Flag each enriched receipt that arrives in ``inbox`` and append it to ``output_path`` exactly once.

    The stream fails if a file's header does not match the enriched receipt schema. Reading such a file by
    position would load the wrong column as the temperature and silently disable the promotion.

    Args:
        as_parquet: Write Parquet files instead of CSV files with headers.
        compress_csv: Write the CSV files as ``.csv.gz``. The output may mix compressed and uncompressed files.
    """
    flagged_df = flag_promotions(watch_csv(spark, inbox, ENRICHED), rules)
    await_stream(
        start_stream(
            _build_append_writer(flagged_df, output_path, as_parquet, compress_csv),
            checkpoint_path,
            every,
        )
    )


def process_pending_files(
    spark: SparkSession,
    inbox: Inbox,
    output_path: str,
    checkpoint_path: str,
    rules: Rules = DEFAULT_RULES,
    multiline: bool = True,
    compress_csv: bool = False,
) -> DataFrame:
    """Run the stream on all pending files and return one audit row per batch from Spark's observed metrics.

    File names are comma-separated for multi-file batches. Spark cleans up source files when it advances to the
    next batch, so the last batch's files may not be deleted yet.

    Args:
        multiline: Allow newlines in quoted fields. If False, even a single-file batch can be split across all cores.
        compress_csv: Write the output as ``.csv.gz``.
    """
    input_df = watch_csv(spark, inbox, ENRICHED, multiline).withColumn(
        "file_name", col("_metadata.file_name")
    )
    file_names_col = array_join(sort_array(collect_set("file_name")), "/")
    metrics = (
        file_names_col.alias("files"),
        count("*").alias("rows"),
        count_if(promo_applies(rules=rules)).alias("promo"),
    )
    flagged_df = flag_promotions(input_df.observe("batch", *metrics), rules)

    def list_inbox_files() -> set[str]:
        return {
            path.rpartition("/")[2]
            for path in filesystem.glob(spark, f"{inbox.path}/*")
        }

    # Retain every batch's progress update, and delete source files synchronously so cleanup ends with the stream.
    settings = {
        "spark.sql.streaming.numRecentProgressUpdates": str(
            len(list_inbox_files()) + 100
        ),
        "spark.sql.streaming.fileSource.cleaner.numThreads": "0",
    }
    with session_settings(spark, settings):
        query = start_stream(
            _build_append_writer(flagged_df, output_path, compress=compress_csv),
            checkpoint_path,
        )
        await_stream(query)
    remaining_files = list_inbox_files()
    audit_rows = []
    for progress in query.recentProgress:
        file_names, row_count, promo_count = progress.observedMetrics.get(
            "batch", ("", 0, 0)
        )
        if file_names:
            all_deleted = remaining_files.isdisjoint(file_names.split("/"))
            audit_rows.append(
                (
                    progress.batchId,
                    file_names.replace("/", ","),
                    row_count,
                    promo_count,
                    all_deleted,
                )
            )
    return create_literal_df(spark, audit_rows, _BATCH_AUDIT_SCHEMA)


def read_promotions(
    spark: SparkSession, output_path: str, as_parquet: bool = False
) -> DataFrame:
    """Read the stream's output. Spark lists files from the sink's metadata log, so only committed files are read."""
    if as_parquet:
        return spark.read.schema(PROMOTIONS).parquet(output_path)
    return read_csv(spark, output_path, PROMOTIONS, multiline=True)


def _build_append_writer(
    flagged_df: DataFrame,
    output_path: str,
    as_parquet: bool = False,
    compress: bool = False,
) -> DataStreamWriter:
    writer = flagged_df.writeStream.outputMode("append").option("path", output_path)
    if as_parquet:
        return writer.format("parquet")
    compression_options = GZIP_OPTIONS if compress else {}
    return writer.format("csv").options(
        **WRITE_OPTIONS, **compression_options, maxRecordsPerFile=ROWS_PER_CSV_FILE
    )
