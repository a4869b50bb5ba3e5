"""Streaming ingestion of untrusted CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.operators import csv_intake
from tillcast.schemas import INT, LONG, RECEIPTS, STRING, build_schema
from tillcast.sources.batch_tables import BatchTable
from tillcast.sources.dropped_files import BLOCK_LINES, number_lines
from tillcast.sources.workspace import materialize, temporary_results
from tillcast.streaming.base import StreamJob

_ORIGIN_SCHEMA = build_schema(file_name=STRING, line_no=INT)
_LEDGER_SCHEMA = build_schema(
    file_name=STRING,
    line_count=LONG,
    loaded_rows=LONG,
    rejected_lines=LONG,
    skipped_lines=LONG,
    rows_with_bad_fields=LONG,
)


class CsvIngestionJob(StreamJob):
    """Parses each incoming file using its own header, quarantines rejected lines, and keeps a per-file audit ledger.

    Use ``tillcast.sources.dropped_files.watch_dropped_files`` as the input stream.
    """

    inputs = (BLOCK_LINES,)

    def __init__(self, spark: SparkSession, folder: str, schema: StructType = RECEIPTS):
        super().__init__(spark, folder)
        self.schema = schema
        self.loaded = BatchTable(
            spark,
            f"{folder}/loaded",
            build_schema(_ORIGIN_SCHEMA, schema, bad_fields=INT),
        )
        self.quarantine = BatchTable(
            spark,
            f"{folder}/quarantine",
            build_schema(_ORIGIN_SCHEMA, reason=STRING, line=STRING),
        )
        self.ledger = BatchTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_results():
            lines_df = materialize(number_lines(batch_df), "lines")
            classified_df = csv_intake.materialize_parsed_lines(
                csv_intake.classify_lines(lines_df, self.schema)
            )
            self.loaded.write(csv_intake.get_loaded_rows(classified_df), batch_id)
            self.quarantine.write(
                csv_intake.get_rejected_lines(classified_df), batch_id
            )
            ledger_df = csv_intake.build_file_ledger(
                lines_df, self.loaded.scan([batch_id]), self.quarantine.scan([batch_id])
            )
            self.ledger.write(ledger_df, batch_id)

    def result(self) -> DataFrame:
        """Return the per-file audit ledger."""
        return self.ledger.read()
