"""Main application: read receipt and weather CSVs, run batch enrichment, then run the promotion stream."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillcast.functions.dates import date_key_has_year_prefix
from tillcast.operators.enrichment import enrich_receipts
from tillcast.operators.placing import (
    filter_receipts_by_year,
    filter_weather_to_sales_period,
)
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import ENRICHED, RECEIPTS, WEATHER
from tillcast.sources import filesystem
from tillcast.sources.csv_files import read_csv_by_name, write_csv
from tillcast.sources.file_streams import Inbox
from tillcast.sources.parquet_files import write_parquet
from tillcast.sources.tables import in_shares
from tillcast.sources.workspace import (
    COMPACT_PARQUET_OPTIONS,
    materialize,
    temporary_results,
)
from tillcast.streaming.promotion import read_promotions, run_promotion_stream

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Folders:
    """Output paths for the application.

    Attributes:
        enriched: Batch output in Parquet, overwritten on each run.
        handover: Batch output staged as CSV input for the stream, overwritten on each run.
        promotions: The stream's CSV output, appended to on each run.
        checkpoint: The stream's checkpoint location.
    """

    enriched: str
    handover: str
    promotions: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "Folders":
        """Build all four paths as subfolders of ``root``."""
        return cls(
            f"{root}/enriched",
            f"{root}/handover",
            f"{root}/promotions",
            f"{root}/checkpoint",
        )


@dataclass(frozen=True)
class Settings:
    """Runtime configuration for the application.

    Attributes:
        rules: The target year, grid cell size and temperature thresholds.
        parquet_files: Number of Parquet files, regardless of data size; very few rows may produce fewer. If None,
            each task writes its own partition, which avoids a copy and suits large outputs.
        csv_files: Number of CSV files staged for the stream, with the same semantics as ``parquet_files``.
        files_per_batch: Maximum number of files per micro-batch.
        delete_consumed: Delete staged files once the stream has committed them.
        multiline_input: Allow line breaks inside quoted input fields; such files are not splittable.
        compress_csv: Write the staged files and the stream's output as ``.csv.gz``.
    """

    rules: Rules = DEFAULT_RULES
    parquet_files: int | None = 4
    csv_files: int | None = 8
    files_per_batch: int = 1
    delete_consumed: bool = False
    multiline_input: bool = False
    compress_csv: bool = False


@dataclass(frozen=True)
class BatchReport:
    """Input row counts for the target year and the resulting enriched row count."""

    receipt_rows: int
    weather_rows: int
    enriched_rows: int


@dataclass(frozen=True)
class Application:
    """Runs the batch job and the promotion stream against a shared set of folders."""

    spark: SparkSession
    folders: Folders
    settings: Settings = Settings()

    def run(
        self, receipts_csv: str, weather_csv: str, every: str | None = None
    ) -> BatchReport:
        """Run the batch job and, only if it succeeds, the stream. Exceptions propagate to the caller."""
        report = self._enrich(receipts_csv, weather_csv)
        if filesystem.glob(self.spark, self.folders.handover):
            # Process any staged files left by an interrupted run before overwriting them.
            self.run_stream()
        self._hand_over()
        self.run_stream(every)
        return report

    def run_batch(self, receipts_csv: str, weather_csv: str) -> BatchReport:
        """Enrich the receipts and overwrite the Parquet output and staged files, including unconsumed ones."""
        report = self._enrich(receipts_csv, weather_csv)
        self._hand_over()
        return report

    def run_stream(self, every: str | None = None) -> None:
        """Flag promotions in unconsumed staged files. If ``every`` is set, keep polling at that interval."""
        settings = self.settings
        inbox = Inbox(
            self.folders.handover, settings.files_per_batch, settings.delete_consumed
        )
        output = self.folders.promotions
        checkpoint = self.folders.checkpoint
        compress = settings.compress_csv
        run_promotion_stream(
            self.spark,
            inbox,
            output,
            checkpoint,
            settings.rules,
            every,
            compress_csv=compress,
        )

    def enriched(self) -> DataFrame:
        """Read the output of the latest batch run."""
        return self.spark.read.schema(ENRICHED).parquet(self.folders.enriched)

    def promotions(self) -> DataFrame:
        """Read all rows committed by the promotion stream."""
        return read_promotions(self.spark, self.folders.promotions)

    def reconciliation(self) -> DataFrame:
        """Compare row counts and net cost per date between the batch output and the promotion output."""
        batch_df = self.enriched().selectExpr(
            "date", "true AS stored", "real_total_cost AS stored_cost"
        )
        stream_df = self.promotions().selectExpr(
            "date", "promo_cold_drinks", "real_total_cost AS output_cost"
        )
        return (
            batch_df.unionByName(stream_df, allowMissingColumns=True)
            .groupBy("date")
            .agg(
                count("stored").alias("stored_rows"),
                count("promo_cold_drinks").alias("output_rows"),
                count_if("promo_cold_drinks").alias("promo_rows"),
                F.sum("stored_cost").alias("stored_net_cost"),
                F.sum("output_cost").alias("output_net_cost"),
            )
        )

    def _enrich(self, receipts_csv: str, weather_csv: str) -> BatchReport:
        settings = self.settings
        rules = self.settings.rules
        filesystem.require_path(self.spark, receipts_csv, "the receipts")
        filesystem.require_path(self.spark, weather_csv, "the weather")
        receipts = read_csv_by_name(
            self.spark, receipts_csv, RECEIPTS, settings.multiline_input
        )
        weather = read_csv_by_name(
            self.spark, weather_csv, WEATHER, settings.multiline_input
        )

        # The report, statistics and enrichment each scan the inputs, so parse the CSVs into Parquet once.
        # This also surfaces input errors before the previous run's output is overwritten.
        with temporary_results():
            year_receipts = materialize(
                filter_receipts_by_year(receipts, rules),
                "receipts",
                **COMPACT_PARQUET_OPTIONS,
            )
            year_filter = date_key_has_year_prefix(col("wthr_date"), rules.year)
            year_weather = materialize(
                weather.filter(year_filter), "weather", **COMPACT_PARQUET_OPTIONS
            )
            receipt_count = year_receipts.count()
            weather_count = year_weather.count()
            log.info(
                "%d receipts and %d weather rows belong to %d",
                receipt_count,
                weather_count,
                rules.year,
            )
            enriched = enrich_receipts(
                year_receipts,
                filter_weather_to_sales_period(year_weather, year_receipts, rules),
                rules,
            )
            if settings.parquet_files:
                # Materialize first so the joins use all cores and the few write tasks only copy rows.
                enriched = materialize(enriched, "enriched", **COMPACT_PARQUET_OPTIONS)
            with in_shares(enriched, settings.parquet_files) as output_df:
                write_parquet(
                    output_df, self.folders.enriched, **COMPACT_PARQUET_OPTIONS
                )
        return BatchReport(receipt_count, weather_count, self.enriched().count())

    def _hand_over(self) -> None:
        with in_shares(self.enriched(), self.settings.csv_files) as output_df:
            write_csv(
                output_df, self.folders.handover, compress=self.settings.compress_csv
            )
