"""Table maintenance: corrections, version history, incremental refreshes, backfills and compaction."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, pmod, when
from pyspark.sql.types import StructType

from tillcast.functions.dates import in_period, next_month, date_key_in_period
from tillcast.operators import corrections as correcting
from tillcast.operators.enrichment import enrich_receipts
from tillcast.operators.order_stats import compute_daily_order_stats
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import (
    ORDER_STATS,
    PROMOTIONS,
    RECEIPT_CORRECTIONS,
    RECEIPTS,
    RESTAURANT_COLUMN,
    RESTAURANT_DAY_KEY,
)
from tillcast.sources.batch_tables import INITIAL_BATCH, KeyedTable
from tillcast.sources.parquet_files import ROWS_PER_FILE, MonthlyTable, write_parquet
from tillcast.sources.partitioned_tables import PartitionedTable
from tillcast.sources.workspace import materialize, temporary_results
from tillcast.streaming.promotion import read_promotions

NUM_BUCKETS = 16


class ReceiptStore:
    """Receipt table that supports corrections, bucketed by ``id``. ``buckets`` must not change between runs.

    A merge rewrites only the affected buckets and commits them atomically with its quarantined rows, so a
    failed merge has no effect. Merges are idempotent, and corrections may arrive in any order.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS):
        self.table = _bucketed_table(spark, folder, correcting.RECEIPT_STATES, buckets)

    def start_from(self, receipts: DataFrame) -> None:
        """Seed the table with uncorrected receipts. Call this before the first merge; later calls are no-ops."""
        if not self.table.batches():
            originals = receipts.withColumns(
                {"voided": lit(False), "in_original": lit(True)}
            )
            self.table.append(originals.to(correcting.RECEIPT_STATES))

    def merge(self, corrections: DataFrame) -> DataFrame:
        """Apply ``corrections``, quarantine those with a null ``id``, and return the current receipts."""
        existing = self.table.read(self.table.parts_of(corrections)).drop("batch")
        affected, unaffected = correcting.split_by_corrections(existing, corrections)
        self.table.append(
            correcting.merge_receipt_states(affected, corrections).unionByName(
                unaffected
            )
        )
        return self.read()

    def read(self) -> DataFrame:
        """Return the current receipts with an ``origin`` column: ``original``, ``updated`` or ``inserted``."""
        is_original = col("change_id").isNull()
        origin = (
            when(is_original, "original")
            .when(col("in_original"), "updated")
            .otherwise("inserted")
        )
        active_receipts = self.table.read().filter(
            is_original | col("id").isNotNull() & ~col("voided")
        )
        return active_receipts.select(*RECEIPTS.names, origin.alias("origin"))

    def quarantine(self) -> DataFrame:
        """Return the deduplicated corrections that have a null ``id``."""
        return (
            self.table.read()
            .filter("id IS NULL AND change_id IS NOT NULL")
            .select(*RECEIPT_CORRECTIONS.names)
        )


class ReceiptHistory:
    """Receipt versions with their validity periods (SCD Type 2), bucketed like :class:`ReceiptStore`."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS):
        self.table = _bucketed_table(
            spark, folder, correcting.RECEIPT_VERSIONS, buckets
        )

    def start_from(self, receipts: DataFrame) -> None:
        """Seed the table with uncorrected receipts. Call this before recording changes; later calls are no-ops."""
        if not self.table.batches():
            self.table.append(correcting.to_original_versions(receipts))

    def record(self, corrections: DataFrame) -> None:
        """Insert a version for each new correction, in order among the existing versions."""
        existing = self.table.read(self.table.parts_of(corrections)).drop("batch")
        affected, unaffected = correcting.split_by_corrections(existing, corrections)
        self.table.append(
            correcting.extended_history(affected, corrections).unionByName(unaffected)
        )

    def read(self) -> DataFrame:
        """Return all versions. Each is valid over ``[valid_from, valid_to)``, where null means unbounded."""
        return self.table.read().drop("batch")


def _bucketed_table(
    spark: SparkSession, folder: str, schema: StructType, buckets: int
) -> PartitionedTable:
    # Sorting by restaurant clusters repeated names and locations, which improves file and shuffle compression.
    bucket = pmod(F.hash("id"), lit(buckets))
    return PartitionedTable(
        spark,
        folder,
        schema,
        bucket,
        sorted_by=(RESTAURANT_COLUMN, "date_time"),
        replacing=True,
    )


class OrderStatsStore:
    """Daily order statistics table, refreshed incrementally for the rows affected by corrections."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self.folder = folder
        self.rules = rules
        self.table = KeyedTable(
            spark, f"{folder}/stats", ORDER_STATS, RESTAURANT_DAY_KEY
        )

    def start_from(self, receipts: DataFrame, weather: DataFrame) -> None:
        """Seed the table with statistics for the uncorrected receipts. Call this before the first refresh."""
        self.table.upsert(
            compute_daily_order_stats(receipts, weather, self.rules), INITIAL_BATCH
        )

    def refresh(
        self, receipts: DataFrame, corrections: DataFrame, weather: DataFrame
    ) -> DataFrame:
        """Update the table to reflect ``receipts`` with ``corrections`` applied, and return only the changed rows.

        ``corrections`` must include earlier corrections unless they are already merged into ``receipts``. Each
        refresh also writes a change feed under ``changes`` for downstream copies of the table.
        """
        batch_id = self.table.changes.next_batch()
        corrected = correcting.corrected_receipts(receipts, corrections)
        with temporary_results():
            days = materialize(
                correcting.corrected_days(receipts, corrections), "corrected-days"
            )
            changes = correcting.compute_order_stat_changes(
                self.table.read(), days, corrected, weather, self.rules
            )
            changes = write_parquet(changes, f"{self.folder}/changes/batch={batch_id}")
        self.table.upsert(changes, batch_id, deleted=col("change_type") == "delete")
        return changes


def backfill_month(
    table: MonthlyTable,
    month: date,
    receipts: DataFrame,
    weather: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Rerun enrichment for one month and overwrite its partition. Only that month is read or written."""
    start_date = month.replace(day=1)
    end_date = next_month(month)
    month_receipts = receipts.filter(in_period(col("date_time"), start_date, end_date))
    month_weather = weather.filter(
        date_key_in_period(col("wthr_date"), start_date, end_date)
    )
    table.replace_month(
        start_date,
        enrich_receipts(month_receipts, month_weather, replace(rules, year=month.year)),
    )


def compact_promotions(
    spark: SparkSession, source: str, path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Overwrite the monthly Parquet table at ``path`` with the promotion stream's committed rows from ``source``.

    The stream's files and checkpoint are not modified. Returns one row of control totals per month.
    """
    table = MonthlyTable(spark, path, PROMOTIONS, rows_per_file)
    table.replace_all(read_promotions(spark, source))
    compacted = table.read().withColumn("file", col("_metadata.file_path"))
    file_totals = compacted.groupBy("month_start", "file", RESTAURANT_COLUMN).agg(
        count("*").alias("rows"),
        count_if("promo_cold_drinks").alias("promo"),
        F.sum("real_total_cost").alias("cost"),
    )
    return file_totals.groupBy("month_start").agg(
        F.sum("rows").alias("row_count"),
        F.sum("promo").alias("promo_rows"),
        count_distinct(RESTAURANT_COLUMN).alias("restaurants"),
        F.sum("cost").alias("net_cost"),
        count_distinct("file").alias("file_count"),
    )
