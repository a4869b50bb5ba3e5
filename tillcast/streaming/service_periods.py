"""Sessionize each restaurant's live receipts into continuous service periods."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from tillcast.functions.dates import floor_time
from tillcast.functions.orders import net_cost
from tillcast.joins import null_safe_join
from tillcast.operators.placing import with_receipt_date
from tillcast.schemas import (
    DATE,
    DOUBLE,
    LONG,
    RECEIPTS,
    RESTAURANT_COLUMN,
    RESTAURANT_DAY_KEY,
    STRING,
    TIMESTAMP_NTZ,
    select_fields,
    build_schema,
)
from tillcast.sources.partitioned_tables import (
    PartitionedTable,
    get_latest_per_key,
    week_number,
)
from tillcast.streaming.base import StreamJob

_PERIODS_SCHEMA = build_schema(
    restaurant_franchise_id=STRING,
    date=DATE,
    first_sale=TIMESTAMP_NTZ,
    last_sale=TIMESTAMP_NTZ,
    receipt_rows=LONG,
    net_revenue=DOUBLE,
)


class ServicePeriods(StreamJob):
    """Maintains service periods: sessions in which a restaurant's receipts are at most ``gap_minutes`` apart.

    A late receipt can extend a period or merge two. ``session_window`` would drop receipts behind the watermark
    and sort all of a busy restaurant's receipts in one task. Instead, receipts are pre-aggregated into time
    slots the size of the gap, which cannot contain a session break, and only those aggregates are sorted.

    Periods are stored per day, so a batch reads and writes only the restaurant-days it has receipts for, even
    for restaurants that never close. Periods that span midnight are merged on read.
    """

    inputs = (
        select_fields(
            RECEIPTS, RESTAURANT_COLUMN, "date_time", "total_cost", "discount"
        ),
    )

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(spark, folder)
        self.gap_minutes = gap_minutes
        self.table = PartitionedTable(
            spark, f"{folder}/periods", _PERIODS_SCHEMA, week_number(col("date"))
        )
        self._gap = expr(f"INTERVAL {gap_minutes} MINUTES")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_receipt_date(stream.dropna(subset=[RESTAURANT_COLUMN, "date_time"]))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        event_time = col("date_time")
        period_cols = {
            "first_sale": event_time,
            "last_sale": event_time,
            "receipt_rows": lit(1),
            "net_revenue": net_cost(),
        }
        slot = floor_time(event_time, self.gap_minutes * 60).alias("slot")
        slot_totals_df = _aggregate_periods(
            batch_df.withColumns(period_cols), *RESTAURANT_DAY_KEY, slot
        ).drop("slot")
        affected_weeks_df = self.table.read(
            self.table.parts_of(batch_df), before=batch_id
        )
        existing_df = get_latest_per_key(
            null_safe_join(
                affected_weeks_df,
                slot_totals_df.select(*RESTAURANT_DAY_KEY),
                RESTAURANT_DAY_KEY,
                "semi",
            ),
            RESTAURANT_DAY_KEY,
        )
        self.table.write(
            self._joined(slot_totals_df.unionByName(existing_df), *RESTAURANT_DAY_KEY),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return one row per service period, including periods that may still be extended."""
        return self._joined(
            get_latest_per_key(self.table.read(), RESTAURANT_DAY_KEY), RESTAURANT_COLUMN
        )

    def _joined(self, intervals_df: DataFrame, *key_cols: str) -> DataFrame:
        """Merge each key's intervals into periods where they overlap or are at most ``gap_minutes`` apart."""
        window = Window.partitionBy(*key_cols).orderBy("first_sale")
        merge_cutoff = (
            F.max("last_sale").over(window.rowsBetween(Window.unboundedPreceding, -1))
            + self._gap
        )
        flagged_df = intervals_df.withColumn("opens", col("first_sale") > merge_cutoff)
        return _aggregate_periods(
            flagged_df.withColumn("period", count_if("opens").over(window)),
            *key_cols,
            "period",
        ).drop("period")


def _aggregate_periods(intervals_df: DataFrame, *group_cols: str | Column) -> DataFrame:
    return intervals_df.groupBy(*group_cols).agg(
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
        F.sum("receipt_rows").alias("receipt_rows"),
        F.sum("net_revenue").alias("net_revenue"),
    )
