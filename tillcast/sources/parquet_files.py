"""Plain Parquet outputs, written as evenly sized files or partitioned by month."""

from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillcast.functions.dates import month_start
from tillcast.schemas import DATE, build_schema
from tillcast.sources.workspace import materialize, temporary_results

ROWS_PER_FILE = 5_000_000


def write_parquet(
    rows: DataFrame, path: str, files: int | None = None, **options: str
) -> DataFrame:
    """Overwrite ``path`` with ``rows`` and read it back. ``files`` sets the file count (default: one per partition)."""
    output_df = rows.repartition(files) if files else rows
    output_df.write.mode("overwrite").options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class MonthlyTable:
    """A Parquet table partitioned by ``month_start``, the month of its ``date`` column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.rows_per_file = rows_per_file

    def read(self) -> DataFrame:
        """Read all rows, with the ``month_start`` partition column last."""
        return self.spark.read.schema(
            build_schema(self.schema, month_start=DATE)
        ).parquet(self.path)

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._writer(rows).option("partitionOverwriteMode", "static").parquet(self.path)

    def replace_month(self, month: date, rows: DataFrame) -> None:
        """Overwrite only the partition for ``month``, using the ``rows`` dated in that month.

        The old files stay in place until the new ones have been fully written.
        """
        first_day = month.replace(day=1)
        with temporary_results():
            month_df = materialize(
                rows.filter(month_start(col("date")) == first_day), "month"
            )
            if month_df.isEmpty():
                # Dynamic overwrite only replaces partitions that receive rows, so clear this one directly.
                month_df.write.mode("overwrite").parquet(
                    f"{self.path}/month_start={first_day}"
                )
            else:
                self._writer(month_df).option(
                    "partitionOverwriteMode", "dynamic"
                ).parquet(self.path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        # Rebalancing coalesces a small month into one file and splits a large one across tasks.
        with_month_df = rows.select(
            *self.schema.names, month_start(col("date")).alias("month_start")
        )
        writer = with_month_df.hint("rebalance", "month_start").write.mode("overwrite")
        return writer.partitionBy("month_start").option(
            "maxRecordsPerFile", self.rows_per_file
        )
