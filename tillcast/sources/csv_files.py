"""Read and write typed CSV files with headers, using options that round-trip values losslessly."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat_ws
from pyspark.sql.types import StructField, StructType

from tillcast.schemas import STRING, TIMESTAMP_NTZ

# RFC 4180 escapes quotes by doubling them. By default, Spark uses a backslash and trims whitespace on write.
READ_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to NUL, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    # An explicit schema is applied by position, so validate the full header against it.
    "enforceSchema": False,
    "columnPruning": False,
}
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
# Readers detect gzip from the file extension. Higher compression levels are much slower for little gain.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}
# Gzipped and multiline files are not splittable, so keep each small enough for a single task.
ROWS_PER_CSV_FILE = 1_000_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with headers. Empty and malformed fields become null.

    Args:
        schema: The columns in file order. A mismatched header fails the read instead of misaligning
            values. Without a schema, types are inferred at the cost of a second pass.
        multiline: Allow line breaks inside quoted fields. This makes files non-splittable.
    """
    reader = spark.read.options(**READ_OPTIONS, multiLine=multiline)
    return (
        reader.csv(path, inferSchema=True)
        if schema is None
        else reader.csv(path, schema=schema)
    )


def read_csv_by_name(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read the ``schema`` columns by name, ignoring order and extra columns. All files must share one header."""
    header = spark.read.options(**READ_OPTIONS, multiLine=multiline).csv(path).columns
    column_types = {field.name.lower(): field.dataType for field in schema}
    missing_columns = [
        name for name in column_types if name not in map(str.lower, header)
    ]
    if missing_columns:
        raise ValueError(
            f"The header of {path} must name each of these columns once: {', '.join(missing_columns)}"
        )
    file_schema = StructType(
        [StructField(name, column_types.get(name.lower(), STRING)) for name in header]
    )
    return read_csv(spark, path, file_schema, multiline).select(*schema.names)


def write_csv(
    df: DataFrame,
    path: str,
    num_files: int | None = None,
    rows_per_file: int | None = None,
    mode: str = "overwrite",
    compress: bool = False,
) -> None:
    """Write ``df`` as CSV with headers, split evenly into ``num_files`` files (default: one per partition).

    Args:
        rows_per_file: Maximum number of rows per output file.
        compress: Write ``.csv.gz`` files.
    """
    output_df = df.repartition(num_files) if num_files else df
    writer = csv_writer(output_df).options(**(GZIP_OPTIONS if compress else {}))
    writer.mode(mode).option("maxRecordsPerFile", rows_per_file or 0).save(path)


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for ``df`` configured for CSV with headers."""
    # The writer's default timestamp format truncates to milliseconds; casting to string keeps full precision.
    timestamp_cols = {
        field.name: df[field.name].cast("string")
        for field in df.schema
        if field.dataType == TIMESTAMP_NTZ
    }
    return df.withColumns(timestamp_cols).write.format("csv").options(**WRITE_OPTIONS)


def has_line_breaks(df: DataFrame) -> bool:
    """Return whether any string in ``df`` contains a line break, so its CSV output must be read as ``multiline``."""
    concatenated = concat_ws(
        "", *(df[field.name] for field in df.schema if field.dataType == STRING)
    )
    return (
        df.filter(concatenated.contains("\n") | concatenated.contains("\r")).count() > 0
    )
