"""Helpers for running this package's Python functions on Arrow batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tillcast.llm.texts import Texts
from tillcast.sources import filesystem
from tillcast.sources.workspace import session_folder

Batches = Iterator[pa.RecordBatch]

_ARCHIVE_NAME = "tillcast-library.zip"


def ship_library(spark: SparkSession) -> None:
    """Send the library's source to the executors, once per application, so that it need not be installed there."""
    sc = spark.sparkContext
    if any(name.endswith(_ARCHIVE_NAME) for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    folders = [("tillcast", files("tillcast"))]
    with zipfile.ZipFile(buffer, "w") as archive:
        while folders:
            prefix, folder = folders.pop()
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    path = f"{session_folder(spark, 'library')}/{_ARCHIVE_NAME}"
    filesystem.create_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def apply_text_udf(
    func: Callable[[Texts], pa.Array], return_type: str, text_col: Column | str = "text"
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, processing the texts in chunks that fit in the CPU cache."""
    ship_library(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for _, chunk in Texts.of(texts).chunks()])

    return arrow_udf(apply, return_type)(text_col)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream each partition of ``df`` through ``func`` as Arrow record batches."""
    ship_library(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        # Spark reuses Python workers, which would otherwise retain unused pool memory while idle.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(apply, schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
