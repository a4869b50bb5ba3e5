"""Scratch folders on shared storage that is accessible to all executors and survives executor loss.

Folders are created under the cluster's ``spark.checkpoint.dir``. Each has a unique random name,
so cleanup can only delete data written by the current run.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillcast.session import session_settings
from tillcast.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Writer options for compact Parquet files with many row groups, which can be split evenly across tasks.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.row.count.limit": "100000",
}

# Without this, Spark keeps a finished query's shuffle files until its plan is garbage collected.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder. Falls back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_path:
        return configured_path.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file:{Path(_get_local_temp_folder().name).as_posix()}"


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary folder, which is deleted at exit."""
    return tempfile.TemporaryDirectory(prefix="tillcast-", ignore_cleanup_errors=True)


def session_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is deleted when the Spark application exits."""
    path = f"{get_shared_folder(spark)}/tillcast-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = filesystem.resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create an empty folder that is deleted when the block exits."""
    path = session_folder(spark, purpose)
    try:
        yield path
    finally:
        fs, hadoop_path = filesystem.resolve_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def materialize(rows: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``rows`` to a scratch folder with the given Parquet writer ``options`` and read them back.

    This truncates the lineage in a way that survives executor loss and gives the planner accurate size
    statistics. The files are deleted when the application or the enclosing :func:`temporary_results` block exits.
    """
    spark = rows.sparkSession
    cleanup_stack = _cleanup_stack.get()
    folder = (
        cleanup_stack.enter_context(scratch_folder(spark, purpose))
        if cleanup_stack
        else session_folder(spark, purpose)
    )
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.mode("append").options(**options).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a previous run's completed result from ``folder``, or call ``compute()`` and save its result there.

    Each attempt writes to its own subfolder, so an interrupted attempt is neither read nor deleted. Intermediate
    results materialized by ``compute`` are deleted once the final result is written.
    """
    if success_markers := filesystem.glob(spark, f"{folder}/attempt-*/_SUCCESS"):
        return spark.read.parquet(success_markers[0].removesuffix("/_SUCCESS"))
    attempt_path = f"{folder}/attempt-{uuid.uuid4().hex}"
    with temporary_results():
        result_df = compute()
        with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            result_df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(attempt_path)
    return spark.read.schema(result_df.schema).parquet(attempt_path)


@contextmanager
def temporary_results() -> Iterator[None]:
    """Delete results materialized within the block on exit, so long-running jobs do not accumulate files."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup_stack))
        yield
