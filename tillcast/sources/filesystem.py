"""Path utilities backed by the same Hadoop file systems that Spark uses for reads and writes."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a local, HDFS or object-store path."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob ``pattern``, sorted by name."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` does not exist, using ``description`` in the message."""
    if not glob(spark, path):
        raise FileNotFoundError(f"Cannot find {description} at {path}")


def depth(spark: SparkSession, path: str) -> int:
    """Return the depth of ``path`` relative to the root of its file system."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file. Fails if the file already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
