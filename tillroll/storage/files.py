"""Small-file I/O and listing helpers for any Hadoop file system Spark is configured to use."""

import posixpath
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def child(folder: str, *names: str) -> str:
    """Join path segments onto a folder; also supports URIs such as ``hdfs://...``."""
    return posixpath.join(str(folder), *names)


def literal_path(file_path: str) -> str:
    """Convert a scan's ``_metadata.file_path`` to an escaped glob that matches only that file."""
    return _escape_glob(unquote(file_path))


def input_paths(scan: DataFrame) -> DataFrame:
    """Return the ``file_name`` of a scan's input files, including the empty ones it skips.

    The DataFrame is built from Spark's file index without passing the paths through Python.
    """
    spark = scan.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )
    return paths_df.selectExpr("replace(value, ':///', ':/') as file_name")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at this exact path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def matches_anything(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches any existing file or folder."""
    fs, hadoop_path = _locate(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's sorted entry names, excluding hidden and marker files; empty if missing."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def find_last_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return a folder's last glob match in sort order, fetching only that name from the JVM."""
    fs, hadoop_path = _locate(spark, child(_escape_glob(folder), pattern))
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing one."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file atomically via a rename. Return False if the path already exists."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = child(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    return not fs.exists(hadoop_path) and fs.rename(
        _locate(spark, temp_path)[1], hadoop_path
    )


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Use only for paths the caller created earlier in this run."""
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)


class TemporaryFolder:
    """Context manager that creates a uniquely named folder and deletes it on exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self._path = child(parent, f"scratch-{uuid.uuid4().hex}")
        self._system, self._location = _locate(spark, self._path)

    def __enter__(self) -> str:
        self._system.mkdirs(self._location)
        return self._path

    def __exit__(self, *exc_info) -> None:
        self._system.delete(self._location, True)


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
