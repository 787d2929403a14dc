"""Stream incoming files in bounded micro-batches, regardless of file age."""

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import require_input
from tillroll.storage.files import child

_BYTES_PER_BATCH = 64 * 2**30
_PATHS_PER_BATCH = 10_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream the rows of a file, folder or glob."""
    require_input(spark, path)
    parent, name = posixpath.split(str(path).rstrip("/"))
    # Spark can only stream a single file if its path is a glob pattern.
    pattern = path if re.search(r"[*?\[{]", str(path)) else child(parent, f"{{{name}}}")
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFileAge", "36500d")
    )
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).load(pattern)
    return reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH).load(pattern)


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream the ``file_path`` of the files in a folder or glob, without opening them."""
    files = read_stream(
        spark, path, _BINARY_FILE_SCHEMA, _PATHS_PER_BATCH, "binaryFile"
    )
    return files.select("_metadata.file_path")
