"""Materialize the cleaned history as a table, so that the raw text is parsed only once.

The table is stored in a user-specified data folder or in the shared folder. It is ignored as stale
once the raw history files change.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64

from tillroll.schema import CLEAN_SCHEMA
from tillroll.sources import tables
from tillroll.storage import files
from tillroll.storage.sinks import store
from tillroll.storage.workspace import configured_folder, new_temp_folder, shared_folder

# Written after the data, so it also serves as a success marker.
_SOURCE_FILE = "_SOURCE"


def fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Hash the raw history files' paths, sizes and modification times without opening them."""
    listing = tables.list_files(spark, tables.table_path(data_dir, tables.LINES))
    return (
        listing.agg(F.hex(bit_xor(xxhash64("*", lit(CLEAN_SCHEMA))))).first()[0] or "0"
    )


def save_lines(lines: DataFrame, source_fingerprint: str, data_dir: str) -> DataFrame:
    """Write cleaned lines to a data folder, along with the :func:`fingerprint` of their source."""
    folder = tables.table_path(data_dir, tables.CLEANED_LINES)
    saved_lines = store(lines, folder)
    files.write_text(
        lines.sparkSession, files.child(folder, _SOURCE_FILE), source_fingerprint
    )
    return saved_lines


def cache_lines(lines: DataFrame, source_fingerprint: str, data_dir: str) -> DataFrame:
    """Cache a data folder's cleaned lines in the shared folder, unless already cached."""
    spark = lines.sparkSession
    pointer_path = files.child(_pointer_folder(spark, data_dir), source_fingerprint)
    if not files.exists(spark, pointer_path):
        folder = tables.table_path(new_temp_folder(spark), tables.CLEANED_LINES)
        store(lines, folder)
        files.publish_text(spark, pointer_path, folder)
    return _read(spark, files.read_text(spark, pointer_path))


def load_if_current(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Load a data folder's cleaned lines, or return None if they are missing or stale."""
    folder = tables.table_path(data_dir, tables.CLEANED_LINES)
    marker_path = files.child(folder, _SOURCE_FILE)
    has_saved_table = files.exists(spark, marker_path)
    has_shared_cache = configured_folder(spark) and files.exists(
        spark, _pointer_folder(spark, data_dir)
    )
    if not has_saved_table and not has_shared_cache:
        return None
    if not tables.has_table(spark, data_dir, tables.LINES):
        return _read(spark, folder) if has_saved_table else None
    source_fingerprint = fingerprint(spark, data_dir)
    if has_saved_table and files.read_text(spark, marker_path) == source_fingerprint:
        return _read(spark, folder)
    if has_shared_cache and source_fingerprint in files.list_names(
        spark, _pointer_folder(spark, data_dir)
    ):
        return _read(
            spark,
            files.read_text(
                spark, files.child(_pointer_folder(spark, data_dir), source_fingerprint)
            ),
        )
    return None


def _pointer_folder(spark: SparkSession, data_dir: str) -> str:
    """Return the folder of pointer files that map each fingerprint to its cached table's path."""
    path_hash = hashlib.sha256(str(data_dir).rstrip("/").encode()).hexdigest()
    return files.child(shared_folder(spark), "tillroll-cleaned", path_hash)


def _read(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(folder)
