"""Read the Parquet tables of a data folder, each a file or folder called ``<name>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import InputNotFoundError, MissingColumnsError
from tillroll.schema import HEADER_NAMES, RAW_COLUMNS
from tillroll.storage.files import child, matches_anything

LINES = "invoice_lines"
CLEANED_LINES = "cleaned_lines"
FILES = "invoice_files"
WORKBOOKS = "invoice_workbooks"
FEED = "invoice_feed"
CORRECTIONS = "invoice_corrections"


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``InputNotFoundError`` if the file, folder or glob matches nothing."""
    if not matches_anything(spark, path):
        raise InputNotFoundError(f"No input found at {path}")


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Validate that all required columns exist (case-sensitive), without running a Spark job."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumnsError(f"Required columns are missing: {', '.join(missing)}")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return child(data_dir, f"{name}.parquet")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a table exists in a data folder."""
    return matches_anything(spark, table_path(data_dir, name))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List each file's ``file_path``, ``length`` and ``modificationTime`` without opening it."""
    require_input(spark, path)
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return listing.select("_metadata.file_path", "length", "modificationTime")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data folder without transforming it."""
    path = table_path(data_dir, name)
    require_input(spark, path)
    return spark.read.parquet(path)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from Parquet, accepting either table or CSV header column names."""
    require_input(spark, path)
    df = spark.read.parquet(path)
    renamed = df.withColumnsRenamed(
        {header: name for name, header in HEADER_NAMES.items() if header in df.columns}
    )
    require_columns(renamed, RAW_COLUMNS)
    return renamed.selectExpr(
        *(f"cast({name} as string) as {name}" for name in RAW_COLUMNS)
    )
