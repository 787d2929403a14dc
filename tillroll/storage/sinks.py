"""Write results as CSV or Parquet folders, and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Standard CSV that round-trips: quotes are doubled, a backslash is a literal character,
# whitespace is preserved, and null is an empty field.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Multiline CSV files are not splittable, so cap their size to keep reads parallel.
_RECORDS_PER_FILE = 1_000_000


def write_csv(result: DataFrame, folder: str, single_file: bool = False) -> None:
    """Overwrite ``folder`` with the result as CSV, preserving sort order across part files.

    ``single_file`` coalesces to one partition; it is intended for output that is opened manually.
    """
    writer = (result.coalesce(1) if single_file else result).write.mode("overwrite")
    max_records = 0 if single_file else _RECORDS_PER_FILE
    # Quote nulls in single-column output, or they become blank lines that are skipped on read.
    null_value = '""' if len(result.columns) == 1 else ""
    writer.options(
        maxRecordsPerFile=max_records, nullValue=null_value, **_CSV_DIALECT
    ).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a folder written by :func:`write_csv`, failing on malformed records."""
    reader = spark.read.schema(schema).options(
        multiLine=True, mode="FAILFAST", **_CSV_DIALECT
    )
    return reader.csv(folder)


def store(result: DataFrame, folder: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite ``folder`` with the result as Parquet and return the stored table."""
    result.write.mode("overwrite").parquet(folder, partitionBy=partition_by)
    return result.sparkSession.read.schema(result.schema).parquet(folder)
