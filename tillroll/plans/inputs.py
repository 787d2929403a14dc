"""Readers for job input datasets."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean
from tillroll.sources import csv_exports, tables
from tillroll.storage import cleaned


def read_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction history as raw strings."""
    return tables.read_raw_lines(spark, tables.table_path(data_dir, tables.LINES))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``clean_lines`` output if it is up to date; otherwise clean the raw history."""
    cached = cleaned.load_if_current(spark, data_dir)
    return clean(read_raw_history(spark, data_dir)) if cached is None else cached


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all live feed deliveries to date as raw strings."""
    return tables.read_table(spark, data_dir, tables.FEED)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reissued and voided invoices as raw strings."""
    return tables.read_table(spark, data_dir, tables.CORRECTIONS)


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV exports that have landed."""
    return csv_exports.from_table(tables.read_table(spark, data_dir, tables.FILES))
