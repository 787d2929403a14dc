"""Jobs that ingest exports, clean invoice lines and audit data quality."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import file_checks, prices, quality
from tillroll.operators.cleaning import clean, require_lines
from tillroll.plans.inputs import (
    read_exports,
    read_feed,
    read_history,
    read_raw_history,
)
from tillroll.publishing import convert_workbooks
from tillroll.schema import CLEAN_SCHEMA, RAW_COLUMNS
from tillroll.sources import csv_exports, tables
from tillroll.storage import cleaned
from tillroll.storage.sinks import read_csv, store, write_csv
from tillroll.storage.workspace import checkpoint, output_folder


def clean_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the typed history without unpriced lines, failing if no lines remain.

    Later jobs on ``data_dir`` read these lines from the shared cache and skip parsing until the
    raw data changes. If ``output_dir`` is set (it may equal ``data_dir``), the lines are written
    there instead, for jobs that use it as their data directory.
    """
    source_fingerprint = cleaned.fingerprint(spark, data_dir)
    lines = clean(read_raw_history(spark, data_dir))
    require_lines(lines)
    if output_dir:
        return cleaned.save_lines(lines, source_fingerprint, output_dir)
    return cleaned.cache_lines(lines, source_fingerprint, data_dir)


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw lines from accepted CSV exports and list rejected files in ``refused_files``."""
    records = csv_exports.parse_records(read_exports(spark, data_dir))
    filtered = records.filter("record is not null or missing_columns is not null")
    stored = store(
        filtered.select("file_id", "file_name", "missing_columns", *RAW_COLUMNS),
        output_folder(spark, output_dir, "csv_ingest"),
    )
    write_csv(
        csv_exports.refused_files(stored),
        output_folder(spark, output_dir, "refused_files"),
    )
    return stored.filter("missing_columns is null").select("file_id", *RAW_COLUMNS)


def file_validation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check whether each CSV export can be loaded. With ``strict``, raise on an invalid file."""
    validation = file_checks.validate(read_exports(spark, data_dir))
    if strict:
        validation = checkpoint(validation)
        file_checks.require_valid(validation)
    return validation.drop("file_name")


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each export to detect schema drift between files."""
    return file_checks.infer_types(read_exports(spark, data_dir))


def resent_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate CSV exports and the revenue that the reports double-count."""
    return file_checks.find_duplicate_files(
        tables.read_table(spark, data_dir, tables.FILES)
    )


def workbook_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the spreadsheet exports to CSV for the report job, and return their lines."""
    files = tables.read_table(spark, data_dir, tables.WORKBOOKS)
    return convert_workbooks(files, output_folder(spark, output_dir, "workbook_to_csv"))


def csv_roundtrip_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned history to CSV, then read it back and return it."""
    output_path = output_folder(spark, output_dir, "csv_roundtrip_clean")
    write_csv(read_history(spark, data_dir), output_path)
    return read_csv(spark, output_path, CLEAN_SCHEMA)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and distinct values in each column of the raw history."""
    return quality.profile_columns(read_raw_history(spark, data_dir))


def faulty_line_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw lines that cleaning drops or partly nulls, so they can be fixed upstream."""
    invalid_lines = quality.find_invalid_lines(read_raw_history(spark, data_dir))
    return store(
        invalid_lines, output_folder(spark, output_dir, "faulty_line_quarantine")
    )


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines and the amount that they add to reported totals."""
    return quality.find_duplicate_lines(read_raw_history(spark, data_dir))


def invoice_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that reports split due to conflicting customer, country or timestamp values."""
    return quality.find_inconsistent_invoices(read_history(spark, data_dir))


def invoice_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile date formats in the raw history to detect sources that use day-first dates."""
    return quality.profile_date_formats(read_raw_history(spark, data_dir))


def key_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of stock codes and countries, and the revenue reported under them."""
    return quality.find_key_variants(read_history(spark, data_dir))


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the invoice number sequence to check that the history is complete."""
    return quality.find_invoice_number_gaps(read_raw_history(spark, data_dir))


def daily_volume_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily invoice counts with their weekday baseline to detect missing exports."""
    return quality.check_daily_volumes(read_history(spark, data_dir))


def unpriced_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly revenue missing from reports because sales had no parseable price."""
    return prices.summarize_unpriced_sales(read_raw_history(spark, data_dir))


def feed_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late and duplicate feed deliveries to determine when a day's data is complete."""
    return quality.measure_feed_lateness(read_feed(spark, data_dir))
