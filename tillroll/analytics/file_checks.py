"""Pre-load validation of CSV exports, mostly using DataFrames from ``csv_exports``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, lit, sha2, struct, when

from tillroll.errors import BadFileError
from tillroll.functions.aggregates import is_sale
from tillroll.functions.money import amount_sum_or_zero
from tillroll.functions.parsing import is_number, parse_iso_time
from tillroll.operators.cleaning import clean
from tillroll.operators.joins import join_lookup
from tillroll.schema import HEADER_NAMES
from tillroll.sources import csv_exports
from tillroll.storage.workspace import checkpoint

# Ordered narrowest to widest. Each numeric type can represent the numeric types before it.
_TYPES = ("int", "bigint", "double", "timestamp", "string")
_MAX_REPORTED_BAD_FILES = 10


def validate(exports: DataFrame) -> DataFrame:
    """Return each file's record counts and status: ``ok``, ``missing_columns`` or ``no_valid_lines``."""
    has_required_cols = col("missing_columns").isNull()
    valid_count = count_if(is_number(col("unit_price")))
    status = (
        when(~has_required_cols, "missing_columns")
        .when(valid_count == 0, "no_valid_lines")
        .otherwise("ok")
    )
    return (
        csv_exports.parse_records(exports)
        .groupBy("file_id", "file_name", "missing_columns")
        .agg(
            status.alias("status"),
            when(has_required_cols, count("record")).alias("record_count"),
            when(has_required_cols, valid_count).alias("valid_count"),
        )
        .select(
            "file_id",
            "file_name",
            "status",
            "missing_columns",
            "record_count",
            "valid_count",
        )
    )


def require_valid(validation: DataFrame) -> None:
    """Raise ``BadFileError`` if any file failed :func:`validate`, listing the first few failures."""
    invalid_files = validation.filter(col("status") != "ok")
    reported_files = invalid_files.orderBy("file_name", "file_id").take(
        _MAX_REPORTED_BAD_FILES
    )
    if reported_files:
        reasons = (
            f"{file.file_name} (file {file.file_id}) "
            + (
                f"lacks {file.missing_columns}"
                if file.missing_columns
                else "has no valid lines"
            )
            for file in reported_files
        )
        raise BadFileError(
            f"{invalid_files.count()} file(s) failed validation: {'; '.join(reasons)}"
        )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find byte-identical duplicates of earlier files, with their excess lines and revenue."""
    checksums = checkpoint(
        files.select("file_id", "received_at", sha2("file_bytes", 256).alias("digest"))
    )
    first_file_id = F.min(struct("received_at", "file_id"))["file_id"].alias(
        "first_file_id"
    )
    originals = (
        checksums.groupBy("digest")
        .agg(first_file_id, count("*").alias("n"))
        .filter("n > 1")
    )
    duplicate_ids = join_lookup(checksums, originals, ["digest"]).filter(
        "file_id != first_file_id"
    )
    duplicate_files = checkpoint(
        join_lookup(
            files, duplicate_ids.select("file_id", "first_file_id"), ["file_id"]
        )
    )
    excess_totals = (
        clean(
            csv_exports.extract_raw_lines(csv_exports.from_table(duplicate_files)),
            keep=["file_id"],
        )
        .groupBy("file_id")
        .agg(
            count("*").alias("lines"),
            amount_sum_or_zero("amount", is_sale()).alias("revenue"),
        )
    )
    return duplicate_files.join(excess_totals, "file_id", "left").selectExpr(
        "file_id",
        "file_name",
        "first_file_id",
        "zeroifnull(lines) as excess_lines",
        "zeroifnull(revenue) as excess_revenue",
    )


def infer_types(exports: DataFrame) -> DataFrame:
    """Infer each required column's narrowest type per file, skipping files with missing columns."""
    accepted = exports.filter(col("missing_columns").isNull())
    return infer_schema(csv_exports.parse_records(accepted), "file_id")


def infer_schema(raw: DataFrame, *group_cols: str) -> DataFrame:
    """Infer the narrowest type that fits each raw column, optionally grouped by ``group_cols``."""
    values = raw.withColumnsRenamed(HEADER_NAMES).unpivot(
        list(group_cols), list(HEADER_NAMES.values()), "column_name", "value"
    )
    typed = values.withColumn("type", _narrowest_type(col("value")))
    widest_type = F.max("type")
    is_compatible = (widest_type <= _TYPES.index("double")) | (
        widest_type == F.min("type")
    )
    type_name = when(is_compatible, get(lit(list(_TYPES)), widest_type)).otherwise(
        "string"
    )
    return typed.groupBy(*group_cols, "column_name").agg(
        type_name.alias("inferred_type"), count("value").alias("value_count")
    )


def _narrowest_type(value: Column) -> Column:
    """Return the index of the first type in ``_TYPES`` that can represent the untrimmed string."""
    int_value = when(value.rlike(r"\A[+-]?[0-9]+\z"), value.try_cast("bigint"))
    return (
        when(int_value.between(-(2**31), 2**31 - 1), _TYPES.index("int"))
        .when(int_value.isNotNull(), _TYPES.index("bigint"))
        .when(~value.rlike(r"\s") & is_number(value), _TYPES.index("double"))
        .when(parse_iso_time(value).isNotNull(), _TYPES.index("timestamp"))
        .when(value.isNotNull(), _TYPES.index("string"))
    )
