"""Combine CSV exports and workbooks into one DataFrame, so a job can report every file's status.

Each row has the eight raw columns, ``is_record``, and a ``file`` struct with the ``kind``,
``source_id``, ``file_name``, ``status`` and, for a rejected file, the ``reason``. A file with no
records gets one placeholder row where ``is_record`` is false.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    lit,
    regexp_replace,
    struct,
    when,
)

from tillroll.operators.joins import join_lookup
from tillroll.schema import RAW_COLUMNS
from tillroll.sources import csv_exports

LOADED = "loaded"
REFUSED = "refused"
SUPERSEDED = "superseded"


def from_exports(exports: DataFrame) -> DataFrame:
    """Parse CSV exports into records."""
    return _parse_export_records(exports, superseded=lit(False))


def from_workbooks_and_exports(sheet_rows: DataFrame, exports: DataFrame) -> DataFrame:
    """Union workbook and CSV records. A CSV export with a workbook's file stem is a duplicate.

    Duplicates are marked as superseded and not parsed, even if the workbook is rejected.
    """
    stem = regexp_replace("file_name", r"\.(xlsx|csv)\z", "").alias("stem")
    workbook_stems = (
        sheet_rows.filter("row_no is null")
        .select(stem, lit(True).alias("is_copy"))
        .distinct()
    )
    flagged_exports = join_lookup(
        exports.select("*", stem), workbook_stems, ["stem"], "left"
    )
    sheet_records = sheet_rows.select(
        _file_status_struct(
            "workbook", "workbook_id", col("refusal"), superseded=lit(False)
        ),
        isnotnull("row_no").alias("is_record"),
        *RAW_COLUMNS,
    )
    return sheet_records.union(
        _parse_export_records(flagged_exports, superseded=isnotnull("is_copy"))
    )


def raw_lines(records: DataFrame) -> DataFrame:
    """Return the eight raw columns for every record of the loaded files."""
    return records.filter("is_record").select(*RAW_COLUMNS)


def _parse_export_records(exports: DataFrame, superseded: Column) -> DataFrame:
    file_status = _file_status_struct(
        "csv", "file_id", concat(lit("lacks "), "missing_columns"), superseded
    )
    with_status = exports.select(
        file_status, "positions", when(~superseded, col("body")).alias("body")
    )
    is_record = isnotnull("record").alias("is_record")
    return csv_exports.parse_records(with_status).select(
        "file", is_record, *RAW_COLUMNS
    )


def _file_status_struct(
    kind: str, id_column: str, reason: Column, superseded: Column
) -> Column:
    status = (
        when(superseded, SUPERSEDED).when(reason.isNotNull(), REFUSED).otherwise(LOADED)
    )
    return struct(
        lit(kind).alias("kind"),
        col(id_column).alias("source_id"),
        "file_name",
        status.alias("status"),
        when(~superseded, reason).alias("reason"),
    ).alias("file")
