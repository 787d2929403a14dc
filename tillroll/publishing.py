"""Ingest exports and publish reports for the ``report``, ``load`` and ``convert`` commands."""

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tillroll.analytics import file_checks
from tillroll.analytics.reports import REPORTS
from tillroll.analytics.suite import (
    ReportOptions,
    ReportSuite,
    answers,
    format_answers,
    build_previews,
)
from tillroll.analytics.totals import ALL_GRAINS, FILE_GRAIN, shared_totals
from tillroll.errors import InputNotFoundError, MissingColumnsError
from tillroll.functions.aggregates import total
from tillroll.functions.charsets import DEFAULT_CHARSET
from tillroll.functions.money import amount_sum, amount_sum_or_zero, format_doubles
from tillroll.operators.cleaning import clean, clean_or_nullify, require_lines
from tillroll.schema import HEADER_NAMES
from tillroll.sources import csv_exports, inputs, tables, workbooks
from tillroll.storage.files import child, write_text
from tillroll.storage.sinks import read_csv, store, write_csv
from tillroll.storage.workspace import checkpoint

log = logging.getLogger(__name__)

ANSWERS_FILE = "answers.txt"
CONVERTED_LINES = "converted_lines"
INPUT_FILES = "input_files"
OVERVIEW_FILE = "overview.txt"
_MAX_CONCURRENT_REPORTS = 6
_MAX_LISTED_REJECTIONS = 20
_PREVIEW_LINES = 5


class PublishResult(NamedTuple):
    """The result of a report run: the input file audit and the ten answers."""

    files: DataFrame
    answers: DataFrame


def run_report_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    encoding: str = DEFAULT_CHARSET,
    options: ReportOptions = ReportOptions(),
    single_file: bool = False,
    overview: bool = True,
) -> DataFrame:
    """Publish all reports from the workbooks and CSV exports at a file, folder or glob path.

    ``.xlsx`` files are read as workbooks, and all other files as CSV in the given ``encoding``.
    Returns the ten answers; see :func:`report_on_files`.
    """
    exports_df = csv_exports.from_path(
        spark, str(input_path), encoding, leave_out=workbooks.WORKBOOK_NAME_PATTERN
    )
    workbooks_df = workbooks.read_workbooks(spark, input_path)
    if not workbooks_df.isEmpty():
        return report_on_files(
            workbooks_df, exports_df, output_dir, options, single_file, overview
        ).answers
    if exports_df.isEmpty():
        raise InputNotFoundError(
            f"Neither a workbook nor a CSV file was found at {input_path}"
        )
    return publish(
        inputs.from_exports(exports_df), output_dir, options, single_file, overview
    ).answers


def report_on_files(
    workbooks_df: DataFrame,
    exports_df: DataFrame,
    output_dir: str,
    options: ReportOptions = ReportOptions(),
    single_file: bool = False,
    overview: bool = True,
) -> PublishResult:
    """Run :func:`publish` on workbooks and CSV exports, skipping CSVs that duplicate a workbook."""
    records_df = inputs.from_workbooks_and_exports(
        checkpoint(workbooks.parse_sheet_rows(workbooks_df)), exports_df
    )
    return publish(records_df, output_dir, options, single_file, overview)


def report_on_workbooks(
    workbooks_df: DataFrame,
    output_dir: str,
    options: ReportOptions = ReportOptions(),
    single_file: bool = False,
) -> DataFrame:
    """Convert a table of workbooks to CSV and run :func:`report_on_exports` on the result."""
    convert_workbooks(workbooks_df, output_dir)
    exports_df = csv_exports.from_path(
        workbooks_df.sparkSession, child(output_dir, CONVERTED_LINES)
    )
    return report_on_exports(exports_df, output_dir, options, single_file)


def report_on_exports(
    exports_df: DataFrame,
    output_dir: str,
    options: ReportOptions = ReportOptions(),
    single_file: bool = False,
) -> DataFrame:
    """Validate and clean CSV exports, :func:`publish` all reports, and return the ten answers."""
    return publish(
        inputs.from_exports(exports_df), output_dir, options, single_file
    ).answers


def publish(
    records_df: DataFrame,
    output_dir: str,
    options: ReportOptions = ReportOptions(),
    single_file: bool = False,
    overview: bool = False,
) -> PublishResult:
    """Write all reports and the input file audit in one pass over the input records.

    Writes to ``output_dir`` a CSV folder per report, ``answers.txt``, and ``input_files`` with each
    file's status, counts and revenue, overwriting the output of earlier runs. If there are no valid
    lines, only ``input_files`` is written. With ``overview``, also logs and writes a text summary
    of the inferred schema, sample cleaned lines and each ranking's top rows, which requires a
    second pass.
    """
    lines_df = clean_or_nullify(records_df, FILE_GRAIN)
    with shared_totals(lines_df, (*ALL_GRAINS, FILE_GRAIN)) as totals:
        grouped_by_file = totals.by(*FILE_GRAIN).groupBy("file")
        audit_df = _audit_input_files(
            grouped_by_file.agg(
                total("row_count", col("is_record")).alias("record_count"),
                total("line_count").alias("valid_count"),
                amount_sum_or_zero("sales_total").alias("revenue"),
            ),
            output_dir,
        )
        suite = ReportSuite(totals, options)
        with ThreadPoolExecutor(1) as pool:
            answers_future = pool.submit(
                inheritable_thread_target(totals.spark)(_compute_answer_rows), suite
            )
            write_reports(suite, output_dir, single_file)
        if overview:
            overview_text = _format_overview(inputs.raw_lines(records_df), suite)
            write_text(totals.spark, child(output_dir, OVERVIEW_FILE), overview_text)
            log.info("%s", overview_text)
        return PublishResult(
            audit_df, _write_answers_file(answers_future.result(), output_dir)
        )


def write_reports(
    suite: ReportSuite, output_dir: str, single_file: bool = False
) -> DataFrame:
    """Write the twelve reports as CSV folders and return a manifest built by reading them back."""
    require_lines(suite.totals.by("year_month"))
    spark = suite.totals.spark

    def write_report(name: str) -> DataFrame:
        report_df = suite.report(name)
        report_dir = child(output_dir, name)
        write_csv(format_doubles(report_df), report_dir, single_file)
        return read_csv(spark, report_dir, report_df.schema).select(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            amount_sum(f"double({REPORTS[name].figure})").alias("measure_total"),
        )

    # Most reports are too small to saturate a cluster, so run several concurrently.
    with ThreadPoolExecutor(_MAX_CONCURRENT_REPORTS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_report), name)
            for name in REPORTS
        ]
        return reduce(DataFrame.union, (future.result() for future in futures))


def write_answers(suite: ReportSuite, output_dir: str) -> DataFrame:
    """Write the ten answers to a text file and return them as a DataFrame."""
    return _write_answers_file(_compute_answer_rows(suite), output_dir)


def load_history(exports_df: DataFrame, data_dir: str) -> DataFrame:
    """Store the raw lines of CSV exports as the data folder's history table, and return them."""
    grouped_by_file = inputs.from_exports(exports_df).groupBy("file")
    _audit_input_files(
        grouped_by_file.agg(count_if("is_record").alias("record_count")), data_dir
    )
    return store(
        csv_exports.extract_raw_lines(exports_df),
        tables.table_path(data_dir, tables.LINES),
    )


def convert_workbooks(workbooks_df: DataFrame, output_dir: str) -> DataFrame:
    """Convert a table of workbooks to CSV exports, and return the extracted lines.

    Writes ``converted_lines``, the report job's input, and ``refused_workbooks`` to ``output_dir``.
    """
    sheet_rows_df = checkpoint(workbooks.parse_sheet_rows(workbooks_df))
    lines_df = workbooks.raw_lines(sheet_rows_df)
    write_csv(
        lines_df.withColumnsRenamed(HEADER_NAMES), child(output_dir, CONVERTED_LINES)
    )
    write_csv(
        workbooks.refused_workbooks(sheet_rows_df),
        child(output_dir, "refused_workbooks"),
    )
    return lines_df


def _compute_answer_rows(suite: ReportSuite) -> DataFrame:
    return checkpoint(answers(suite))


def _write_answers_file(answers_df: DataFrame, output_dir: str) -> DataFrame:
    write_text(
        answers_df.sparkSession,
        child(output_dir, ANSWERS_FILE),
        format_answers(answers_df.collect()),
    )
    return answers_df


def _audit_input_files(file_stats_df: DataFrame, output_dir: str) -> DataFrame:
    """Write and log the input file audit first, then raise if every file was rejected."""
    is_loaded = f"file.status = '{inputs.LOADED}'"
    metric_exprs = (
        f"if({is_loaded}, {name}, null) as {name}" for name in file_stats_df.columns[1:]
    )
    audit_df = checkpoint(file_stats_df.selectExpr("file.*", *metric_exprs))
    audit_dir = child(output_dir, INPUT_FILES)
    write_csv(audit_df, audit_dir)

    counts_df = audit_df.agg(
        total("record_count"), count("record_count"), count("reason")
    )
    row_count, loaded_count, rejected_count = counts_df.first()
    log.info("Read %d rows from %d files", row_count, loaded_count)
    log.info("Input schema, all read as text: %s", ", ".join(HEADER_NAMES.values()))
    if rejected_count:
        rejections = (
            audit_df.filter("reason is not null")
            .orderBy("file_name")
            .take(_MAX_LISTED_REJECTIONS)
        )
        details = "; ".join(f"{row.file_name} {row.reason}" for row in rejections)
        message = (
            f"Refused {rejected_count} file(s), all listed in {audit_dir}: {details}"
        )
        if not loaded_count:
            raise MissingColumnsError(message)
        log.warning("%s", message)
    return audit_df


def _format_overview(raw_df: DataFrame, suite: ReportSuite) -> str:
    sections = {
        "Inferred schema": file_checks.infer_schema(raw_df).orderBy("column_name"),
        "Some cleaned lines": clean(raw_df).limit(_PREVIEW_LINES),
        "Leading rows": checkpoint(build_previews(suite)).orderBy("report", "position"),
    }
    output_lines = []
    for title, df in sections.items():
        rows = (" | ".join(map(str, row)) for row in [df.columns, *df.collect()])
        output_lines += [f"{title}:", *(f"  {row}" for row in rows), ""]
    return "\n".join(output_lines)
