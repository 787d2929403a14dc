"""Load, report on and analyse retail invoice lines with Spark."""

import argparse
import codecs
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date

from pyspark.sql import SparkSession

from tillroll import publishing
from tillroll.analytics import file_checks
from tillroll.analytics.suite import ReportOptions, format_answers
from tillroll.errors import TillrollError
from tillroll.functions.charsets import DEFAULT_CHARSET
from tillroll.plans.catalog import JOBS
from tillroll.session import build_session
from tillroll.sources import csv_exports, workbooks
from tillroll.storage.files import child
from tillroll.storage.sinks import store, write_csv
from tillroll.storage.workspace import checkpoint

_MAX_DISPLAY_ROWS = 20
_MAX_DISPLAY_WIDTH = 60
_BOOLEANS = {"true": True, "false": False}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    if args.command == "run":
        try:
            args.parameters = _parse_job_parameters(args)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        args.handler(spark or build_session(args.master), args)
    except TillrollError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    options = ReportOptions(args.home_country, args.top_countries, args.top_customers)
    answers = publishing.run_report_job(
        spark,
        args.input,
        args.output,
        args.encoding,
        options,
        args.single_file,
        not args.brief,
    )
    print(format_answers(answers.collect()), end="")


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    exports = csv_exports.from_path(spark, args.input, args.encoding)
    validation = checkpoint(file_checks.validate(exports))
    validation.groupBy("status").count().orderBy("status").show()
    if args.schema:
        file_checks.infer_schema(csv_exports.extract_raw_lines(exports)).orderBy(
            "column_name"
        ).show()
        csv_exports.extract_raw_lines(exports).drop("file_id").show(
            5, truncate=_MAX_DISPLAY_WIDTH
        )
    if args.strict:
        file_checks.require_valid(validation)
    validation.filter("status != 'ok'").orderBy("file_name").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    exports = csv_exports.from_path(spark, args.input, args.encoding)
    print(
        f"Stored {publishing.load_history(exports, args.data).count()} lines in {args.data}"
    )


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    lines = publishing.convert_workbooks(
        workbooks.read_workbooks(spark, args.input), args.output
    )
    print(
        f"Wrote {lines.count()} lines to {child(args.output, publishing.CONVERTED_LINES)}"
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    result = JOBS[args.job](spark, args.data, **args.parameters)
    if not args.save:
        result.show(_MAX_DISPLAY_ROWS, truncate=_MAX_DISPLAY_WIDTH)
        return
    folder = child(args.output, "results", args.job)
    (write_csv if args.save == "csv" else store)(result, folder)
    print(f"Saved the result to {folder}")


def _parse_job_parameters(args: argparse.Namespace) -> dict:
    """Build a job's keyword arguments, parsing each ``--set`` value as the type of its default."""
    if args.save and not args.output:
        raise ValueError("--save needs --output")
    parameters = inspect.signature(JOBS[args.job]).parameters.values()
    kwargs = {p.name: p.default for p in parameters if p.default is not p.empty}
    if "output_dir" in kwargs:
        kwargs["output_dir"] = args.output
    for override in args.set:
        name, _, text = override.partition("=")
        options = kwargs.get("options")
        if is_dataclass(options) and name in asdict(options):
            kwargs["options"] = replace(
                options, **{name: _parse_as_type_of(getattr(options, name), text)}
            )
        elif name in kwargs and name != "options":
            kwargs[name] = _parse_as_type_of(kwargs[name], text)
        else:
            raise ValueError(f"{args.job} has no parameter {name}")
    return kwargs


def _parse_as_type_of(default: object, text: str) -> object:
    if isinstance(default, bool):
        if text.lower() not in _BOOLEANS:
            raise ValueError(f"expected true or false, not {text}")
        return _BOOLEANS[text.lower()]
    if isinstance(default, date):
        return date.fromisoformat(text)
    return text if default is None else type(default)(text)


def _validate_charset(name: str) -> str:
    try:
        codecs.lookup(name)
    except LookupError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    defaults = ReportOptions()

    report = commands.add_parser(
        "report", help="publish all reports from CSV exports or workbooks"
    )
    report.add_argument(
        "input", help="a file, folder or glob with workbooks, CSV files or both"
    )
    report.add_argument("output", help="the folder for the reports and answers.txt")
    report.add_argument("--encoding", type=_validate_charset, default=DEFAULT_CHARSET)
    report.add_argument("--home-country", default=defaults.home_country)
    report.add_argument("--top-countries", type=int, default=defaults.top_countries)
    report.add_argument("--top-customers", type=int, default=defaults.top_customers)
    report.add_argument(
        "--single-file", action="store_true", help="write one file per report"
    )
    report.add_argument(
        "--brief", action="store_true", help="skip the overview and its extra pass"
    )
    report.set_defaults(handler=_report)

    validate = commands.add_parser(
        "validate", help="check CSV exports before loading them"
    )
    validate.add_argument("input", help="a file, folder or glob")
    validate.add_argument("--encoding", type=_validate_charset, default=DEFAULT_CHARSET)
    validate.add_argument(
        "--strict", action="store_true", help="fail if any file is bad"
    )
    validate.add_argument(
        "--schema", action="store_true", help="show types and leading rows too"
    )
    validate.set_defaults(handler=_validate)

    load = commands.add_parser(
        "load", help="store CSV exports as the history that 'run' reads"
    )
    load.add_argument("input", help="a file, folder or glob")
    load.add_argument(
        "data", help="the data folder; its invoice_lines.parquet is replaced"
    )
    load.add_argument("--encoding", type=_validate_charset, default=DEFAULT_CHARSET)
    load.set_defaults(handler=_load)

    convert = commands.add_parser("convert", help="turn workbooks into CSV exports")
    convert.add_argument("input", help="a file, folder or glob")
    convert.add_argument(
        "output", help="the folder for the lines and the refused workbooks"
    )
    convert.set_defaults(handler=_convert)

    commands.add_parser("list", help="list the jobs that 'run' knows")

    run = commands.add_parser("run", help="run one job over a folder of Parquet tables")
    run.add_argument("job", choices=JOBS, metavar="job", help="a name from 'list'")
    run.add_argument(
        "data", help="the folder with invoice_lines.parquet and the other tables"
    )
    run.add_argument(
        "--output", help="the folder for what the job writes and resumes from"
    )
    run.add_argument(
        "--save", choices=("parquet", "csv"), help="save the result; don't show it"
    )
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    run.set_defaults(handler=_run)
    return parser
