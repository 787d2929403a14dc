"""Compare results against expected rows and DuckDB reference queries."""

import csv
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb

from tillroll.plans import sql

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected: Iterable[tuple]) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding error."""
    actual = sorted(actual if isinstance(actual, list) else rows(actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(map(_values_equal, found, wanted)), (
            found,
            wanted,
        )
    assert len(actual) == len(expected), (len(actual), len(expected))


def run_reference_sql(name: str, data_dir) -> tuple[list[tuple], list[tuple]]:
    """Run a job's SQL in DuckDB and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as conn:
        for table in ("invoice_lines", "invoice_feed", "invoice_corrections"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = conn.sql(sql.build_statement(name))
        types = (
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        )
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(df, name: str, data_dir) -> None:
    expected_dtypes, expected_rows = run_reference_sql(name, data_dir)
    assert df.dtypes == expected_dtypes, (df.dtypes, expected_dtypes)
    assert_same_rows(df, expected_rows)


def read_csv_folder(output_dir: Path) -> tuple[list[str], list[list[str]]]:
    """Read the header and records from a Spark CSV output directory, in part file order."""
    headers, records = set(), []
    for part_path in sorted(output_dir.glob("part-*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            header, *part_records = csv.reader(csv_file)
        headers.add(tuple(header))
        records += part_records
    assert len(headers) == 1, headers
    return list(headers.pop()), records


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, float(f"{value:.9g}") if isinstance(value, float) else value)
        for value in row
    )
