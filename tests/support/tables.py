"""Builders for small invoice test tables. All invoices, products and customers are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillroll.operators.cleaning import clean
from tillroll.schema import RAW_COLUMNS

_RAW_FIELDS = [(name, pa.string()) for name in RAW_COLUMNS]
_TIMESTAMP_TYPE = pa.timestamp("us")
_FILE_METADATA_FIELDS = [("file_name", pa.string()), ("received_at", _TIMESTAMP_TYPE)]
SCHEMAS = {
    "lines": _RAW_FIELDS,
    "feed": [("line_id", pa.int64()), ("posted_at", _TIMESTAMP_TYPE), *_RAW_FIELDS],
    "corrections": [
        ("correction_id", pa.int64()),
        ("corrected_at", _TIMESTAMP_TYPE),
        ("is_void", pa.bool_()),
        *_RAW_FIELDS,
    ],
    "files": [
        ("file_id", pa.int64()),
        *_FILE_METADATA_FIELDS,
        ("text_encoding", pa.string()),
        ("file_bytes", pa.binary()),
    ],
    "workbooks": [
        ("workbook_id", pa.int64()),
        *_FILE_METADATA_FIELDS,
        ("file_bytes", pa.binary()),
    ],
}
NEW_YEAR = datetime(2024, 1, 1)


def make_line(**fields) -> dict:
    """Build a raw invoice line from valid defaults, overridden by ``fields``."""
    defaults = ("1", "A", "MUG", "1", "2023-01-02 10:00:00", "2.5", "7", "France")
    overrides = {
        name: None if value is None else str(value) for name, value in fields.items()
    }
    return dict(zip(RAW_COLUMNS, defaults)) | overrides


def message(line_id: int, posted_at: datetime = NEW_YEAR, **fields) -> dict:
    return {"line_id": line_id, "posted_at": posted_at} | make_line(**fields)


def make_correction(correction_id: int, is_void: bool = False, **fields) -> dict:
    metadata = {
        "correction_id": correction_id,
        "corrected_at": NEW_YEAR,
        "is_void": is_void,
    }
    return metadata | make_line(**fields)


def make_file_row(file_id: int, content: bytes, encoding: str | None = None) -> dict:
    """Build a row for either the files or the workbooks table."""
    return {
        "file_id": file_id,
        "workbook_id": file_id,
        "file_name": f"export-{file_id}",
        "received_at": NEW_YEAR + timedelta(hours=file_id),
        "text_encoding": encoding,
        "file_bytes": content,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))


def make_df(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame from ``rows`` with the same schema as the stored table."""
    table = make_arrow_table(table_name, rows)
    spark_types = {
        "int64": "bigint",
        "timestamp[us]": "timestamp_ntz",
        "bool": "boolean",
    }
    columns = (f"{f.name} {spark_types.get(str(f.type), f.type)}" for f in table.schema)
    return spark.createDataFrame(table, ", ".join(columns))


def make_cleaned_lines(spark, *lines: dict):
    return clean(make_df(spark, "lines", list(lines)))


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all five tables to ``data_dir`` and return its path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])),
            data_dir / f"invoice_{name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate history, feed and corrections with ties, nulls, duplicates and boundary values."""
    rng = random.Random(seed)
    lines = [
        row
        for number in range(150)
        for row in _generate_invoice_lines(rng, number, datetime(2022, 9, 1))
    ]
    lines += rng.choices(lines, k=40) + [dict.fromkeys(RAW_COLUMNS)] * 2
    write_off = make_line(quantity=-3, unit_price=0, customer_id=None)
    lines += [write_off | {"stock_code": code} for code in ("P1", "P1", "UNSOLD", None)]

    new_lines = [
        row
        for number in range(200, 260)
        for row in _generate_invoice_lines(rng, number, NEW_YEAR, days=40)
    ]
    delays = (-0.5, 0, 3_600, 3_600.5, 3_601, 86_400, 86_401, 4_000_000)
    feed = [
        message(
            line_id, NEW_YEAR + timedelta(rng.randrange(40), rng.choice(delays)), **row
        )
        for line_id, row in enumerate(new_lines + rng.choices(new_lines + lines, k=30))
    ]
    feed += rng.choices(feed, k=40)

    corrections = []
    for correction_id in rng.sample(range(100), 40):
        number = rng.choice([*range(0, 150, 7), 300, 301])
        version = [
            row | {"invoice_no": f"{number:04}"}
            for row in _generate_invoice_lines(rng, number, NEW_YEAR)
        ]
        corrections += [
            make_correction(correction_id, correction_id % 4 == 0, **row)
            for row in version
        ]
    corrections += [
        make_correction(100, invoice_no=None),
        *rng.choices(corrections, k=10),
    ]

    for rows in (lines, feed, corrections):
        rng.shuffle(rows)
    return {"lines": lines, "feed": feed, "corrections": corrections}


# Synthetic values that are deliberately malformed or extreme.
_DIRTY_VALUES = {
    "invoice_no": [None, "", "0003 ", "3", "C0004", "c5"],
    "stock_code": [None, "", "p1", "P1 ", "SHIP", "É"],
    "description": [
        None,
        "",
        " ",
        "item  1 ",
        'a "b", c\\',
        "two\nlines",
        "cr\r\nlf",
        "小箱 🎁",
    ],
    "quantity": [
        None,
        "",
        "0",
        "0.9",
        "-0.9",
        "6.0",
        " 6 ",
        "1E+02",
        "x",
        "-2147483648",
        "1d",
    ],
    "invoice_date": [
        None,
        "2023-03-26 01:30:00",
        "2023-02-29 10:00:00",
        "25/1/2023 9:00",
        "2023-01-02",
        "2023-01-02T10:00:00",
        "1/2/2023 24:00",
    ],
    "unit_price": [
        None,
        "",
        "tbc",
        "0",
        "-300",
        "1.005",
        "10",
        "10.001",
        "0.625",
        "NaN",
        "1e999",
    ],
    "customer_id": [None, "walk-in", "3.0", " 3", "5000000000", "1e30"],
    "country": [None, "", "UNITED KINGDOM", "France ", "Korea, Republic of", "Curaçao"],
}


def _generate_invoice_lines(
    rng: random.Random, number: int, start: datetime, days: int = 480
) -> list[dict]:
    ts = start + timedelta(
        rng.randrange(0, days, 7), rng.choice((0, 1, 1_800, 1_801, 3_601))
    )
    month_first = f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts.minute:02}"
    sign = rng.choice((1, 1, 1, -1))
    invoice_fields = {
        "invoice_no": f"{number + number // 40:04}",
        "invoice_date": rng.choice((str(ts), month_first)),
        "customer_id": rng.choice((1, 1, 1, 1, 1, None, *range(2, 14))),
        "country": rng.choice(("United Kingdom", "United Kingdom", "France", "Spain")),
    }
    rows = []
    for code in rng.sample(range(14), rng.choice((1, 2, 3, 5, 11, 13))):
        row = make_line(
            stock_code=f"P{code}",
            description=f"ITEM {code - code % 3 // 2}",
            quantity=sign * rng.choice((1, 1, 2, 5)),
            unit_price=rng.choice(("2.5", "2.5", "2.50", "1.25", "3")),
            **invoice_fields,
        )
        dirty_columns = (name for name in _DIRTY_VALUES if rng.random() < 0.06)
        rows.append(
            row | {name: rng.choice(_DIRTY_VALUES[name]) for name in dirty_columns}
        )
    return rows
