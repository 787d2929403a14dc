"""Tests for reading CSV exports. All malformed files used here are synthetic."""

import csv
import gzip
import random

import pyarrow.parquet as pq
import pytest

from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    read_csv_folder,
    rows,
)
from tests.support.exports import HEADER, csv_text, parse_export, workbook_of
from tests.support.tables import make_file_row, make_df, make_line, write_tables
from tillroll.analytics import file_checks
from tillroll.errors import BadFileError, InputNotFoundError
from tillroll.plans import ingestion, inputs, live, reporting
from tillroll.schema import RAW_COLUMNS
from tillroll.sources import csv_exports, split_csv


def generate_edge_case_exports(num_files: int, lines_per_file: int) -> list[bytes]:
    """Generate CSV files with shuffled columns and embedded quotes, commas and line breaks.

    Four extra files are appended: empty, blank, header-only and one with an invalid header.
    """
    rng = random.Random(num_files)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\n\n",
        "\r\n",
        "\\",
        " ",
        "a",
        "é",
        "小",
        "#",
        "\ufeff",
    ]

    def generate_export() -> bytes:
        columns = rng.sample([*RAW_COLUMNS, "Till"], 9)
        records = [
            {name: "".join(rng.choices(tokens, k=rng.randrange(4))) for name in columns}
            for _ in range(lines_per_file)
        ]
        newline = rng.choice(("\n", "\r\n"))
        text = (
            csv_text(records, columns, newline)
            + f"{newline}short,record{newline}"
            + "x," * 12
        )
        return (rng.choice(("", "\ufeff", newline)) + text).encode()

    unusable_files = [
        b"",
        b"\n\n",
        HEADER.encode(),
        HEADER.lower().encode() + b"\n1,2\n",
    ]
    return [generate_export() for _ in range(num_files)] + unusable_files


def expected_lines(files: list[dict]) -> list[tuple]:
    return [
        (file["file_id"], *fields.values())
        for file in files
        for fields in parse_export(file["file_bytes"], file["text_encoding"]) or ()
    ]


def read_descriptions(spark, *files: dict) -> list[str]:
    exports = csv_exports.from_table(make_df(spark, "files", list(files)))
    return [row.description for row in csv_exports.extract_raw_lines(exports).collect()]


@pytest.mark.parametrize("whole_file_bytes", [10**6, 100])
def test_from_table_matches_python_parser(spark, monkeypatch, whole_file_bytes):
    monkeypatch.setattr(csv_exports, "_RECORDS_PER_PIECE", 7)
    files = [
        make_file_row(*pair) for pair in enumerate(generate_edge_case_exports(12, 30))
    ]
    exports = csv_exports.from_table(make_df(spark, "files", files), whole_file_bytes)
    assert_same_rows(csv_exports.extract_raw_lines(exports), expected_lines(files))
    assert_same_rows(
        csv_exports.refused_files(exports).select("file_id"), [(12,), (13,), (15,)]
    )


@pytest.mark.parametrize("whole_file_bytes", [10**6, 0])
def test_from_path_returns_same_rows_for_whole_and_split_files(
    spark, tmp_path, configure, whole_file_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    contents = generate_edge_case_exports(3, 120)
    (tmp_path / "0.csv.gz").write_bytes(gzip.compress(contents[0]))
    for index, content in enumerate(contents[1:], 1):
        (tmp_path / f"{index} of 100%.csv").write_bytes(content)

    exports = csv_exports.from_path(
        spark, str(tmp_path), whole_file_bytes=whole_file_bytes
    )
    exports = exports.checkpoint()

    expected = expected_lines([make_file_row(0, content) for content in contents])
    assert_same_rows(
        csv_exports.extract_raw_lines(exports).drop("file_id"),
        (row[1:] for row in expected),
    )
    counts = file_checks.validate(exports).orderBy("file_name").select("record_count")
    assert [count for count, in rows(counts)] == [122, 122, 122, None, None, 0, None]


@pytest.mark.parametrize("whole_file_bytes", [10**6, 0])
def test_reads_fully_quoted_file_with_bom(spark, tmp_path, configure, whole_file_bytes):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    lines = parse_export(generate_edge_case_exports(1, 200)[0])
    text = csv_text(
        lines, ["Till,\nor shop", *RAW_COLUMNS], "\r\n", quoting=csv.QUOTE_ALL
    )
    (tmp_path / "quoted.csv").write_bytes(text.encode("utf-8-sig"))
    exports = csv_exports.from_path(
        spark, str(tmp_path), whole_file_bytes=whole_file_bytes
    )
    assert_same_rows(
        csv_exports.extract_raw_lines(exports).drop("file_id"), map(dict.values, lines)
    )


def test_split_read_handles_multi_block_records_and_unescaped_quotes(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    long_row = make_line(description="a,b\n" * 30)
    plain_rows = [make_line(description=n) for n in range(40)]
    (tmp_path / "a.csv").write_text(
        csv_text([make_line(), long_row, *plain_rows]).replace("MUG", '10" POT')
    )
    multiline_rows = [make_line(description=f"two\nlines {n}") for n in range(40)]
    (tmp_path / "b.csv").write_text(
        csv_text([make_line(), *plain_rows, *multiline_rows]).replace("MUG", 'POT 10"')
    )

    exports = csv_exports.from_path(spark, str(tmp_path), whole_file_bytes=0)

    expected = [
        row["description"]
        for row in [long_row, *plain_rows, *plain_rows, *multiline_rows]
    ]
    expected += ['10" POT', 'POT 10"']
    assert_same_rows(
        csv_exports.extract_raw_lines(exports).select("description"), zip(expected)
    )


@pytest.mark.parametrize("lines_per_block", [1, 3])
def test_whole_and_split_reads_match_with_random_quoting(
    spark, tmp_path, configure, lines_per_block
):
    rng = random.Random(lines_per_block)
    tokens = [
        '"',
        '"',
        '""',
        ',"',
        '",',
        ",",
        "\n",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "🎁",
        "\ufeff",
    ]
    for index in range(80):
        body = "".join(rng.choices(tokens, k=rng.randrange(70)))
        prefix = rng.choice(("", "\ufeff", '"x\ny",', '\ufeff"x\ny",'))
        (tmp_path / f"{index}.csv").write_bytes(f"{prefix}{HEADER}\n{body}".encode())

    def read_records(whole_file_bytes):
        exports = csv_exports.from_path(
            spark, str(tmp_path), whole_file_bytes=whole_file_bytes
        )
        return rows(csv_exports.parse_records(exports).dropna(subset="record"))

    whole_file_records = read_records(10**6)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(lines_per_block)})
    assert len(whole_file_records) > 300
    assert_same_rows(read_records(0), whole_file_records)


def test_rejects_file_with_oversized_record(spark, tmp_path, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    monkeypatch.setattr(split_csv, "_LARGEST_VALUE_BYTES", 200)
    for num_lines in (20, 200):
        (tmp_path / f"{num_lines}.csv").write_text(
            csv_text([make_line(), make_line(description="a\n" * num_lines)])
        )
    exports = csv_exports.from_path(
        spark, str(tmp_path), whole_file_bytes=0
    ).checkpoint()
    [rejected] = csv_exports.refused_files(exports).collect()
    assert (
        rejected.file_name.endswith("/200.csv")
        and "closing quote" in rejected.missing_columns
    )
    assert csv_exports.extract_raw_lines(exports).count() == 2


def test_unknown_encoding_uses_single_scan_without_python_udf(spark, tmp_path):
    content = csv_text([make_line(description="café")]).encode()
    data_dir = write_tables(tmp_path, files=[make_file_row(1, content, "nonsense")])
    lines = csv_exports.extract_raw_lines(inputs.read_exports(spark, data_dir))
    assert (
        "Python" not in physical_plan(lines)
        and physical_plan(lines).count("FileScan") == 1
    )
    assert lines.first().description == "café"


def test_data_folder_job_reports_status_of_every_workbook_and_export(spark, tmp_path):
    lines = [
        make_line(),
        make_line(),
        make_line(quantity=-1),
        make_line(unit_price="tbc"),
    ]
    workbooks = {
        "a.xlsx": workbook_of(lines),
        "b.xlsx": b"cut off",
        "c.xlsx": workbook_of([]),
    }
    texts = {
        "a.csv": csv_text(lines),
        "b.csv": "",
        "A.csv": csv_text(lines[1:]),
        "d.csv": "x",
    }
    files = {name: text.encode() for name, text in texts.items()} | {
        "e.csv": HEADER.encode()
    }

    def to_file_rows(contents):
        return [
            make_file_row(n, contents[name]) | {"file_name": name}
            for n, name in enumerate(contents)
        ]

    data_dir = write_tables(
        tmp_path, workbooks=to_file_rows(workbooks), files=to_file_rows(files)
    )
    assert_same_rows(
        reporting.data_folder_job(spark, data_dir, data_dir),
        [
            ("workbook", 0, "loaded", 4, 3, 5.0),
            ("workbook", 1, "refused", None, None, None),
            ("workbook", 2, "loaded", 0, 0, 0.0),
            ("csv", 0, "superseded", None, None, None),
            ("csv", 1, "superseded", None, None, None),
            ("csv", 2, "loaded", 3, 2, 2.5),
            ("csv", 3, "refused", None, None, None),
            ("csv", 4, "loaded", 0, 0, 0.0),
        ],
    )
    assert read_csv_folder(tmp_path / "data_folder_job" / "gross_revenue")[1] == [
        ["7.50"]
    ]
    assert read_csv_folder(tmp_path / "data_folder_job" / "distinct_invoice_count")[
        1
    ] == [["1"]]


def test_ingested_sample_exports_match_python_parser(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    files = pq.read_table(data_dir / "invoice_files.parquet").to_pylist()
    lines = ingestion.csv_ingest(spark, str(data_dir), str(tmp_path))
    assert_same_rows(lines, expected_lines(files))
    rejected_ids = {
        str(file["file_id"])
        for file in files
        if parse_export(file["file_bytes"]) is None
    }
    assert {
        record[0] for record in read_csv_folder(tmp_path / "refused_files")[1]
    } == rejected_ids


def test_streamed_sample_exports_match_monthly_sales_sql(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    files = pq.read_table(data_dir / "invoice_files.parquet").to_pylist()
    lines = [dict(zip(RAW_COLUMNS, row[1:])) for row in expected_lines(files)]
    monthly_sales = live.stream_csv_monthly_sales(spark, str(data_dir)).drop(
        "sale_count"
    )
    assert_matches_sql(
        monthly_sales, "monthly_sales", write_tables(tmp_path, lines=lines)
    )


def test_decodes_each_file_with_its_encoding(spark):
    text = csv_text([make_line(description="café")])
    latin1 = text.encode("latin-1")
    common = [
        make_file_row(1, latin1, "iso-8859-1"),
        make_file_row(2, latin1),
        make_file_row(3, text.encode()),
    ]
    assert read_descriptions(spark, *common) == ["café", "caf\ufffd", "café"]
    rare = [
        make_file_row(4, text.encode("utf-16"), "UTF-16"),
        make_file_row(5, text.encode(), "runes"),
    ]
    assert read_descriptions(spark, *common, *rare) == [
        "café",
        "caf\ufffd",
        "café",
        "café",
        "café",
    ]


@pytest.mark.parametrize("encoding", ["ISO-8859-1", "windows-1252", "UTF-16"])
def test_reads_glob_of_large_files_with_explicit_encoding(spark, tmp_path, encoding):
    (tmp_path / "a.csv").write_bytes(
        csv_text([make_line(description="café")]).encode(encoding)
    )
    (tmp_path / "notes.txt").write_text(csv_text([make_line()]))
    exports = csv_exports.from_path(
        spark, f"{tmp_path}/*.csv", encoding, whole_file_bytes=0
    )
    assert rows(csv_exports.extract_raw_lines(exports).select("description")) == [
        ("café",)
    ]


def test_missing_input_error_includes_path(spark, tmp_path):
    with pytest.raises(InputNotFoundError, match=r"\*\.csv"):
        csv_exports.from_path(spark, f"{tmp_path}/*.csv")


def test_preserves_unescaped_quotes_bare_carriage_returns_and_long_fields(spark):
    long_field = 'ab"' * 100_000
    malformed = f'{HEADER}\n1,A,10" POT\n2,B,a\rb\n3,C,"never closed\n4,D,last'.encode()
    files = make_file_row(1, malformed), make_file_row(
        2, csv_text([make_line(description=long_field)]).encode()
    )
    assert read_descriptions(spark, *files) == [
        '10" POT',
        "a\rb",
        '"never closed',
        "last",
        long_field,
    ]


def test_validation(spark, tmp_path):
    contents = [
        csv_text([make_line(), make_line(), make_line(unit_price="tbc")]),
        csv_text([make_line(unit_price=None)]),
        HEADER,
        csv_text([make_line()], RAW_COLUMNS[1:-1]),
        HEADER.replace(",Quantity", ", Quantity"),
        "",
    ]
    files = [
        make_file_row(file_id, text.encode()) for file_id, text in enumerate(contents)
    ]
    data_dir = write_tables(tmp_path, files=files)
    assert_same_rows(
        ingestion.file_validation(spark, data_dir),
        [
            (0, "ok", None, 3, 2),
            (1, "no_valid_lines", None, 1, 0),
            (2, "no_valid_lines", None, 0, 0),
            (3, "missing_columns", "Country, InvoiceNo", None, None),
            (4, "missing_columns", "Quantity", None, None),
            (5, "missing_columns", ", ".join(sorted(HEADER.split(","))), None, None),
        ],
    )
    with pytest.raises(
        BadFileError, match=r"5 file.*export-3 \(file 3\) lacks Country, InvoiceNo"
    ):
        ingestion.file_validation(spark, data_dir, strict=True)


def test_type_inference(spark, tmp_path):
    cases = [
        (["007", "+1", "-2147483648", None], "int"),
        (["1", "2147483648"], "bigint"),
        (["1", str(2**63)], "double"),
        (["1", "6.0", "1E+02"], "double"),
        (["1", " 6"], "string"),
        (["1e999"], "string"),
        (["2023-01-02 10:00:00"], "timestamp"),
        (["2023-01-02 10:00:00", "1"], "string"),
        (["2023-02-30 10:00:00"], "string"),
        (["1/2/2023 10:00"], "string"),
        ([None], "string"),
        ([], "string"),
    ]
    files = [
        make_file_row(
            file_id, csv_text([make_line(quantity=value) for value in values]).encode()
        )
        for file_id, (values, _) in enumerate(cases)
    ]
    data_dir = write_tables(tmp_path, files=[*files, make_file_row(99, b"refused")])
    inferred = rows(ingestion.csv_type_inference(spark, data_dir))
    assert len(inferred) == 8 * len(cases)
    assert sorted(row for row in inferred if row[1] == "Quantity") == [
        (file_id, "Quantity", data_type, len(values) - values.count(None))
        for file_id, (values, data_type) in enumerate(cases)
    ]


def test_resent_file_audit_maps_duplicates_to_original_file(spark, tmp_path):
    original = csv_text(
        [make_line(), make_line(quantity=-1), make_line(unit_price=None)]
    ).encode()
    contents = [original, original + b"\n", original, b"", b"", original]
    data_dir = write_tables(
        tmp_path, files=[make_file_row(*pair) for pair in enumerate(contents)]
    )
    assert_same_rows(
        ingestion.resent_file_audit(spark, data_dir),
        [
            (2, "export-2", 0, 2, 2.5),
            (4, "export-4", 3, 0, 0.0),
            (5, "export-5", 0, 2, 2.5),
        ],
    )


def test_csv_roundtrip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        " ",
        "\t",
        "a",
        "🎁",
        "#",
        "\ufeff",
        "\0",
        "'",
        "null",
    ]
    text_columns = ["invoice_no", "stock_code", "description", "country"]
    lines = [
        make_line(
            **{
                name: "".join(rng.choices(tokens, k=rng.randrange(5)))
                for name in text_columns
            }
        )
        for _ in range(2000)
    ]
    data_dir = write_tables(
        tmp_path, lines=[*lines, make_line(description="long " * 20_000)]
    )
    for _ in range(2):
        exported = ingestion.csv_roundtrip_clean(spark, data_dir, data_dir)
    assert_matches_sql(exported, "csv_roundtrip_clean", data_dir)
