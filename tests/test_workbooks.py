"""Tests for reading workbooks. The corrupt files used here are synthetic."""

import pytest

from tests.support.compare import assert_same_rows, read_csv_folder, rows
from tests.support.exports import (
    BUILT_IN_DATE,
    CUSTOM_DATE,
    CUSTOM_NUMBER,
    text_cell,
    text_row,
    workbook,
)
from tests.support.tables import make_file_row, write_tables
from tillroll.plans import ingestion
from tillroll.schema import HEADER_NAMES, RAW_COLUMNS
from tillroll.sources import csv_exports
from tillroll.sources.xlsx import Workbook

SHARED_STRINGS_XML = "<si><t> a </t></si><si><r><t>b</t></r><r><t>c_x000D_</t></r><rPh><t>x</t></rPh></si>"


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', " a "),
        ('<c t="s"><v>1</v></c>', "bc\r"),
        ("<c><v>6.0</v></c>", "6"),
        ("<c><v>1E+2</v></c>", "100"),
        ("<c><v>-0.0</v></c>", "0"),
        ("<c><v>2.5499999999999998</v></c>", "2.55"),
        ("<c><v>1e-7</v></c>", "0.0000001"),
        ("<c><f>2*3</f><v>6</v></c>", "6"),
        ('<c t="str"><f>A1</f><v>007</v></c>', "007"),
        ('<c t="e"><v>#N/A</v></c>', "#N/A"),
        ('<c t="d"><v>2023-01-02T10:00:00.6</v></c>', "2023-01-02 10:00:01"),
        (f'<c s="{BUILT_IN_DATE}"><v>44562.41638888889</v></c>', "2022-01-01 09:59:36"),
        (f'<c s="{CUSTOM_DATE}"><v>44562.999999</v></c>', "2022-01-02 00:00:00"),
        (f'<c s="{BUILT_IN_DATE}"><v>5012345678900</v></c>', "5012345678900"),
        (f'<c s="{CUSTOM_NUMBER}"><v>1.5</v></c>', "1.5"),
    ],
)
def test_cells_are_read_as_text(cell, text):
    assert list(
        Workbook(workbook(f"<row>{cell}</row>", strings=SHARED_STRINGS_XML)).rows()
    ) == [(1, {1: text})]


def test_supports_1904_date_system():
    row = f'<row><c s="{BUILT_IN_DATE}"><v>1.5</v></c></row>'
    content = workbook(row, settings='<workbookPr date1904="1"/>')
    assert list(Workbook(content).rows()) == [(1, {1: "1904-01-02 12:00:00"})]


def test_maps_active_sheet_columns_by_header_and_reports_rejected_workbooks(
    spark, tmp_path
):
    header = text_row(["Till", *reversed(HEADER_NAMES.values())])
    body = f'<row r="4">{text_cell("Peru", "B4")}{text_cell("09", "I4")}</row><row r="5"><c/></row>'
    body += f'<row r="7">{text_cell("only a note", "AA7")}</row>'
    valid = workbook(text_row(["Cover"]), header + body, active=1)
    missing_columns = workbook(text_row(list(HEADER_NAMES.values())[2:]) + body)
    files = [
        make_file_row(*pair)
        for pair in enumerate([valid, valid[:-40], missing_columns, b""])
    ]
    data_dir = write_tables(tmp_path, workbooks=files)

    lines = ingestion.workbook_to_csv(spark, data_dir, data_dir)

    assert_same_rows(lines, [(0, 4, "09", *[None] * 6, "Peru"), (0, 7, *[None] * 8)])
    _, rejected = read_csv_folder(tmp_path / "workbook_to_csv" / "refused_workbooks")
    assert sorted(rejected) == [
        ["1", "export-1", "cannot be opened: File is not a zip file"],
        ["2", "export-2", "missing columns: InvoiceNo, StockCode"],
        ["3", "export-3", "cannot be opened: File is not a zip file"],
    ]


def test_converted_csv_round_trips(spark, data_root, tmp_path):
    lines = ingestion.workbook_to_csv(spark, str(data_root / "sf0.01"), str(tmp_path))
    records = csv_exports.from_path(
        spark, f"{tmp_path}/workbook_to_csv/converted_lines"
    )
    expected = rows(lines.select(RAW_COLUMNS))
    assert len(expected) > 1000
    assert_same_rows(
        csv_exports.extract_raw_lines(records).select(RAW_COLUMNS), expected
    )
