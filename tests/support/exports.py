"""Builders for synthetic CSV files and workbooks, plus a pure-Python reference CSV parser."""

import csv
import io
import zipfile
from xml.sax.saxutils import escape

from tillroll.schema import HEADER_NAMES, RAW_COLUMNS

HEADER = ",".join(HEADER_NAMES.values())

_MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_LINK_TYPES = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
# Cell style indices used in the test workbooks.
BUILT_IN_DATE = 1
CUSTOM_DATE = 2
CUSTOM_NUMBER = 3
_STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.00 &quot;days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/>'
    "</cellXfs>"
)


def csv_text(
    lines: list[dict], columns=RAW_COLUMNS, line_end: str = "\n", **dialect
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end, **dialect)
    writer.writerow(HEADER_NAMES.get(name, name) for name in columns)
    writer.writerows([line.get(name) for name in columns] for line in lines)
    return buffer.getvalue()


def parse_export(content: bytes, encoding: str | None = None) -> list[dict] | None:
    """Parse an export into raw lines with the ``csv`` module; return None on a missing column."""
    text = content.decode(encoding or "utf-8", "replace").removeprefix("\ufeff")
    header, *records = [r for r in csv.reader(io.StringIO(text, newline="")) if r] or [
        []
    ]
    if not set(HEADER_NAMES.values()) <= set(header):
        return None
    rows = (dict(zip(header, record)) for record in records)
    return [
        {column: row.get(name) or None for column, name in HEADER_NAMES.items()}
        for row in rows
    ]


def text_cell(text: str, reference: str = "") -> str:
    ref_attr = f' r="{reference}"' if reference else ""
    return f'<c{ref_attr} t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'


def text_row(texts) -> str:
    return f"<row>{''.join(text_cell(text or '') for text in texts)}</row>"


def workbook(
    *sheets: str, active: int = 0, strings: str = "", settings: str = ""
) -> bytes:
    """Build an .xlsx file whose sheets contain the given ``<row>`` elements."""

    def build_relationships(*targets: tuple[str, str, str]) -> str:
        elements = (
            f'<Relationship Id="{rel_id}" Type="{_LINK_TYPES}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in targets
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheet_indices = range(len(sheets))
    tabs = "".join(
        f'<sheet name="S{n}" sheetId="{n + 1}" r:id="s{n}"/>' for n in sheet_indices
    )
    parts = {
        "_rels/.rels": build_relationships(
            ("book", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": (
            f'<workbook {_MAIN} xmlns:r="{_LINK_TYPES}">{settings}<bookViews>'
            f'<workbookView activeTab="{active}"/></bookViews><sheets>{tabs}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("texts", "sharedStrings", "/xl/sharedStrings.xml"),
            ("looks", "styles", "styles.xml"),
            *((f"s{n}", "worksheet", f"worksheets/tab{n}.xml") for n in sheet_indices),
        ),
        "xl/sharedStrings.xml": f"<sst {_MAIN}>{strings}</sst>",
        "xl/styles.xml": f"<styleSheet {_MAIN}>{_STYLES}</styleSheet>",
    }
    for n, rows in enumerate(sheets):
        sheet = f"<worksheet {_MAIN}><sheetData>{rows}</sheetData></worksheet>"
        parts[f"xl/worksheets/tab{n}.xml"] = sheet
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def workbook_of(lines: list[dict]) -> bytes:
    """Build a workbook with the standard header and the given lines as text cells."""
    body = (text_row(line[name] for name in RAW_COLUMNS) for line in lines)
    return workbook(text_row(HEADER_NAMES.values()) + "".join(body))
