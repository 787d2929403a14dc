"""Read the cells of a workbook's active sheet as text. Spark has no reader for zipped XML."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# IDs of the built-in Office Open XML date and time formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Quoted text, escaped or padding characters, and colours or conditions in a number format.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
# OOXML escapes for control characters and for an underscore that would otherwise start an escape.
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


class Workbook:
    """Reader for an in-memory .xlsx file."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_path = self._links("")["officeDocument"]
        workbook = self._parse(workbook_path)
        rels = self._links(workbook_path)

        view = workbook.find(".//{*}workbookView")
        settings = workbook.find("{*}workbookPr")
        active_index = 0 if view is None else int(view.get("activeTab", 0))
        sheet = workbook.findall("{*}sheets/{*}sheet")[active_index]
        self._sheet_path = next(
            rels[v] for name, v in sheet.items() if name.endswith("}id")
        )
        self._from_1904 = settings is not None and settings.get("date1904") in (
            "1",
            "true",
        )

        shared_strings = self._parse(rels.get("sharedStrings"))
        self._strings = [
            _parse_rich_text(item) for item in shared_strings.findall("{*}si")
        ]
        self._date_styles = _date_styles(self._parse(rels.get("styles")))

    def rows(self) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield the row number and values by column for each non-empty row of the active sheet."""
        row_no = 0
        with self._archive.open(self._sheet_path) as sheet:
            for _, row in ElementTree.iterparse(sheet):
                if row.tag.rpartition("}")[2] != "row":
                    continue
                # Searching by the fully qualified tag is many times faster than by a wildcard.
                namespace = row.tag.removesuffix("row")
                row_no, column, values = int(row.get("r", row_no + 1)), 0, {}
                for cell in row.findall(f"{namespace}c"):
                    column = _column_number(cell.get("r", "")) or column + 1
                    if text := self._text(cell, namespace):
                        values[column] = text
                row.clear()
                if values:
                    yield row_no, values

    def _text(self, cell: Element, namespace: str) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            return "".join(map(_parse_rich_text, cell.findall(f"{namespace}is")))
        if not raw_value:
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return str(raw_value in ("1", "true"))
        if cell_type == "d":
            return _format_timestamp(datetime.fromisoformat(raw_value))
        if cell_type != "n":
            return raw_value
        if int(cell.get("s", 0)) in self._date_styles:
            return self._date_text(raw_value)
        return _format_number(raw_value)

    def _date_text(self, stored: str) -> str:
        days = float(stored)
        # Excel treats 1900 as a leap year, so serial dates below 60 use an epoch one day later.
        epoch_1900 = datetime(1899, 12, 31 if 0 < days < 60 else 30)
        epoch = datetime(1904, 1, 1) if self._from_1904 else epoch_1900
        try:
            return _format_timestamp(epoch + timedelta(days=days))
        except (OverflowError, ValueError):
            return _format_number(stored)

    def _parse(self, path: str | None) -> Element:
        return (
            ElementTree.fromstring(self._archive.read(path))
            if path
            else Element("absent")
        )

    def _links(self, part: str) -> dict[str, str]:
        """Return the target paths of a part's relationships, keyed by both ID and type."""
        folder, name = posixpath.split(part)
        rels = {}
        for rel in self._parse(posixpath.join(folder, "_rels", f"{name}.rels")):
            path = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip(
                "/"
            )
            rels[rel.get("Id")] = rels[posixpath.basename(rel.get("Type"))] = path
        return rels


def _date_styles(styles: Element) -> set[int]:
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[int(custom_format.get("numFmtId"))] = bool(
            re.search("[dmyhs]", code, re.IGNORECASE)
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    )
    return {
        index
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _parse_rich_text(item: Element) -> str:
    namespace = item.tag[: item.tag.find("}") + 1]
    runs = (item, *item.findall(f"{namespace}r"))
    text = "".join(run.findtext(f"{namespace}t", "") for run in runs)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _format_number(stored: str) -> str:
    if stored.lstrip("+-").isdigit():
        return str(int(stored))
    return format(Decimal(repr(float(stored) + 0.0)).normalize(), "f")


def _format_timestamp(timestamp: datetime) -> str:
    rounded = timestamp.replace(tzinfo=None) + timedelta(milliseconds=500)
    return rounded.isoformat(" ", "seconds")
