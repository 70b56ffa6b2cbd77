"""Reading the sheets of one Excel workbook. This runs inside tasks and needs no Excel library."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import cache
from xml.etree import ElementTree

# The built-in number formats of Office Open XML that show a date or a time.
DATE_FORMAT_IDS = {*range(14, 23), 45, 46, 47}

# Control characters that XML cannot hold, and that therefore stand for nothing else in a workbook's CSV:
# the marks for CR and LF within a cell, and the end of a header that a line brings along.
LINE_BREAK_PLACEHOLDERS = "\x01\x02"
HEADER_END = "\x1e"

_LINE_BREAK_TRANSLATION = str.maketrans("\r\n", LINE_BREAK_PLACEHOLDERS)
_NEEDS_QUOTES = re.compile(r'[",\r\n]')
_RELATIONSHIP_ID = (
    "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
)
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    OverflowError,
)


def workbook_as_csv(content: bytes | None) -> str | None:
    """All sheets as one CSV with a line per row, or None if the workbook cannot be read.

    Dates come out as ``yyyy-MM-dd``, with a time if they have one, and numbers with all their digits.
    Empty rows stay as empty lines, so line numbers are row numbers, counted on through the sheets. The
    header of a later sheet leaves an empty line too; where it differs from the first line, it goes
    before each of its rows, up to ``HEADER_END``.
    """
    lines: list[str] = []
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            workbook = _Workbook(archive)
            for sheet in workbook.sheets:
                _append_sheet(lines, workbook.rows(sheet))
    except _CORRUPT_WORKBOOK_ERRORS:
        return None
    return "".join(f"{line}\n" for line in lines)


def _append_sheet(lines: list[str], rows: Iterator[tuple[int, dict[int, str]]]) -> None:
    earlier, header, width = len(lines), None, 0
    for number, cells in rows:
        lines += [""] * (earlier + number - 1 - len(lines))
        width = width or max(cells) + 1
        line = ",".join(
            _escape_csv_field(cells.get(column, ""))
            for column in range(max(width, max(cells) + 1))
        )
        if header is None:
            header = line
            lines.append("" if lines else line)
        else:
            lines.append(line if header == lines[0] else f"{header}{HEADER_END}{line}")


def _escape_csv_field(text: str) -> str:
    if not _NEEDS_QUOTES.search(text):
        return text
    return '"' + text.replace('"', '""').translate(_LINE_BREAK_TRANSLATION) + '"'


class _Workbook:
    def __init__(self, archive: zipfile.ZipFile):
        self.archive = archive
        book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        self.namespace = book.tag.removesuffix("workbook")
        links = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
        targets = {link.get("Id"): link.get("Target") for link in links}
        sheets = (
            targets[sheet.get(_RELATIONSHIP_ID)]
            for sheet in book.findall("{*}sheets/{*}sheet")
        )
        self.sheets = [posixpath.join("/xl", sheet).lstrip("/") for sheet in sheets]
        since_1904 = any(
            p.get("date1904") in ("1", "true") for p in book.findall("{*}workbookPr")
        )
        self.epoch = datetime(1904, 1, 1) if since_1904 else datetime(1899, 12, 30)
        self.strings = [
            self._rich_text(item) for item in self._optional("xl/sharedStrings.xml")
        ]
        self.date_text = cache(self._date_text)
        self.date_styles = _find_date_styles(self._optional("xl/styles.xml"))

    def _optional(self, part: str) -> ElementTree.Element:
        present = part in self.archive.namelist()
        return ElementTree.fromstring(self.archive.read(part) if present else "<none/>")

    def rows(self, part: str) -> Iterator[tuple[int, dict[int, str]]]:
        """Each non-empty row's number, from 1, with its non-empty cells by column, from 0."""
        number, row_tag = 0, self.namespace + "row"
        with self.archive.open(part) as sheet:
            for _, row in ElementTree.iterparse(sheet):
                if row.tag != row_tag:
                    continue
                number, column, cells = int(row.get("r", number + 1)), -1, {}
                for cell in row:
                    column = (
                        _parse_column_index(cell.get("r"))
                        if cell.get("r")
                        else column + 1
                    )
                    if value := self._text_of(cell):
                        cells[column] = value
                row.clear()
                if cells:
                    yield number, cells

    def _text_of(self, cell: ElementTree.Element) -> str:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            return "".join(map(self._rich_text, cell))
        value = cell.findtext(self.namespace + "v", "")
        if not value or kind not in ("s", "n"):
            return value
        if kind == "s":
            return self.strings[int(value)]
        if int(cell.get("s", 0)) in self.date_styles:
            return self.date_text(value)
        return (
            value
            if value.lstrip("-").isdigit()
            else repr(float(value)).removesuffix(".0")
        )

    def _date_text(self, days: str) -> str:
        moment = self.epoch + timedelta(seconds=round(float(days) * 86_400))
        return moment.isoformat(" ").removesuffix(" 00:00:00")

    def _rich_text(self, item: ElementTree.Element) -> str:
        runs = item.findall(self.namespace + "r") or [item]
        return "".join([run.findtext(self.namespace + "t", "") for run in runs])


def _parse_column_index(reference: str) -> int:
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number - 1


def _find_date_styles(styles: ElementTree.Element) -> set[int]:
    """The cell styles whose number format shows a date."""
    formats = set(DATE_FORMAT_IDS)
    for custom in styles.findall("{*}numFmts/{*}numFmt"):
        placeholders = re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", custom.get("formatCode", ""))
        if re.search("[dmyhs]", placeholders, re.IGNORECASE):
            formats.add(int(custom.attrib["numFmtId"]))
    cell_styles = styles.findall("{*}cellXfs/{*}xf")
    return {
        i
        for i, style in enumerate(cell_styles)
        if int(style.get("numFmtId", 0)) in formats
    }
