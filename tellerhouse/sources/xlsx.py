"""Read cell values from an xlsx worksheet. Runs on the executors and uses only the standard library."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

Cell = str | Decimal | None

# Exceptions raised by the zip, XML and number parsers for truncated, encrypted or corrupt workbooks.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
# OOXML escape sequence for characters that XML cannot represent, such as _x000D_ for a carriage return.
_ESCAPED_CHARACTER = re.compile("_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")


class UnreadableWorkbook(Exception):
    """Raised when a file is not a valid workbook or does not contain the requested sheet."""


def read_sheet(content: bytes, sheet_name: str, width: int) -> list[list[Cell]]:
    """Return the first ``width`` cells of each row, skipping the header (row 1) and rows where all are empty.

    The format limits a sheet to about a million rows. They are read eagerly so that corruption
    near the end of a file cannot produce partial results.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as book:
            sheet_part, strings_part = _locate_parts(book, sheet_name)
            strings = (
                [
                    _extract_text(item)
                    for item in _iter_elements(book, strings_part, "si")
                ]
                if strings_part
                else []
            )
            rows, row_number = [], 0
            for row in _iter_elements(book, sheet_part, "row"):
                row_number = int(row.get("r", row_number + 1))
                cells = _parse_cells(row, strings, width)
                if row_number > 1 and any(cell is not None for cell in cells):
                    rows.append(cells)
            return rows
    except _CORRUPT_WORKBOOK_ERRORS as error:
        raise UnreadableWorkbook(f"not an intact workbook: {error}") from error


def _locate_parts(book: zipfile.ZipFile, sheet_name: str) -> tuple[str, str | None]:
    parts, strings_part = {}, None
    for rel in _iter_elements(book, "xl/_rels/workbook.xml.rels", "Relationship"):
        part = parts[rel.get("Id")] = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        ).lstrip("/")
        if rel.get("Type", "").endswith("/sharedStrings"):
            strings_part = part
    for sheet_element in _iter_elements(book, "xl/workbook.xml", "sheet"):
        if sheet_element.get("name") == sheet_name:
            (rel_id,) = (
                value
                for name, value in sheet_element.attrib.items()
                if name.endswith("}id")
            )
            return parts[rel_id], strings_part
    raise UnreadableWorkbook(f"no sheet named {sheet_name}")


def _iter_elements(
    book: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with book.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _parse_cells(
    row: ElementTree.Element, shared_strings: list[str], width: int
) -> list[Cell]:
    cells: list[Cell] = [None] * width
    column = 0
    for cell in row.iterfind("{*}c"):
        letters = cell.get("r", "").rstrip("0123456789")
        ref_column = sum(
            (ord(letter) - ord("A") + 1) * 26**power
            for power, letter in enumerate(reversed(letters))
        )
        column = ref_column or column + 1
        if 1 <= column <= width:
            cells[column - 1] = _parse_cell_value(cell, shared_strings)
    return cells


def _parse_cell_value(cell: ElementTree.Element, shared_strings: list[str]) -> Cell:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.iterfind("{*}is"))) or None
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)] or None
    return Decimal(raw_value) if cell_type == "n" else raw_value


def _extract_text(item: ElementTree.Element) -> str:
    """Return the unescaped plain text or concatenated rich text runs, excluding phonetic hints."""
    nodes = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    return _ESCAPED_CHARACTER.sub(
        lambda match: chr(int(match[1], 16)), "".join(node.text or "" for node in nodes)
    )
