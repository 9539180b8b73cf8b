"""Builders for small xlsx files and a minimal reference reader to compare with the library."""

from __future__ import annotations

import io
import zipfile
from datetime import date, timedelta
from xml.dom import minidom
from xml.sax.saxutils import escape

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_workbook_from_xml(sheet_name, rows_xml, strings_xml=""):
    """Build a workbook whose second sheet is named ``sheet_name`` and contains the given XML."""
    sheets_xml = f'<sheet name="notes" sheetId="1" r:id="a"/><sheet name="{sheet_name}" sheetId="2" r:id="b"/>'
    relationships_xml = (
        f'<Relationship Id="a" Type="{_LINKS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{_LINKS}/worksheet" Target="/xl/worksheets/data.xml"/>'
        f'<Relationship Id="c" Type="{_LINKS}/sharedStrings" Target="sharedStrings.xml"/>'
    )
    notes_xml = '<row r="2"><c r="A2"><v>1</v></c></row>'
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE}">{relationships_xml}</Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_MAIN}"><sheetData>{notes_xml}</sheetData></worksheet>',
        "xl/worksheets/data.xml": f'<worksheet xmlns="{_MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN}">{strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as workbook:
        for name, xml in parts.items():
            workbook.writestr(name, xml)
    return buffer.getvalue()


def make_workbook(sheet_name, rows):
    """Build a workbook with a header row followed by the given rows of strings, numbers and ``None``."""

    def format_cell(cell_ref, value):
        if isinstance(value, str):
            return f'<c r="{cell_ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    xml_rows = [
        f'<row r="{row_num}">{"".join(format_cell(f"{column}{row_num}", value) for column, value in zip("ABCDE", row))}</row>'
        for row_num, row in enumerate([("header",), *rows], start=1)
    ]
    return make_workbook_from_xml(sheet_name, "".join(xml_rows))


def read_workbook(content, sheet_name, columns, date_columns=""):
    """Return the sheet's data rows as tuples of strings, or ``None`` if the file has no such sheet."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    workbook = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return (
            minidom.parseString(workbook.read(part)).getElementsByTagName(tag)
            if part in workbook.namelist()
            else []
        )

    def get_text(node, tag):
        return "".join(
            element.firstChild.data
            for element in node.getElementsByTagName(tag)
            if element.firstChild
        )

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type == "s":
            return shared_strings[int(raw_value)]
        if raw_value and not cell_type and cell.getAttribute("r")[0] in date_columns:
            return str(date(1899, 12, 30) + timedelta(days=int(float(raw_value))))
        return raw_value or get_text(cell, "t")

    rel_ids = {
        sheet.getAttribute("name"): sheet.getAttribute("r:id")
        for sheet in find_elements("xl/workbook.xml", "sheet")
    }
    if sheet_name not in rel_ids:
        return None
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    (target,) = (
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == rel_ids[sheet_name]
    )
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    cells = {
        cell.getAttribute("r"): parse_cell(cell)
        for cell in find_elements("xl/" + target.removeprefix("/xl/"), "c")
    }
    last_row = max((int(cell_ref[1:]) for cell_ref in cells), default=0)
    rows = [
        tuple(cells.get(f"{column}{row}") or None for column in columns)
        for row in range(2, last_row + 1)
    ]
    return [row for row in rows if any(row)]
