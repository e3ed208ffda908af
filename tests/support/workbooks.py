"""Helpers for building XLSX files without a spreadsheet library."""

import io
import zipfile
from collections.abc import Sequence
from datetime import date
from pathlib import Path
from xml.sax.saxutils import escape

from tests.support.tables import FEB

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)
LEASE_HEADER = ("Contract ID", "Contract Name", "Lease Status", "Region")


class RawCell(str):
    """A cell given as the XML that follows its address, such as `t="b"><v>1</v>`."""


def column_letters(number: int) -> str:
    return (
        column_letters((number - 1) // 26) + chr(ord("A") + (number - 1) % 26)
        if number
        else ""
    )


def build_workbook(
    *sheets: Sequence[Sequence] | str, active: int = 0, shared: bool = True
) -> bytes:
    """Build an XLSX workbook from sheets in tab order, each given as rows of cells or as raw row XML.

    The sheet files inside the archive are numbered in reverse tab order.
    """
    shared_strings: dict[str, int] = {}

    def render_text(value: str) -> str:
        return f'<t xml:space="preserve">{escape(value)}</t>'

    def render_cell(value: object) -> str:
        if isinstance(value, RawCell):
            return value
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        if shared:
            return (
                f't="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v>'
            )
        return f't="inlineStr"><is>{render_text(value)}</is>'

    def render_row(row_no: int, values: Sequence) -> str:
        non_null_cells = [
            (column, value)
            for column, value in enumerate(values, 1)
            if value is not None
        ]
        cells_xml = "".join(
            f'<c r="{column_letters(column)}{row_no}" {render_cell(value)}</c>'
            for column, value in non_null_cells
        )
        return f'<row r="{row_no}">{cells_xml}</row>'

    parts, targets = {}, []
    for tab_index, rows in enumerate(sheets):
        rows_xml = (
            rows
            if isinstance(rows, str)
            else "".join(
                render_row(*numbered_row) for numbered_row in enumerate(rows, 1)
            )
        )
        targets.append(("worksheet", f"worksheets/sheet{len(sheets) - tab_index}.xml"))
        parts[f"xl/{targets[-1][1]}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    if shared_strings:
        targets.append(("sharedStrings", "/xl/sharedStrings.xml"))
        strings_xml = "".join(
            f"<si>{render_text(value)}</si>" for value in shared_strings
        )
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{SPREADSHEET_NS}">{strings_xml}</sst>'
        )
    sheets_xml = "".join(
        f'<sheet name="Tab{tab_index}" sheetId="{tab_index + 1}" r:id="rId{tab_index}"/>'
        for tab_index in range(len(sheets))
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELATIONSHIPS_NS}"><bookViews><workbookView activeTab="{active}"/></bookViews>'
        f"<sheets>{sheets_xml}</sheets></workbook>"
    )
    parts["xl/_rels/workbook.xml.rels"] = _build_relationships_xml(targets)
    parts["_rels/.rels"] = _build_relationships_xml(
        [("officeDocument", "xl/workbook.xml")]
    )
    return build_zip_archive(parts)


def build_zip_archive(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def build_client_export(
    source_key: str,
    *rows: Sequence,
    header: Sequence = LEASE_HEADER,
    kind: str = "Lease",
) -> bytes:
    """Build a client export workbook with the standard title row."""
    return build_workbook(
        [[f"{kind} Report for {source_key}.portal.example"], header, *rows]
    )


def make_workbook_row(file_name: str, content: bytes, month: date = FEB) -> dict:
    """Build a row for the workbooks table."""
    return {
        "file_path": f"{month:%Y-%m}/{file_name}",
        "period_end": month,
        "file_bytes": content,
    }


def write_files(folder: Path, *files: dict) -> str:
    """Write each row's `file_bytes` to its `file_path` under the folder and return the folder path."""
    for file in files:
        path = folder / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_bytes"])
    return str(folder)


def _build_relationships_xml(targets: Sequence[tuple[str, str]]) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="rId{index}" Type="{DOCUMENT_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{relationships_xml}</Relationships>'
