"""Executor-side parsing of XLSX and CSV bytes into rows of cell text.

Titles, headers and cells are interpreted downstream, in Spark. This module imports nothing from the
package so that it can be pickled by value and shipped to the executors with the job.
"""

import csv
import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, islice
from xml.etree import ElementTree

import pyarrow as pa

# (row number, text of non-empty cells by column number, value types of non-text cells by column number)
Row = tuple[int, dict[int, str], dict[int, str]]
# Parses a file's bytes into its title and the non-empty rows of its first sheet.
SheetReader = Callable[[bytes], tuple[str | None, Iterator[Row]]]
# Predicate on (file title, column header) that decides whether to keep the column's cells.
CellFilter = Callable[[str | None, str], bool]

RECORD_SCHEMA = """row_no int, cells map<int,string>, kinds map<int,string>,
    title string, row_count bigint, error string"""
RECORDS_PER_BATCH = 10_000
XML_CHUNK_BYTES = 65_536
MAX_CELL_INDEX = 2**31 - 1
VALUE_KINDS = {"n": "number", "b": "boolean", "d": "date", "e": "error"}

# Exceptions the standard library raises for truncated, encrypted or wrong-format files.
DECODE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    csv.Error,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
# XLSX escape sequence for a control character, or for an underscore that would otherwise start an escape.
ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(00[01][0-9A-F]|005F)_")


def decode_files(
    batches: Iterator[pa.RecordBatch],
    read: Callable[[dict], Iterator[dict]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Expand batches of files into size-limited batches of records, carrying over each file's other columns."""
    records = (
        file | record
        for batch in batches
        for file in batch.to_pylist()
        for record in read(file)
    )
    while chunk := list(islice(records, RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def file_records(
    data: bytes, opener: SheetReader, header_row: int, keeps: CellFilter | None
) -> Iterator[dict]:
    """Yield the rows below the header (skipped if `keeps` is None), then one file-level record with no row number."""
    header, excluded_columns, row_count = {}, [], 0
    try:
        title, rows = opener(data)
        for row_no, cells, kinds in rows:
            if row_no == header_row:
                header = cells
                excluded_columns = [
                    column
                    for column, name in header.items()
                    if keeps and not keeps(title, name)
                ]
            elif row_no > header_row:
                row_count += 1
                if keeps:
                    for column in excluded_columns:
                        cells.pop(column, None)
                    yield {"row_no": row_no, "cells": cells, "kinds": kinds}
    except DECODE_ERRORS as exc:
        yield {"error": f"{type(exc).__name__}: {exc}"}
    else:
        yield {"title": title, "cells": header, "row_count": row_count}


def open_csv(data: bytes) -> tuple[None, Iterator[Row]]:
    """Parse a UTF-8 CSV file into records numbered from 1, not counting blank lines."""
    csv.field_size_limit(max(len(data), csv.field_size_limit()))
    text = io.TextIOWrapper(
        io.BytesIO(data), encoding="utf-8-sig", errors="replace", newline=""
    )
    records = enumerate(filter(None, csv.reader(text)), 1)
    return None, (
        (row_no, {column: field for column, field in enumerate(fields, 1) if field}, {})
        for row_no, fields in records
        if any(fields)
    )


def open_xlsx(data: bytes) -> tuple[str | None, Iterator[Row]]:
    """Return a workbook's title (cell A1 of the active sheet) and the rows of its first sheet in tab order."""
    archive = zipfile.ZipFile(io.BytesIO(data))
    workbook_part = dict(_read_relationships(archive, "").values())["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    relationships = _read_relationships(archive, workbook_part)
    sheet_parts = [
        relationships[rel_id][1]
        for sheet in workbook.iterfind("{*}sheets/{*}sheet")
        for name, rel_id in sheet.items()
        if name.endswith("}id")
    ]
    strings_part = dict(relationships.values()).get("sharedStrings")
    shared_strings = (
        [_text(item) for item in _iter_child_elements(archive, strings_part, "{*}sst")]
        if strings_part
        else []
    )

    view = workbook.find("{*}bookViews/{*}workbookView")
    active_index = 0 if view is None else int(view.get("activeTab", 0))
    active_rows = _iter_sheet_rows(archive, sheet_parts[active_index], shared_strings)
    head = list(islice(active_rows, 1))
    title = next((cells.get(1) for row_no, cells, _ in head if row_no == 1), None)
    return title, (
        _iter_sheet_rows(archive, sheet_parts[0], shared_strings)
        if active_index
        else chain(head, active_rows)
    )


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Map each relationship ID of a part to its (type, archive member path)."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in relationships
    }


def _iter_child_elements(
    archive: zipfile.ZipFile, part: str, path: str
) -> Iterator[ElementTree.Element]:
    """Stream the children of the element at `path`, removing each from the tree once it is fully parsed."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as xml:
        while chunk := xml.read(XML_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.findall(path):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{path}/*")


def _iter_sheet_rows(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[Row]:
    row_no = 0
    for row in _iter_child_elements(archive, part, "*/{*}sheetData"):
        namespace = row.tag.removesuffix("row")
        row_no = int(row.get("r", row_no + 1))
        column = 0
        cells = {}
        kinds = {}
        for cell in row.findall(namespace + "c"):
            column = (
                _parse_column_number(cell.get("r", "").rstrip("0123456789"))
                or column + 1
            )
            cell_type = cell.get("t", "n")
            value = cell.findtext(namespace + "v")
            if cell_type == "inlineStr":
                value = "".join(map(_text, cell.findall(namespace + "is")))
            elif cell_type == "s" and value:
                value = shared_strings[int(value)]
            if value:
                cells[column] = value
                if cell_type in VALUE_KINDS:
                    kinds[column] = VALUE_KINDS[cell_type]
        if cells:
            if max(map(abs, (row_no, *cells))) > MAX_CELL_INDEX:
                raise ValueError(f"Row {row_no} has a cell outside any sheet")
            yield row_no, cells, kinds


def _text(item: ElementTree.Element) -> str:
    """Extract a string item's plain text and rich text runs, ignoring phonetic hints."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        text = item[0].text or ""
    else:
        text = "".join(
            node.text or ""
            for path in ("{*}t", "{*}r/{*}t")
            for node in item.iterfind(path)
        )
    return (
        ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_column_number(letters: str) -> int:
    """Convert column letters to a number: 1 for 'A', 27 for 'AA', and 0 for a cell with no reference."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
