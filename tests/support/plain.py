"""Naive reference implementations of jobs that cannot be expressed in SQL. They share no code with the library."""

import html
import io
import re
import zipfile
from dataclasses import dataclass
from datetime import date

from tests.support.workbooks import LEASE_HEADER, column_letters

COLUMN_NUMBERS = {column_letters(number): number for number in range(1, 200)}
Grid = dict[int, dict[int, str]]


def read_grids(data: bytes) -> tuple[Grid, Grid] | None:
    """Parse a simple workbook's first and active sheets by row and column. Return None if it is not a ZIP archive."""
    if not zipfile.is_zipfile(io.BytesIO(data)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(data))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml: str) -> str:
        return html.unescape(
            "".join(re.findall(r"<[tv](?: [^>]*)?>([^<]*)</[tv]>", xml))
        )

    def parse_sheet(rel_id: str) -> Grid:
        target = re.search(
            rf'Id="{rel_id}"[^>]* Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
        )[1]
        rows: Grid = {}
        for letters, row_no, cell_xml in re.findall(
            r'<c r="([A-Z]+)(\d+)"([^>/]*>.*?)</c>', parts[f"xl/{target}"], re.S
        ):
            if value := (
                shared_strings[int(extract_text(cell_xml))]
                if cell_xml.startswith(' t="s"')
                else extract_text(cell_xml)
            ):
                rows.setdefault(int(row_no), {})[COLUMN_NUMBERS[letters]] = value
        return rows

    shared_strings = [
        extract_text(item)
        for item in re.findall(
            r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
        )
    ]
    rel_ids = re.findall(r'r:id="(\w+)"', parts["xl/workbook.xml"])
    return parse_sheet(rel_ids[0]), parse_sheet(
        rel_ids[int(re.search(r'activeTab="(\d+)"', parts["xl/workbook.xml"])[1])]
    )


@dataclass
class ParsedWorkbook:
    path: str
    month: date
    title: str | None
    grid: Grid
    outcome: str = "unreadable"

    @property
    def kind(self) -> str:
        return "equipment" if "Equipment" in self.title.split(" ") else "lease"

    @property
    def key(self) -> str:
        return self.title.split(" ")[-1].split(".")[0]

    @property
    def headers(self) -> dict[int, str]:
        return self.grid.get(2, {})

    @property
    def body(self) -> Grid:
        return {row_no: cells for row_no, cells in self.grid.items() if row_no > 2}

    @property
    def contracts(self) -> dict[int, list]:
        column_by_header = {
            header: column
            for column, header in sorted(self.headers.items(), reverse=True)
        }
        return {
            row_no: [cells.get(column_by_header.get(name)) for name in LEASE_HEADER]
            for row_no, cells in self.body.items()
        }


def parse_workbooks(files: list[dict]) -> list[ParsedWorkbook]:
    """Parse the XLSX rows of the workbooks table and mark each as accepted, superseded or unreadable."""
    workbooks = []
    for file in files:
        if file["file_path"].endswith(".xlsx"):
            first_sheet, active_sheet = read_grids(file["file_bytes"]) or ({}, {})
            workbooks.append(
                ParsedWorkbook(
                    file["file_path"],
                    file["period_end"],
                    active_sheet.get(1, {}).get(1),
                    first_sheet,
                )
            )
    seen = set()
    for workbook in sorted(
        (workbook for workbook in workbooks if workbook.title),
        key=lambda workbook: workbook.path,
        reverse=True,
    ):
        workbook.outcome = (
            "superseded"
            if (workbook.month, workbook.key, workbook.kind) in seen
            else "accepted"
        )
        seen.add((workbook.month, workbook.key, workbook.kind))
    return workbooks


def filter_accepted_workbooks(
    workbooks: list[ParsedWorkbook], kind: str = "lease"
) -> list[ParsedWorkbook]:
    return [
        workbook
        for workbook in workbooks
        if workbook.outcome == "accepted" and workbook.kind == kind
    ]


def merge_leases(leases: list[dict], workbooks: list[ParsedWorkbook]) -> list[dict]:
    """Return the lease rows after each accepted workbook overwrites the stored rows for its client and month."""
    columns = (
        "period_end",
        "source_key",
        "contract_id",
        "contract_name",
        "lease_status",
        "region",
    )
    replaced_keys = {
        (workbook.month, workbook.key)
        for workbook in filter_accepted_workbooks(workbooks)
    }
    retained_rows = [
        row
        for row in leases
        if (row["period_end"], row["source_key"]) not in replaced_keys
    ]
    return [
        {name: row[name] for name in columns} | {"origin": "stored"}
        for row in retained_rows
    ] + [
        dict(zip(columns, (workbook.month, workbook.key, *cells)), origin="workbook")
        for workbook in filter_accepted_workbooks(workbooks)
        for cells in workbook.contracts.values()
    ]


def resolve_brand_keys(
    source_key: str,
    contract_id: str | None,
    contract_name: str | None,
    rules: list[dict],
) -> list[str]:
    def starts_with_any(text: str | None, prefixes: list | None) -> bool:
        return text is not None and any(
            text.startswith(prefix) for prefix in prefixes or [] if prefix is not None
        )

    source_rules = [rule for rule in rules if rule["source_key"] == source_key]
    matches = [
        starts_with_any(contract_name, rule["name_prefixes"])
        or starts_with_any(contract_id, rule["id_prefixes"])
        for rule in source_rules
    ]
    return (
        [
            rule["target_key"]
            for rule, match in zip(source_rules, matches)
            if match != rule["negate"]
        ]
        if source_rules
        else [source_key]
    )


def edit_distance(left: str, right: str) -> int:
    left, right = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text) for text in (left, right)
    )
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        current = [row]
        for column, right_char in enumerate(right):
            current.append(
                min(
                    previous[column] + (left_char != right_char),
                    previous[column + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


def nearest(text: str, candidates: list[str]) -> tuple[str | None, int | None]:
    """Return the closest candidate and its edit distance, or (None, None) if none is within two edits."""
    distance, closest = min(
        ((edit_distance(text, candidate), candidate) for candidate in candidates),
        default=(3, ""),
    )
    return (closest, distance) if distance <= 2 else (None, None)
