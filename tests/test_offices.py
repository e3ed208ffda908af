"""Tests for loading manually maintained office files. All files, including the corrupt ones, are synthetic."""

import csv
import io
from decimal import Decimal

import pytest

from leasetally.errors import MissingInputError, InvalidInputError
from leasetally.operators.charges import get_rejected_charges
from leasetally.plans import catalog, queries, steps
from leasetally.plans.office import load_and_record_rejects, with_office_files
from leasetally.sources import offices
from leasetally.sources.folders import Folder
from tests.support import plain
from tests.support.tables import FEB, to_multiset, parse_csv_rows, read_rows
from tests.support.workbooks import RawCell, write_files, build_workbook

PRICE_HEADER = ["Lx_Type_Code", "Invoice_Description", "Price"]


@pytest.fixture
def files_of(spark, tmp_path_factory):
    def create_files_df(**contents):
        files = [
            {"file_path": name, "file_bytes": content}
            for name, content in contents.items()
        ]
        return Folder(
            spark, write_files(tmp_path_factory.mktemp("office"), *files)
        ).read()

    return create_files_df


def test_load_names_keeps_last_entry_per_file_and_key(files_of):
    csv_text = '\ufeff"a",Old\r\n\r\nb,"B, ""two""\r\nlines",ignored\na, New é \nshort\n,no key\nc,\nd,D\nd,D'
    names = offices.load_names(
        files_of(first=csv_text.encode(), second=b"a,Other\n", empty=b"")
    )
    assert to_multiset(names) == to_multiset(
        [
            ("first", "a", " New é ", 2, True),
            ("first", "b", 'B, "two"\r\nlines', 1, False),
            ("first", "d", "D", 2, False),
            ("second", "a", "Other", 1, False),
        ]
    )


def test_long_csv_field_is_not_truncated(files_of):
    assert (
        offices.load_names(files_of(long=b"a," + b"x" * 200_000)).first().customer
        == "x" * 200_000
    )


def test_load_charges_accepts_reordered_columns_and_rejects_wrong_headers(
    files_of, store
):
    files = files_of(
        swapped=b"Quantity,Customer_File_Name,Description,Note\n007,a,Fee\n007,a,Fee\n,a,,note\ntbd,a\n,,,\n",
        renamed=b"Customer_File_Name,Description,Qty\na,Fee,1\n",
        shifted=b"Note,Customer_File_Name,Description,Quantity\n,a,Fee,1\n",
        empty=b"",
    )
    assert to_multiset(load_and_record_rejects(files, "charges", store)) == to_multiset(
        [("swapped", "a", "Fee", "007")] * 2 + [("swapped", "a", None, "tbd")]
    )
    assert to_multiset(
        store.read(catalog.REJECTED_OFFICE_FILES).select("file_path", "reason")
    ) == to_multiset((name, "wrong_header") for name in ("renamed", "shifted", "empty"))


def test_rejected_charges_report_first_failure_and_skip_blank_charges(tables_of):
    charges = parse_csv_rows("""
        source_key,description,quantity
        ,Fee,tbd
        a,,1
        a,Fee,
        a,Fee,"1,200"
        a,,
        a,Fee,-2.5
    """)
    assert to_multiset(
        get_rejected_charges(tables_of(extra_items=charges)["extra_items"]).select(
            "input_ref", "reason"
        )
    ) == to_multiset(
        [
            ("1", "no_key"),
            ("2", "no_description"),
            ("3", "no_quantity"),
            ("4", "bad_quantity"),
        ]
    )


def test_load_prices_parses_cells_and_rejects_invalid_files(files_of):
    cells_and_prices = [
        (RawCell("><v>25.879999999999999</v>"), "25.88"),
        (RawCell("><f>1/4000</f><v>2.5E-4</v>"), "0.0002"),
        ("-1.00015", "-1.0002"),
        ("1E3", None),
        ("ten", None),
        (RawCell('t="b"><v>1</v>'), None),
        (1e30, None),
    ]
    sheet = [
        PRICE_HEADER[::-1],
        *([cell, None, "c"] for cell, _ in cells_and_prices),
        [None, "only"],
        [None] * 3 + [1],
    ]
    loaded = offices.load_prices(
        files_of(
            good=build_workbook(sheet),
            cut=build_workbook(sheet)[:200],
            other=build_workbook([["Code"]]),
        )
    )
    assert to_multiset(loaded.rows.drop("file_path")) == to_multiset(
        [
            (row_number, "c", None, price and Decimal(price), not price)
            for row_number, (_, price) in enumerate(cells_and_prices, 2)
        ]
        + [(9, None, "only", None, False)]
    )
    assert to_multiset(loaded.rejected.drop("error")) == to_multiset(
        [("cut", "unreadable"), ("other", "wrong_header")]
    )


def test_load_last_month_skips_invalid_rows_and_rejects_wrong_header(files_of):
    sheet = [
        ["LM_Quantity", "Price", "Date", "Lx_Type_Code", "Quantity"],
        [9, 1.5, None, " a", 2.9],
        [9, None, None, None, 99],
        [9, 1, None, "credit", -1],
        [9, 1, None, "fraction", 0.5],
        [9, 1, None, "words", "many"],
        [9, "free", None, "last", "3"],
    ]
    loaded = offices.load_last_month(
        files_of(
            good=build_workbook(sheet),
            lacking=build_workbook([PRICE_HEADER, ["a", "b", 1]]),
        )
    )
    assert to_multiset(loaded.rows) == to_multiset(
        [("good", 2, " a", 2, Decimal("1.5")), ("good", 7, "last", 3, 0)]
    )
    assert to_multiset(loaded.rejected.drop("error")) == to_multiset(
        [("lacking", "wrong_header")]
    )


def test_unreadable_or_missing_office_files_raise(spark, tables_of, files_of, tmp_path):
    with pytest.raises(InvalidInputError, match="matrix: unreadable"):
        with_office_files(
            tables_of(), {"prices": files_of(matrix=b"not a workbook")}, FEB
        )
    with pytest.raises(MissingInputError, match="nowhere"):
        Folder(spark, str(tmp_path / "nowhere"))


def test_office_file_rejects_combines_all_file_kinds(spark, tables_of):
    price_workbook = build_workbook([PRICE_HEADER])
    files = [
        ("a", "prices", price_workbook),
        ("b", "last_month", price_workbook),
        ("c", "prices", b""),
        ("d", "charges", b"x"),
    ]
    tables = tables_of(
        input_files=[
            dict(zip(("file_path", "file_kind", "file_bytes"), file)) for file in files
        ]
    )
    assert to_multiset(
        queries.office_file_rejects(spark, tables.folder).drop("error")
    ) == to_multiset(
        [
            ("last_month", "b", "wrong_header"),
            ("prices", "c", "unreadable"),
            ("charges", "d", "wrong_header"),
        ]
    )


def test_archived_files_match_reference_parser(spark, sample_dir):
    expected_names = []
    expected_charges = []
    expected_prices = []
    for file in read_rows(sample_dir, "input_files"):
        path, kind, content = file.values()
        if kind in ("names", "charges"):
            lines = filter(
                None, csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
            )
            records = [
                [field or None for field in [*fields, "", ""]] for fields in lines
            ]
            non_empty_records = [
                (row_number, record)
                for row_number, record in enumerate(records, 1)
                if any(record)
            ]
            if kind == "names":
                expected_names += [
                    (path, row_number, *record[:2])
                    for row_number, record in non_empty_records
                ]
            elif set(records[0][:3]) == {
                "Customer_File_Name",
                "Description",
                "Quantity",
            }:
                column_order = sorted(range(3), key=records[0].__getitem__)
                expected_charges += [
                    (path, row_number, *(record[index] for index in column_order))
                    for row_number, record in non_empty_records[1:]
                ]
        elif kind == "prices" and (grids := plain.read_grids(content)):
            header, *data_rows = grids[0].values()
            column_indexes = {header.get(column): column for column in (1, 2, 3)}
            for cells in data_rows if set(column_indexes) == set(PRICE_HEADER) else []:
                code, description, price = (
                    cells.get(column_indexes[name]) for name in PRICE_HEADER
                )
                if code or description or price:
                    is_number = price and price.replace(".", "").isdigit()
                    expected_prices.append(
                        (
                            code,
                            description,
                            round(Decimal(price), 4) if is_number else None,
                        )
                    )
    assert to_multiset(steps.name_records(spark, sample_dir)) == to_multiset(
        expected_names
    )
    assert to_multiset(steps.charge_records(spark, sample_dir)) == to_multiset(
        expected_charges
    )
    assert to_multiset(steps.office_prices(spark, sample_dir)) == to_multiset(
        expected_prices
    )
