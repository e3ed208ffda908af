"""Tests for the multi-office close and for reports on edited sheets. All input files are synthetic."""

from decimal import Decimal

from leasetally.cli import main
from leasetally.plans import catalog, office_close
from leasetally.plans.office_close import to_office_table, read_sheet_report
from leasetally.sources.offices import DETAIL_HEADERS
from leasetally.sources.upload import HEADER_LINE
from tests.support.example import AS_OF
from tests.support.tables import FEB, to_multiset
from tests.support.workbooks import (
    RawCell,
    write_files,
    build_client_export,
    build_workbook,
)

ACTIVE_LEASE_ROW = ["1", "Mall", "Active"]


def build_office_files(name, price, leases, **overrides):
    """Build the input files for one office. All offices use the same source key, customer and type codes."""
    price_rows = [["Kay/Co_Active", "Leases", price], ["Kay/Co_Fee", "Fees", 5]]
    files = {
        "names.csv": b"k,Kay/Co\n",
        "charges.csv": b"Customer_File_Name,Description,Quantity\nk,Fee,2.9\nk,Audit,1\n,Fee,1\n",
        "prices.xlsx": build_workbook(
            [["Lx_Type_Code", "Invoice_Description", "Price"], *price_rows]
        ),
        "last_month.xlsx": build_workbook(
            [["Lx_Type_Code", "Quantity", "Price"], ["Kay/Co_Active", 4, price]]
        ),
        "inbox/2024-02/k.xlsx": build_client_export("k", *[ACTIVE_LEASE_ROW] * leases),
        "inbox/2024-03/k.xlsx": build_client_export("k", *[ACTIVE_LEASE_ROW] * 50),
    }
    return [
        {"file_path": f"offices/{name}/{path}", "file_bytes": content}
        for path, content in (files | overrides).items()
        if content is not None
    ]


def test_offices_close_independently_and_rerun_overwrites_their_month(
    store, tmp_path, capsys
):
    def run_close(*files):
        input_dir = write_files(tmp_path / "in", *files)
        assert (
            main(
                [
                    "close-offices",
                    input_dir,
                    "--as-of",
                    str(AS_OF),
                    "--store",
                    str(store.root),
                    "--memo",
                    "M",
                ]
            )
            == 0
        )
        upload_paths = tmp_path.glob(
            "store/office_uploads/2024-02/*/0224_invoice_upload.csv"
        )
        return {
            path.parent.name: path.read_text().removeprefix(HEADER_LINE).splitlines()
            for path in upload_paths
        }

    fee_line = "2402Kay/C,02/29/2024,Kay/Co,Fees,M,2,5.00"
    lease_line_prefix = "2402Kay/C,02/29/2024,Kay/Co,Leases,M,"
    assert run_close(
        *build_office_files(
            "north",
            10,
            3,
            **{
                "inbox/2024-02/u.xlsx": build_client_export(
                    "unknown", ACTIVE_LEASE_ROW
                ),
                "names-old.csv": b"k,Old",
            },
        ),
        *build_office_files("so:uth", 20, 1),
        *build_office_files(
            "idle", 1, 0, **{"charges.csv": b"Customer_File_Name,Description,Quantity"}
        ),
        *build_office_files(
            "broken", 30, 1, **{"prices.xlsx": b"cut off", "names.csv": None}
        ),
    ) == {
        "office=north": [fee_line, f"{lease_line_prefix}3,10.00"],
        "office=so%3Auth": [fee_line, f"{lease_line_prefix}1,20.00"],
        "office=idle": [],
    }
    assert "could not be closed: 1" in capsys.readouterr().out
    assert to_multiset(store.read(office_close.UNCLOSED_OFFICES)) == to_multiset(
        [
            (FEB, "broken", "names", None, "missing"),
            (FEB, "broken", "prices", "offices/broken/prices.xlsx", "unreadable"),
        ]
    )
    assert to_multiset(
        store.read(to_office_table(catalog.CUSTOMER_SUMMARY)).drop("period_end")
    ) == to_multiset(
        [
            ("north", "Kay/Co", 40, 40, 0, False),
            ("north", None, 40, 40, 0, True),
            ("so:uth", "Kay/Co", 30, 80, -50, False),
            ("so:uth", None, 30, 80, -50, True),
            ("idle", None, 0, 0, 0, True),
        ]
    )
    assert to_multiset(
        store.read(to_office_table(catalog.UNMAPPED_KEYS))
    ) == to_multiset([("north", FEB, "lease", "unknown", 1)])
    assert to_multiset(
        store.read(to_office_table(catalog.UNPRICED_CODES))
    ) == to_multiset(
        (name, FEB, "Kay/Co", "Kay/Co_Audit", 1, 1) for name in ("north", "so:uth")
    )
    assert to_multiset(
        store.read(to_office_table(catalog.REJECTED_INPUTS))
    ) == to_multiset(
        (name, "extra", f"offices/{name}/charges.csv:4", FEB, None, "no_key")
        for name in ("north", "so:uth")
    )

    rerun_uploads = run_close(
        *build_office_files("north", 11, 3),
        *build_office_files("so:uth", 20, 1, **{"charges.csv": b"Wrong,Header"}),
    )
    assert rerun_uploads == {
        "office=north": [fee_line, f"{lease_line_prefix}3,11.00"],
        "office=so%3Auth": [],
        "office=idle": [],
    }
    invoice_lines = office_close.read_office_invoice_lines(store, FEB)
    assert to_multiset(
        invoice_lines.select("office", "total", "lm_total")
    ) == to_multiset([("north", 10, 0), ("north", 33, 44)])


def test_edited_sheet_summary_uses_stored_totals(store, tmp_path):
    def run_report(**sheets):
        files = (
            {"file_path": f"{name}.xlsx", "file_bytes": build_workbook(rows)}
            for name, rows in sheets.items()
        )
        assert (
            main(
                [
                    "report-sheets",
                    write_files(tmp_path / "in", *files),
                    "--store",
                    str(store.root),
                ]
            )
            == 0
        )
        return to_multiset(read_sheet_report(store, office_close.SHEET_SUMMARY))

    header = list(DETAIL_HEADERS.values())
    # The first line's quantity was edited from 2 to 3, and its total was not recalculated.
    lines = [
        [
            "02/29/2024",
            "A",
            "Active",
            "A_Active",
            "Leases",
            3,
            30,
            RawCell("><f>F2*G2</f><v>60</v>"),
            1,
            30,
            30,
            1,
            0,
            30,
        ],
        [
            "02/29/2024",
            "A",
            "Closed",
            "A_Closed",
            "Leases",
            0.5,
            "30.25",
            15.125,
            None,
            None,
            "n/a",
            0.5,
            1,
            15.125,
        ],
        ["02/29/2024", "A", "Fee", "A_Fee", "Fees"],
        [None, None, None, "B_Gone", "Leases", 0, 5, 0, 2, 5, 10, -2, 0, -10],
        [*[None] * 5, 2.5, None, 75.125],
    ]
    expected_measures = [
        Decimal(value) for value in "3.5 30.12 75.12 1 30 30 1.5 1 45.12".split()
    ]
    assert run_report(
        a=[header, *lines], blank=[header[:3:-1] + ["Customer"]], short=[header[:-1]]
    ) == to_multiset(
        [
            ("a.xlsx", "A", "Leases", *expected_measures, False),
            ("a.xlsx", "A", "Fees", 0, None, 0, 0, None, 0, 0, 0, 0, False),
            ("a.xlsx", None, None, *expected_measures, True),
            ("blank.xlsx", None, None, *[0] * 9, True),
        ]
    )
    assert [row[:3] for row in store.read(catalog.REJECTED_OFFICE_FILES).collect()] == [
        ("edited_sheet", "short.xlsx", "wrong_header")
    ]
    detail = read_sheet_report(store, office_close.SHEET_DETAIL).filter(
        "file_path = 'a.xlsx'"
    )
    assert (
        detail.columns == ["file_path", *DETAIL_HEADERS, "is_total"]
        and detail.count() == 5
    )
    customer_summary = read_sheet_report(
        store, office_close.SHEET_CUSTOMER_SUMMARY
    ).filter("NOT is_total")
    assert to_multiset(customer_summary) == to_multiset(
        [("a.xlsx", "A", expected_measures[2], 30, expected_measures[8], False)]
    )

    assert run_report(a=[header], blank=[["Notes"]]) == to_multiset(
        [("a.xlsx", None, None, *[0] * 9, True)]
    )
