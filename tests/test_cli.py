"""End-to-end tests for the CLI commands. All input files are synthetic."""

import csv
import json
from itertools import groupby
from operator import itemgetter

import pytest

from leasetally.cli import QUERIES, STREAMS, main
from leasetally.plans import catalog, upkeep
from leasetally.statements import load_statement
from tests.support import example
from tests.support.tables import assert_matches_sql, to_multiset
from tests.support.workbooks import (
    write_files,
    build_client_export,
    make_workbook_row,
    build_workbook,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, expected_exit_code=0):
        assert main([str(arg) for arg in args]) == expected_exit_code
        return "".join(capsys.readouterr())

    return run_cli


def write_csv(path, rows):
    with path.open("w", newline="") as csv_file:
        csv.writer(csv_file).writerows(rows)


def test_close_runs_from_raw_office_files_only(run, tmp_path):
    rows_by_table = {
        name: [list(row.values()) for row in rows]
        for name, rows in example.INPUTS.items()
    }
    exports = [
        build_client_export(key, *(row[1:] for row in rows))
        for key, rows in groupby(rows_by_table["leases"], itemgetter(0))
    ]
    exports.append(
        build_client_export(
            "gamma", ["1", "Forklift", "Active", "Asia"], kind="Equipment"
        )
    )
    write_files(
        tmp_path / "mail",
        *(
            {"file_path": f"{n}.xlsx", "file_bytes": data}
            for n, data in enumerate(exports)
        ),
    )
    write_csv(tmp_path / "names.csv", rows_by_table["customer_map"])
    write_csv(
        tmp_path / "charges.csv",
        [
            ["Customer_File_Name", "Description", "Quantity"],
            *rows_by_table["extra_items"],
        ],
    )
    write_csv(
        tmp_path / "regional_clients.csv",
        [["source_key"], *rows_by_table["regional_clients"]],
    )
    (tmp_path / "split_rules.json").write_text(
        "\n".join(map(json.dumps, example.INPUTS["split_rules"]))
    )
    price_matrix = [
        ["Lx_Type_Code", "Invoice_Description", "Price"],
        *rows_by_table["prices"],
    ]
    (tmp_path / "matrix.xlsx").write_bytes(build_workbook(price_matrix))
    prior_detail = [
        ["Lx_Type_Code", "Quantity", "Price"],
        *(row[:3] for row in rows_by_table["prior_detail"]),
    ]
    (tmp_path / "january.xlsx").write_bytes(build_workbook(prior_detail))

    file_options = {
        "exports": "mail",
        "names": "names.csv",
        "charges": "charges.csv",
        "prices": "matrix.xlsx",
    }
    output = run(
        *(
            "close",
            "--as-of",
            example.AS_OF,
            "--tables",
            tmp_path,
            "--store",
            tmp_path / "store",
        ),
        *(
            f"--{option}={tmp_path / name}"
            for option, name in {**file_options, "last-month": "january.xlsx"}.items()
        ),
        *("--empty", "leases", "corrections"),
    )
    assert "prepare, analyse, review, report, upload" in output
    assert (
        tmp_path / "store" / example.EXPECTED_UPLOAD_PATH
    ).read_text() == example.EXPECTED_UPLOAD_CSV


def test_prepare_merge_backfill_and_adjust_commands(run, tables_of, store, tmp_path):
    inbox_dir = write_files(
        tmp_path / "inbox",
        make_workbook_row("new.xlsx", build_client_export("new", ["1"])),
    )
    path_args = (
        "--tables",
        tables_of(**example.INPUTS).folder,
        "--store",
        store.root,
        "--inbox",
        inbox_dir,
    )
    assert "taken in: 1" in run("prepare", *path_args)
    run("merge-leases", *path_args)
    assert upkeep.read_stored_leases(store).count() == len(example.INPUTS["leases"]) + 1
    assert "Months closed: 2024-02-29" in run(
        "backfill", *path_args, "--through", "2024-02"
    )
    assert "Months restated: 2024-02-29" in run("adjust", *path_args)


def test_close_applies_billing_options_and_warns_even_when_no_stages_run(
    run, tables_of, tmp_path
):
    close_args = (
        "close",
        "--as-of",
        "2024-02-20",
        "--cutoff-days",
        10,
        "--tables",
        tables_of(**example.INPUTS).folder,
    )
    for stages_run in ("prepare, analyse, review, report, upload", "none"):
        output = run(
            *close_args,
            "--store",
            tmp_path,
            "--memo",
            "Fees",
            "--domestic-regions",
            "Europe",
            "North America",
        )
        assert f"Stages run for 2024-02-29: {stages_run}" in output
        assert "2 unmapped keys, 1 rejected inputs, 2 unpriced codes" in output
    assert (
        "Gamma Ltd,Domestic leases,Fees,4,20.00"
        in (tmp_path / example.EXPECTED_UPLOAD_PATH).read_text()
    )


@pytest.mark.parametrize(
    ("command", "table", "query"),
    [
        ("backup", catalog.INVOICE_BACKUP, "invoice_backup"),
        ("history", catalog.STATUS_HISTORY, "lease_status_spells"),
    ],
)
def test_rebuild_fully_overwrites_table(
    run, awkward_dir, tables_of, store, command, table, query
):
    single_month_dir = tables_of(**example.INPUTS).folder
    for data_dir in (awkward_dir, single_month_dir):
        run(command, "--tables", data_dir, "--store", store.root)
    assert_matches_sql(store.read(table), single_month_dir, load_statement(query))


def test_load_offices_reads_files_matching_glob_pattern(run, spark, store, tmp_path):
    contents = {
        "a/charges.csv": b"Customer_File_Name,Description,Quantity\nk,Fee,1",
        "b/charges.csv": b"",
        "b/x": b"",
    }
    input_dir = write_files(
        tmp_path / "in",
        *({"file_path": path, "file_bytes": data} for path, data in contents.items()),
    )
    run(
        "load-offices",
        "charges",
        input_dir,
        "--pattern",
        "*.csv",
        "--store",
        store.root,
        "--output",
        tmp_path / "out",
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "out"))) == to_multiset(
        [("a/charges.csv", "k", "Fee", "1")]
    )
    assert [
        row.file_path for row in store.read(catalog.REJECTED_OFFICE_FILES).collect()
    ] == ["b/charges.csv"]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_commits_first_batch_on_empty_tables(
    run, tables_of, store, tmp_path, name
):
    run(
        "stream",
        name,
        "--tables",
        tables_of().folder,
        "--store",
        store.root,
        "--inbox",
        tables_of().folder,
    )
    assert list(tmp_path.glob("store/checkpoints/*/commits/0"))


def test_queries_are_listed_shown_and_written(run, spark, awkward_dir, tmp_path):
    assert len(run("list").splitlines()) == len(QUERIES)
    assert "conflicting" in run("query", "customer_directory", "--tables", awkward_dir)
    assert "give --as-of" in run(
        "query", "last_month_lines", "--tables", awkward_dir, expected_exit_code=2
    )
    assert "missing" in run(
        "query", "customer_directory", "--tables", tmp_path, expected_exit_code=2
    )
    run(
        "query",
        "last_month_lines",
        "--tables",
        awkward_dir,
        "--as-of",
        example.AS_OF,
        "--output",
        tmp_path / "out",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        awkward_dir,
        load_statement("last_month_lines"),
    )
