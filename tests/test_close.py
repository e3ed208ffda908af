"""Tests for the month-end close, resuming after failure, backfills and incremental updates to stored tables."""

from collections import Counter
from datetime import date

import pytest

from leasetally.errors import MissingInputError
from leasetally.functions.periods import previous_month_end, month_range
from leasetally.operators.reports import drop_totals_rows
from leasetally.plans import catalog, queries, upkeep
from leasetally.plans.close import (
    STAGES,
    adjust_for_late_exports,
    backfill,
    close_month,
    count_stored_exports,
)
from leasetally.sources.store import Store
from leasetally.sources.tables import Tables
from leasetally.sources.upload import read_upload
from leasetally.statements import load_statement
from tests.support import example
from tests.support.awkward import OPEN_MONTHS
from tests.support.example import AS_OF
from tests.support.tables import (
    APR,
    FEB,
    JAN,
    MAR,
    build_arrow_table,
    assert_matches_sql,
    to_multiset,
    connect_duckdb,
)
from tests.support.workbooks import build_client_export, make_workbook_row

# One client with one lease in each of three months, priced at 10 per lease. Its late export has three leases.
SINGLE_CLIENT_TABLES = {
    "leases": [
        {"source_key": "a", "lease_status": "Active", "period_end": month}
        for month in (FEB, MAR, APR)
    ],
    "customer_map": [{"source_key": "a", "customer": "A"}],
    "prices": [{"type_code": "A_Active", "invoice_description": "Leases", "price": 10}],
}
LATE_EXPORT = make_workbook_row(
    "a.xlsx", build_client_export("a", *[["1", "Mall", "Active"]] * 3)
)


def get_monthly_totals(store):
    """Return (total, prior-month total) by month, assuming a single customer."""
    rows = drop_totals_rows(store.read(catalog.CUSTOMER_SUMMARY)).collect()
    return {row.period_end: (row.total, row.lm_total) for row in rows}


def test_failed_close_resumes_without_rerunning_completed_stages(
    tables_of, store, tmp_path, monkeypatch
):
    tables = tables_of(**example.INPUTS)
    original_replace = Store.replace

    def fail_on_summary(self, table, *args):
        if table is catalog.SUMMARY:
            raise OSError("disk full")
        original_replace(self, table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Store, "replace", fail_on_summary)
        close_month(tables, store, AS_OF)
    detail_files = set(tmp_path.glob("store/detail/*/*"))

    assert close_month(tables, store, AS_OF) == ("report", "upload")
    assert set(tmp_path.glob("store/detail/*/*")) == detail_files
    assert (
        tmp_path / "store" / example.EXPECTED_UPLOAD_PATH
    ).read_text() == example.EXPECTED_UPLOAD_CSV
    assert store.read(catalog.CUSTOMER_SUMMARY).count() == 8
    assert close_month(tables, store, AS_OF) == ()

    corrected_tables = tables_of(
        **example.INPUTS, corrections=[{"type_code": "walkin_Setup", "remove": True}]
    )
    assert close_month(corrected_tables, store, AS_OF, stage="review") == ("review",)
    assert close_month(corrected_tables, store, AS_OF) == ("report", "upload")
    assert (
        tmp_path / "store" / example.EXPECTED_UPLOAD_PATH
    ).read_text().splitlines() == example.EXPECTED_UPLOAD_CSV.splitlines()[:-1]


def test_close_writes_nothing_when_input_or_upstream_stage_is_missing(
    spark, tables_of, store, tmp_path
):
    incomplete_tables = Tables(spark, str(tmp_path), leases=tables_of()["leases"])
    with pytest.raises(
        MissingInputError, match="corrections, customer_map, extra_items, prices"
    ):
        close_month(incomplete_tables, store, AS_OF)
    with pytest.raises(
        MissingInputError, match="'prepare' of 2024-02-29 has to finish before 'report'"
    ):
        close_month(tables_of(), store, AS_OF, stage="report")
    assert not store.root.exists()


def test_empty_month_has_zero_totals_and_empty_upload(tables_of, store):
    assert close_month(tables_of(), store, AS_OF) == STAGES
    assert to_multiset(store.read(catalog.SUMMARY)) == to_multiset(
        [(FEB, None, None, *[0] * 9, True)]
    )
    assert read_upload(store, FEB).count() == 0
    assert backfill(tables_of(), store) == []


def run_monthly_closes_in_sql(data_dir, query_name):
    """Close each month in sequence in DuckDB and yield a single-month query's rows, prefixed with their month."""
    connection = connect_duckdb(data_dir)
    for month in month_range(OPEN_MONTHS[0], OPEN_MONTHS[-1]):
        query_sql, reviewed_sql = (
            load_statement(name)
            .replace("2024-02-29", str(month))
            .replace("2024-01-31", str(previous_month_end(month)))
            for name in (query_name, "reviewed_detail")
        )
        yield from ((month, *row) for row in connection.sql(query_sql).fetchall())
        carried_forward = (
            connection.sql(reviewed_sql)
            .filter("quantity > 0")
            .aggregate("type_code, sum(quantity), max(price)")
        )
        prior_rows = [
            dict(zip(("type_code", "quantity", "price"), row), period_end=month)
            for row in carried_forward.fetchall()
        ]
        connection.register(
            "prior_detail", build_arrow_table("prior_detail", prior_rows)
        )


@pytest.fixture(scope="module")
def month_by_month(awkward_dir):
    return to_multiset(
        row
        for *row, is_total in run_monthly_closes_in_sql(awkward_dir, "customer_summary")
        if not is_total
    )


def test_rerun_with_empty_input_clears_only_its_partition(tables_of, store):
    charges = [
        {"source_key": "c", "description": "Fee", "quantity": 1, "period_end": month}
        for month in (FEB, MAR)
    ]
    upkeep.store_priced_lines(tables_of(extra_items=charges), store)
    upkeep.store_priced_lines(tables_of(), store, [MAR])
    assert [row.period_end for row in store.read(catalog.PRICED_LINES).collect()] == [
        FEB
    ]


def test_workbook_merge_is_idempotent_and_empty_workbook_clears_its_month(
    tables_of, store
):
    tables = tables_of(
        leases=[
            {"source_key": "a"},
            {"source_key": "b"},
            {"source_key": "a", "period_end": MAR},
        ],
        workbooks=[
            make_workbook_row("a.xlsx", build_client_export("a", ["1"])),
            make_workbook_row("a.xlsx", build_client_export("a"), MAR),
        ],
    )
    for _ in range(2):
        upkeep.merge_workbooks(tables, store)
        assert to_multiset(
            upkeep.read_stored_leases(store).select(
                "period_end", "source_key", "origin"
            )
        ) == to_multiset([(FEB, "a", "workbook"), (FEB, "b", "stored")])


def test_price_upsert_handles_out_of_order_and_duplicate_changes(
    spark, awkward_dir, store
):
    tables = Tables(spark, awkward_dir)
    changes_df = tables["price_changes"]
    for batch_filter in ("changed_at > '2024-03-20'", "changed_at < '2024-03-30'"):
        upkeep.merge_price_changes(
            tables.using(price_changes=changes_df.filter(batch_filter)), store
        )
    prices_df = upkeep.stored_prices(store).drop("changed_at")
    assert_matches_sql(prices_df, awkward_dir, load_statement("price_matrix_upsert"))
    quarantined_df = store.read(catalog.CODELESS_CHANGES).drop("period_end")
    assert to_multiset(quarantined_df) == to_multiset(
        changes_df.filter("type_code IS NULL").distinct()
    )


def test_close_and_backfill_bill_previously_merged_workbooks(tables_of, store):
    upkeep.merge_workbooks(
        tables_of(
            **SINGLE_CLIENT_TABLES,
            workbooks=[
                LATE_EXPORT,
                make_workbook_row("a.xlsx", build_client_export("a"), APR),
            ],
        ),
        store,
    )
    close_month(tables_of(**SINGLE_CLIENT_TABLES), store, AS_OF)
    assert read_upload(store, FEB).first().quantity == 3
    assert backfill(tables_of(**SINGLE_CLIENT_TABLES), store) == [MAR, APR]
    assert get_monthly_totals(store) == {FEB: (30, 0), MAR: (10, 30)}


def test_close_after_backfill_ingests_workbooks_and_review_reopens_next_month(
    tables_of, store
):
    tables = tables_of(**SINGLE_CLIENT_TABLES, workbooks=[LATE_EXPORT])
    assert backfill(tables, store) == [FEB, MAR, APR]
    assert close_month(tables, store, AS_OF) == STAGES
    assert read_upload(store, FEB).first().quantity == 3
    assert backfill(tables, store) == [MAR, APR]

    correction = {
        "type_code": "A_Active",
        "customer": "A",
        "invoice_description": "Leases",
        "quantity": 9,
        "price": 10,
    }
    corrected_tables = tables_of(**SINGLE_CLIENT_TABLES, corrections=[correction])
    close_month(corrected_tables, store, AS_OF, stage="review")
    close_month(corrected_tables, store, AS_OF)
    assert backfill(corrected_tables, store) == [MAR, APR]
    assert get_monthly_totals(store) == {FEB: (90, 0), MAR: (10, 90), APR: (10, 10)}


def test_supplied_prior_detail_takes_precedence_over_stored_previous_month(
    tables_of, store
):
    store.replace(catalog.REVIEWED_DETAIL, store.read(catalog.REVIEWED_DETAIL), [JAN])
    prior_detail = [
        {"type_code": "A_Active", "period_end": JAN, "quantity": 7, "price": 10}
    ]
    close_month(
        tables_of(**SINGLE_CLIENT_TABLES, prior_detail=prior_detail),
        store,
        AS_OF,
        compare_with_sheet=True,
    )
    assert get_monthly_totals(store) == {FEB: (10, 70)}


def test_backfill_resumes_from_failed_batch(tables_of, store, monkeypatch):
    tables = tables_of(**SINGLE_CLIENT_TABLES)
    original_replace = Store.replace

    def fail_in_april(self, table, rows, parts=()):
        if table is catalog.SUMMARY and APR in parts:
            raise OSError("disk full")
        original_replace(self, table, rows, parts)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Store, "replace", fail_in_april)
        backfill(tables, store, months_per_pass=2)
    assert backfill(tables, store) == [APR]
    assert get_monthly_totals(store) == {FEB: (10, 0), MAR: (10, 10), APR: (10, 10)}


def test_late_export_adjustment_is_idempotent_and_leaves_uploads_unchanged(
    tables_of, store
):
    tables = tables_of(
        **SINGLE_CLIENT_TABLES,
        workbooks=[
            LATE_EXPORT,
            make_workbook_row("a.xlsx", build_client_export("a"), APR),
        ],
    )
    backfill(tables, store)
    for _ in range(2):
        assert adjust_for_late_exports(tables, store) == [FEB, MAR, APR]
        assert to_multiset(store.read(catalog.ADJUSTMENTS)) == to_multiset(
            [
                (FEB, "A", "Leases", 1, 10, 3, 30, 20),
                (APR, "A", "Leases", 1, 10, 0, 0, -10),
            ]
        )
    assert get_monthly_totals(store) == {FEB: (30, 0), MAR: (10, 30)}
    assert [read_upload(store, month).first().quantity for month in (FEB, APR)] == [
        1,
        1,
    ]


def test_backfill_from_counts_closes_months_where_no_lease_matches_a_split_rule(
    tables_of, store
):
    leases = [
        {**lease, "contract_id": lease["period_end"].month}
        for lease in SINGLE_CLIENT_TABLES["leases"]
    ]
    undated_lease = {
        "source_key": "a",
        "contract_id": "3",
        "lease_status": "Active",
        "period_end": None,
    }
    march_only_rule = {"source_key": "a", "target_key": "a", "id_prefixes": ["3"]}
    tables = tables_of(
        **{**SINGLE_CLIENT_TABLES, "leases": [*leases, undated_lease]},
        split_rules=[march_only_rule],
    )
    assert backfill(tables_of(), store, counts=count_stored_exports(tables_of())) == []
    assert backfill(tables, store, counts=count_stored_exports(tables)) == [
        FEB,
        MAR,
        APR,
    ]
    assert get_monthly_totals(store) == {MAR: (10, 0)}


def test_close_warnings_report_unmapped_rejected_and_unpriced_inputs(spark, tables_of):
    workbooks = [
        make_workbook_row("new.xlsx", build_client_export("new", ["1"], ["2"])),
        make_workbook_row("cut.xlsx", b""),
        make_workbook_row("cut.xlsx", b"", MAR),
    ]
    assert to_multiset(
        queries.close_warnings(
            spark, tables_of(**example.INPUTS, workbooks=workbooks).folder
        )
    ) == to_multiset(
        [
            ("unmapped_leases", "zeta", None, 1),
            ("unmapped_leases", "new", None, 2),
            ("unmapped_charges", "walkin", None, 1),
            ("rejected_workbook", "2024-02/cut.xlsx", "unreadable", None),
            ("rejected_charge", "5", "no_quantity", None),
            (
                "unpriced_code",
                "Gamma Ltd_Future Possession - International - Europe",
                None,
                1,
            ),
        ]
    )


def test_new_input_rows_are_loaded_without_reverting_earlier_merges(tables_of, store):
    prices = [{"type_code": f"c{index}", "price": 1} for index in range(28)]
    change = {"change_id": 1, "type_code": "c0", "price": 2, "changed_at": "2024-03-01"}
    upkeep.merge_price_changes(
        tables_of(prices=prices[:8], price_changes=[change]), store
    )
    upkeep.merge_price_changes(tables_of(prices=prices), store)
    assert Counter(row.price for row in upkeep.stored_prices(store).collect()) == {
        1: 27,
        2: 1,
    }

    upkeep.merge_workbooks(
        tables_of(leases=[{"source_key": "a"}], workbooks=[LATE_EXPORT]), store
    )
    upkeep.merge_workbooks(
        tables_of(leases=[{"source_key": "a"}, {"source_key": "b"}]), store
    )
    assert Counter(
        row.source_key for row in upkeep.read_stored_leases(store).collect()
    ) == {"a": 3, "b": 1}
