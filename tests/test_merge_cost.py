"""Write amplification tests: merging 100 rows into a large stored table writes about 100 rows."""

import pyarrow.parquet as pq
import pytest

from leasetally.plans import upkeep
from leasetally.plans.ledger import Ledger
from leasetally.sources.tables import Tables
from leasetally.streaming import edits, leases
from tests.support.tables import build_arrow_table
from tests.support.workbooks import build_client_export, make_workbook_row

LARGE, SMALL = 10_000, 100


def rows(count):
    """Build rows for a single client and month that are valid for any of the input tables."""
    common_fields = {
        "source_key": "a",
        "lease_status": "Active",
        "quantity": 1,
        "price": count,
        "changed_at": "2024-03-01",
    }
    return [
        {
            **common_fields,
            "contract_id": n,
            "description": n,
            "type_code": f"a_{n}",
            "change_id": n + LARGE // count * LARGE,
        }
        for n in range(count)
    ]


@pytest.fixture
def rows_written(tmp_path):
    """Return a function that counts the rows in Parquet files added to the store since its last call."""
    seen_files = set()

    def count_new_rows():
        new_files = set(tmp_path.glob("store/**/*.parquet")) - seen_files
        seen_files.update(new_files)
        return sum(pq.read_metadata(path).num_rows for path in new_files)

    return count_new_rows


@pytest.mark.parametrize(
    ("name", "start"),
    [
        ("leases", leases.keep_lease_register),
        ("price_changes", edits.keep_price_history),
        ("corrections", edits.follow_corrections),
    ],
)
def test_streams_write_only_changed_rows(
    spark, tables_of, store, tmp_path, rows_written, name, start
):
    (tmp_path / f"{name}.parquet").mkdir()
    for count in (LARGE, SMALL):
        rows_written()
        pq.write_table(
            build_arrow_table(name, rows(count)),
            tmp_path / f"{name}.parquet/{count}.parquet",
        )
        if name == "corrections":
            edits.open_review(
                Ledger(tables_of(extra_items=rows(LARGE))).priced_lines, store
            )
        start(Tables(spark, str(tmp_path)).stream(name), store).awaitTermination()
    assert rows_written() == SMALL


def test_price_merge_writes_only_changed_rows(tables_of, store, rows_written):
    for count in (LARGE, SMALL):
        rows_written()
        upkeep.merge_price_changes(
            tables_of(prices=rows(LARGE), price_changes=rows(count)), store
        )
    assert (
        rows_written()
        == SMALL
        == upkeep.stored_prices(store).filter(f"price = {SMALL}").count()
    )


def test_late_workbook_merge_writes_only_new_rows(tables_of, store, rows_written):
    for workbooks in (
        [],
        [make_workbook_row("b.xlsx", build_client_export("b", *[["1"]] * SMALL))],
    ):
        rows_written()
        upkeep.merge_workbooks(
            tables_of(leases=rows(LARGE), workbooks=workbooks), store
        )
    assert (
        rows_written() == SMALL + 1
        and upkeep.read_stored_leases(store).count() == LARGE + SMALL
    )
