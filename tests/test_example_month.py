"""End-to-end tests that close the example month and check each output table against hand-calculated results."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from leasetally.plans import catalog
from leasetally.plans.close import close_month
from leasetally.plans.queries import initial_analysis
from leasetally.sources.store import Store
from leasetally.sources.tables import Tables
from tests.support import example
from tests.support.tables import FEB, to_multiset, parse_csv_rows, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **example.INPUTS)


@pytest.fixture(scope="module")
def closed(spark, data_dir, tmp_path_factory):
    store_root = tmp_path_factory.mktemp("closed")
    close_month(Tables(spark, data_dir), Store(spark, str(store_root)), example.AS_OF)
    return store_root


def read_rows_in_file_order(store_root, table):
    """Read a report's rows in the order they are stored in its Parquet files."""
    files = sorted((store_root / table.name).glob("*/*.parquet"))
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


def assert_report_matches(rows, expected_csv):
    expected = parse_csv_rows(expected_csv)

    def format_value(value):
        return (
            f"{Decimal(value).normalize():f}"
            if isinstance(value, (int, Decimal))
            else value
        )

    assert [
        {name: format_value(row[name]) for name in expected[0]} for row in rows
    ] == expected
    assert [row["is_total"] for row in rows] == [False] * (len(rows) - 1) + [True]


def test_detail(spark, data_dir):
    assert_report_matches(
        initial_analysis(spark, data_dir, example.AS_OF).collect(),
        """
        customer,type_code,quantity,price,total,lm_quantity,lm_price,lm_total,quantity_vs_lm,price_vs_lm,total_vs_lm
        "A.F, Inc","A.F, Inc_Active",2,9,18,0,0,0,2,9,18
        Alpha Home,Alpha Home_Active,1,8,8,0,0,0,1,8,8
        Alpha Stores,Alpha Stores_Active,2,10,20,3,9.5,28.5,-1,0.5,-8.5
        Beta Kids,Beta Kids_Active,1,12,12,0,0,0,1,12,12
        ,Beta Kids_Closed,0,4,0,2,4,8,-2,0,-8
        Beta Kids,Beta Kids_Credit,-1,5,-5,0,0,0,-1,5,-5
        Gamma Ltd,Gamma Ltd_Abstract,2,100,200,0,0,0,2,100,200
        Gamma Ltd,Gamma Ltd_Active - Domestic,1,20,20,3,20,60,-2,0,-40
        Gamma Ltd,Gamma Ltd_Active - Domestic,2,20,40,3,20,60,-1,0,-20
        Gamma Ltd,Gamma Ltd_Active - International - Asia,1,30.25,30.25,0,0,0,1,30.25,30.25
        Gamma Ltd,Gamma Ltd_Active - International - Europe,2,30,60,2,30,60,0,0,0
        Gamma Ltd,Gamma Ltd_Future Possession - International - Europe,1,0,0,0,0,0,1,0,0
        Sub Co,Sub Co_Active,2,11,22,0,0,0,2,11,22
        walkin,walkin_Setup,1,50,50,0,0,0,1,50,50
        ,,17,,475.25,13,,216.5,4,,258.75
        """,
    )


def test_summary(closed):
    assert_report_matches(
        read_rows_in_file_order(closed, catalog.SUMMARY),
        """
        customer,invoice_description,quantity,price,total,lm_quantity,lm_price,lm_total,price_vs_lm,total_vs_lm
        "A.F, Inc",Active leases,2,9,18,0,0,0,9,18
        Alpha Home,Active leases,1,8,8,0,0,0,8,8
        Alpha Stores,Active leases,2,10,20,3,9.5,28.5,0.5,-8.5
        Beta Kids,Active leases,1,12,12,0,0,0,12,12
        Beta Kids,Credit,-1,5,-5,0,0,0,5,-5
        Gamma Ltd,Abstracts,2,100,200,0,0,0,100,200
        Gamma Ltd,Domestic leases,3,20,60,6,20,120,0,-60
        Gamma Ltd,International leases,3,30.12,90.25,2,15,60,30.25,30.25
        Sub Co,Active leases,2,11,22,0,0,0,11,22
        walkin,Setup fee,1,50,50,0,0,0,50,50
        ,,16,255.12,475.25,11,44.5,208.5,225.75,266.75
        """,
    )


def test_customer_summary(closed):
    assert_report_matches(
        read_rows_in_file_order(closed, catalog.CUSTOMER_SUMMARY),
        """
        customer,total,lm_total,total_vs_lm
        "A.F, Inc",18,0,18
        Alpha Home,8,0,8
        Alpha Stores,20,28.5,-8.5
        Beta Kids,7,0,7
        Gamma Ltd,350.25,180,170.25
        Sub Co,22,0,22
        walkin,50,0,50
        ,475.25,208.5,266.75
        """,
    )


def test_upload(closed):
    assert (
        closed / example.EXPECTED_UPLOAD_PATH
    ).read_text() == example.EXPECTED_UPLOAD_CSV


def test_unmapped_rejected_and_unpriced_tables(spark, closed):
    store = Store(spark, str(closed))
    assert to_multiset(store.read(catalog.UNMAPPED_KEYS)) == to_multiset(
        [(FEB, "lease", "zeta", 1), (FEB, "extra", "walkin", 1)]
    )
    assert to_multiset(store.read(catalog.REJECTED_INPUTS)) == to_multiset(
        [("extra", "5", FEB, "gamma", "no_quantity")]
    )
    assert to_multiset(store.read(catalog.UNPRICED_CODES)) == to_multiset(
        [
            (
                FEB,
                "Gamma Ltd",
                "Gamma Ltd_Future Possession - International - Europe",
                1,
                1,
            )
        ]
    )
