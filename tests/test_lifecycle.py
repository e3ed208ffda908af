"""Status transitions are counted with minimal shuffling and balanced partitions, even on skewed or dirty data."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from leasetally.insights import lifecycle
from tests.support.tables import APR, FEB, JAN, MAR, MAY, to_multiset, settings

# Covers duplicates, two statuses in one month, nulls in every column, a missing export and a mid-month export.
EDGE_CASE_LEASES = [
    *[("a", JAN, "1", "Active")] * 3,
    ("a", FEB, "1", "Holdover"),
    ("a", FEB, "1", "Closed"),
    ("a", JAN, "2", "Active"),
    ("a", FEB, "2", None),
    ("a", None, "2", "Closed"),
    ("a", FEB, "", ""),
    ("a", MAR, None, "Active"),
    ("a", APR, "1", "Active"),
    ("a", MAY, "1", "Active"),
    *(("b", day, "1", "Active") for day in (JAN, date(2024, 2, 15), FEB, MAR)),
    *((None, month, "1", "Active") for month in (JAN, FEB)),
]


@pytest.fixture
def odd_leases(spark, tables_of):
    rows = [
        dict(zip(("source_key", "period_end", "contract_id", "lease_status"), row))
        for row in EDGE_CASE_LEASES
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield tables_of(leases=rows)["leases"]


@pytest.fixture
def explained_writes(monkeypatch, capsys):
    """Return a function that gets the plans explained since its last call, including those of intermediate tables."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda: capsys.readouterr().out


def generate_leases(spark, client_expr="id % 500", contract_expr="id"):
    """Generate 10,000 active leases for each of two months."""
    return spark.range(10_000).selectExpr(
        f"string({client_expr}) AS source_key",
        f"string({contract_expr}) AS contract_id",
        "'Active' AS lease_status",
        f"explode(array(DATE'{JAN}', DATE'{FEB}')) AS period_end",
    )


def test_roll_forward_handles_edge_cases(odd_leases):
    assert to_multiset(lifecycle.build_roll_forward(odd_leases)) == to_multiset(
        [
            (FEB, "a", "Active", 2, 0, 0, 1, 1, 0),
            (FEB, "a", "Closed", 0, 0, 1, 0, 0, 1),
            (FEB, "a", "", 0, 1, 0, 0, 0, 1),
            (MAY, "a", "Active", 1, 0, 0, 0, 0, 1),
            (MAR, "b", "Active", 1, 0, 0, 0, 0, 1),
        ]
    )
    assert lifecycle.build_roll_forward(odd_leases.limit(0)).collect() == []


@pytest.mark.parametrize("client", ["id % 500", "if(id < 5000, -1, id % 500)"])
def test_roll_forward_aggregates_contracts_in_one_shuffle(
    spark, explained_writes, client
):
    roll_forward_df = lifecycle.build_roll_forward(generate_leases(spark, client))
    assert explained_writes().count("Exchange") == 1
    roll_forward_df.explain()
    assert "contract_id" not in explained_writes()


@pytest.mark.parametrize(
    ("contract", "contracts"), [("id", 5000), ("if(id < 5000, 0, id)", 1)]
)
def test_hot_client_or_contract_does_not_skew_partitions(spark, contract, contracts):
    leases = generate_leases(spark, "if(id < 5000, -1, id % 500)", contract)
    partition_sizes = (
        lifecycle._repartition_by_client(leases).groupBy(spark_partition_id()).count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 5000
    roll_forward_df = lifecycle.build_roll_forward(leases).filter("source_key = '-1'")
    assert to_multiset(roll_forward_df) == to_multiset(
        [(FEB, "-1", "Active", contracts, 0, 0, 0, 0, contracts)]
    )


def test_transition_rates_handle_edge_cases(odd_leases):
    assert to_multiset(lifecycle.compute_transition_rates(odd_leases)) == to_multiset(
        [
            ("Active", "Active", 2, 0.5),
            ("Active", "Closed", 1, 0.25),
            ("Active", None, 1, 0.25),
        ]
    )
    assert lifecycle.compute_transition_rates(odd_leases.limit(0)).collect() == []


def test_transition_rates_do_not_shuffle_by_contract_id(spark, explained_writes):
    assert to_multiset(
        lifecycle.compute_transition_rates(generate_leases(spark))
    ) == to_multiset([("Active", "Active", 10_000, 1.0)])
    shuffles = [line for line in explained_writes().splitlines() if "Exchange" in line]
    assert shuffles and not any("contract_id" in shuffle for shuffle in shuffles)
