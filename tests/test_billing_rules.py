"""Tests for billing rules in edge cases where more than one interpretation is plausible."""

import re
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from leasetally.functions import labels, money, periods
from leasetally.operators import reports
from leasetally.operators.counting import lease_lines
from leasetally.operators.detail import apply_corrections
from leasetally.operators.routing import count_nested_brands
from leasetally.plans.ledger import Ledger
from tests.support import example
from tests.support.tables import FEB, JAN, to_multiset

HYPOTHESIS_SETTINGS = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture
def february(tables_of):
    return lambda **rows: Ledger(tables_of(**rows), [FEB])


def make_charge(quantity, description="Fee"):
    return {"source_key": "c", "description": description, "quantity": quantity}


def price(amount, type_code="c_Fee"):
    return {"type_code": type_code, "invoice_description": "Fees", "price": amount}


@pytest.mark.parametrize(
    ("as_of", "month"),
    [
        ("2024-03-26", "2024-02-29"),
        ("2024-03-27", "2024-03-31"),
        ("2023-12-27", "2023-12-31"),
        ("2024-01-15", "2023-12-31"),
        ("2023-02-23", "2023-01-31"),
        ("2023-02-24", "2023-02-28"),
    ],
)
def test_billing_month_is_current_month_only_in_last_five_days(as_of, month):
    assert periods.billing_month(date.fromisoformat(as_of)) == date.fromisoformat(month)


def test_billing_period_end_column_matches_billing_month(spark):
    days = [date(2022, 12, 1) + timedelta(days=offset) for offset in range(800)]
    df = spark.createDataFrame([(day,) for day in days], "day date")
    assert to_multiset(
        df.select("day", periods.billing_period_end("day"))
    ) == to_multiset((day, periods.billing_month(day)) for day in days)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("0019+-. ,e\n", max_size=12), min_size=100, max_size=100))
def test_parse_quantity_truncates_toward_zero(spark, texts):
    def expected_quantity(text):
        return (
            int(Decimal(text))
            if re.fullmatch(r"[+-]?\d{1,9}(\.\d+)?", text.strip(" "))
            else None
        )

    texts = [*texts, "2.9", "-2.9", "999999999", "1000000000"]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert to_multiset(df.select("text", money.parse_quantity("text"))) == to_multiset(
        (text, expected_quantity(text)) for text in texts
    )


SHORT_TEXT = st.none() | st.text("a.|\\(é\n😀", max_size=3)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(SHORT_TEXT, st.none() | st.lists(SHORT_TEXT, max_size=7)),
        min_size=60,
        max_size=60,
    )
)
def test_prefix_lists_of_any_length_match_literally(spark, cases):
    cases = [
        *cases,
        ("", [None, None, None, ""]),
        ("a", [None] * 5),
        ("ab", ["x", "y", "z", "b", "."]),
    ]
    df = spark.createDataFrame(cases, "text string, prefixes array<string>")
    actual_df = df.withColumn(
        "found",
        labels.starts_with_any(col("text"), labels.build_prefix_set("prefixes")),
    )
    for text, prefixes, matched in actual_df.collect():
        assert matched == (
            text is not None
            and text.startswith(tuple(p for p in prefixes or [] if p is not None))
        )


def test_lease_with_null_name_and_id_is_routed_to_parent_brand(february):
    ledger = february(
        leases=[{"source_key": "alpha"}], split_rules=example.INPUTS["split_rules"]
    )
    assert [row.brand_key for row in ledger.brand_leases.collect()] == ["alpha_only"]


def test_nested_splits_follow_long_chains_and_terminate_on_cycles(tables_of):
    edges = [
        *((f"k{index}", f"k{index + 1}") for index in range(7)),
        ("k7", "k2"),
        ("k0", "k0"),
    ]
    tables = tables_of(
        leases=[{"source_key": "k0"}, {"source_key": "k0"}, {"source_key": "plain"}],
        split_rules=[
            {"source_key": source, "target_key": target, "negate": True}
            for source, target in edges
        ],
    )
    assert to_multiset(
        count_nested_brands(tables["leases"], tables["split_rules"])
    ) == to_multiset(
        [
            (FEB, "k0", "k2", 2, 8),
            (FEB, "k0", "k0", 2, 1),
            (FEB, "plain", "plain", 1, 0),
        ]
    )


def test_source_keys_of_same_customer_produce_separate_lines_with_same_type_code(
    february,
):
    ledger = february(
        leases=[{"source_key": key, "lease_status": "Active"} for key in "aab"],
        customer_map=[{"source_key": key, "customer": "C"} for key in "ab"],
    )
    assert to_multiset(ledger.lines.select("type_code", "quantity")) == to_multiset(
        [("C_Active", 2), ("C_Active", 1)]
    )


def test_domestic_regions_are_configurable(february):
    ledger = february(**example.INPUTS)
    lines_df = lease_lines(
        ledger.lease_counts.filter("quantity = 2").dropna(),
        ledger.directory,
        domestic=["Europe"],
    )
    assert {row.type_code for row in lines_df.collect()} == {
        "Gamma Ltd_Active - Domestic",
        "Gamma Ltd_Active - International - North America",
    }


def test_type_code_duplicated_in_both_months_fans_out_in_join(february):
    prior_detail = [
        {"type_code": "c_Fee", "period_end": JAN, "quantity": quantity}
        for quantity in (3, 4)
    ]
    ledger = february(
        extra_items=[make_charge("1"), make_charge("2")], prior_detail=prior_detail
    )
    assert to_multiset(ledger.detail.select("quantity", "lm_quantity")) == to_multiset(
        [(1, 3), (1, 4), (2, 3), (2, 4)]
    )


def test_totals_use_unrounded_price_and_round_half_to_even(february):
    summary_df = february(
        extra_items=[make_charge("3")], prices=[price("1.015")]
    ).summary
    assert to_multiset(summary_df.select("price", "total")) == to_multiset(
        [(Decimal("1.02"), Decimal("3.04"))]
    )


def test_unit_price_just_above_half_cent_rounds_up(spark):
    unit_price_col = money.unit_price(
        lit(Decimal("5000000.01")), lit(1_000_000_000).cast("bigint")
    )
    assert spark.range(1).select(unit_price_col).first()[0] == Decimal("0.01")


def test_zero_quantity_is_summarised_but_not_invoiced(february):
    summary_df = february(extra_items=[make_charge("0")], prices=[price("5")]).summary
    assert (summary_df.count(), reports.build_upload_lines(summary_df).count()) == (
        1,
        0,
    )


def test_correction_replaces_all_rows_for_type_code_and_is_idempotent(february):
    correction = {
        "type_code": "Gamma Ltd_Active - Domestic",
        "customer": "Gamma Ltd",
        "invoice_description": "Domestic leases",
        **dict.fromkeys(["quantity", "lm_quantity"], 3),
        **dict.fromkeys(["price", "lm_price"], 20),
    }
    ledger = february(**example.INPUTS, corrections=[correction])
    gamma_row = (
        reports.summarise_customers(ledger.summary)
        .filter("customer = 'Gamma Ltd'")
        .first()
    )
    assert (gamma_row.total, gamma_row.lm_total) == (Decimal("350.25"), 120)
    assert to_multiset(
        apply_corrections(ledger.reviewed, ledger.tables["corrections"])
    ) == to_multiset(ledger.reviewed)
