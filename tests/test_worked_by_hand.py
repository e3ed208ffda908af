"""Boundary-case tests for audits and reports, using small synthetic inputs and hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from leasetally.audits import queries as audits
from leasetally.insights import queries as insights
from leasetally.plans import queries as plans
from leasetally.plans import steps
from tests.support import example
from tests.support.tables import APR, FEB, JAN, MAR, MAY, to_multiset, parse_csv_rows

UNPRICED_TYPE_CODE = "Gamma Ltd_Future Possession - International - Europe"


@pytest.fixture
def ask(spark, tables_of):
    """Run a query on tables given as CSV text or rows, and return the result as a multiset."""

    def run_query(query, **tables):
        rows_by_table = {
            name: parse_csv_rows(data) if isinstance(data, str) else data
            for name, data in tables.items()
        }
        return to_multiset(query(spark, tables_of(**rows_by_table).folder))

    return run_query


class TestExampleMonth:
    def test_close_readiness(self, ask):
        prices = [
            *example.INPUTS["prices"][:-1],
            {"type_code": "walkin_Setup"},
            {"type_code": "Beta Kids_Credit"},
        ]
        assert ask(
            audits.close_readiness, **example.INPUTS | {"prices": prices}
        ) == to_multiset(
            [
                (FEB, "unmapped_lease_key", 1, 1),
                (FEB, "unmapped_extra_key", 1, 1),
                (FEB, "extra_no_quantity", 1, None),
                (FEB, "unlisted_code", 1, 1),
                (FEB, "code_without_price", 1, 1),
                (FEB, "code_listed_twice", 1, 1),
            ]
        )

    def test_invoice_backup(self, ask):
        leases = [
            row
            for row in example.INPUTS["leases"]
            if row["contract_id"] in ("05002", "1002", "G7", "G8", "Z1")
        ]
        prices = [
            *example.INPUTS["prices"],
            {"type_code": "Alpha Home_Active", "price": 12},
        ]
        assert ask(
            plans.invoice_backup,
            **example.INPUTS | {"leases": leases, "prices": prices},
        ) == to_multiset(
            [
                (
                    FEB,
                    "A.F, Inc",
                    "A.F, Inc_Active",
                    "alpha_five",
                    "05002",
                    "Home Plaza",
                    9,
                ),
                (
                    FEB,
                    "Alpha Home",
                    "Alpha Home_Active",
                    "alpha_home",
                    "05002",
                    "Home Plaza",
                    12,
                ),
                (FEB, "Gamma Ltd", UNPRICED_TYPE_CODE, "gamma", "G8", "Soon", None),
            ]
        )

    def test_split_leakage(self, ask):
        assert ask(audits.split_leakage, **example.INPUTS) == to_multiset(
            [
                (
                    FEB,
                    "alpha",
                    "05002",
                    "Home Plaza",
                    "Active",
                    "several_brands",
                    ["alpha_five", "alpha_home"],
                ),
                (FEB, "beta", "1002", "Homestead", "Active", "no_brand", []),
            ]
        )

    def test_lease_reconciliation(self, ask):
        assert ask(audits.lease_reconciliation, **example.INPUTS) == to_multiset(
            [
                (FEB, "alpha", 5, 0, 1, 0, 1, 0, 0, 5),
                (FEB, "beta", 4, 1, 0, 0, 0, 0, 0, 3),
                (FEB, "gamma", 8, 0, 0, 0, 0, 1, 1, 6),
                (FEB, "zeta", 1, 0, 0, 1, 0, 0, 0, 0),
            ]
        )

    def test_code_fanout(self, ask):
        duplicate_prices = [
            {"type_code": code}
            for code in ("Gamma Ltd_Active - Domestic", "Unused", "Unused")
        ]
        assert ask(
            audits.code_fanout,
            **example.INPUTS | {"prices": example.INPUTS["prices"] + duplicate_prices},
        ) == to_multiset([("Gamma Ltd_Active - Domestic", 2, 1, 2, 4, 3, 9)])

    def test_external_id_collisions(self, ask):
        assert ask(audits.external_id_collisions, **example.INPUTS) == to_multiset(
            [
                ("2402Alpha", "Alpha Home", 2, 1, 8),
                ("2402Alpha", "Alpha Stores", 2, 1, 20),
            ]
        )

    def test_correction_impact(self, ask):
        corrections = """
            type_code,quantity,price,remove
            Gamma Ltd_Active - Domestic,3,20,
            Sub Co_Active,5,11,false
            Sub Co_Active,,,true
            New_Fee,2,1.5,
            Never_Billed,,,true
            ,9,9,
        """
        assert ask(
            audits.correction_impact, **example.INPUTS, corrections=corrections
        ) == to_multiset(
            [
                ("Gamma Ltd_Active - Domestic", "replaced", 2, 1, 60, 60, 0),
                ("Sub Co_Active", "removed", 1, 0, 22, 0, -22),
                ("New_Fee", "added", 0, 1, 0, 3, 3),
                ("Never_Billed", "no_effect", 0, 0, 0, 0, 0),
            ]
        )


class TestOneCustomer:
    INPUTS = {
        "extra_items": parse_csv_rows("""
            source_key,description,quantity
            c,a,3
            c,b,1
            c,fee,2
            c,refund,-2
            c,free,4
            c,blank,1
        """),
        "prices": parse_csv_rows("""
            type_code,invoice_description,price
            c_a,Leases,10
            c_b,Leases,20.02
            c_fee,Fees,5
            c_refund,Fees,4
            c_free,Not Billed,0
            c_blank,,0.125
        """),
        "prior_detail": parse_csv_rows("""
            type_code,period_end,customer,quantity,price
            c_a,2024-01-31,c,5,8
            c_gone,2024-01-31,c,2,3
            c_gone,2024-01-31,,1,
            d_gone,2024-01-31,d,1,7
            e_gone,2024-01-31,,1,1
            f_zero,2024-01-31,f,0,1
            g_older,2023-12-31,g,1,1
        """),
    }

    def test_weighted_invoice_summary(self, ask):
        # 50.02 / 4 is 12.505, which rounds half-even to 12.50.
        assert ask(plans.weighted_invoice_summary, **self.INPUTS) == to_multiset(
            [
                (
                    "c",
                    "Leases",
                    4,
                    Decimal("12.50"),
                    Decimal("50.02"),
                    5,
                    8,
                    40,
                    Decimal("4.50"),
                ),
                ("c", "Fees", 0, None, 2, 0, None, 0, None),
            ]
        )

    def test_detail_to_upload_bridge(self, ask):
        # The upload has 4 leases at the mean price of 15.01 and drops the fees, whose quantities net to zero.
        expected_amounts = map(Decimal, ("52.14", "0.12", "52.02", "60.04", "8.02"))
        assert ask(audits.detail_to_upload_bridge, **self.INPUTS) == to_multiset(
            [("c", *expected_amounts)]
        )

    def test_top_variances(self, ask):
        assert ask(audits.top_variances, **self.INPUTS) == to_multiset(
            [
                ("c", 1, "c_b", Decimal("20.02"), 0, Decimal("20.02")),
                ("c", 2, "c_a", 30, 40, -10),
                ("c", 3, "c_fee", 10, 0, 10),
            ]
        )

    def test_dropped_lines(self, ask):
        assert ask(audits.vanished_lines, **self.INPUTS) == to_multiset(
            [
                ("c_gone", "c", 3, 6, False),
                ("d_gone", "d", 1, 7, True),
                ("e_gone", None, 1, 1, None),
            ]
        )

    def test_sorts_by_code_point_with_nulls_last(self, spark, tables_of):
        charges = [
            {"source_key": key, "description": "x", "quantity": 1} for key in "éaZ"
        ]
        prices = [
            {"type_code": f"{key}_x", "invoice_description": text}
            for key in "éaZ"
            for text in ("b", None, "B")
        ]
        folder = tables_of(extra_items=charges, prices=prices).folder
        assert [
            (row.customer, row.invoice_description)
            for row in steps.sorted_detail(spark, folder).collect()
        ] == [(key, text) for key in "Zaé" for text in ("B", "b", None)]
        assert [row[:2] for row in steps.sorted_summary(spark, folder).collect()] == [
            (key, text) for key in "Zaé" for text in "Bb"
        ]


class TestPrices:
    INPUTS = {
        "extra_items": """
            period_end,source_key,description,quantity
            2024-02-29,c,a,2
            2024-03-31,c,a,2
            2024-02-29,c,b,1
            2024-03-31,d,new,1
        """,
        "prices": """
            type_code,invoice_description,price
            c_a,A,10
            c_a,A,10
            c_b,B,5
            c_b,,7
            c_idle,I,
            ,,
        """,
        "price_changes": """
            change_id,type_code,price,changed_at
            2,c_a,12,2024-02-29 23:59:59.999999
            1,c_a,11,2024-02-29 23:59:59.999999
            0,c_a,15,2024-03-01 00:00:00
            3,d_new,4,2024-04-01 00:00:00
        """,
    }

    def test_price_change_on_last_day_applies_to_that_month(self, ask):
        assert ask(plans.rebill_at_dated_prices, **self.INPUTS) == to_multiset(
            [
                (FEB, "c_a", 2, 12, "change", 2, 24),
                (MAR, "c_a", 2, 15, "change", 0, 30),
                (FEB, "c_b", 1, 7, "matrix", None, 7),
                (MAR, "d_new", 1, None, "none", None, 0),
            ]
        )

    def test_price_change_impact(self, ask):
        assert ask(audits.price_change_impact, **self.INPUTS) == to_multiset(
            [
                (FEB, "c", 52, 42, -10, -10 / 52),
                (MAR, "c", 40, 30, -10, -0.25),
                (MAR, "d", 0, 4, 4, None),
            ]
        )

    def test_price_matrix_audit(self, ask):
        assert ask(audits.price_matrix_audit, **self.INPUTS) == to_multiset(
            [
                ("c_a", "repeated", 2),
                ("c_b", "conflicting", 2),
                ("c_b", "no_description", 2),
                ("c_idle", "no_price", 1),
                ("c_idle", "unused", 1),
            ]
        )


class TestExportsAndCharges:
    def test_lease_expiry_schedule(self, ask):
        leases = """
            source_key,period_end,lease_status,expiry_date
            a,2024-02-29,Active,2030-01-01
            a,2024-03-31,Active,2024-03-31
            a,2024-03-31,Active,2024-04-01
            a,2024-03-31,Closed,2024-06-30
            a,2024-03-31,Active,2024-07-01
            a,2024-03-31,Active,
            a,2024-03-31,,2024-07-01
        """
        customer_map = "source_key,customer\na,A"
        prices = "type_code,price\nA_Active,10"
        assert ask(
            insights.lease_expiry_schedule,
            leases=leases,
            customer_map=customer_map,
            prices=prices,
        ) == to_multiset(
            [
                ("A", "expired", 1, 10, 30),
                ("A", "2024-Q2", 2, 10, 20),
                ("A", "2024-Q3", 1, 10, 10),
                ("A", "open-ended", 1, 10, 0),
            ]
        )

    def test_export_cutoff_audit(self, ask):
        leases = """
            source_key,received_at
            a,2024-02-24 23:59:59
            b,2024-02-01 00:00:00
            b,2024-03-26 23:59:59
            c,2024-03-27 00:00:00
        """
        assert ask(audits.export_cutoff_audit, leases=leases) == to_multiset(
            [
                ("a", FEB, date(2024, 2, 24), JAN, "early", "01/31/2024", "01_2024", 1),
                (
                    "b",
                    FEB,
                    date(2024, 3, 26),
                    FEB,
                    "on_time",
                    "02/29/2024",
                    "02_2024",
                    2,
                ),
                ("c", FEB, date(2024, 3, 27), MAR, "late", "03/31/2024", "03_2024", 1),
            ]
        )

    def test_duplicate_contracts(self, ask):
        leases = """
            source_key,contract_id,lease_status
            a,5001,
            a,5001,
            a,05001,Active
            a,05001,
            a,05001,Active
            b,5001,
            b,,
            b,,
        """
        assert ask(audits.duplicate_contracts, leases=leases) == to_multiset(
            [(FEB, "a", "5001", 2, 0, True), (FEB, "a", "05001", 3, 1, False)]
        )

    def test_charges_exactly_one_day_apart_are_duplicates(self, ask):
        charges = """
            source_key,description,quantity,entered_at
            a,Fee,1,2024-03-09 12:00:00
            a,Fee,1,2024-03-10 12:00:00
            a,Fee,1,2024-03-11 12:00:00.000001
            a,Fee,1,2024-03-11 12:00:02
            a,Fee,1.0,2024-03-11 12:00:03
        """
        assert ask(audits.duplicate_extra_items, extra_items=charges) == to_multiset(
            [(2, 1, 86_400, FEB, "a", "Fee", "1"), (4, 3, 1, FEB, "a", "Fee", "1")]
        )

    def test_label_variants(self, ask):
        leases = """
            source_key,lease_status,region
            a,active,asia
            a,active,Asia
            b,active,École
            a," ACTIVE ",école
            b," ACTIVE ",
        """
        assert ask(
            audits.label_variants, leases=leases, extra_items="description\nActive"
        ) == to_multiset(
            [
                ("lease_status", " ACTIVE ", "active", 2, 2),
                ("region", "asia", "Asia", 1, 1),
            ]
        )

    def test_portfolio_rollup(self, ask):
        leases = """
            source_key,lease_status,region
            a,Active,North America
            a,Active,United States
            b,Active,
            a,Closed,united states
            c,,Asia
        """
        assert ask(insights.portfolio_rollup, leases=leases) == to_multiset(
            [
                (FEB, "both", "Active", "Domestic", 2, 1),
                (FEB, "both", "Active", "Unknown", 1, 1),
                (FEB, "both", "Closed", "International", 1, 1),
                (FEB, "status", "Active", None, 3, 2),
                (FEB, "status", "Closed", None, 1, 1),
                (FEB, "territory", None, "Domestic", 2, 1),
                (FEB, "territory", None, "Unknown", 1, 1),
                (FEB, "territory", None, "International", 1, 1),
                (FEB, "all", None, None, 4, 2),
            ]
        )


class TestContractsOverASkippedMonth:
    LEASES = """
        source_key,period_end,contract_id,lease_status
        a,2024-02-29,stays,Active
        a,2024-03-31,stays,Active
        a,2024-03-31,stays,Closed
        a,2024-05-31,stays,Active
        a,2024-02-29,closes,Active
        a,2024-03-31,closes,Closed
        a,2024-02-29,leaves,Active
        a,2024-03-31,leaves,
        a,2024-03-31,comes,Active
    """

    def test_lease_movements(self, ask):
        assert ask(insights.lease_movements, leases=self.LEASES) == to_multiset(
            [
                (MAR, "a", "closes", "changed", "Active", "Closed"),
                (MAR, "a", "leaves", "removed", "Active", None),
                (MAR, "a", "comes", "added", None, "Active"),
            ]
        )

    def test_lease_roll_forward(self, ask):
        assert ask(insights.lease_roll_forward, leases=self.LEASES) == to_multiset(
            [
                (MAR, "a", "Active", 3, 1, 0, 1, 1, 2),
                (MAR, "a", "Closed", 0, 0, 1, 0, 0, 1),
            ]
        )

    def test_status_transitions(self, ask):
        assert ask(insights.status_transitions, leases=self.LEASES) == to_multiset(
            ("Active", status, 1, 1 / 3) for status in ("Active", "Closed", None)
        )

    def test_lease_status_spells(self, ask):
        assert ask(insights.lease_status_spells, leases=self.LEASES) == to_multiset(
            [
                ("a", "stays", FEB, MAR, "Active", 2, False),
                ("a", "stays", MAY, MAY, "Active", 1, True),
                ("a", "closes", FEB, FEB, "Active", 1, False),
                ("a", "closes", MAR, MAR, "Closed", 1, False),
                ("a", "leaves", FEB, FEB, "Active", 1, False),
                ("a", "comes", MAR, MAR, "Active", 1, False),
            ]
        )


class TestPastSheets:
    SHEETS = """
        period_end,type_code,customer,quantity,price,total
        2023-11-30,a_x,a,2,10,20
        2023-11-30,a_y,a,1,5,5
        2023-11-30,b_x,b,1,30,30
        2023-12-31,a_x,a,3,11,33
        2023-12-31,a_z,a,1,2,2
        2023-12-31,c_x,c,1,30,30
        2024-01-31,b_x,b,1,15,15
        2024-01-31,d_x,d,-1,4,-4
        2024-01-31,,,,,11
    """
    NOV, DEC = date(2023, 11, 30), date(2023, 12, 31)

    def test_revenue_bridge(self, ask):
        assert ask(insights.revenue_bridge, prior_detail=self.SHEETS) == to_multiset(
            [
                (self.DEC, "a", 25, 2, -5, 10, 3, 35),
                (self.DEC, "b", 30, 0, -30, 0, 0, 0),
                (self.DEC, "c", 0, 30, 0, 0, 0, 30),
                (JAN, "a", 35, 0, -35, 0, 0, 0),
                (JAN, "b", 0, 15, 0, 0, 0, 15),
                (JAN, "c", 30, 0, -30, 0, 0, 0),
                (JAN, "d", 0, -4, 0, 0, 0, -4),
            ]
        )

    def test_cohort_retention(self, ask):
        assert ask(insights.cohort_retention, prior_detail=self.SHEETS) == to_multiset(
            [
                (self.NOV, 0, 2, 2, 55, 1.0),
                (self.NOV, 1, 2, 1, 35, 35 / 55),
                (self.NOV, 2, 2, 1, 15, 15 / 55),
                (self.DEC, 0, 1, 1, 30, 1.0),
                (self.DEC, 1, 1, 0, 0, 0.0),
            ]
        )

    def test_revenue_concentration(self, ask):
        assert ask(
            insights.revenue_concentration, prior_detail=self.SHEETS
        ) == to_multiset(
            [
                (2023, "a", 60, 1, 60, 0.5),
                (2023, "b", 30, 2, 90, 0.75),
                (2023, "c", 30, 3, 120, 1.0),
                (2024, "b", 15, 1, 15, 1.0),
            ]
        )

    def test_billed_price_history(self, ask):
        assert ask(
            insights.billed_price_history, prior_detail=self.SHEETS
        ) == to_multiset(
            [
                ("a_x", self.DEC, self.NOV, 10, 11, 0.1),
                ("b_x", JAN, self.NOV, 30, 15, -0.5),
            ]
        )

    def test_trailing_year_window_spans_twelve_calendar_months(self, ask):
        sheets = """
            period_end,type_code,customer,total
            2023-02-28,x,a,1
            2023-03-31,x,a,10
            2024-01-31,x,a,100
            2024-02-29,x,a,1000
        """
        assert ask(insights.customer_revenue_trend, prior_detail=sheets) == to_multiset(
            [
                ("a", date(2023, 2, 28), 1, 1, 1, None),
                ("a", date(2023, 3, 31), 10, 11, 11, None),
                ("a", JAN, 100, 100, 111, None),
                ("a", FEB, 1000, 1100, 1110, 1),
            ]
        )

    def test_total_is_stale_when_off_by_at_least_half_a_cent(self, ask):
        sheets = """
            period_end,type_code,quantity,price,total
            2024-01-31,x,1,10,10.005
            2024-01-31,y,1,10,9.9951
            2024-01-31,,,,15
            2024-01-31,,,,6
            2024-02-29,x,,10,
        """
        assert ask(audits.sheet_total_check, prior_detail=sheets) == to_multiset(
            [(JAN, 2, 1, Decimal("20.0001"), 20, 21, 1), (FEB, 1, 0, 0, 0, None, None)]
        )

    def test_spike_is_at_least_double_and_ten_above_both_adjacent_months(self, ask):
        quantities_by_code = {
            "edge": (4, 20, 10),
            "not_double": (11, 21, 1),
            "not_ten": (9, 18, 9),
            "zero": (0, 50, 1),
        }
        sheets = [
            {"type_code": code, "period_end": month, "quantity": quantity}
            for code, quantities in (
                quantities_by_code | {"skipped": (1, 50, 1)}
            ).items()
            for month, quantity in zip(
                (JAN, FEB, MAR if code in quantities_by_code else APR), quantities
            )
        ]
        assert ask(audits.quantity_spikes, prior_detail=sheets) == to_multiset(
            [("edge", FEB, 4, 20, 10, 10)]
        )
