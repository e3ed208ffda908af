"""The billing pipeline from input tables to invoice lines, as named steps shared by jobs and reports."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from leasetally.functions.periods import billing_month, previous_month_end
from leasetally.operators import (
    charges,
    counting,
    customers,
    detail,
    pricing,
    reports,
    routing,
)
from leasetally.operators.joins import build_hot_key_predicate
from leasetally.plans.terms import DEFAULT_TERMS, Terms
from leasetally.session import materialize
from leasetally.sources.tables import Tables

# Default run date for single-month queries. Jobs never read the system clock.
DEFAULT_AS_OF = date(2024, 3, 10)


class Ledger:
    """Compute billing for consecutive months, or all months if `months` is None, without writing to a store.

    `opening` is the comparison baseline for the first month and defaults to the previous month's rows in
    `prior_detail`. Steps are evaluated lazily and cached. Those read several times downstream are materialized,
    so the lease table is scanned only once.
    """

    def __init__(
        self,
        tables: Tables,
        months: Sequence[date] | None = None,
        opening: DataFrame | None = None,
        terms: Terms = DEFAULT_TERMS,
    ):
        self.tables = tables
        self.months = months
        self._opening = opening
        self._domestic = terms.domestic_regions
        self._counts_kept = False

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, as_of: date | None = None
    ) -> "Ledger":
        """Create a ledger over `data_dir` for the billing month of `as_of`, or for all months if it is None."""
        return cls(
            Tables(spark, data_dir), None if as_of is None else [billing_month(as_of)]
        )

    def monthly(self, table_name: str) -> DataFrame:
        """Return an input table filtered to the ledger's months on `period_end`."""
        df = self.tables[table_name]
        return (
            df
            if self.months is None
            else df.filter(col("period_end").isin(list(self.months)))
        )

    @cached_property
    def prices(self) -> DataFrame:
        return self.tables["prices"]

    @cached_property
    def directory(self) -> DataFrame:
        return customers.customer_directory(self.tables["customer_map"])

    @cached_property
    def brand_leases(self) -> DataFrame:
        return routing.split_brands(self.monthly("leases"), self.tables["split_rules"])

    @cached_property
    def row_counts(self) -> DataFrame:
        return counting.count_leases_by_brand(
            self.monthly("leases"), self.tables["split_rules"]
        )

    def keep_row_counts(self) -> None:
        """Materialize the row counts. Call before reading both `lines` and `unmapped_keys` to avoid a second scan."""
        if not self._counts_kept:
            self.use_row_counts(materialize(self.row_counts))

    def use_row_counts(self, counts_df: DataFrame) -> None:
        """Use precomputed counts instead of counting the leases. `counts_df` must be cheap to re-read."""
        self.row_counts, self._counts_kept = counts_df, True

    @cached_property
    def lease_counts(self) -> DataFrame:
        return counting.aggregate_billable_counts(
            self.row_counts, self.tables["regional_clients"]
        )

    @cached_property
    def lease_lines(self) -> DataFrame:
        return counting.lease_lines(self.lease_counts, self.directory, self._domestic)

    @cached_property
    def charge_lines(self) -> DataFrame:
        return charges.charge_lines(self.monthly("extra_items"), self.directory)

    @cached_property
    def unmapped_keys(self) -> DataFrame:
        valid_charges_df = charges.filter_valid_charges(self.monthly("extra_items"))
        return customers.unmapped_keys(
            self.row_counts, valid_charges_df, self.directory
        )

    @cached_property
    def lines(self) -> DataFrame:
        return counting.billing_lines(self.lease_lines, self.charge_lines)

    @cached_property
    def materialized_lines(self) -> DataFrame:
        """The billing lines, sorted by `type_code` within partitions for better file and shuffle compression."""
        return materialize(self.lines.sortWithinPartitions("type_code"))

    @cached_property
    def priced_lines(self) -> DataFrame:
        return pricing.price_lines(self.lines, self.prices)

    @cached_property
    def priced_leases(self) -> DataFrame:
        regional_clients_df = self.tables["regional_clients"]
        return pricing.price_leases(
            self.brand_leases,
            regional_clients_df,
            self.directory,
            self.prices,
            self._domestic,
        )

    @cached_property
    def prior_sheet(self) -> DataFrame:
        """The reviewed detail for the month preceding the ledger's first month."""
        if not self.months:
            raise ValueError(
                "Only a ledger of given months can be compared with last month."
            )
        return self.tables["prior_detail"].filter(
            col("period_end") == previous_month_end(self.months[0])
        )

    @cached_property
    def opening(self) -> DataFrame:
        """The comparison baseline for the first month."""
        return (
            detail.to_last_month_lines(self.prior_sheet)
            if self._opening is None
            else self._opening
        )

    @cached_property
    def _is_hot_code(self) -> Column | None:
        """The hot-key predicate shared by both month-over-month joins of a multi-month run.

        A carried-forward month adds only one row per code, so it cannot create new hot keys.
        """
        return (
            build_hot_key_predicate(
                [self.materialized_lines, self.opening], ["type_code"]
            )
            if len(self.months) > 1
            else None
        )

    @cached_property
    def last_month(self) -> DataFrame:
        """The comparison baseline for each month: `opening` for the first, the preceding month for the rest.

        A carried-forward month has one row per code, so it cannot change the next month's quantities or prices.
        All months can therefore be carried forward in a single plan that joins only the first to its baseline.
        """
        opening_df = self.opening
        if len(self.months) == 1:
            return opening_df
        period_end = col("period_end")
        earlier_lines_df = self.materialized_lines.filter(
            period_end.isin(list(self.months[:-1]))
        )
        detail_df = detail.build_detail(
            earlier_lines_df, opening_df, self.prices, self._is_hot_code
        )
        carried_forward_df = detail.carry_forward_by_code(
            detail.apply_corrections(detail_df, self.monthly("corrections"))
        )
        return opening_df.unionByName(
            materialize(carried_forward_df.filter(period_end <= self.months[-1]))
        )

    @cached_property
    def detail(self) -> DataFrame:
        return detail.build_detail(
            self.materialized_lines, self.last_month, self.prices, self._is_hot_code
        )

    @cached_property
    def reviewed(self) -> DataFrame:
        return detail.apply_corrections(self.detail, self.monthly("corrections"))

    @cached_property
    def summary(self) -> DataFrame:
        return materialize(reports.summarise_detail(self.reviewed))
