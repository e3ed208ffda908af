"""Streaming jobs for lease export rows: running bills, the contract register and the arrival monitor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from leasetally.functions.money import AMOUNT_TYPE, line_total, sum_amount, sum_where
from leasetally.insights.lifecycle import CONTRACT_KEY, filter_trackable_leases
from leasetally.operators.intake import EXPORT_KEY, LEASE_HEADERS
from leasetally.operators.joins import union_by_name, without
from leasetally.operators.pricing import with_price_stats
from leasetally.plans.catalog import LEASES
from leasetally.plans.ledger import Ledger
from leasetally.plans.terms import DEFAULT_TERMS, Terms
from leasetally.session import materialize
from leasetally.sources.store import MergedTable, Store, sum_by_key
from leasetally.sources.tables import Tables
from leasetally.streaming.runner import start

ARRIVAL_DAY_KEY = ("period_end", "received_on")


def _merge_contract_records(records: DataFrame) -> DataFrame:
    """Merge to one record per contract. Only the latest month's status is kept, so it can apply to all its months."""
    exploded_df = records.select(
        *CONTRACT_KEY, "lease_status", explode("months").alias("period_end")
    )
    latest_status = min_by(
        "lease_status", struct(-unix_date("period_end"), "lease_status")
    )
    months = sort_array(collect_set("period_end"))
    return exploded_df.groupBy(*CONTRACT_KEY).agg(
        latest_status.alias("lease_status"), months.alias("months")
    )


RUNNING_BILLS = MergedTable(
    "running_bills",
    f"period_end date, customer string, lease_count bigint, unpriced_count bigint, amount {AMOUNT_TYPE}",
    sum_by_key("period_end", "customer"),
)
LEASE_REGISTER = MergedTable(
    "lease_register",
    "source_key string, contract_id string, lease_status string, months array<date>",
    _merge_contract_records,
)
CLIENT_DAYS = MergedTable(
    "client_days", "period_end date, received_on date, source_key string", lambda df: df
)
DAILY_ARRIVALS = MergedTable(
    "daily_arrivals",
    "period_end date, received_on date, lease_rows bigint, client_count bigint, no_status_rows bigint",
    sum_by_key(*ARRIVAL_DAY_KEY),
)


def maintain_running_bills(
    leases: DataFrame,
    tables: Tables,
    store: Store,
    every: str | None = None,
    terms: Terms = DEFAULT_TERMS,
) -> StreamingQuery:
    """Accumulate lease charges per customer and month. Counts are additive, so an export may span micro-batches."""

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        ledger = Ledger(tables.using(leases=batch_df), terms=terms)
        bills = (
            with_price_stats(ledger.lease_lines, ledger.prices)
            .groupBy("period_end", "customer")
            .agg(
                F.sum("quantity").alias("lease_count"),
                sum_where(col("price_rows").isNull(), "quantity").alias(
                    "unpriced_count"
                ),
                sum_amount(line_total(price="unit_charge")).alias("amount"),
            )
        )
        store.merge(RUNNING_BILLS, bills, change_id)

    return start(
        leases.select(*EXPORT_KEY, *LEASE_HEADERS),
        store,
        RUNNING_BILLS,
        process_batch,
        every,
    )


def keep_lease_register(
    leases: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain one record per contract, with the months it was exported in and its status in the latest month."""

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        store.merge(
            LEASE_REGISTER,
            _merge_contract_records(batch_df.withColumn("months", array("period_end"))),
            change_id,
        )

    return start(
        filter_trackable_leases(leases).select(
            *CONTRACT_KEY, "lease_status", "period_end"
        ),
        store,
        LEASE_REGISTER,
        process_batch,
        every,
    )


def read_current_contracts(store: Store) -> DataFrame:
    """Return the lease register with each contract's first month, last month and month count."""
    return store.read(LEASE_REGISTER).select(
        *CONTRACT_KEY,
        "lease_status",
        array_min("months").alias("first_period_end"),
        array_max("months").alias("last_period_end"),
        size("months").alias("month_count"),
    )


def monitor_arrivals(
    leases: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain row counts and distinct client counts per billing month and arrival day.

    Each micro-batch adds its counts to the stored totals, counting only clients not yet seen that day. Clients are
    marked as seen last, so a batch replayed after a failure between the two merges does not treat them as duplicates.
    """
    client_day_key = [*ARRIVAL_DAY_KEY, "source_key"]
    row_counts = count("*").alias("lease_rows"), count_if(
        col("lease_status").isNull()
    ).alias("no_status_rows")

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        arrivals = materialize(batch_df.groupBy(client_day_key).agg(*row_counts))
        new_clients = without(
            arrivals.select(client_day_key),
            store.read(CLIENT_DAYS, LEASES.parts_in(arrivals)),
            client_day_key,
        )
        counts = (
            union_by_name(arrivals, new_clients.withColumn("client_count", lit(1)))
            .drop("source_key")
            .fillna(0)
        )
        store.merge(DAILY_ARRIVALS, DAILY_ARRIVALS.combine(counts), change_id)
        store.merge(CLIENT_DAYS, new_clients, change_id)

    dated_df = leases.withColumn("received_on", col("received_at").cast("date"))
    return start(
        dated_df.select(*client_day_key, "lease_status"),
        store,
        DAILY_ARRIVALS,
        process_batch,
        every,
    )
