"""Streaming jobs for manually entered data: one-off charges, price changes and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit, struct
from pyspark.sql.streaming import StreamingQuery

from leasetally.functions.money import AMOUNT_TYPE, PRICE_TYPE, line_total, sum_amount
from leasetally.operators.charges import charge_lines, get_rejected_charges
from leasetally.operators.customers import customer_directory
from leasetally.operators.detail import MONTH_CODE_KEY
from leasetally.operators.joins import skew_safe_join, union_by_name, without
from leasetally.operators.ordering import with_adjacent_row
from leasetally.plans.catalog import REJECTED_INPUTS
from leasetally.session import materialize, run_concurrently
from leasetally.sources.store import MergedTable, Store, StoredTable, sum_by_key
from leasetally.sources.tables import Tables
from leasetally.streaming.runner import start

CHARGES = StoredTable(
    "charges",
    """item_id bigint, period_end date, customer string, mapped boolean, line_type string, type_code string,
    quantity bigint, batch string""",
    partition_by="batch",
)
QUARANTINED_CHARGES = StoredTable(
    "quarantined_charges",
    f"{REJECTED_INPUTS.schema}, batch string",
    partition_by="batch",
)
ACCRUALS = MergedTable(
    "accruals",
    f"""period_end date, customer string, charge_count bigint, unpriced_count bigint,
    charged {AMOUNT_TYPE}, credited {AMOUNT_TYPE}""",
    sum_by_key("period_end", "customer"),
)


def _deduplicate_price_changes(changes: DataFrame) -> DataFrame:
    """Keep the change with the highest ID for each type code and timestamp."""
    latest_change = F.max(struct("change_id", "invoice_description", "price")).alias(
        "change"
    )
    return (
        changes.groupBy("type_code", "valid_from")
        .agg(latest_change)
        .select("type_code", "valid_from", "change.*")
    )


def _apply_removals(edits: DataFrame) -> DataFrame:
    """Drop corrections for removed codes. Removals are kept as tombstones so later corrections are dropped too."""
    removals = edits.filter("remove")
    return without(edits, removals, MONTH_CODE_KEY).unionByName(removals)


PRICE_HISTORY = MergedTable(
    "price_history",
    f"type_code string, valid_from timestamp_ntz, change_id bigint, invoice_description string, price {PRICE_TYPE}",
    _deduplicate_price_changes,
)
OPEN_LINES = StoredTable(
    "open_lines",
    f"period_end date, type_code string, customer string, total {AMOUNT_TYPE}",
)
EDITED_LINES = MergedTable(
    "edited_lines", f"{OPEN_LINES.schema}, remove boolean", _apply_removals
)


def accrue_charges(
    charges: DataFrame, tables: Tables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Store valid charges, quarantine invalid ones, and aggregate charges and credits per customer and month."""

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        lines = materialize(
            charge_lines(batch_df, customer_directory(tables["customer_map"]))
        )
        accruals = _compute_accruals(lines, tables["prices"])
        run_concurrently(
            store.spark,
            lambda: store.replace(CHARGES, lines.withColumn("batch", lit(change_id))),
            lambda: store.replace(
                QUARANTINED_CHARGES,
                get_rejected_charges(batch_df).withColumn("batch", lit(change_id)),
            ),
            lambda: store.merge(ACCRUALS, accruals, change_id),
        )

    return start(charges, store, ACCRUALS, process_batch, every)


def _compute_accruals(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate accruals. Each price row applies to a line, so positive and negative prices are summed separately."""
    rates = prices.groupBy("type_code").agg(
        F.sum(greatest("price", lit(0))).alias("fees"),
        F.sum(least("price", lit(0))).alias("rebates"),
    )
    totals = line_total(price="fees"), line_total(price="rebates")
    return (
        skew_safe_join(lines, rates, ["type_code"])
        .groupBy("period_end", "customer")
        .agg(
            count("*").alias("charge_count"),
            count_if(col("fees").isNull()).alias("unpriced_count"),
            sum_amount(greatest(*totals)).alias("charged"),
            sum_amount(least(*totals)).alias("credited"),
        )
    )


def keep_price_history(
    changes: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the history of every price change that took effect, handling late and duplicate deliveries."""

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        store.merge(
            PRICE_HISTORY,
            _deduplicate_price_changes(
                batch_df.withColumnRenamed("changed_at", "valid_from")
            ),
            change_id,
        )

    return start(
        changes.filter(col("type_code").isNotNull()),
        store,
        PRICE_HISTORY,
        process_batch,
        every,
    )


def read_price_intervals(store: Store) -> DataFrame:
    """Return prices as SCD Type 2 intervals per code. A late-arriving change shortens the preceding interval."""
    history_df = with_adjacent_row(
        store.read(PRICE_HISTORY), ["type_code"], ["valid_from"], later=True
    )
    valid_to = col("neighbour.valid_from").alias("valid_to")
    return history_df.select(
        "type_code", "valid_from", valid_to, "change_id", "invoice_description", "price"
    )


def open_review(priced_lines: DataFrame, store: Store) -> None:
    """Store the uncorrected lines for new or changed months. Existing corrections still apply."""
    store.mirror(OPEN_LINES, priced_lines)


def follow_corrections(
    corrections: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Merge corrections into the stored lines. Corrections for a code accumulate until one removes the code."""
    edits = corrections.filter(col("type_code").isNotNull()).select(
        *MONTH_CODE_KEY,
        "customer",
        line_total().alias("total"),
        col("remove").eqNullSafe(True).alias("remove"),
    )

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        store.merge(EDITED_LINES, _apply_removals(batch_df), change_id)

    return start(edits, store, EDITED_LINES, process_batch, every)


def read_live_totals(store: Store) -> DataFrame:
    """Return totals per customer and month, with all corrections received so far applied."""
    edited_df = store.read(EDITED_LINES)
    unedited_df = without(store.read(OPEN_LINES), edited_df, MONTH_CODE_KEY)
    return (
        union_by_name(
            unedited_df,
            edited_df.filter(~col("remove")).withColumn("corrected", lit(True)),
        )
        .filter(col("customer").isNotNull())
        .groupBy("period_end", "customer")
        .agg(
            count("*").alias("line_count"),
            count_if("corrected").alias("corrected_lines"),
            sum_amount("total").alias("total"),
        )
    )
