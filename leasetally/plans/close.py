"""Month-end close: run a single month end to end, backfill all open months, or restate invoiced months."""

import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from itertools import dropwhile, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index, when

from leasetally.errors import MissingInputError
from leasetally.functions.periods import (
    billing_month,
    month_after,
    previous_month_end,
    month_range,
)
from leasetally.operators import reports
from leasetally.operators.counting import count_leases_by_export, update_lease_counts
from leasetally.operators.detail import carry_forward_by_code
from leasetally.operators.intake import WorkbookIngestion, replace_exports, with_origin
from leasetally.operators.joins import union_by_name
from leasetally.plans import catalog, stages, upkeep
from leasetally.plans.ledger import Ledger
from leasetally.plans.terms import DEFAULT_TERMS, Terms
from leasetally.session import materialize, run_concurrently
from leasetally.sources.store import Store
from leasetally.sources.tables import Tables

log = logging.getLogger(__name__)

# The stages in execution order, mapped to the input tables that they read.
STAGE_INPUTS = {
    "prepare": ("leases", "workbooks", "split_rules"),
    "analyse": stages.ANALYSIS_INPUTS,
    "review": ("corrections",),
    "report": (),
    "upload": (),
}
STAGES = tuple(STAGE_INPUTS)
# A backfill does not ingest mailed workbooks, so it skips the prepare stage.
BACKFILL_STAGES = STAGES[1:]
MONTHS_PER_PASS = 12


class CloseProgress:
    """Checkpoint for a month's close, persisted in the store as the names of its completed stages."""

    def __init__(self, store: Store, month: date):
        self._note = store.root / f"progress/{month:%Y-%m}"

    def remaining(self, stage_names: Sequence[str] = STAGES) -> tuple[str, ...]:
        """Return the first incomplete stage and all stages after it."""
        finished = self._finished()
        return tuple(dropwhile(lambda stage: stage in finished, stage_names))

    def reopen(self, stage: str) -> None:
        """Mark `stage` and all downstream stages as incomplete, since their output is about to become stale."""
        if finished := self._finished():
            self._note.write_note(
                " ".join(
                    name for name in STAGES[: STAGES.index(stage)] if name in finished
                )
            )

    def finish(self, *stage_names: str) -> None:
        self._note.write_note(" ".join([*self._finished(), *stage_names]))

    def _finished(self) -> list[str]:
        return self._note.read_note().split()


def close_month(
    tables: Tables,
    store: Store,
    as_of: date,
    stage: str | None = None,
    terms: Terms = DEFAULT_TERMS,
    compare_with_sheet: bool = False,
    warn: Callable[[str], None] = log.warning,
) -> tuple[str, ...]:
    """Run the incomplete stages of the billing month for `as_of` and return their names.

    Counts of excluded data are reported through `warn`. If `stage` is given, only that stage runs, even if it has
    already completed. This invalidates its downstream stages, and a review also invalidates the next month. If
    `compare_with_sheet` is set, last month is read from `prior_detail` even if it has been closed in the store.
    """
    month = billing_month(as_of, terms.cutoff_days)
    progress = CloseProgress(store, month)
    remaining = progress.remaining()
    if stage is not None and stage not in STAGES:
        raise ValueError(
            f"There is no stage {stage!r}; choose one of {', '.join(STAGES)}."
        )
    if stage in STAGES[1:] and progress.remaining([STAGES[STAGES.index(stage) - 1]]):
        raise MissingInputError(
            f"Stage {remaining[0]!r} of {month} has to finish before {stage!r}."
        )
    stages_to_run = remaining if stage is None else (stage,)
    tables.require(*_get_stage_inputs(stages_to_run))
    store.claim()

    def run_analyse_stage() -> None:
        prepared = tables.using(leases=upkeep.read_stored_leases(store, [month]))
        stages.analyse_billing(
            _build_ledger(prepared, store, [month], terms, compare_with_sheet), store
        )

    stage_runners = {
        "prepare": lambda: _run_prepare_stage(Ledger(tables, [month]), store),
        "analyse": run_analyse_stage,
        "review": lambda: stages.review_detail(tables["corrections"], store, [month]),
        "report": lambda: stages.report(store, [month]),
        "upload": lambda: stages.write_invoice_uploads(store, [month], terms.memo),
    }
    for stage_name in stages_to_run:
        progress.reopen(stage_name)
        if stage_name == "review":
            CloseProgress(store, month_after(month)).reopen("analyse")
        stage_runners[stage_name]()
        progress.finish(stage_name)
        log.info("Finished stage %s of %s", stage_name, month)
    if not progress.remaining(["analyse"]):
        warn(f"Left out of {month}: {format_warning_counts(store, [month])}")
    return stages_to_run


def count_stored_exports(tables: Tables) -> DataFrame:
    """Materialize lease counts for reuse when a run closes months repeatedly with the same leases and rules."""
    tables.require(*_get_stage_inputs(BACKFILL_STAGES))
    return materialize(count_leases_by_export(tables["leases"], tables["split_rules"]))


def backfill(
    tables: Tables,
    store: Store,
    through: date | None = None,
    months_per_pass: int = MONTHS_PER_PASS,
    terms: Terms = DEFAULT_TERMS,
    counts: DataFrame | None = None,
) -> list[date]:
    """Close the months covered by the stored exports, starting at the first incomplete one, and return them.

    Workbooks are included only if an earlier job has merged them into the store. Months are processed in batches of
    `months_per_pass` that share each stage's Spark jobs, so an interruption loses at most one batch. Pass `counts`
    from `count_stored_exports` to avoid recounting the stored exports.
    """
    tables.require(*_get_stage_inputs(BACKFILL_STAGES))
    store.claim()
    first, last = _get_month_range(tables["leases"], counts)
    all_months = month_range(first, min(last, through or last)) if first else []
    pending_months = list(
        dropwhile(
            lambda month: not CloseProgress(store, month).remaining(BACKFILL_STAGES),
            all_months,
        )
    )

    for month in reversed([*pending_months, *map(month_after, pending_months[-1:])]):
        CloseProgress(store, month).reopen("analyse")
    for start in range(0, len(pending_months), months_per_pass):
        months = pending_months[start : start + months_per_pass]
        _restate_months(tables, store, months, terms, counts)
        stages.write_invoice_uploads(store, months, terms.memo)
        for month in months:
            CloseProgress(store, month).finish(*BACKFILL_STAGES)
            log.info("Closed %s", month)
    return pending_months


def adjust_for_late_exports(
    tables: Tables,
    store: Store,
    terms: Terms = DEFAULT_TERMS,
    counts: DataFrame | None = None,
) -> list[date]:
    """Merge the workbooks, then restate and return the invoiced months that they cover or directly precede.

    Existing uploads are not modified. Each month's stored adjustments are overwritten with the full difference between
    what was invoiced and what is now due, so reruns are idempotent. See `backfill` for `counts`.
    """
    tables.require(*_get_stage_inputs(STAGES))
    upkeep.merge_workbooks(tables, store)
    # Each workbook has one row with a null origin, so its month can be found without reading its lease rows.
    mailed_months = catalog.LEASES.parts_in(
        store.read(catalog.MAILED_EXPORTS).filter(col("origin").isNull())
    )
    affected_months = [
        month
        for month in sorted({*mailed_months, *map(month_after, mailed_months)})
        if store.holds(catalog.INVOICED, month)
    ]
    if not affected_months:
        return []
    for is_affected, consecutive_months in groupby(
        month_range(affected_months[0], affected_months[-1]),
        lambda month: month in affected_months,
    ):
        if is_affected:
            _restate_months(tables, store, list(consecutive_months), terms, counts)
    restated = reports.filter_invoiceable_rows(
        reports.drop_totals_rows(store.read(catalog.SUMMARY, affected_months))
    )
    store.replace(
        catalog.ADJUSTMENTS,
        reports.compute_adjustments(
            store.read(catalog.INVOICED, affected_months), restated
        ),
        affected_months,
    )
    return affected_months


def read_warnings(store: Store, months: Sequence[date]) -> DataFrame:
    """Read the unmapped keys, rejected inputs and unpriced codes recorded by the analysis of `months`."""

    def label_by_origin(charge_label: str, default_label: str) -> Column:
        return (
            when(col("origin") == "extra", charge_label)
            .otherwise(default_label)
            .alias("warning")
        )

    unmapped = store.read(catalog.UNMAPPED_KEYS, months).select(
        label_by_origin("unmapped_charges", "unmapped_leases"),
        col("source_key").alias("subject"),
        col("affected_rows").alias("affected"),
    )
    rejected = store.read(catalog.REJECTED_INPUTS, months).select(
        label_by_origin("rejected_charge", "rejected_workbook"),
        col("input_ref").alias("subject"),
        "reason",
    )
    unpriced = (
        store.read(catalog.UNPRICED_CODES, months)
        .groupBy(col("type_code").alias("subject"))
        .agg(F.sum("quantity").alias("affected"), lit("unpriced_code").alias("warning"))
    )
    return union_by_name(unmapped, rejected, unpriced).select(
        "warning", "subject", "reason", "affected"
    )


def format_warning_counts(store: Store, months: Sequence[date]) -> str:
    """Format the counts from `read_warnings`, plus the count of files outside any month folder, as a status message."""
    stray_files = store.read(catalog.STRAY_FILES).select(lit("stray").alias("warning"))
    by_category = union_by_name(read_warnings(store, months), stray_files).groupBy(
        substring_index("warning", "_", 1)
    )
    counts = dict(by_category.count().collect())
    labels = {
        "unmapped": "keys",
        "rejected": "inputs",
        "unpriced": "codes",
        "stray": "files",
    }
    return ", ".join(
        f"{counts.get(category, 0)} {category} {label}"
        for category, label in labels.items()
    )


def _get_stage_inputs(stage_names: Iterable[str]) -> list[str]:
    return sorted(
        {table_name for stage in stage_names for table_name in STAGE_INPUTS[stage]}
    )


def _get_month_range(
    leases: DataFrame, counts: DataFrame | None
) -> tuple[date | None, date | None]:
    def get_month_bounds(df: DataFrame) -> list[date]:
        return [
            month
            for month in df.agg(F.min("period_end"), F.max("period_end")).first()
            if month
        ]

    months = [] if counts is None else get_month_bounds(counts)
    # `counts` omits months in which no lease qualifies for any rule, so check `leases` outside its range too.
    # Parquet min/max statistics let the scan skip the months already counted.
    months += get_month_bounds(
        leases.filter(~col("period_end").between(*months)) if months else leases
    )
    return min(months, default=None), max(months, default=None)


def _run_prepare_stage(ledger: Ledger, store: Store) -> None:
    def ingest_workbooks() -> None:
        ingestion = WorkbookIngestion(ledger.monthly("workbooks"))
        exports = ingestion.exports
        run_concurrently(
            store.spark,
            lambda: stages.prepare_exports(
                ingestion, ledger.tables["split_rules"], store, ledger.months
            ),
            lambda: store.merge(catalog.MAILED_EXPORTS, exports),
        )

    run_concurrently(
        store.spark,
        ingest_workbooks,
        lambda: upkeep.store_exports(ledger.monthly("leases"), store),
        lambda: upkeep.record_stray_files(ledger.tables["workbooks"], store),
    )


def _restate_months(
    tables: Tables,
    store: Store,
    months: list[date],
    terms: Terms,
    counts: DataFrame | None,
) -> None:
    """Analyse, review and report consecutive months as one batch, with merged workbook exports overriding `leases`."""
    mailed_exports = store.read(catalog.MAILED_EXPORTS, months)
    leases = replace_exports(with_origin(tables["leases"], "stored"), mailed_exports)
    ledger = _build_ledger(tables.using(leases=leases), store, months, terms)
    if counts is not None:
        updated_counts = update_lease_counts(
            counts.filter(col("period_end").isin(months)),
            mailed_exports,
            tables["split_rules"],
        )
        # Until a workbook has been merged, materializing would only duplicate `counts`.
        ledger.use_row_counts(
            materialize(updated_counts)
            if mailed_exports.inputFiles()
            else updated_counts
        )
    stages.analyse_billing(ledger, store)
    stages.review_detail(tables["corrections"], store, months)
    stages.report(store, months)


def _build_ledger(
    tables: Tables,
    store: Store,
    months: list[date],
    terms: Terms,
    use_sheet: bool = False,
) -> Ledger:
    """Build a ledger seeded with the previous month's stored reviewed detail, unless missing or `use_sheet` is set."""
    previous_month = previous_month_end(months[0])
    if use_sheet or not store.holds(catalog.REVIEWED_DETAIL, previous_month):
        return Ledger(tables, months, terms=terms)
    log.info(
        "Comparing with the stored reviewed detail of %s instead of prior_detail",
        previous_month,
    )
    return Ledger(
        tables,
        months,
        carry_forward_by_code(store.read(catalog.REVIEWED_DETAIL, [previous_month])),
        terms,
    )
