"""Monthly per-lease billing on Spark."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from leasetally.audits import queries as audit_queries
from leasetally.errors import InputError, MissingInputError
from leasetally.functions.periods import billing_month, month_range
from leasetally.insights import queries as insight_queries
from leasetally.models import queries as model_queries
from leasetally.plans import catalog, close, office, office_close, stages, steps, upkeep
from leasetally.plans import queries as plan_queries
from leasetally.plans.ledger import Ledger
from leasetally.plans.terms import DEFAULT_TERMS, Terms
from leasetally.session import build_session, working_tables
from leasetally.sources.folders import Folder, Inbox
from leasetally.sources.store import Store
from leasetally.sources.tables import SCHEMAS, Tables, create_empty_df
from leasetally.sources.upload import get_upload_location
from leasetally.streaming import edits, leases, workbooks
from leasetally.streaming import queries as stream_queries

STREAMS = (
    "workbooks",
    "bills",
    "register",
    "arrivals",
    "charges",
    "prices",
    "corrections",
)


def collect_public_functions(
    *modules: ModuleType,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules`, keyed by name. Later modules take precedence."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = collect_public_functions(
    steps, plan_queries, audit_queries, insight_queries, model_queries, stream_queries
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. On missing or invalid input, print a one-line error and return exit status 2."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(QUERIES.items()):
            print(f"{name:28}{inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("leasetally").setLevel(logging.INFO)
    try:
        with working_tables():
            options.run(SparkSession.getActiveSession() or build_session(), options)
    except InputError as error:
        print(f"leasetally: {error}", file=sys.stderr)
        return 2
    return 0


def _close(spark: SparkSession, options: argparse.Namespace) -> None:
    """Close one month, from its exports to the invoice upload, resuming after the last completed stage."""
    month = billing_month(options.as_of, options.cutoff_days)
    store = Store(spark, options.store)
    files = {
        kind: Folder(spark, path).read()
        for kind in office.TABLE_BY_KIND
        if (path := getattr(options, kind))
    }
    tables = office.with_office_files(_build_tables(spark, options), files, month)
    if options.exports:
        tables = tables.using(
            workbooks=Folder(spark, options.exports)
            .read()
            .withColumn("period_end", lit(month))
        )
    stages_run = close.close_month(
        tables,
        store,
        options.as_of,
        options.stage,
        _build_terms(options),
        "last_month" in files,
        print,
    )
    print(
        f"Stages run for {month}: {', '.join(stages_run) or 'none, the month is closed'}"
    )
    if "upload" in stages_run:
        print(f"The upload is {get_upload_location(store, month)}")


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Close all months of the stored exports, starting from the first incomplete month."""
    store = Store(spark, options.store)
    closed_months = close.backfill(
        _build_tables(spark, options),
        store,
        options.through,
        terms=_build_terms(options),
    )
    print(f"Months closed: {', '.join(map(str, closed_months)) or 'none'}")
    print(f"Left out of them: {close.format_warning_counts(store, closed_months)}")


def _adjust(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge late-arriving workbooks, restate the invoiced months, and store the adjusting charges and credits."""
    restated_months = close.adjust_for_late_exports(
        _build_tables(spark, options),
        Store(spark, options.store),
        _build_terms(options),
    )
    print(f"Months restated: {', '.join(map(str, restated_months)) or 'none'}")


def _close_offices(spark: SparkSession, options: argparse.Namespace) -> None:
    """Close one month for every office from its own files, producing one upload per office."""
    files_df = Inbox(spark, options.folder).read()
    store = Store(spark, options.store)
    office_close.close_offices(
        office_close.with_file_kinds(files_df),
        files_df,
        store,
        options.as_of,
        _build_terms(options),
    )
    unclosed_df = store.read(
        office_close.UNCLOSED_OFFICES,
        [billing_month(options.as_of, options.cutoff_days)],
    )
    print(
        f"Offices that could not be closed: {unclosed_df.select('office').distinct().count()}"
    )


def _report_sheets(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the three reports for each manually edited detail workbook in a folder."""
    files_df = Folder(spark, options.folder, options.pattern).read()
    office_close.report_edited_sheets(files_df, Store(spark, options.store))


def _prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest the emailed workbooks for all months."""
    tables = _build_tables(spark, options)
    store = Store(spark, options.store)
    print(
        f"Lease workbooks taken in: {stages.prepare_inbox(tables['workbooks'], tables['split_rules'], store)}"
    )
    print(f"Files in no month's folder: {store.read(catalog.STRAY_FILES).count()}")


def _merge_leases(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge late-arriving and re-sent workbooks into the stored leases."""
    upkeep.merge_workbooks(_build_tables(spark, options), Store(spark, options.store))


def _merge_prices(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the price changes into the stored price matrix."""
    upkeep.merge_price_changes(
        _build_tables(spark, options), Store(spark, options.store)
    )


def _price(spark: SparkSession, options: argparse.Namespace) -> None:
    """Price and store the lines for all months, or reprice selected months."""
    upkeep.store_priced_lines(
        _build_tables(spark, options),
        Store(spark, options.store),
        options.months,
        _build_terms(options),
    )


def _backup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the lease-level invoice detail for all or selected months."""
    upkeep.store_invoice_backup(
        _build_tables(spark, options),
        Store(spark, options.store),
        options.months,
        _build_terms(options),
    )


def _history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the stored status history of every contract."""
    upkeep.store_status_history(
        _build_tables(spark, options), Store(spark, options.store)
    )


def _load_offices(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load one kind of manually maintained office file into a new table, and record rejected files in the store."""
    files_df = Folder(spark, options.folder, options.pattern).read()
    office.load_and_record_rejects(
        files_df, options.kind, Store(spark, options.store)
    ).write.parquet(options.output)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming query that updates a stored table as input arrives."""
    _start_stream(
        _build_tables(spark, options), Store(spark, options.store), options
    ).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the first rows of a query, or write the full result to a new folder."""
    query = QUERIES[options.name]
    requires_as_of = "as_of" in inspect.signature(query).parameters
    if requires_as_of and not options.as_of:
        raise MissingInputError(f"{options.name} is about one month; give --as-of.")
    result_df = (
        query(spark, options.tables, options.as_of)
        if requires_as_of
        else query(spark, options.tables)
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def _start_stream(
    tables: Tables, store: Store, options: argparse.Namespace
) -> StreamingQuery:
    match options.name:
        case "workbooks":
            if not options.inbox:
                raise MissingInputError(
                    "The workbooks stream watches a folder; give --inbox."
                )
            return workbooks.ingest_workbooks(
                Inbox(store.spark, options.inbox), tables, store, options.every
            )
        case "bills":
            return leases.maintain_running_bills(
                tables.stream("leases"),
                tables,
                store,
                options.every,
                _build_terms(options),
            )
        case "register":
            return leases.keep_lease_register(
                tables.stream("leases"), store, options.every
            )
        case "arrivals":
            return leases.monitor_arrivals(
                tables.stream("leases"), store, options.every
            )
        case "charges":
            return edits.accrue_charges(
                tables.stream("extra_items"), tables, store, options.every
            )
        case "prices":
            return edits.keep_price_history(
                tables.stream("price_changes"), store, options.every
            )
        case _:
            edits.open_review(Ledger(tables).priced_lines, store)
            return edits.follow_corrections(
                tables.stream("corrections"), store, options.every
            )


def _build_tables(spark: SparkSession, options: argparse.Namespace) -> Tables:
    overrides = {name: create_empty_df(spark, SCHEMAS[name]) for name in options.empty}
    if options.inbox:
        overrides["workbooks"] = Inbox(spark, options.inbox).read()
    if options.stored_prices:
        overrides["prices"] = upkeep.stored_prices(Store(spark, options.store))
    return Tables(spark, options.tables, **overrides)


def _build_terms(options: argparse.Namespace) -> Terms:
    return Terms(options.memo, tuple(options.domestic_regions), options.cutoff_days)


def _month(text: str) -> date:
    first_day = date.fromisoformat(f"{text}-01")
    return month_range(first_day, first_day)[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leasetally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    as_of_kwargs = {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "the run date, which decides the month",
    }
    tables_kwargs = {
        "required": True,
        "metavar": "FOLDER",
        "help": "the folder of the input tables",
    }
    store_kwargs = {
        "required": True,
        "metavar": "FOLDER",
        "help": "where results are kept",
    }

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_billing_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.set_defaults(**asdict(DEFAULT_TERMS))
        subparser.add_argument("--store", **store_kwargs)
        subparser.add_argument("--memo", help="the memo on every invoice line")
        subparser.add_argument(
            "--domestic-regions",
            nargs="+",
            metavar="REGION",
            help="the regions billed as domestic",
        )
        subparser.add_argument(
            "--cutoff-days",
            type=int,
            metavar="N",
            help="a run in a month's last N days bills it",
        )
        return subparser

    def add_job_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = add_billing_command(name, handler)
        subparser.add_argument("--tables", **tables_kwargs)
        subparser.add_argument(
            "--inbox",
            metavar="FOLDER",
            help="workbooks in YYYY-MM folders, instead of the table",
        )
        subparser.add_argument(
            "--stored-prices",
            action="store_true",
            help="use the matrix that merge-prices keeps",
        )
        subparser.add_argument(
            "--empty",
            nargs="+",
            default=[],
            choices=SCHEMAS,
            metavar="TABLE",
            help="tables to take as empty",
        )
        return subparser

    close_parser = add_job_command("close", _close)
    close_parser.add_argument("--as-of", required=True, **as_of_kwargs)
    close_parser.add_argument(
        "--stage",
        choices=close.STAGES,
        help="run only this stage, even if it has run before",
    )
    close_parser.add_argument(
        "--exports", metavar="FOLDER", help="a folder with just this month's workbooks"
    )
    for kind, table in office.TABLE_BY_KIND.items():
        close_parser.add_argument(
            f"--{kind.replace('_', '-')}",
            metavar="FILE",
            help=f"a hand-kept file instead of {table}",
        )

    add_job_command("backfill", _backfill).add_argument(
        "--through", type=_month, metavar="YYYY-MM", help="the last month to close"
    )
    add_job_command("adjust", _adjust)
    add_job_command("prepare", _prepare)
    add_job_command("merge-leases", _merge_leases)
    add_job_command("merge-prices", _merge_prices)
    for monthly_parser in (
        add_job_command("price", _price),
        add_job_command("backup", _backup),
    ):
        monthly_parser.add_argument(
            "--months",
            nargs="+",
            type=_month,
            metavar="YYYY-MM",
            help="replace only these months",
        )
    add_job_command("history", _history)

    load_offices_parser = add_command("load-offices", _load_offices)
    load_offices_parser.add_argument("kind", choices=office.TABLE_BY_KIND)
    load_offices_parser.add_argument(
        "folder", help="the folder below which the offices keep their files"
    )
    load_offices_parser.add_argument(
        "--pattern",
        default="*",
        help="a glob for the file names, such as 'prices*.xlsx'",
    )
    load_offices_parser.add_argument("--store", **store_kwargs)
    load_offices_parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="write the rows here as Parquet",
    )

    close_offices_parser = add_billing_command("close-offices", _close_offices)
    close_offices_parser.add_argument(
        "folder",
        help="holds offices/OFFICE/ with names, charges, prices, last_month and inbox/",
    )
    close_offices_parser.add_argument("--as-of", required=True, **as_of_kwargs)

    report_sheets_parser = add_command("report-sheets", _report_sheets)
    report_sheets_parser.add_argument(
        "folder", help="the folder below which the workbooks lie, or one workbook"
    )
    report_sheets_parser.add_argument(
        "--pattern", default="*.xlsx", help="a glob for the file names"
    )
    report_sheets_parser.add_argument("--store", **store_kwargs)

    stream_parser = add_job_command("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it, stop when caught up",
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query_parser.add_argument("--tables", **tables_kwargs)
    query_parser.add_argument("--as-of", **as_of_kwargs)
    query_parser.add_argument(
        "--output", metavar="FOLDER", help="write the result here as Parquet"
    )
    subparsers.add_parser("list", help="List the queries.")
    return parser
