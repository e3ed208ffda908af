"""Ingest emailed workbooks: identify their clients, deduplicate submissions and extract their rows."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    try_element_at,
    when,
)

from leasetally.functions.labels import (
    EQUIPMENT_KEYWORD,
    extract_key_from_title,
    parse_report_kind,
)
from leasetally.functions.money import sum_where
from leasetally.operators.joins import (
    skew_safe_join,
    bloom_filtered_join,
    union_by_name,
    with_group_figures,
    semi_join,
)
from leasetally.session import materialize
from leasetally.sources.decoding import open_xlsx
from leasetally.sources.sheets import cell_text, decode_sheets, header_position

# Maps each billing column to its header in the export. The header row is below the title row.
LEASE_HEADERS = {
    "contract_id": "Contract ID",
    "contract_name": "Contract Name",
    "lease_status": "Lease Status",
    "region": "Region",
}
HEADER_ROW = 2
WORKBOOK_SUFFIX = ".xlsx"

EXPORT_KEY = ("period_end", "source_key")
MANIFEST_COLUMNS = (
    "file_path",
    "period_end",
    "title",
    "report_kind",
    "source_key",
    "has_status",
    "has_region",
    "row_count",
    "outcome",
)


class WorkbookIngestion:
    """Decode, once, the workbooks in `files` that have a `period_end`. `key_prefix` is prepended to client keys."""

    def __init__(
        self, files: DataFrame, keep_rows: bool = True, key_prefix: Column | str = ""
    ):
        def should_keep_column(title: str | None, header: str) -> bool:
            return header in LEASE_HEADERS.values() or EQUIPMENT_KEYWORD in (
                title or ""
            )

        workbooks = files.filter(
            col("file_path").endswith(WORKBOOK_SUFFIX) & col("period_end").isNotNull()
        )
        self._sheets = decode_sheets(
            workbooks, open_xlsx, HEADER_ROW, should_keep_column if keep_rows else None
        )
        self._key_prefix = lit(key_prefix)

    @cached_property
    def manifest(self) -> DataFrame:
        """One row per workbook with `MANIFEST_COLUMNS`, its header, and the error if it is unreadable.

        For each client, month and report kind, the readable file whose path sorts last is accepted.
        """
        is_readable = col("title").isNotNull()
        file_metadata = self._sheets.files.withColumns(
            {
                "report_kind": parse_report_kind(col("title")),
                "source_key": concat(self._key_prefix, extract_key_from_title("title")),
                "has_status": when(
                    is_readable,
                    header_position(LEASE_HEADERS["lease_status"]).isNotNull(),
                ),
                "has_region": when(
                    is_readable, header_position(LEASE_HEADERS["region"]).isNotNull()
                ),
                "row_count": when(is_readable, col("row_count")),
                "error": when(
                    ~is_readable, coalesce("error", lit("Cell A1 holds no title"))
                ),
            }
        )
        candidates = with_group_figures(
            file_metadata,
            [*EXPORT_KEY, "report_kind"],
            F.max("file_path").alias("winner"),
        )
        outcome = (
            when(~is_readable, "unreadable")
            .when(col("file_path") < col("winner"), "superseded")
            .otherwise("accepted")
        )
        return materialize(
            candidates.withColumn("outcome", outcome).select(
                *MANIFEST_COLUMNS, "header", "error"
            )
        )

    def contract_rows(self, selected_files: DataFrame) -> DataFrame:
        """Return the billing columns of every data row in the selected manifest files."""
        rows = self._sheets.rows_of(selected_files, LEASE_HEADERS)
        return rows.select(
            "file_path", "row_no", *EXPORT_KEY, *map(cell_text, LEASE_HEADERS)
        )

    @property
    def lease_rows(self) -> DataFrame:
        """The data rows of the accepted lease workbooks."""
        return self.contract_rows(filter_accepted_files(self.manifest))

    @property
    def equipment_cells(self) -> DataFrame:
        """One row per non-empty cell of the accepted equipment workbooks, whose schemas vary by client."""
        rows = self._sheets.rows_of(filter_accepted_files(self.manifest, "equipment"))
        cells = rows.select(
            *EXPORT_KEY,
            "row_no",
            "header",
            explode("cells").alias("column_no", "cell_text")
        )
        header = try_element_at("header", "column_no").alias("header")
        return cells.select(*EXPORT_KEY, "row_no", "column_no", header, "cell_text")

    @property
    def exports(self) -> DataFrame:
        """The accepted lease rows, plus one null-`origin` marker row per workbook so that empty ones are included."""
        return union_by_name(
            with_origin(self.lease_rows, "workbook"),
            filter_accepted_files(self.manifest).select(*EXPORT_KEY),
        )


def replace_exports(stored_rows: DataFrame, exports: DataFrame) -> DataFrame:
    """Replace the stored lease rows for each client and month present in `WorkbookIngestion.exports`."""
    markers = exports.filter(col("origin").isNull()).select(
        *EXPORT_KEY, lit(True).alias("replaced")
    )
    unchanged = (
        bloom_filtered_join(stored_rows, markers, EXPORT_KEY)
        .filter(col("replaced").isNull())
        .drop("replaced")
    )
    return unchanged.unionByName(exports.filter(col("origin").isNotNull()))


def read_manifest(files: DataFrame) -> DataFrame:
    """Read only the manifest, avoiding the cost of retaining sheet rows."""
    return WorkbookIngestion(files, keep_rows=False).manifest


def filter_accepted_files(manifest: DataFrame, report_kind: str = "lease") -> DataFrame:
    """Return the accepted files of the given report kind, at most one per client and month."""
    return manifest.filter(
        (col("outcome") == "accepted") & (col("report_kind") == report_kind)
    )


def with_origin(leases: DataFrame, origin: str) -> DataFrame:
    """Select the billing columns of lease rows and tag them with `origin`."""
    return leases.select(*EXPORT_KEY, *LEASE_HEADERS, lit(origin).alias("origin"))


def find_rejected_workbooks(
    manifest: DataFrame, split_rules: DataFrame, regional_clients: DataFrame
) -> DataFrame:
    """Return the workbooks that cannot be billed, each with its first rejection reason."""
    regional_brands = regional_clients.select(col("source_key").alias("target_key"))
    regional_parents = semi_join(split_rules, regional_brands, ["target_key"]).select(
        "source_key"
    )
    regional_keys = (
        regional_clients.unionByName(regional_parents)
        .distinct()
        .withColumn("regional", lit(True))
    )
    is_lease = col("report_kind") == "lease"
    reason = (
        when(col("outcome") != "accepted", col("outcome"))
        .when(is_lease & ~col("has_status"), "no_status_column")
        .when(is_lease & ~col("has_region") & col("regional"), "no_region_column")
    )
    return (
        skew_safe_join(manifest, regional_keys, ["source_key"])
        .withColumns(
            {"origin": lit("workbook"), "input_ref": col("file_path"), "reason": reason}
        )
        .select("origin", "input_ref", *EXPORT_KEY, "reason")
        .dropna(subset="reason")
    )


def summarise_ingestion(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Count each month's files by outcome and report kind, along with the accepted lease rows."""
    outcome = col("outcome")
    report_kind = col("report_kind")
    ignored_files = files.filter(~col("file_path").endswith(WORKBOOK_SUFFIX)).select(
        "period_end"
    )
    return (
        manifest.unionByName(ignored_files, allowMissingColumns=True)
        .groupBy("period_end")
        .agg(
            count("*").alias("files"),
            count_if(outcome.isNull()).alias("ignored_files"),
            count_if(outcome == "unreadable").alias("unreadable_files"),
            count_if(report_kind == "lease").alias("lease_files"),
            count_if(report_kind == "equipment").alias("equipment_files"),
            count_if(outcome == "superseded").alias("superseded_files"),
            sum_where(
                (outcome == "accepted") & (report_kind == "lease"), "row_count"
            ).alias("lease_rows"),
        )
    )
