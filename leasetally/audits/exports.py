"""Export-level checks for late, missing, stale or misnamed files and for schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    arrays_overlap,
    bit_xor,
    col,
    count,
    date_format,
    lag,
    lit,
    map_values,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from leasetally.functions.labels import extract_key_from_path
from leasetally.functions.periods import (
    FILE_LABEL_FORMAT,
    INVOICE_DATE_FORMAT,
    billing_period_end,
    shift_months,
)
from leasetally.operators.intake import EXPORT_KEY, LEASE_HEADERS, filter_accepted_files
from leasetally.operators.joins import (
    skew_safe_join,
    bloom_filtered_join,
    semi_join,
    without,
)
from leasetally.session import materialize

EXPORT_CONTENT_COLUMNS = (*LEASE_HEADERS, "expiry_date", "remarks")


def check_cutoff_timing(leases: DataFrame) -> DataFrame:
    """Compare each export's period with the period that a run on its arrival date would bill."""
    arrival_period_end = billing_period_end("received_on")
    period_end = col("period_end")
    timing = (
        when(arrival_period_end < period_end, "early")
        .when(arrival_period_end > period_end, "late")
        .otherwise("on_time")
    )
    return (
        leases.groupBy("source_key", "period_end")
        .agg(
            F.max("received_at").cast("date").alias("received_on"),
            count("*").alias("lease_rows"),
        )
        .select(
            "source_key",
            "period_end",
            "received_on",
            arrival_period_end.alias("clock_period_end"),
            timing.alias("timing"),
            date_format(arrival_period_end, INVOICE_DATE_FORMAT).alias("invoice_date"),
            date_format(arrival_period_end, FILE_LABEL_FORMAT).alias("file_label"),
            "lease_rows",
        )
    )


def find_missing_exports(leases: DataFrame, manifest: DataFrame) -> DataFrame:
    """Find clients with a stored export last month but none this month, and flag whether the file is in the inbox."""
    exports = materialize(
        leases.groupBy(*EXPORT_KEY).agg(count("*").alias("previous_rows"))
    )
    expected = exports.withColumn("period_end", shift_months("period_end", 1))
    missing = without(semi_join(expected, exports, ["period_end"]), exports, EXPORT_KEY)
    return missing.join(
        filter_accepted_files(manifest), list(EXPORT_KEY), "left"
    ).select(
        *EXPORT_KEY, "previous_rows", col("file_path").isNotNull().alias("in_inbox")
    )


def find_unchanged_exports(leases: DataFrame) -> DataFrame:
    """Find exports whose rows are identical to the previous month's, including duplicate counts.

    An order-independent checksum rules out nearly all exports without shuffling their rows. The remaining candidates
    are compared row by row: a row counts +1 in its own month and -1 in the next, and every sum must be zero.
    """
    checksums = leases.groupBy(*EXPORT_KEY).agg(
        count("*").alias("lease_rows"),
        bit_xor(xxhash64(*EXPORT_CONTENT_COLUMNS)).alias("checksum"),
    )
    shifted_fingerprint = struct(
        shift_months("period_end", 1).alias("period_end"), "lease_rows", "checksum"
    )
    candidates = materialize(
        checksums.withColumn(
            "before",
            lag(shifted_fingerprint).over(
                Window.partitionBy("source_key").orderBy("period_end")
            ),
        )
        .filter(col("before") == struct("period_end", "lease_rows", "checksum"))
        .select(*EXPORT_KEY, "lease_rows")
    )
    signed_months = stack(
        lit(2), "period_end", lit(1), shift_months("period_end", -1), lit(-1)
    )
    candidate_months = candidates.select(
        *EXPORT_KEY, signed_months.alias("row_month", "sign")
    )
    lease_rows = leases.withColumnRenamed("period_end", "row_month")
    differences = (
        bloom_filtered_join(
            lease_rows, candidate_months, ["row_month", "source_key"], "inner"
        )
        .groupBy(*EXPORT_KEY, *EXPORT_CONTENT_COLUMNS)
        .agg(F.sum("sign").alias("balance"))
        .filter(col("balance") != 0)
    )
    return without(candidates, differences, EXPORT_KEY)


def detect_header_drift(manifest: DataFrame) -> DataFrame:
    """Find accepted lease workbooks whose headers differ from the client's previous workbook."""
    client_window = Window.partitionBy("source_key").orderBy("period_end")
    headers = map_values("header")
    previous_headers = lag(headers).over(client_window)
    return (
        filter_accepted_files(manifest)
        .select(
            "source_key",
            "period_end",
            lag("period_end").over(client_window).alias("previous_period_end"),
            sort_array(array_except(headers, previous_headers)).alias("added"),
            sort_array(array_except(previous_headers, headers)).alias("removed"),
        )
        .filter((array_size("added") > 0) | (array_size("removed") > 0))
        .withColumn(
            "affects_billing",
            arrays_overlap("removed", lit(list(LEASE_HEADERS.values()))),
        )
    )


def check_file_keys(
    manifest: DataFrame, directory: DataFrame, split_rules: DataFrame
) -> DataFrame:
    """Compare the keys in each lease workbook's file name and title to catch files saved under the wrong client."""
    known_keys = (
        directory.select("source_key")
        .union(split_rules.select("source_key"))
        .select(col("source_key").alias("name_key"), lit(True).alias("known"))
        .distinct()
    )
    lease_files = manifest.filter(col("report_kind") == "lease").withColumn(
        "name_key", extract_key_from_path("file_path")
    )
    match_status = (
        when(col("name_key") == col("source_key"), "same")
        .when(col("known"), "other_client")
        .otherwise("no_key_in_name")
    )
    return skew_safe_join(lease_files, known_keys, ["name_key"]).select(
        "file_path", "source_key", "name_key", match_status.alias("verdict")
    )
