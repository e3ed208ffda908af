"""Query entry points that run the models on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leasetally.functions.periods import billing_month
from leasetally.models import alerts, forecast, prices, projection, risk, segments
from leasetally.plans.ledger import DEFAULT_AS_OF, Ledger
from leasetally.sources.tables import Tables


def status_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project how many of each client's contracts will be active and listed over the next twelve months."""
    return projection.project_statuses(Tables(spark, data_dir)["leases"])


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's forecast and actual billings for the last three billed months."""
    return forecast.backtest_forecast(Tables(spark, data_dir)["prior_detail"])


def lease_exit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each previously active lease is no longer active in the latest month."""
    return risk.score_exit_risk(Tables(spark, data_dir)["leases"])


def correction_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each code in the latest month needs a correction, to prioritise review."""
    ledger = Ledger.open(spark, data_dir)
    return risk.score_correction_risk(ledger.priced_lines, ledger.tables["corrections"])


def price_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a price for every billed code, to fill gaps in the price matrix and detect mistyped prices."""
    ledger = Ledger.open(spark, data_dir)
    return prices.suggest_prices(ledger.lines, ledger.prices)


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into four segments by status mix, to distinguish new, stable and shrinking accounts."""
    return segments.segment_clients(Tables(spark, data_dir)["leases"])


def unusual_line_alerts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the month's anomalous codes with reasons, ranked by financial impact."""
    ledger = Ledger.open(spark, data_dir, as_of)
    return alerts.detect_anomalous_lines(
        ledger.lines, ledger.prices, ledger.tables["prior_detail"], billing_month(as_of)
    )
