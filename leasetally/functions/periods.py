"""Billing month helpers. A month is always identified by its last day, `period_end`."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, date_add, last_day, lit, month, year

# A run in the last five days of a month bills that month instead of the previous one.
CUTOFF_DAYS = 5

# Date formats for invoices, report names, external IDs and upload names.
INVOICE_DATE_FORMAT = "MM/dd/yyyy"
FILE_LABEL_FORMAT = "MM_yyyy"
ID_LABEL_FORMAT = "yyMM"
UPLOAD_LABEL_FORMAT = "MMyy"


def billing_month(as_of: date, cutoff_days: int = CUTOFF_DAYS) -> date:
    """Return the billing month for the run date `as_of`."""
    return previous_month_end(as_of + timedelta(days=cutoff_days))


def previous_month_end(day: date) -> date:
    """Return the last day of the previous month, relative to `day`."""
    return day.replace(day=1) - timedelta(days=1)


def month_after(day: date) -> date:
    """Return the last day of the next month, relative to `day`."""
    return previous_month_end(day.replace(day=1) + timedelta(days=62))


def month_range(start: date, end: date) -> list[date]:
    """Return the last day of each calendar month from `start` to `end`, inclusive."""
    month_indices = range(start.year * 12 + start.month, end.year * 12 + end.month + 1)
    return [
        previous_month_end(date(index // 12, index % 12 + 1, 1))
        for index in month_indices
    ]


def billing_period_end(day: Column | str, cutoff_days: int = CUTOFF_DAYS) -> Column:
    """Return the billing month for a date column, as `billing_month` does for a single date."""
    return shift_months(date_add(day, cutoff_days), -1)


def shift_months(period_end: Column | str, months: Column | int) -> Column:
    """Shift `period_end` by `months` calendar months and return the month end."""
    return last_day(add_months(period_end, months))


def get_latest_month(df: DataFrame) -> Column:
    """Collect the latest `period_end` as a literal to allow predicate pushdown. Returns null if `df` is empty."""
    return lit(df.agg(F.max("period_end")).first()[0]).cast("date")


def month_index(day: Column | str) -> Column:
    """Return a sequential month number, so that consecutive months differ by one."""
    return year(day) * 12 + month(day)
