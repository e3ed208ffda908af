"""Quantity and exact decimal money expressions. Amounts keep four decimal places until rounded for reporting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    lit,
    regexp_extract,
    try_divide,
    when,
)

PRICE_TYPE = "decimal(18,4)"
AMOUNT_TYPE = "decimal(28,4)"
CENTS_TYPE = "decimal(28,2)"

# Matches a manually entered quantity; the capture group is its integer part.
QUANTITY_PATTERN = r"\A *([+-]?[0-9]{1,9})(?:\.[0-9]+)? *\z"


def coalesce_zero(column: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(column, lit(0))


def line_total(
    quantity: Column | str = "quantity", price: Column | str = "price"
) -> Column:
    """Multiply quantity by price without rounding, treating nulls as 0."""
    return (coalesce_zero(quantity) * coalesce_zero(price)).cast(AMOUNT_TYPE)


def sum_amount(amount: Column | str, money_type: str = AMOUNT_TYPE) -> Column:
    """Aggregate function: sum the amounts, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(money_type)


def sum_where(condition: Column, column_name: str) -> Column:
    """Aggregate function: sum a column over the rows matching `condition`, returning 0 if none match."""
    return coalesce_zero(F.sum(when(condition, col(column_name))))


def round_money(amount: Column | str) -> Column:
    """Round an amount to cents using half-even (banker's) rounding."""
    return bround(amount, 2).cast(CENTS_TYPE)


def unit_price(amount: Column, units: Column) -> Column:
    """Return `amount` per unit, rounded to cents, or null if `units` is 0.

    Casting the amount to a lower precision first gives the quotient a scale of 14, so values close to a
    half cent are not rounded as ties.
    """
    return round_money(try_divide(amount.cast(AMOUNT_TYPE), units))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns as doubles, returning null if `denominator` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def parse_quantity(text: Column | str) -> Column:
    """Parse a manually entered quantity, truncating toward zero. Returns null unless the text is a plain number."""
    return regexp_extract(text, QUANTITY_PATTERN, 1).try_cast("bigint")
