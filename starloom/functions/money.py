"""Exact decimal arithmetic on monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    try_divide,
    try_multiply,
    when,
    zeroifnull,
)

TOTAL_TYPE = "decimal(38,2)"
AMOUNT_TYPE = "decimal(14,2)"


def total(amount: Column | str) -> Column:
    """Sum amounts exactly, ignoring nulls; return 0.00 if there are no values."""
    return zeroifnull(F.sum(amount)).cast(TOTAL_TYPE)


def total_if(condition: Column, amount: str) -> Column:
    """Compute `total` over the rows that match `condition`."""
    return total(when(condition, col(amount)))


def net_total() -> Column:
    """Sum order amounts net of discounts over the order fact table."""
    return (total("order_amount") - total("discount_amount")).cast(TOTAL_TYPE)


def line_value() -> Column:
    """Multiply unit price by quantity without rounding."""
    return expr("unit_price * quantity")


def multiply_by_counts(amount: str, *count_columns: str) -> Column:
    """Multiply an amount by each count, treating null counts as 1; null on overflow."""
    product = col(amount)
    for count_column in count_columns:
        product = try_multiply(product, coalesce(count_column, lit(1)))
    return product


def percent_of(amount: str, percent: str) -> Column:
    """Compute a percentage of an amount, rounded to cents (half away from zero)."""
    return F.round(col(amount) * col(percent) * lit(Decimal("0.01")), 2)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0 or null."""
    dividend, divisor = (
        col(x) if isinstance(x, str) else x for x in (numerator, denominator)
    )
    return try_divide(dividend.cast("double"), divisor.cast("double"))
