"""Calculation, comparison, rounding and formatting of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY_SIGN = "₹"


def line_revenue(price: Column, quantity: Column, discount: Column) -> Column:
    """Compute the unrounded revenue of a sale line after discount."""
    return price * quantity * (1 - discount)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def comparable(total: Column) -> Column:
    """Round a total to six decimal places, the precision used for rankings and zero checks.

    The low-order bits of a floating-point sum depend on summation order. The inner round removes that
    noise first, so equal totals exactly halfway between two six-decimal values round the same way.
    """
    return F.round(F.round(total, 8), 6)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is null or zero at six decimal places."""
    return F.when(comparable(denominator) != 0, F.try_divide(numerator, denominator))


def round_kpi(amount: Column) -> Column:
    """Round to two decimal places using half-even rounding: 0.125 becomes 0.12."""
    return F.rint(amount * 100) / 100


def format_money(amount: Column) -> Column:
    """Format an amount as currency: 1234.5 becomes ``₹1,234.50``."""
    return F.concat(F.lit(CURRENCY_SIGN), F.format_number(amount, 2))


def format_count(count: Column) -> Column:
    """Format a count with thousands separators: 1234 becomes ``1,234``."""
    return F.format_number(count, 0)


def format_percent(percent: Column) -> Column:
    """Format a percentage with one decimal place: 9 becomes ``9.0%``."""
    return F.concat(F.format_number(percent, 1), F.lit("%"))
