"""Strict parsing of numeric strings. Invalid input yields null, whether or not ANSI mode is enabled."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import strip

# Spark's casts also accept ``1d``, ``0x1p3`` and ``NaN``, so the syntax is checked first.
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_INTEGER = r"[+-]?\d+"
_INFINITY = r"[+-]?(?i:inf(?:inity)?)"


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every other number."""
    return F.nanvl(number, F.lit(None))


def parse_decimal(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent as a double."""
    return _parse_double(text, _DECIMAL)


def _parse_double(text: Column, pattern: str) -> Column:
    return F.regexp_substr(strip(text), F.lit(_anchor_pattern(pattern))).try_cast(
        "double"
    )


def _anchor_pattern(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def parse_whole_number(text: Column) -> Column:
    """Parse a whole number that fits in a bigint: ``7.0`` and ``0.7e1`` return 7; ``7.5`` returns null.

    The value is never cast to double, so ids above 2**53 do not lose precision.
    """
    number = strip(text)
    return F.when(
        number.rlike(_anchor_pattern(_INTEGER)), number.try_cast("bigint")
    ).when(
        number.rlike(_anchor_pattern(_DECIMAL)) & _is_whole_number(text),
        number.try_cast("decimal(38, 0)").try_cast("bigint"),
    )


def _is_whole_number(text: Column) -> Column:
    """Check whether the fractional part is zero after applying the exponent. Surrounding whitespace is ignored."""
    after_last_non_zero = r"(?s)(?<=[1-9])[^1-9eE]*+(?:[eE].*)?\z"
    significant_digits = F.length(
        F.regexp_replace(text, rf"{after_last_non_zero}|\D", "")
    )
    integer_digits = F.length(F.regexp_extract(text, r"\A[^\d.]*(\d*)", 1))
    exponent = F.regexp_extract(
        F.concat(text, F.lit("e0")), r"[eE]([+-]?\d+)", 1
    ).try_cast("double")
    is_zero = ~text.rlike(r"\A[^eE]*[1-9]")
    return is_zero | (significant_digits - integer_digits <= exponent)


def number_text(number: Column) -> Column:
    """Cast a number to string, formatting whole values as integers so phone numbers keep their trailing digits."""
    as_bigint = number.try_cast("bigint")
    return F.when(as_bigint == number, as_bigint.cast("string")).when(
        ~F.isnan(number), number.cast("string")
    )


def parse_discount(text: Column) -> Column:
    """Parse a discount as an unclamped, possibly infinite double, or null if it is invalid."""
    return _parse_double(text, f"{_DECIMAL}|{_INFINITY}")


def normalize_discount(text: Column) -> Column:
    """Parse a discount as a fraction. Invalid input becomes 0; numbers are clamped to [0, 1], never rescaled."""
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), parse_discount(text)))
