"""Lenient parsing of manually entered dates: ``Fri, 5th of Jan. '24 3:07 pm``, ``31.08.2024``, ``1/2/23``.

The text is split into a time of day and a list of date fields, regardless of separators. Ambiguous dates are
parsed month-first, as in the default layouts. A missing year is never inferred, so invalid input yields null.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.dates import MONTH_NAMES, month_number, within_day_range
from tillbook.functions.text import strip_and_lower

# Start of the 100-year window for two-digit years, as in POSIX. A fixed window keeps reruns deterministic.
CENTURY_START = 1969

_MONTH_WORD = (
    "|".join(f"{name[:3]}(?:{name[3:]})?" for name in MONTH_NAMES.lower().split())
    + "|sept"
)
_WEEKDAY = r"\b(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?\b"
_FILLER = r"\b(?:at|of|on|the)\b|(?<=\d)(?:st|nd|rd|th)\b"
_TIME = (
    r"(?:(?<=\d)t|(?<![\d:]))(\d\d?)(?=:\d\d|\s*[ap]\.?m\b)"
    r"(?::(\d\d)(?::(\d\d(?:\.\d+)?))?)?"
    r"(?:\s*([ap])\.?m\b\.?)?"
    r"(?:\s*(?:z|utc|gmt|ist)\b)?(?:\s*[+-]\d\d:?\d\d\b)?"
)


def parse_free_form(raw: Column, century_start: int = CENTURY_START) -> Column:
    """Parse a free-form date to ``timestamp_ntz``, or null. A month and four-digit year alone default to day 1."""

    def parse_normalized(text: Column) -> Column:
        iso_date = _evaluate_once(
            _extract_date_fields(text),
            lambda fields: _to_iso_date(fields, century_start),
        )
        return _evaluate_once(
            F.concat(iso_date, F.lit(" "), _to_iso_time(text)).try_cast(
                "timestamp_ntz"
            ),
            within_day_range,
        )

    return _evaluate_once(strip_and_lower(raw), parse_normalized)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _extract_date_fields(text: Column) -> Column:
    """Extract the date's numeric and word tokens, separated by single spaces."""
    date_only = F.regexp_replace(text, f"{_TIME}|{_WEEKDAY}|{_FILLER}", " ")
    return F.trim(
        F.regexp_replace(
            date_only, r"[\s\h,./'-]+|(?<=\d)(?=[a-z])|(?<=[a-z])(?=\d)", " "
        )
    )


def _to_iso_date(fields: Column, century_start: int) -> Column:
    first, second, third = (
        F.split_part(fields, F.lit(" "), F.lit(position)) for position in (1, 2, 3)
    )
    month_from_name = month_number(fields)
    month_pattern = f"(?:{_MONTH_WORD})"
    year_pattern = r"\d\d(?:\d\d)?"
    ymd_by_pattern = {
        r"\d{4} \d\d? \d\d?": (first, second, third),
        rf"(?:0?[1-9]|1[0-2]) \d\d? {year_pattern}": (third, first, second),
        rf"\d\d? \d\d? {year_pattern}": (third, second, first),
        rf"{month_pattern} \d\d? {year_pattern}": (third, month_from_name, second),
        rf"\d\d? {month_pattern} {year_pattern}": (third, month_from_name, first),
        rf"\d{{4}} {month_pattern} \d\d?": (first, month_from_name, third),
        rf"{month_pattern} \d{{4}}": (second, month_from_name, F.lit(1)),
        r"\d{4} \d\d?": (first, second, F.lit(1)),
        r"\d\d? \d{4}": (second, first, F.lit(1)),
    }
    return F.coalesce(
        *(
            F.when(
                fields.rlike(rf"\A{pattern}\z"),
                F.concat_ws(
                    "-", _expand_two_digit_year(year, century_start), month, day
                ),
            )
            for pattern, (year, month, day) in ymd_by_pattern.items()
        )
    )


def _expand_two_digit_year(year: Column, century_start: int) -> Column:
    full_year = F.pmod(year.try_cast("int") - century_start, F.lit(100)) + century_start
    return F.when(F.length(year) == 2, full_year.cast("string")).otherwise(year)


def _to_iso_time(text: Column) -> Column:
    hour, minute, second = (
        F.concat(F.lit("0"), F.regexp_extract(text, _TIME, group))
        for group in (1, 2, 3)
    )
    am_pm = F.regexp_extract(text, _TIME, 4)
    parsed_hour = hour.cast("int")
    hour_24 = F.when(am_pm == "", parsed_hour).when(
        parsed_hour <= 12, parsed_hour % 12 + (am_pm == "p").cast("int") * 12
    )
    return F.concat(
        hour_24,
        F.lit(":"),
        minute.cast("int"),
        F.lit(":"),
        F.regexp_replace(second, r"\A0(?=\d)", ""),
    )
