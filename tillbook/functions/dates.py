"""Timestamp parsing for spreadsheet serial dates and mixed date formats.

Trying ``to_timestamp`` patterns in sequence incurs an exception on every mismatch and depends on the session
time zone. Instead, a regular expression rewrites the string to ISO format and a single cast converts it to
``timestamp_ntz``.
"""

import re
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import strip

MONTH_NAMES = "January February March April May June July August September October November December"

# Accepted layouts in priority order. Dates are parsed month-first unless the first number is not a valid month.
DATE_LAYOUTS = (
    "yyyy-M-d",
    "M/d/yyyy",
    "d/M/yyyy",
    "M-d-yyyy",
    "d-M-yyyy",
    "yyyy/M/d",
    "d-MMM-yyyy",
    "d MMM yyyy",
    "d MMMM yyyy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
    "yyyyMMdd",
)

# The spreadsheet serial date epoch, and the serial and date ranges supported by tools with nanosecond timestamps.
SERIAL_EPOCH = date(1899, 12, 30)
SERIAL_RANGE = (-81182, 106751)
DAY_RANGE = (date(1677, 9, 22), date(2262, 4, 11))

_FIELD_PATTERNS = {
    "yyyy": r"\d{4}",
    "MMMM": "|".join(MONTH_NAMES.split()),
    "MMM": "|".join(name[:3] for name in MONTH_NAMES.split()),
    "MM": "0[1-9]|1[0-2]",
    "M": "1[0-2]|0?[1-9]",
    "dd": r"\d\d",
    "d": r"\d\d?",
}
_HOUR_MINUTE = r"(?:[01]?\d|2[0-3]):[0-5]\d"
_SERIAL = r"\A-?\d{1,6}(?:\.\d+)?\z"
_ISO_DAY = r"\d{4}-\d\d?-\d\d?"
_ISO_TIME = rf"[ T]{_HOUR_MINUTE}(?::[0-5]\d(?:\.\d{{1,6}})?)?"
_ISO = rf"\A{_ISO_DAY}(?:{_ISO_TIME})?\z"
_ISO_WITH_ZONE = rf"\A({_ISO_DAY}{_ISO_TIME})(?:Z|[+-]\d\d:\d\d)\z"


class _DateRewriteRule(NamedTuple):
    """A regex matching several date layouts, with the capture group references for each date field."""

    pattern: str
    year: str
    month: str
    day_and_time: str


def _build_rewrite_rule(layouts: Sequence[str]) -> _DateRewriteRule:
    """Combine layouts into one regex. Capture groups in unmatched alternatives expand to empty strings."""
    alternatives, fields = [], []
    for layout in layouts:
        tokens = re.findall(r"y+|M+|d+|[^yMd]+", layout)
        layout_fields = [token[0] for token in tokens if token in _FIELD_PATTERNS]
        if sorted(layout_fields) != ["M", "d", "y"]:
            raise ValueError(
                f"Date layout {layout!r} needs one each of yyyy, M to MMMM, and d or dd"
            )
        fields += layout_fields
        alternatives.append(
            "".join(
                f"({_FIELD_PATTERNS[t]})" if t in _FIELD_PATTERNS else re.escape(t)
                for t in tokens
            )
        )
    year, month, day = (
        "".join(f"${n}" for n, field in enumerate(fields, 1) if field == symbol)
        for symbol in "yMd"
    )
    pattern = rf"(?i)\A(?:{'|'.join(alternatives) or '(?!)'})( {_HOUR_MINUTE}(?::[0-5]\d)?)?\z"
    return _DateRewriteRule(pattern, year, month, f"{day}${len(fields) + 1}")


def parse_timestamp(raw: Column, layouts: Sequence[str] = DATE_LAYOUTS) -> Column:
    """Parse a serial date, an ISO timestamp or a date in one of ``layouts``; return null for anything else.

    Serial dates are truncated to whole days. Every layout may be followed by ``H:mm`` or ``H:mm:ss``.
    The UTC offset of an ISO timestamp is ignored because sales are dated in the shop's local time.
    """
    return within_day_range(parse_stripped_timestamp(strip(raw), layouts))


def parse_stripped_timestamp(
    text: Column, layouts: Sequence[str] = DATE_LAYOUTS
) -> Column:
    """Parse already stripped text like :func:`parse_timestamp`, but without the ``DAY_RANGE`` check."""
    numeric_rule = _build_rewrite_rule(
        [layout for layout in layouts if "MMM" not in layout]
    )
    month_name_rule = _build_rewrite_rule(
        [layout for layout in layouts if "MMM" in layout]
    )
    numeric_replacement = (
        f"{numeric_rule.year}-{numeric_rule.month}-{numeric_rule.day_and_time}"
    )
    month_name_replacement = F.concat_ws(
        "-",
        F.lit(month_name_rule.year),
        month_number(text),
        F.lit(month_name_rule.day_and_time),
    )
    iso_text = (
        F.when(text.rlike(_ISO), text)
        .when(
            text.rlike(numeric_rule.pattern),
            F.regexp_replace(text, numeric_rule.pattern, numeric_replacement),
        )
        .when(
            text.rlike(month_name_rule.pattern),
            F.regexp_replace(text, month_name_rule.pattern, month_name_replacement),
        )
        .when(text.rlike(_ISO_WITH_ZONE), F.regexp_extract(text, _ISO_WITH_ZONE, 1))
    )
    return F.when(text.rlike(_SERIAL), _parse_serial_date(text)).otherwise(
        iso_text.try_cast("timestamp_ntz")
    )


def _parse_serial_date(text: Column) -> Column:
    days = F.substring_index(text, ".", 1).try_cast("int")
    return F.when(
        days.between(*SERIAL_RANGE),
        F.date_add(F.lit(SERIAL_EPOCH), days).cast("timestamp_ntz"),
    )


def within_day_range(moment: Column) -> Column:
    """Return the timestamp if it is within ``DAY_RANGE``, else null. This rejects sentinel dates like 9999-12-31."""
    return F.when(
        moment.between(start_of_day(DAY_RANGE[0]), _end_of_day(DAY_RANGE[1])), moment
    )


def _end_of_day(day: date) -> Column:
    return F.lit(f"{day} 23:59:59.999999").cast("timestamp_ntz")


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def month_number(text: Column) -> Column:
    """Return the month number (1-12) if the first three-letter sequence is an English month abbreviation, else 0."""
    abbreviations = F.split(F.lit(_FIELD_PATTERNS["MMM"].lower()), r"\|")
    return F.array_position(
        abbreviations, F.lower(F.regexp_extract(text, "[A-Za-z]{3}", 0))
    )


def month_name(moment: Column) -> Column:
    """Return the full English month name, regardless of the session locale and time zone."""
    return F.try_element_at(F.split(F.lit(MONTH_NAMES), " "), F.month(moment))


def month_start(moment: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(moment.cast("date"), "month")


def month_key(moment: Column) -> Column:
    """Return the month partition key for stored tables, such as 202403, or 0 for a null date."""
    return F.coalesce(F.year(moment) * 100 + F.month(moment), F.lit(0))
