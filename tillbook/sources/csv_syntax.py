"""Parse CSV records and fields with regular expressions that run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking: matching takes linear time and constant stack for any field length.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_OUTSIDE_QUOTES = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!")){_OUTSIDE_QUOTES}'
# An unclosed quote extends its record to the end of the file.
_OPEN_ENDED_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_OUTSIDE_QUOTES}'
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"(.*)'

RECORD = rf"(?!\r?\n|\z){_OPEN_ENDED_FIELD}(?:,{_OPEN_ENDED_FIELD})*+"


def has_closed_quotes(text: Column) -> Column:
    """Check whether all quoted fields are closed. ``text`` must start at a record boundary."""
    return text.rlike(rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z")


def fields(record: Column) -> Column:
    """Return a record's fields, or null on an unclosed quote. Most records have no quotes and use a plain split."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        has_closed_quotes(record), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner, suffix = (F.regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2))
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(inner, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)
