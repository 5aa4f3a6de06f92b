"""Lossless packing of string columns to reduce shuffle size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillbook.schema import quoted

_SEPARATOR, _ESCAPE = "\x1f", "\x1b"
_ESCAPED_SEPARATOR = f"{_ESCAPE}s"
_ESCAPED_ESCAPE = f"{_ESCAPE}e"
_NULL = f"{_ESCAPE}n"


def repartition_compactly(df: DataFrame, key: str) -> DataFrame:
    """Repartition like ``df.repartition(key)``, packing all other string columns into one for the shuffle.

    Every string field in a shuffled row has an offset, a length and padding, which take more bytes than a short value.
    Packing incurs that overhead once per row. It prevents pruning string columns, so it suits jobs that need whole rows.
    """
    string_cols = [
        field.name
        for field in df.schema
        if field.dataType == StringType() and field.name != key
    ]
    packed = F.concat_ws(
        _SEPARATOR, *(_escape_field(F.col(quoted(name))) for name in string_cols)
    )
    packed_df = df.select(
        *(quoted(name) for name in df.columns if name not in string_cols),
        packed.alias("_texts"),
    )
    unpacked_cols = {
        name: _extract_field(F.col("_texts"), position)
        for position, name in enumerate(string_cols, 1)
    }
    return (
        packed_df.repartition(quoted(key))
        .withColumns(unpacked_cols)
        .select(*map(quoted, df.columns))
    )


def _escape_field(text: Column) -> Column:
    return F.coalesce(
        _replace(
            _replace(text, _ESCAPE, _ESCAPED_ESCAPE), _SEPARATOR, _ESCAPED_SEPARATOR
        ),
        F.lit(_NULL),
    )


def _extract_field(packed: Column, position: int) -> Column:
    # Unlike split, substring_index works on bytes, so invalid UTF-8 also round-trips unchanged.
    text = F.nullif(
        F.substring_index(
            F.substring_index(packed, _SEPARATOR, position), _SEPARATOR, -1
        ),
        F.lit(_NULL),
    )
    return _replace(
        _replace(text, _ESCAPED_SEPARATOR, _SEPARATOR), _ESCAPED_ESCAPE, _ESCAPE
    )


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
