"""Conform tables from multiple source systems to a common schema and union them."""

import logging
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, NumericType

from tillbook.functions.headings import normalize_heading
from tillbook.functions.numbers import (
    nan_to_null,
    number_text,
    parse_decimal,
    parse_whole_number,
)
from tillbook.functions.reuse import built_once
from tillbook.schema import (
    DERIVED_COLUMNS,
    LEDGER_COLUMNS,
    MASTER_NAME,
    PRODUCT_TYPES,
    LINEAGE_COLUMNS,
    SALE_TYPES,
    SOURCE_ORDER,
    quoted,
    with_text_ids,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RawInputs:
    """Inputs to the cleaning step: the unioned ``sales`` from the named ``sources``, and the product ``master``."""

    sales: DataFrame
    master: DataFrame
    sources: tuple[str, ...]

    @classmethod
    def of(
        cls, feeds: Mapping[str, DataFrame], master: DataFrame, text_ids: bool = False
    ) -> "RawInputs":
        """Conform the feeds and product master. With ``text_ids``, keep IDs as strings instead of parsing them."""
        return cls(
            combine_feeds(feeds, text_ids),
            conform_master(master, text_ids),
            tuple(feeds),
        )

    def where(self, condition: Column) -> "RawInputs":
        """Filter both the sales and the product master by a condition, typically on ``loaded_at``."""
        return RawInputs(
            self.sales.where(condition), self.master.where(condition), self.sources
        )


def combine_feeds(feeds: Mapping[str, DataFrame], text_ids: bool = False) -> DataFrame:
    """Union batch or streaming feeds by column name, keeping all rows and any extra columns.

    ``source`` is the feed's key in ``feeds`` and ``feed_no`` its 1-based position; earlier feeds take precedence
    in ties. Missing columns are filled with nulls, and missing sale columns also log a warning.
    """
    if not feeds:
        raise ValueError("At least one feed is needed")
    tagged_feeds = (
        conform_sales(feed, source, text_ids).withColumns(
            {"source": F.lit(source), "feed_no": F.lit(feed_no)}
        )
        for feed_no, (source, feed) in enumerate(feeds.items(), 1)
    )
    return reduce(
        lambda acc, feed: acc.unionByName(feed, allowMissingColumns=True), tagged_feeds
    )


def conform_sales(feed: DataFrame, name: str, text_ids: bool = False) -> DataFrame:
    """Conform a sales feed to the standard column names and types."""
    return conform_to_schema(
        feed, with_text_ids(SALE_TYPES) if text_ids else SALE_TYPES, name
    )


def conform_master(master: DataFrame, text_ids: bool = False) -> DataFrame:
    """Conform the product master to the standard column names and types."""
    return conform_to_schema(
        master, with_text_ids(PRODUCT_TYPES) if text_ids else PRODUCT_TYPES, MASTER_NAME
    )


def conform_to_schema(df: DataFrame, types: Mapping[str, str], name: str) -> DataFrame:
    """Normalize, cast and reorder columns: ``row_no`` first, then the columns in ``types``, then any extras.

    NaN and values that cannot be cast become null, so a single bad value does not fail a large job. If ``row_no``
    is missing, it is generated in read order.
    """
    df = normalize_headers(df)
    if missing := missing_columns(df, types):
        log.warning(
            "%s lacks the columns %s; they are taken as null", name, ", ".join(missing)
        )
    if "row_no" not in df.columns:
        df = df.withColumn("row_no", F.monotonically_increasing_id())
    source_types = {field.name: field.dataType for field in df.schema}
    target_types = {"row_no": "bigint", **types}
    casts = {
        column: _build_cast_expression(column, source_types.get(column), sql_type)
        for column, sql_type in target_types.items()
    }
    typed_df = df.withColumns(
        {column: expr for column, expr in casts.items() if expr is not None}
    )
    column_order = list({**target_types, **source_types})
    return (
        typed_df
        if column_order == list(source_types)
        else typed_df.select(*map(quoted, column_order))
    )


@built_once
def _build_cast_expression(
    name: str, found: DataType | None, wanted: str
) -> Column | None:
    """Cast a possibly missing column to ``string``, ``double`` or ``bigint``; return ``None`` if no cast is needed."""
    value = F.col(name)
    if found is None:
        return F.lit(None).cast(wanted)
    string_value = value.cast("string")
    if wanted == "double":
        return (
            nan_to_null(value.cast("double"))
            if isinstance(found, NumericType)
            else parse_decimal(string_value)
        )
    if wanted == found.simpleString():
        return None
    if wanted == "string":
        return number_text(value) if isinstance(found, FractionalType) else string_value
    return (
        value.cast("bigint")
        if isinstance(found, IntegralType)
        else parse_whole_number(string_value)
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalize all column names. Raises ``ValueError`` if this produces duplicate names."""
    names = [normalize_heading(column) for column in df.columns]
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise ValueError(
            f"Several columns are named {', '.join(duplicates)} once their headings are normalised"
        )
    return df if names == df.columns else df.toDF(*names)


def missing_columns(df: DataFrame, expected: Collection[str]) -> list[str]:
    """Return a sorted list of expected columns that are missing after name normalization. No data is read."""
    return sorted(set(expected) - set(map(normalize_heading, df.columns)))


def normalize_extra_columns(headers: Collection[str]) -> list[str]:
    """Normalize and deduplicate pass-through column names. Raises ``ValueError`` if a name is reserved."""
    names = list(dict.fromkeys(map(normalize_heading, headers)))
    if reserved := set(names) & {
        *SALE_TYPES,
        *LINEAGE_COLUMNS,
        *DERIVED_COLUMNS,
        *LEDGER_COLUMNS,
        "sheet",
        "sheet_row",
    }:
        raise ValueError(f"Extra columns cannot be named {', '.join(sorted(reserved))}")
    return names


def get_source_order_columns(rows: DataFrame) -> list[str]:
    """Return the ``SOURCE_ORDER`` sort columns present in ``rows``."""
    return [column for column in SOURCE_ORDER if column in rows.columns]


def get_data_columns(rows: DataFrame) -> list[str]:
    """Return all non-lineage column names, quoted for use in ``select`` and ``groupBy``."""
    return [quoted(column) for column in rows.columns if column not in LINEAGE_COLUMNS]
