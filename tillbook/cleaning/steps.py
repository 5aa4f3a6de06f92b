"""Row-level cleaning steps. Each takes and returns a DataFrame, so they chain with ``DataFrame.transform``."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import labels
from tillbook.functions.dates import (
    DATE_LAYOUTS,
    month_name,
    parse_stripped_timestamp,
    within_day_range,
)
from tillbook.functions.free_form_dates import parse_free_form
from tillbook.functions.money import line_revenue
from tillbook.functions.numbers import normalize_discount
from tillbook.functions.privacy import mask_email, mask_phone
from tillbook.functions.reuse import built_once
from tillbook.functions.text import strip
from tillbook.operators.projection import filter_barrier


def normalize_dates(
    sales: DataFrame,
    layouts: Sequence[str] = DATE_LAYOUTS,
    free_form: bool = False,
    into: str = "transaction_date",
) -> DataFrame:
    """Read ``transaction_date`` as a timestamp, or null. ``free_form`` also recovers dates in no listed layout."""
    stripped, parsed, validated = _date_steps(into, tuple(layouts), free_form)
    return (
        sales.withColumn(into, stripped)
        .withColumn(into, parsed)
        .withColumn(into, validated)
    )


@built_once
def _date_steps(
    column: str, layouts: tuple[str, ...], free_form: bool
) -> tuple[Column, Column, Column]:
    value = F.col(column)
    strict_date = parse_stripped_timestamp(value, layouts)
    parsed_date = (
        F.coalesce(strict_date, parse_free_form(value)) if free_form else strict_date
    )
    return (
        strip(F.col("transaction_date")),
        parsed_date,
        filter_barrier(within_day_range(value)),
    )


def standardize_labels(
    sales: DataFrame, category_aliases: Mapping[str, str] = labels.CATEGORY_ALIASES
) -> DataFrame:
    """Standardize category, channel, city and payment method to their canonical spellings.

    Each step references its input several times. A separate projection per step evaluates that input once, whereas
    nested expressions would recompute it for every reference.
    """
    return reduce(
        DataFrame.withColumns,
        _label_projections(tuple(category_aliases.items())),
        sales,
    )


@built_once
def _label_projections(
    category_aliases: tuple[tuple[str, str], ...],
) -> list[dict[str, Column]]:
    category_steps = [
        partial(labels.standardize_category, aliases=dict(category_aliases))
    ]
    steps_by_column = {"category": category_steps, **labels.LABEL_STEPS}
    return [
        {
            column: step(F.col(column))
            for column, step in zip(steps_by_column, steps)
            if step
        }
        for steps in zip_longest(*steps_by_column.values())
    ]


def normalize_discounts(sales: DataFrame) -> DataFrame:
    """Convert the ``discount`` string to a fraction from 0 to 1."""
    return sales.withColumn("discount", _discount_expression())


@built_once
def _discount_expression() -> Column:
    return normalize_discount(F.col("discount"))


def mask_contacts(sales: DataFrame) -> DataFrame:
    """Mask ``email`` and ``phone``. ``customer_name`` is not masked."""
    return sales.withColumns(_mask_expressions())


@built_once
def _mask_expressions() -> dict[str, Column]:
    return {"email": mask_email(F.col("email")), "phone": mask_phone(F.col("phone"))}


def add_revenue(sales: DataFrame) -> DataFrame:
    """Add ``revenue``. The discount must already be normalized to a fraction."""
    return sales.withColumn("revenue", _revenue())


@built_once
def _revenue() -> Column:
    return line_revenue(F.col("price"), F.col("quantity"), F.col("discount"))


def add_date_features(sales: DataFrame) -> DataFrame:
    """Add ``year``, ``month``, ``month_name`` and calendar ``quarter``. The date must already be parsed."""
    return sales.withColumns(_date_features())


@built_once
def _date_features() -> dict[str, Column]:
    extractors = {
        "year": F.year,
        "month": F.month,
        "month_name": month_name,
        "quarter": F.quarter,
    }
    return {
        name: extract(F.col("transaction_date")) for name, extract in extractors.items()
    }
