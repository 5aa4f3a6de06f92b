"""Build the sales fact table by deduplicating, repairing, validating and masking raw sales.

Deduplication takes one shuffle. When the product master is too large to broadcast, the join usually shares it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.cleaning import steps
from tillbook.cleaning.dedup import filter_dedup_candidates, dedup_sort_order
from tillbook.cleaning.master import (
    REPAIR_FLAGS,
    join_product_master,
    product_lookup,
    repair_from_master,
)
from tillbook.functions.dates import DATE_LAYOUTS
from tillbook.functions.digest import row_digest
from tillbook.functions.labels import CATEGORY_ALIASES, is_successful
from tillbook.functions.reuse import built_once
from tillbook.operators.joins import VARIANT_COUNT_COLUMN
from tillbook.operators.projection import compile_apart
from tillbook.operators.ranking import DedupSpec
from tillbook.schema import SALE_KEY
from tillbook.sources.feeds import RawInputs, get_data_columns
from tillbook.sources.tables import read_inputs


@dataclass(frozen=True)
class CleaningOptions:
    """Configuration for the cleaning pipeline."""

    category_aliases: Mapping[str, str] = field(default_factory=CATEGORY_ALIASES.copy)
    date_layouts: Sequence[str] = DATE_LAYOUTS
    free_form_dates: bool = False
    success_first: bool = False


DEFAULT_OPTIONS = CleaningOptions()


@built_once
def validity_rules() -> Mapping[str, Column]:
    """Return the predicates a repaired sale must satisfy, keyed by reject reason, in order of precedence."""
    return {
        "failed_payment": is_successful(F.col("payment_status")),
        "invalid_date": F.col("transaction_date").isNotNull(),
        "missing_price": F.col("price").isNotNull(),
        "invalid_quantity": F.col("quantity").isNotNull() & (F.col("quantity") > 0),
    }


@built_once
def is_valid() -> Column:
    """Return a predicate for sales that pass all rules. A conjunction lets Spark push down each rule separately."""
    return reduce(and_, validity_rules().values())


def get_reject_reason() -> Column:
    """Return the reject reason for the first rule an assessed sale fails, or null if it is valid."""
    return F.coalesce(
        *(F.when(~predicate, reason) for reason, predicate in validity_rules().items())
    )


def repair_sales(
    joined_sales: DataFrame, options: CleaningOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Clean the values and add derived columns and ``REPAIR_FLAGS``. No rows are added or dropped.

    :param joined_sales: the output of :func:`tillbook.cleaning.master.join_product_master`.
    """
    return (
        joined_sales.transform(
            steps.normalize_dates, options.date_layouts, options.free_form_dates
        )
        .transform(steps.standardize_labels, options.category_aliases)
        .transform(compile_apart)
        .transform(repair_from_master)
        .transform(steps.normalize_discounts)
        .transform(compile_apart)
        .transform(steps.mask_contacts)
        .transform(steps.add_revenue)
        .transform(steps.add_date_features)
    )


def assess_sales(
    inputs: RawInputs,
    options: CleaningOptions = DEFAULT_OPTIONS,
    *,
    count_variants: bool = False
) -> DataFrame:
    """Return one repaired row per sale, including invalid sales, as the input to both the fact table and the audit.

    :param count_variants: add ``VARIANT_COUNT_COLUMN``, the number of distinct records per sale. This reads every
        column, but avoids a second shuffle of the feeds in jobs that need both full rows and the audit.
    """
    dedup_spec = DedupSpec(
        SALE_KEY, dedup_sort_order(inputs.sales, options.success_first)
    )
    variant_key = (
        row_digest(inputs.sales.select(*get_data_columns(inputs.sales)).schema)
        if count_variants
        else None
    )
    return repair_sales(
        join_product_master(
            inputs.sales, product_lookup(inputs.master), dedup_spec, variant_key
        ),
        options,
    )


def filter_valid_sales(assessed: DataFrame) -> DataFrame:
    """Keep the valid assessed sales and drop the audit columns."""
    return assessed.where(is_valid()).drop(*REPAIR_FLAGS, VARIANT_COUNT_COLUMN)


def build_fact_with_flags(
    inputs: RawInputs, options: CleaningOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the fact table with ``REPAIR_FLAGS``. Records that cannot affect it are filtered out before the shuffle."""
    return assess_sales(
        replace(inputs, sales=filter_dedup_candidates(inputs.sales)), options
    ).where(is_valid())


def clean_sales(
    inputs: RawInputs, options: CleaningOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the fact table with the sale columns, any extra columns, revenue, calendar fields and lineage."""
    return build_fact_with_flags(inputs, options).drop(*REPAIR_FLAGS)


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table as a lazy plan, so a report scans, shuffles and cleans only the columns it uses."""
    return clean_sales(read_inputs(spark, data_dir))
