"""Audit metrics for the rows that each cleaning stage loads, drops or repairs.

Duplicate counts are the differences between the row counts of consecutive stages. Each stage contributes a signed
count, so stages are aggregated independently and no join is needed.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.cleaning.fact import get_reject_reason, validity_rules
from tillbook.functions.digest import row_digest
from tillbook.functions.money import sum_or_zero
from tillbook.operators.joins import VARIANT_COUNT_COLUMN
from tillbook.schema import MASTER_NAME
from tillbook.sources.feeds import RawInputs, get_data_columns

_METRIC_BY_REJECT_REASON = {
    "failed_payment": "failed_payments",
    "invalid_date": "invalid_dates",
    "missing_price": "missing_prices",
    "invalid_quantity": "invalid_quantities",
}


def quality_audit(inputs: RawInputs, assessed: DataFrame) -> DataFrame:
    """Return one ``metric``/``value`` row per cleaning stage. Dropped rows count toward the first rule they fail.

    :param assessed: the output of :func:`tillbook.cleaning.fact.assess_sales` for these inputs.
    """
    contributions = [input_terms(inputs), compute_metric_contributions(assessed)]
    if VARIANT_COUNT_COLUMN not in assessed.columns:
        sales_data = inputs.sales.select(*get_data_columns(inputs.sales))
        contributions.append(
            _aggregate_to_metric_rows(
                sales_data.select(row_digest(sales_data.schema)).distinct(),
                _distinct_row_contributions(F.count("*")),
            )
        )
    return aggregate_audit_metrics(*contributions)


def input_terms(inputs: RawInputs) -> DataFrame:
    """Compute metric contributions from the raw input row counts."""
    row_count = F.count("*")
    source_counts = {
        f"rows_loaded_{source}": F.count_if(F.col("source") == source)
        for source in inputs.sources
    }
    sales_metrics = _aggregate_to_metric_rows(
        inputs.sales,
        {**source_counts, "rows_combined": row_count, "exact_duplicates": row_count},
    )
    return _aggregate_to_metric_rows(
        inputs.master, {f"rows_loaded_{MASTER_NAME}": row_count}
    ).union(sales_metrics)


def _distinct_row_contributions(distinct_count: Column) -> dict[str, Column]:
    return {"exact_duplicates": -distinct_count, "key_duplicates": distinct_count}


def compute_metric_contributions(assessed: DataFrame) -> DataFrame:
    """Compute metric contributions from the deduplicated sales.

    Includes the distinct row count contributions when ``VARIANT_COUNT_COLUMN`` is present.
    """
    rules = validity_rules()
    has_valid_payment_and_date = rules["failed_payment"] & rules["invalid_date"]
    validation_results = assessed.select(
        get_reject_reason().alias("reason"),
        (has_valid_payment_and_date & F.col("category_unknown")).alias(
            "category_unknown"
        ),
        (has_valid_payment_and_date & F.col("price_imputed")).alias("price_imputed"),
    )
    aggregates = {
        "key_duplicates": -F.count("*"),
        **{
            metric: F.count_if(F.col("reason") == reason)
            for reason, metric in _METRIC_BY_REJECT_REASON.items()
        },
        "unknown_categories": F.count_if("category_unknown"),
        "prices_imputed": F.count_if("price_imputed"),
        "rows_clean": F.count_if(F.col("reason").isNull()),
    }
    contributions = _aggregate_to_metric_rows(validation_results, aggregates)
    if VARIANT_COUNT_COLUMN in assessed.columns:
        return contributions.union(
            _aggregate_to_metric_rows(
                assessed, _distinct_row_contributions(sum_or_zero(VARIANT_COUNT_COLUMN))
            )
        )
    return contributions


def aggregate_audit_metrics(*contributions: DataFrame) -> DataFrame:
    """Sum the contributions by metric to produce the audit."""
    return (
        reduce(DataFrame.union, contributions)
        .groupBy("metric")
        .agg(F.sum("value").alias("value"))
    )


def _aggregate_to_metric_rows(
    rows: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    metric_map = F.create_map(
        *(
            expr
            for metric, value in aggregates.items()
            for expr in (F.lit(metric), value)
        )
    )
    return rows.agg(metric_map.alias("values")).select(
        F.explode("values").alias("metric", "value")
    )
