"""Impact of the cleaning rules: dropped sales, and dates and discounts that were probably misparsed."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.cleaning.fact import clean_sales, get_reject_reason
from tillbook.functions.money import line_revenue, sum_or_zero
from tillbook.functions.numbers import parse_decimal, parse_discount
from tillbook.functions.text import strip
from tillbook.operators.grouping import aggregate_by
from tillbook.quality.feeds import LATE_AFTER_DAYS
from tillbook.schema import ROW_ID
from tillbook.sources.feeds import RawInputs


def dropped_revenue(assessed_sales: DataFrame) -> DataFrame:
    """Count the dropped sales and sum their revenue per source and reject reason.

    Only ``valued_sales``, those with a price and a positive quantity, contribute to the revenue.

    :param assessed_sales: the result of :func:`tillbook.cleaning.fact.assess_sales`.
    """
    revenue = F.when(F.col("quantity") > 0, F.col("revenue"))
    return aggregate_by(
        assessed_sales.withColumn("reason", get_reject_reason()),
        ["source", "reason"],
        dropped_sales=F.count("*"),
        valued_sales=F.count(revenue),
        revenue=sum_or_zero(revenue),
    )


def find_swapped_dates(
    inputs: RawInputs, max_lag_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Return cleaned sales whose day and month were probably swapped, with the corrected date as ``likely_day``.

    Cleaning parses 03/04/2024 as 4 March. If the row was loaded within ``max_lag_days`` after 3 April but not after
    4 March, the date was probably day-first and the sale's revenue is reported in the wrong month.
    """
    sale_time = F.col("transaction_date")

    def is_within_load_lag(day: Column) -> Column:
        return F.datediff("loaded_at", day).between(0, max_lag_days)

    swapped_date = F.when(
        F.day(sale_time) <= 12,
        F.make_date(F.year(sale_time), F.day(sale_time), F.month(sale_time)),
    )
    return (
        _fact_with_raw_column(inputs, "transaction_date", "raw_date")
        .where(F.col("raw_date").rlike(r"\A\d\d?[/-]\d\d?[/-]\d{4}"))
        .withColumn("likely_day", swapped_date)
        .where(is_within_load_lag(F.col("likely_day")) & ~is_within_load_lag(sale_time))
        .select(*ROW_ID, "raw_date", "transaction_date", "likely_day", "revenue")
    )


def find_misparsed_discounts(inputs: RawInputs) -> DataFrame:
    """Return raw discounts that cleaning clips or defaults to zero, with the cleaned and likely intended revenue.

    ``15`` is clipped to a 100% discount and ``10%`` is treated as no discount. ``likely_discount`` parses both as
    percentages and accepts a comma as the decimal separator. The likely values are null if that gives no valid discount.
    """
    raw_discount = F.col("raw_discount")
    discount_totals = aggregate_by(
        _fact_with_raw_column(inputs, "discount", "raw_discount"),
        ["raw_discount", "discount"],
        sale_rows=F.count("*"),
        revenue=F.sum("revenue"),
        list_value=F.sum(F.col("price") * F.col("quantity")),
    )
    number = parse_decimal(
        F.translate(F.regexp_replace(raw_discount, r"%\z", ""), ",", ".")
    )
    fraction = F.when(
        raw_discount.endswith("%") | (number > 1), number / 100
    ).otherwise(number)
    likely_revenue = line_revenue(
        F.col("list_value"), F.lit(1), F.col("likely_discount")
    )
    return (
        discount_totals.where(
            (raw_discount != "")
            & ~parse_discount(raw_discount).eqNullSafe(F.col("discount"))
        )
        .withColumn("likely_discount", F.when(fraction.between(0, 1), fraction))
        .withColumn("likely_revenue", likely_revenue)
        .drop("list_value")
    )


def _fact_with_raw_column(
    inputs: RawInputs, column: str, output_column: str
) -> DataFrame:
    """Build the fact table, keeping the stripped raw value of ``column`` in ``output_column``."""
    return clean_sales(
        replace(
            inputs, sales=inputs.sales.withColumn(output_column, strip(F.col(column)))
        )
    )
