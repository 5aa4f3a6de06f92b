"""Product master version history (SCD Type 2) and point-in-time list prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import line_revenue
from tillbook.operators.ordered import (
    as_of_join,
    count_before,
    first_after,
    last_before,
    with_window_measures,
)
from tillbook.operators.ranking import first_per_group
from tillbook.schema import PRODUCT_ATTRIBUTE_COLUMNS, ROW_ID
from tillbook.sources.feeds import get_source_order_columns


def product_history(master: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table with one row per version of a product's name, category and price.

    If a product has several rows with the same ``loaded_at``, the last in source order is kept. ``valid_to`` is
    exclusive, and null for the current version.
    """
    valid_rows = master.where(F.col("product_id").isNotNull())
    deduplicated = first_per_group(
        valid_rows,
        ["product_id", "loaded_at"],
        list(map(F.desc, get_source_order_columns(master))),
    ).select(
        "product_id",
        F.col("loaded_at").alias("valid_from"),
        F.struct(*PRODUCT_ATTRIBUTE_COLUMNS).alias("entry"),
    )
    changes = (
        with_window_measures(
            deduplicated, ["product_id"], ["valid_from"], previous=last_before("entry")
        )
        .where(~F.col("entry").eqNullSafe(F.col("previous")))
        .select("product_id", "valid_from", "entry.*")
    )
    versions = with_window_measures(
        changes,
        ["product_id"],
        ["valid_from"],
        earlier=count_before(),
        valid_to=first_after("valid_from"),
    )
    version = (F.col("earlier") + 1).cast("int").alias("version")
    return versions.select(
        "product_id", version, *PRODUCT_ATTRIBUTE_COLUMNS, "valid_from", "valid_to"
    )


def price_at_sale_time(fact: DataFrame, master: DataFrame) -> DataFrame:
    """Return each sale with the ``list_price`` as of its transaction date.

    ``restated_revenue`` is the revenue if that price had been imputed instead of the current one.

    :param fact: the result of :func:`tillbook.cleaning.fact.build_fact_with_flags`.
    """
    order_columns = get_source_order_columns(fact)
    measures = ("price", "quantity", "discount", "revenue", "price_imputed")
    priced_sales = as_of_join(
        fact.select(
            "source", *order_columns, "product_id", "transaction_date", *measures
        ),
        master.select(
            "product_id", "loaded_at", "price", *get_source_order_columns(master)
        ),
        ["product_id"],
        row_time="transaction_date",
        event_time="loaded_at",
        row_order=order_columns,
        event_order=get_source_order_columns(master),
        direction="backward",
        into="listing",
    )
    list_price = F.col("listing.price")
    restated_revenue = F.when(
        F.col("price_imputed"),
        line_revenue(list_price, F.col("quantity"), F.col("discount")),
    )
    return priced_sales.select(
        *ROW_ID,
        "product_id",
        "price",
        list_price.alias("list_price"),
        "price_imputed",
        "revenue",
        F.coalesce(restated_revenue, "revenue").alias("restated_revenue"),
    )
