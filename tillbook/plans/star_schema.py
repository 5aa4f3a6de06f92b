"""Star schema for the dashboard: a sales fact table with customer, product and calendar dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.cleaning.steps import add_date_features
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import first_per_group
from tillbook.operators.staging import scratch_scope, stage
from tillbook.sources.feeds import get_source_order_columns
from tillbook.storage.table_store import Snapshot, TableStore

SALES_TABLE = "sales"
# Maps each dimension table to its join key.
DIMENSIONS = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_calendar": "sale_day",
}

_CONTACT_COLUMNS = ("customer_name", "email", "phone")
_PRODUCT_COLUMNS = ("product_id", "product_name", "category")
_CALENDAR_COLUMNS = ("year", "quarter", "month", "month_name")
_KEY_SEEDS = range(8)


def publish_star_schema(store: TableStore, fact: DataFrame) -> None:
    """Overwrite all four tables in one commit, provided every sale matches exactly one row in each dimension.

    Customers take their contact details from their latest sale, and sales without a customer share one placeholder row.
    A product is a distinct combination of id, name and category. The calendar covers every day of each year with sales.

    Surrogate keys are hashes of the natural keys, so they are stable across runs and can be added to the sales without
    a join. On a hash collision within a dimension, the keys are regenerated with another seed.
    """
    with scratch_scope(), store.update() as update:
        fact = stage(fact)
        for seed in _KEY_SEEDS:
            for name, table in _build_star_tables(fact, seed).items():
                update.replace(name, table)
            if not (invalid_dimensions := find_invalid_dimensions(update)):
                return
        raise RuntimeError(
            f"Not every sale finds exactly one row in {', '.join(invalid_dimensions)}"
        )


def find_invalid_dimensions(snapshot: Snapshot) -> list[str]:
    """Return the dimensions that have duplicate keys or are missing a key referenced by a sale."""

    def is_invalid(dimension: str, key: str) -> bool:
        dim_keys = snapshot.read(dimension).select(key, F.lit(1).alias("rows"))
        fact_keys = snapshot.read(SALES_TABLE).select(key, F.lit(0))
        return (
            not dim_keys.union(fact_keys)
            .groupBy(key)
            .agg(F.sum("rows").alias("rows"))
            .where("rows != 1")
            .isEmpty()
        )

    return [
        dimension for dimension, key in DIMENSIONS.items() if is_invalid(dimension, key)
    ]


def read_denormalised_sales(snapshot: Snapshot) -> DataFrame:
    """Read the sales table joined to its three dimensions."""
    sales = joined = snapshot.read(SALES_TABLE)
    for dimension, key in DIMENSIONS.items():
        key_counts = sales.groupBy(key).count()
        joined = lookup_join(
            joined,
            snapshot.read(dimension),
            [key],
            spread_by=get_source_order_columns(joined),
            key_counts=key_counts,
        )
    return joined


def _build_star_tables(fact: DataFrame, seed: int) -> dict[str, DataFrame]:
    def hash_key(columns: Sequence[str]) -> Column:
        # xxhash64 skips nulls, so include a null indicator for each column.
        return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))

    day = F.col("transaction_date").cast("date")
    keyed_fact = fact.withColumns(
        dict(
            zip(
                DIMENSIONS.values(),
                (hash_key(["customer_id"]), hash_key(_PRODUCT_COLUMNS), day),
            )
        )
    )
    latest_sales = first_per_group(
        keyed_fact,
        ["customer_id"],
        list(map(F.desc, ("transaction_date", *get_source_order_columns(fact)))),
    )
    contact_columns = (
        F.when(F.col("customer_id").isNotNull(), F.col(name)).alias(name)
        for name in _CONTACT_COLUMNS
    )
    years = fact.select(F.trunc(day, "year").alias("new_year")).distinct()
    days = years.select(
        F.explode(F.sequence("new_year", F.add_months("new_year", 12) - 1)).alias(
            "transaction_date"
        )
    )
    dimensions = (
        latest_sales.select("customer_key", "customer_id", *contact_columns),
        keyed_fact.select("product_key", *_PRODUCT_COLUMNS).distinct(),
        add_date_features(days).select(day.alias("sale_day"), *_CALENDAR_COLUMNS),
    )
    sales = keyed_fact.drop(
        "customer_id", *_CONTACT_COLUMNS, *_PRODUCT_COLUMNS, *_CALENDAR_COLUMNS
    )
    return {SALES_TABLE: sales, **dict(zip(DIMENSIONS, dimensions))}
