"""Maintain the product dimension table by upserting product master rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.cleaning.master import product_lookup
from tillbook.operators.staging import stage
from tillbook.schema import PRODUCT_ATTRIBUTE_COLUMNS
from tillbook.sources.feeds import get_source_order_columns
from tillbook.storage.keyed_table import MAX_CHANGES_RATIO, KeyedTable
from tillbook.storage.table_store import TableStore, Update

DIMENSION_TABLE = "products"
DIMENSION = KeyedTable(DIMENSION_TABLE, "product_changes", ["product_id"])


def upsert_products(
    store: TableStore, master_rows: DataFrame, max_share: float = MAX_CHANGES_RATIO
) -> DataFrame:
    """Upsert master rows into the dimension, and return the ``action`` taken for each upserted product.

    The latest row in source order is kept, whether stored or incoming, so rows may arrive out of order or more than
    once. Nulls overwrite existing values, and products are never deleted.
    """
    with store.update() as update:
        return apply_product_upsert(update, DIMENSION, master_rows, max_share).select(
            "product_id", "action"
        )


def apply_product_upsert(
    update: Update,
    dimension: KeyedTable,
    master_rows: DataFrame,
    max_share: float = MAX_CHANGES_RATIO,
) -> DataFrame:
    """Like :func:`upsert_products`, within an existing update. Return the upserted rows with a ``repriced`` flag."""
    incoming = product_lookup(master_rows)
    if dimension.name not in update:
        inserted = update.replace(dimension.name, incoming)
        return inserted.withColumns(
            {"action": F.lit("inserted"), "repriced": F.isnotnull("price")}
        )
    upserts = stage(
        _select_rows_to_upsert(incoming, dimension.look_up(update, incoming))
    )
    if not upserts.isEmpty():
        dimension.upsert(update, upserts.select(*incoming.columns), max_share)
    return upserts


def read_current_products(store: TableStore) -> DataFrame:
    """Return one row per product as of the last upsert."""
    return DIMENSION.read(store.snapshot())


def _select_rows_to_upsert(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming rows that are new products or come later in source order than the stored row."""
    position = F.struct(*get_source_order_columns(incoming))
    values = F.struct(*PRODUCT_ATTRIBUTE_COLUMNS)
    is_new = F.col("stored_position").isNull()
    action = (
        F.when(is_new, "inserted")
        .when(values != F.col("stored_values"), "updated")
        .otherwise("unchanged")
    )
    repriced = ~F.col("price").eqNullSafe(F.col("stored_values.price"))
    existing = stored.select(
        "product_id", position.alias("stored_position"), values.alias("stored_values")
    )
    return (
        incoming.join(existing, "product_id", "left")
        .where(is_new | (position > F.col("stored_position")))
        .select(*incoming.columns, action.alias("action"), repriced.alias("repriced"))
    )
