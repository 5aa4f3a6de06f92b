"""Column names and types for the raw inputs and the cleaned sales fact table."""

from collections.abc import Mapping

FEED_NAMES = ("retail_data1", "retail_data2")
MASTER_NAME = "product_details"

# Schema of a sales line item, in the column order used by the source systems.
SALE_TYPES = {
    "transaction_id": "bigint",
    "customer_id": "bigint",
    "customer_name": "string",
    "product_id": "bigint",
    "price": "double",
    "product_name": "string",
    "category": "string",
    "purchase_location": "string",
    "city": "string",
    "transaction_date": "string",
    "quantity": "double",
    "payment_method": "string",
    "discount": "string",
    "email": "string",
    "phone": "string",
    "payment_status": "string",
}
SALE_COLUMNS = tuple(SALE_TYPES)
ID_COLUMNS = ("transaction_id", "customer_id", "product_id")

# Deduplication key: rows with equal raw values in these columns describe the same sale.
SALE_KEY = (*ID_COLUMNS, "quantity", "transaction_date")

PRODUCT_TYPES = {
    "product_id": "bigint",
    "product_name": "string",
    "category": "string",
    "price": "double",
}
PRODUCT_COLUMNS = tuple(PRODUCT_TYPES)
PRODUCT_ATTRIBUTE_COLUMNS = ("product_name", "category", "price")

# Lineage metadata for raw rows. These columns are not sales data, so they are ignored when identifying duplicates.
LINEAGE_COLUMNS = ("source", "feed_no", "file_id", "row_no", "loaded_at")
ROW_ID = ("source", "row_no")

# Integer sort keys that define the source order of raw rows. Only rows read from delivered files have a file_id.
SOURCE_ORDER = ("feed_no", "file_id", "row_no")

DERIVED_COLUMNS = ("revenue", "year", "month", "month_name", "quarter")
FACT_COLUMNS = (*ROW_ID, *SALE_COLUMNS, *DERIVED_COLUMNS)
# Internal per-row metadata in the stored fact table.
LEDGER_COLUMNS = ("load_no", "commit_no", "raw_date", "day_key", "valid")


def to_ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())


def with_text_ids(types: Mapping[str, str]) -> dict[str, str]:
    """Return ``types`` with string ID columns, for source systems with alphanumeric IDs such as ``TXN-0042``."""
    return {
        name: "string" if name in ID_COLUMNS else sql_type
        for name, sql_type in types.items()
    }


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


FEED_SCHEMA = to_ddl({"row_no": "bigint", **SALE_TYPES, "loaded_at": "timestamp_ntz"})
