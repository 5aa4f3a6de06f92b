"""Helpers for building raw tables from hand-written rows. All test names, emails and phone numbers are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.schema import PRODUCT_TYPES, SALE_TYPES

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
_LOADED_AT_FIELD = ("loaded_at", pa.timestamp("us"))
DEFAULT_LOADED_AT = datetime(2024, 1, 16, 2)


def _raw_schema(types):
    return pa.schema(
        [
            ("row_no", pa.int64()),
            *((name, _ARROW_TYPES[dtype]) for name, dtype in types.items()),
            _LOADED_AT_FIELD,
        ]
    )


def _source_file_schema(content_type):
    return pa.schema(
        [
            ("file_id", pa.int64()),
            ("file_name", pa.string()),
            _LOADED_AT_FIELD,
            ("content", content_type),
        ]
    )


SCHEMAS = {
    "retail_data1": _raw_schema(SALE_TYPES),
    "retail_data2": _raw_schema(SALE_TYPES),
    "product_details": _raw_schema(PRODUCT_TYPES),
    "workbooks": _source_file_schema(pa.binary()),
    "feed_files": _source_file_schema(pa.string()),
    "report_slicers": pa.schema(
        [
            ("slicer_id", pa.int64()),
            *((name, pa.date32()) for name in ("date_from", "date_to")),
            *(
                (name, pa.list_(pa.string()))
                for name in ("cities", "categories", "payment_methods")
            ),
        ]
    ),
}

_VALID_SALE = {
    "transaction_id": 1,
    "customer_id": 1,
    "customer_name": "Ann",
    "product_id": 10,
    "price": 100.0,
    "product_name": "laptop",
    "category": "elec",
    "purchase_location": "online",
    "city": "mumbai",
    "transaction_date": "2024-01-15",
    "quantity": 1.0,
    "payment_method": "upi",
    "discount": "0",
    "email": "c1@example.com",
    "phone": "9000000001",
    "payment_status": "Successful",
}


def sale(transaction_id=1, **changes):
    """Build a raw sale row with ``changes`` applied over defaults that pass every cleaning rule."""
    return {**_VALID_SALE, "transaction_id": transaction_id, **changes}


def make_product(
    product_id=10, product_name="Laptop", category="Electronics", price=110.0, **extras
):
    return {
        "product_id": product_id,
        "product_name": product_name,
        "category": category,
        "price": price,
        **extras,
    }


def write_rows(path, table, rows):
    """Write rows to one Parquet file, defaulting to sequential IDs and a shared load timestamp."""
    rows_with_defaults = [
        {
            "row_no": n,
            "file_id": n,
            "slicer_id": n,
            "file_name": f"file-{n}",
            "loaded_at": DEFAULT_LOADED_AT,
            **row,
        }
        for n, row in enumerate(rows, 1)
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows_with_defaults, SCHEMAS[table]), path)


def write_data_dir(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(Path(data_dir) / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()
