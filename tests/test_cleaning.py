"""Cleaning tests using sixteen synthetic rows that together cover every rule, plus feeds with schema drift."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_product, sale, write_data_dir
from tillbook.cleaning import queries
from tillbook.cleaning.dedup import dedup_by_status, dedup_exact
from tillbook.cleaning.fact import CleaningOptions, clean_sales, read_fact
from tillbook.cleaning.rejects import QUARANTINE_TABLE, quarantine
from tillbook.operators.staging import stage
from tillbook.reporting.kpis import build_kpi_tables
from tillbook.schema import SALE_COLUMNS
from tillbook.sources.feeds import RawInputs, combine_feeds
from tillbook.sources.tables import read_inputs, read_sales
from tillbook.storage.table_store import TableStore


def parse_raw_row(line):
    """Parse sixteen pipe-delimited values into a raw row, treating ``?`` as null."""
    converters = {
        "transaction_id": int,
        "customer_id": int,
        "product_id": int,
        "price": float,
        "quantity": float,
    }
    values = zip(SALE_COLUMNS, line.split("|"), strict=True)
    return {
        name: None if text == "?" else converters.get(name, str)(text)
        for name, text in values
    }


LAPTOP = parse_raw_row(
    "1|1|Ann|10|1000|laptp|elec|online| mumbai |2024-01-15|2|upi|0.1|c1@example.com|9000000001|Successful"
)
SHIRT = parse_raw_row(
    "2|2|Bo|20|?|tee| CLOTH |OFFLINE|new delhi|45337.9|3|netbanking|?|c2@example.com|123|Successful"
)
ROWS = {
    1: LAPTOP,
    2: LAPTOP,
    3: SHIRT,
    4: {**SHIRT, "payment_status": "Failed"},
    5: parse_raw_row(
        "3|1|Ann|30|200|sofa|misc| Online|hubli-dharwad|03/04/2024|1|CARD |15|a@b@c|?|successful"
    ),
    6: parse_raw_row(
        "4|3|Cy|99|80|usb-c HUB|?|offline|?|13/04/2024|1.5|net banking|10%|nope| 9000000003 |Successful"
    ),
    7: parse_raw_row(
        "5|?|?|40|60|mixer|furn|?|Mumbai|15-Jan-2025|1|?|-0.2|?|4321|Successful"
    ),
    8: {**LAPTOP, "transaction_date": "01/15/2024"},
    9: sale(6),
    10: sale(6, payment_status="failed"),
    11: sale(7, payment_status="Successful "),
    12: sale(8, payment_status=None),
    13: sale(9, transaction_date="29.02.24"),
    14: sale(10, product_id=99, price=None),
    15: sale(11, quantity=0.0),
    16: sale(12, quantity=float("nan"), price=float("nan")),
}
SECOND_FEED_ROW_NUMBERS = (2, 4, 8)
MASTER = [
    make_product(20, "Old Name", "Toys", 1.0),
    make_product(10, "Laptop", "Electronics", 1100.0),
    make_product(20, "T-Shirt", "Clothing", 50.0),
    make_product(30, "Sofa", "Furniture", 250.0),
    make_product(40, "Mixer", "Home Appliances", 70.0),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    first_feed, second_feed = (
        [
            {**row, "row_no": n}
            for n, row in ROWS.items()
            if (n in SECOND_FEED_ROW_NUMBERS) == is_second_feed
        ]
        for is_second_feed in (False, True)
    )
    return write_data_dir(
        tmp_path_factory.mktemp("sixteen"),
        retail_data1=first_feed,
        retail_data2=second_feed,
        product_details=MASTER,
    )


def test_cleaned_rows(spark, data_dir):
    fact_df = stage(queries.retail_cleaned(spark, data_dir)).orderBy("row_no")
    assert collect_rows(
        fact_df,
        "row_no",
        "price",
        "product_name",
        "category",
        "transaction_date",
        "discount",
        "revenue",
    ) == [
        (1, 1000, "Laptop", "Electronics", datetime(2024, 1, 15), 0.1, 1800),
        (3, 50, "T-Shirt", "Clothing", datetime(2024, 2, 15), 0, 150),
        (5, 200, "Sofa", "Furniture", datetime(2024, 3, 4), 1, 0),
        (6, 80, "Usb-C Hub", "Unknown", datetime(2024, 4, 13), 0, 120),
        (7, 60, "Mixer", "Furniture", datetime(2025, 1, 15), 0, 60),
        (8, 1000, "Laptop", "Electronics", datetime(2024, 1, 15), 0.1, 1800),
    ]
    assert collect_rows(
        fact_df, "purchase_location", "city", "payment_method", "email", "phone"
    )[:5] == [
        ("Online", "Mumbai", "UPI", "d0f631ca@example.com", "XXXXXX0001"),
        ("Offline", "New Delhi", "NetBanking", "9c0abe51@example.com", "XXXXXXXXXX"),
        ("Online", "Hubli-Dharwad", "Card", "ca978112@b@c", "XXXXXXXXXX"),
        ("Offline", None, "Net Banking", "***", "XXXXXX0003"),
        (None, "Mumbai", None, "***", "XXXXXX4321"),
    ]


def test_kpi_tables(spark, data_dir):
    tables = build_kpi_tables(stage(read_fact(spark, data_dir)))
    expected = {
        "kpi_summary": [(3930, 6, 3, 655, 20)],
        "kpi_revenue_by_category": [
            ("Electronics", 3600),
            ("Clothing", 150),
            ("Unknown", 120),
            ("Furniture", 60),
        ],
        "kpi_revenue_by_city": [
            ("Mumbai", 3660),
            ("New Delhi", 150),
            ("Hubli-Dharwad", 0),
        ],
        "kpi_revenue_by_payment": [
            ("UPI", 3600),
            ("NetBanking", 150),
            ("Net Banking", 120),
            ("Card", 0),
        ],
        "kpi_revenue_by_channel": [("Offline", 270), ("Online", 3600)],
        "kpi_quarterly": [
            (2024, 1, 4, 3750, 2, 0.3),
            (2024, 2, 1, 120, 1, 0),
            (2025, 1, 1, 60, 0, 0),
        ],
        "kpi_top_customers": [(1, "Ann", 3600), (2, "Bo", 150), (3, "Cy", 120)],
    }
    for name, rows in expected.items():
        assert_same_rows(tables[name].collect(), rows, ordered=True)


def test_audit_counts_each_rejected_row_under_first_failed_check(spark, data_dir):
    assert dict(queries.quality_audit(spark, data_dir).collect()) == {
        "rows_loaded_retail_data1": 13,
        "rows_loaded_retail_data2": 3,
        "rows_loaded_product_details": 5,
        "rows_combined": 16,
        "exact_duplicates": 1,
        "key_duplicates": 2,
        "failed_payments": 3,
        "invalid_dates": 1,
        "unknown_categories": 2,
        "prices_imputed": 2,
        "missing_prices": 1,
        "invalid_quantities": 2,
        "rows_clean": 6,
    }


def test_quarantine_keeps_raw_values_and_masks_contacts(spark, data_dir, tmp_path):
    quarantine(read_inputs(spark, data_dir), str(tmp_path))
    rejected = {
        row.row_no: row
        for row in TableStore(spark, str(tmp_path)).read(QUARANTINE_TABLE).collect()
    }
    assert {n: (row.reason, row.kept_row_no) for n, row in rejected.items()} == {
        2: ("exact_duplicate", 1),
        4: ("key_duplicate", 3),
        9: ("key_duplicate", 10),
        **dict.fromkeys((10, 11, 12), ("failed_payment", None)),
        13: ("invalid_date", None),
        14: ("missing_price", None),
        **dict.fromkeys((15, 16), ("invalid_quantity", None)),
    }
    assert (rejected[2].city, rejected[2].email, rejected[2].phone) == (
        " mumbai ",
        "d0f631ca@example.com",
        "XXXXXX0001",
    )


def test_cleaning_options_retain_successful_payments_and_free_form_dates(
    spark, data_dir
):
    options = CleaningOptions(
        success_first=True, free_form_dates=True, category_aliases={"misc": "Sundries"}
    )
    categories = dict(
        collect_rows(
            clean_sales(read_inputs(spark, data_dir), options), "row_no", "category"
        )
    )
    assert sorted(categories) == [1, 3, 5, 6, 7, 8, 9, 13]
    assert categories[5] == "Sundries"


def test_free_form_dates_round_trip(spark, tmp_path):
    rng = random.Random(11)
    status_by_format = {
        "%Y-%m-%d %H:%M": "listed",
        "%m/%d/%y %I:%M %p": "recovered",
        "%m.%d.%Y %H:%M": "recovered",
        "%A %B %d %Y %H:%M": "recovered",
        " %a, %d %b '%y at %I:%M%p\t": "recovered",
    }
    timestamps = [
        datetime(1970, 1, 1) + timedelta(minutes=rng.randrange(50_000_000))
        for _ in range(300)
    ]
    expected = [
        (ts.strftime(fmt), ts, status)
        for ts in timestamps
        for fmt, status in status_by_format.items()
    ]
    expected += [
        ("TBD", None, "unreadable"),
        ("31.02.2024", None, "unreadable"),
        (None, None, "missing"),
    ]
    input_dir = write_data_dir(
        tmp_path, retail_data1=[sale(transaction_date=text) for text, _, _ in expected]
    )
    actual = collect_rows(
        queries.parse_free_form_dates(spark, input_dir),
        "raw_date",
        "transaction_date",
        "reading",
    )
    assert_same_rows(actual, expected)


def test_deduplication_is_idempotent_and_unaffected_by_row_order_or_exact_duplicates(
    spark, odd_dir
):
    sales_df = read_sales(spark, odd_dir)
    multi_pass_df = dedup_by_status(
        dedup_by_status(dedup_exact(sales_df.repartition(5)).select(*sales_df.columns))
    )
    assert_same_rows(
        collect_rows(multi_pass_df, "source", "row_no"),
        collect_rows(dedup_by_status(sales_df), "source", "row_no"),
    )


def test_combine_feeds_unions_by_name_and_coerces_types(spark, caplog):
    feeds = {
        "web": spark.createDataFrame(
            [("7.0", "n.a.", "Goa")],
            "` Transaction ID` string, Price string, City string",
        ),
        "till": spark.createDataFrame(
            [(9876543210.0, Decimal("2.50"), 8, date(2024, 1, 15), 0.25, "north")],
            "phone double, price decimal(5, 2), transaction_id int, transaction_date date,"
            " discount double, `a.b` string",
        ),
        "app": spark.createDataFrame(
            [(9.5, float("nan"), 45306)],
            "transaction_id double, price float, transaction_date int",
        ),
    }
    columns = [
        "feed_no",
        "source",
        "transaction_id",
        "price",
        "city",
        "phone",
        "transaction_date",
        "discount",
        "`a.b`",
    ]
    assert sorted(collect_rows(combine_feeds(feeds), *columns)) == [
        (1, "web", 7, None, "Goa", None, None, None, None),
        (2, "till", 8, 2.5, None, "9876543210", "2024-01-15", "0.25", "north"),
        (3, "app", None, None, None, None, "45306", None, None),
    ]
    assert "web lacks the columns category, " in caplog.text


def test_rejects_duplicate_normalized_column_names(spark):
    with pytest.raises(ValueError, match="unit_price"):
        combine_feeds(
            {"web": spark.createDataFrame([(1, 2)], "`Unit Price` int, unit_price int")}
        )


def test_fact_table_preserves_string_ids_and_extra_columns(spark):
    feed_df = spark.createDataFrame(
        [
            sale("TXN-1", customer_id="C1", product_id="P10"),
            sale("TXN-2", customer_id="C1", product_id="P11"),
        ]
    )
    inputs = RawInputs.of(
        {"web": feed_df.withColumn("Till", F.lit(4))},
        spark.createDataFrame([make_product("P10", "Pro")]),
        text_ids=True,
    )
    actual = collect_rows(clean_sales(inputs), "transaction_id", "product_name", "till")
    assert sorted(actual) == [("TXN-1", "Pro", 4), ("TXN-2", "Laptop", 4)]
