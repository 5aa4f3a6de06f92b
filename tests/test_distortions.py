"""Tests for distortions caused by the cleaning rules, using synthetic rows with corrupted dates and discounts."""

from datetime import date, datetime

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import sale, write_data_dir
from tillbook.quality import queries


def test_dates_are_flagged_as_swapped_only_if_day_first_fits_load_time(spark, tmp_path):
    april_load_time = datetime(2024, 4, 4, 2)
    march_load_time = datetime(2024, 3, 5, 2)
    deliveries = [
        (" 03/04/2024 9:30", april_load_time),
        ("03/04/2024", march_load_time),
        ("03/04/2024", datetime(2024, 9, 1)),
        ("2024-03-04", april_load_time),
        ("4 Mar 2024", april_load_time),
        ("04-04-2024", april_load_time),
        ("13/03/2024", april_load_time),
    ]
    rows = [
        sale(n, transaction_date=text, loaded_at=loaded_at)
        for n, (text, loaded_at) in enumerate(deliveries)
    ]
    swapped_df = queries.swapped_dates(
        spark, write_data_dir(tmp_path, retail_data1=rows)
    )
    assert collect_rows(swapped_df, "row_no", "raw_date", "likely_day") == [
        (1, "03/04/2024 9:30", date(2024, 4, 3))
    ]


def test_misparsed_discounts_report_likely_rate_and_revenue(spark, tmp_path):
    raw_discounts = [
        "15",
        " 15",
        "10%",
        "0,2",
        "-0.2",
        "250",
        "none",
        "0.1",
        "1",
        "",
        None,
    ]
    rows = [sale(n, discount=text) for n, text in enumerate(raw_discounts)]
    assert_same_rows(
        queries.misread_discounts(
            spark, write_data_dir(tmp_path, retail_data1=rows)
        ).collect(),
        [
            ("15", 1.0, 2, 0.0, 0.15, 170.0),
            ("10%", 0.0, 1, 100.0, 0.1, 90.0),
            ("0,2", 0.0, 1, 100.0, 0.2, 80.0),
            ("-0.2", 0.0, 1, 100.0, None, None),
            ("250", 1.0, 1, 0.0, None, None),
            ("none", 0.0, 1, 100.0, None, None),
        ],
    )


def test_dropped_revenue_deduplicates_sales_and_sums_only_valid_amounts(
    spark, tmp_path
):
    failed_sale = sale(1, payment_status="Failed", discount="0.5")
    rows = [
        failed_sale,
        failed_sale,
        sale(2, payment_status=None, price=None),
        sale(3, quantity=-1.0),
        sale(4),
    ]
    assert_same_rows(
        queries.dropped_revenue(
            spark, write_data_dir(tmp_path, retail_data2=rows)
        ).collect(),
        [
            ("retail_data2", "failed_payment", 2, 1, 50.0),
            ("retail_data2", "invalid_quantity", 1, 0, 0.0),
        ],
    )


def test_excess_revenue_keeps_precision_when_first_record_has_extreme_price(
    spark, tmp_path
):
    rows = [
        sale(1, price=float("inf")),
        sale(2, price=1e30),
        *(sale(n, transaction_date="01/15/2024") for n in (1, 2)),
    ]
    double_counted_df = queries.double_counted_sales(
        spark, write_data_dir(tmp_path, retail_data1=rows)
    )
    assert collect_rows(double_counted_df, "excess_revenue") == [(100,), (100,)]
