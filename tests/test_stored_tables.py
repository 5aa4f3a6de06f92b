"""Tests for stored tables across incremental loads, replays and interruptions. All rows are synthetic."""

from calendar import isleap
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, run_sql_definition, collect_rows
from tests.support.tables import make_product, sale, write_data_dir
from tillbook.cleaning.fact import DEFAULT_OPTIONS
from tillbook.cleaning.master import product_lookup
from tillbook.cli import main
from tillbook.functions.dates import start_of_day
from tillbook.plans import fact_ledger, monthly_kpi, star_schema
from tillbook.plans.monthly_kpi import (
    MONTHLY_TABLE,
    SALES_LEDGER,
    publish_monthly_kpi,
    refresh_monthly_kpi,
)
from tillbook.plans.product_dimension import (
    DIMENSION_TABLE,
    read_current_products,
    upsert_products,
)
from tillbook.plans.running_totals import merge_changes, read_totals
from tillbook.schema import FACT_COLUMNS
from tillbook.sources.feeds import combine_feeds
from tillbook.sources.tables import read_inputs, read_master
from tillbook.storage.keyed_table import KeyedTable
from tillbook.storage.table_store import TableStore


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_fact_is_consistent_after_interruption_replay_and_compaction(
    spark, configure, tmp_path, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    first = [
        sale(1),
        sale(2, payment_status="failed"),
        sale(3),
        sale(4, transaction_date="2023-05-05"),
    ]
    second = [
        sale(1, payment_status="failed"),
        sale(2),
        sale(3, payment_status="successful", price=7.0),
    ]
    inputs = read_inputs(
        spark, write_data_dir(tmp_path / "in", retail_data1=first, retail_data2=second)
    )
    products = product_lookup(inputs.master)
    folder = str(tmp_path / "fact")
    first_load, second_load = (
        inputs.sales.where(F.col("feed_no") == feed_no) for feed_no in (1, 2)
    )

    def collect_fact():
        return sorted(
            collect_rows(
                fact_ledger.read_current_fact(TableStore(spark, folder)),
                "transaction_id",
                "revenue",
            )
        )

    fact_ledger.merge_load(TableStore(spark, folder), 1, first_load, products)
    with pytest.raises(InterruptedError), TableStore(spark, folder).update(2) as update:
        fact_ledger.apply_load(update, 2, second_load, products)
        raise InterruptedError
    assert collect_fact() == [(1, 100), (3, 100), (4, 100)]

    store = TableStore(spark, folder)
    for load_no, sales in ((2, second_load), (2, second_load), (3, inputs.sales)):
        fact_ledger.merge_load(store, load_no, sales, products)
    before_compaction = collect_fact()
    changes = fact_ledger.read_change_log(store).collect()
    fact_ledger.compact_ledger(store, max_folders=1)
    assert collect_fact() == before_compaction == [(3, 7), (4, 100)]
    assert_same_rows(fact_ledger.read_change_log(store).collect(), changes)
    assert (
        store.read(fact_ledger.LEDGER_TABLE).count() == 4
        and store.read(fact_ledger.DELETED_TABLE).isEmpty()
    )
    later_changes = fact_ledger.read_change_log(store).where("load_no > 1")
    assert sorted(
        collect_rows(later_changes, "load_no", "change", "transaction_id")
    ) == [
        (2, "delete", 1),
        (2, "delete", 3),
        (2, "insert", 3),
    ]
    folders_by_month = store.snapshot().segments(fact_ledger.LEDGER_TABLE)
    assert {month: len(folders) for month, folders in folders_by_month.items()} == {
        202305: 1,
        202401: 1,
    }
    assert store.has_load(3)


def test_merges_out_of_order_loads_with_overlapping_row_numbers(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "fact"))
    loads = {
        1: [sale(1), sale(4)],
        3: [sale(3), sale(1, payment_status="failed")],
        2: [sale(2), sale(3)],
    }
    for load_no, rows in loads.items():
        unnumbered = [{**row, "row_no": None} for row in rows]
        inputs = read_inputs(
            spark, write_data_dir(tmp_path / str(load_no), retail_data1=unnumbered)
        )
        assert fact_ledger.merge_load(
            store, load_no, inputs.sales, product_lookup(inputs.master)
        )
    assert sorted(
        collect_rows(fact_ledger.read_current_fact(store), "transaction_id")
    ) == [(2,), (3,), (4,)]


def test_ledger_lookup_prunes_by_date_and_returns_only_matching_sales(
    spark, tmp_path, configure
):
    day = "CASE WHEN id < 250000 THEN '2024-01-15' WHEN id < 250010 THEN '2024-01-16' ELSE '2024-02-01' END"
    feed = spark.range(250_020).selectExpr(
        "id transaction_id", f"{day} transaction_date", "'failed' payment_status"
    )
    sales = combine_feeds({"till": feed})
    store = TableStore(spark, str(tmp_path))
    with store.update() as update:
        SALES_LEDGER.enter(
            update,
            1,
            sales,
            partial(monthly_kpi._assess_sales, options=DEFAULT_OPTIONS),
            DEFAULT_OPTIONS,
        )

    def find_matching_entries(condition):
        return SALES_LEDGER.rivals(
            store.snapshot(), sales.where(condition), DEFAULT_OPTIONS
        )

    assert (
        find_matching_entries(
            "transaction_id % 2 = 0 AND transaction_id < 250000"
        ).count()
        == 125_000
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    matches = find_matching_entries("transaction_id = 250001")
    assert len(matches.collect()) == 1 and not any(
        "202402" in file for file in matches.inputFiles()
    )
    scan = matches._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 25_000


def test_withdrawals_restore_superseded_sales_and_persist_across_loads(spark, tmp_path):
    def make_sale_loaded_on(day, *args, **overrides):
        return sale(*args, loaded_at=datetime(2024, 2, day), **overrides)

    rows = [
        make_sale_loaded_on(1, 1),
        make_sale_loaded_on(2, 1, payment_status="failed"),
        make_sale_loaded_on(3, 1, payment_status="pending"),
        make_sale_loaded_on(2, 2),
        make_sale_loaded_on(4, 3),
    ]
    data_dir = write_data_dir(tmp_path / "in", retail_data1=rows)
    folder = str(tmp_path / "fact")
    store = TableStore(spark, folder)
    path_args = ["--data", data_dir, "--output", folder]

    def withdraw_day(day):
        main(
            [
                "withdraw",
                *path_args,
                "--source",
                "retail_data1",
                "--period",
                f"2024-02-0{day}",
                f"2024-02-0{day + 1}",
            ]
        )
        return sorted(
            collect_rows(fact_ledger.read_current_fact(store), "transaction_id")
        )

    main(["merge-load", *path_args, "--load-no", "1"])
    assert withdraw_day(2) == [(3,)]
    assert withdraw_day(3) == [(1,), (3,)]
    main(["merge-load", *path_args, "--load-no", "2"])
    last_written = store.snapshot().written_in(fact_ledger.LEDGER_TABLE)
    assert (
        withdraw_day(2) == [(1,), (3,)]
        and store.snapshot().written_in(fact_ledger.LEDGER_TABLE) == last_written
    )


def test_merge_changes_does_not_rewrite_unchanged_totals(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    totals = KeyedTable("totals", "changes", ["id"])
    with store.update() as update:
        merge_changes(
            update,
            totals,
            spark.range(50_000).selectExpr("id", "id / 7 revenue", "'insert' change"),
        )
    changes = spark.createDataFrame(
        [(7, 0.5, "insert"), (14, 2.0, "delete")],
        "id long, revenue double, change string",
    )
    with store.update() as update:
        merge_changes(update, totals, changes)
    assert (
        store.snapshot().written_in("totals") == 1
        and store.read("changes").count() == 2
    )
    merged = read_totals(store.snapshot(), totals).where("id IN (7, 14, 21)")
    assert sorted(collect_rows(merged)) == [(7, 2, 1.5), (21, 1, 3)]


def test_star_schema_returns_all_sales_with_latest_customer_details(
    spark, odd_dir, tmp_path
):
    latest = "last_value({0}) OVER (PARTITION BY customer_id ORDER BY transaction_date, source, row_no ROWS BETWEEN"
    latest = (
        f"if(customer_id IS NULL, NULL, {latest} CURRENT ROW AND UNBOUNDED FOLLOWING))"
    )
    columns = (
        latest.format(name) if name in ("customer_name", "email", "phone") else name
        for name in FACT_COLUMNS
    )
    expected = (
        run_sql_definition(odd_dir, "retail_cleaned")
        .project(", ".join(columns))
        .fetchall()
    )
    main(["build-model", "--data", odd_dir, "--output", str(tmp_path)])
    with TableStore(spark, str(tmp_path)).update() as tables:
        assert_same_rows(
            collect_rows(star_schema.read_denormalised_sales(tables), *FACT_COLUMNS),
            expected,
        )
        years = {row[FACT_COLUMNS.index("year")] for row in expected}
        assert tables.read("dim_calendar").count() == sum(
            365 + isleap(year) for year in years
        )
        tables.append("dim_product", tables.read("dim_product").limit(1))
        tables.replace("dim_customer", tables.read("dim_customer").dropna())
        assert star_schema.find_invalid_dimensions(tables) == [
            "dim_customer",
            "dim_product",
        ]


@pytest.mark.parametrize("max_share", [0, 100], ids=["folded", "kept_apart"])
def test_product_upsert_is_idempotent_and_handles_out_of_order_rows(
    spark, tmp_path, max_share
):
    rows = [
        make_product(1, price=1.0),
        make_product(1, price=2.0),
        make_product(2),
        make_product(3),
        make_product(2, price=None),
        make_product(3),
        make_product(4),
    ]
    master = read_master(spark, write_data_dir(tmp_path / "in", product_details=rows))
    store = TableStore(spark, str(tmp_path / "dimension"))
    in_first_batch = F.col("row_no").between(2, 4)
    upsert_products(store, master.where(in_first_batch), max_share)
    initial_files = store.read(DIMENSION_TABLE).inputFiles()
    actions = upsert_products(store, master.where(~in_first_batch), max_share)
    assert dict(actions.collect()) == {2: "updated", 3: "unchanged", 4: "inserted"}
    assert (store.read(DIMENSION_TABLE).inputFiles() == initial_files) == bool(
        max_share
    )

    files = sorted(read_current_products(store).inputFiles())
    assert upsert_products(store, master, max_share).isEmpty()
    assert sorted(read_current_products(store).inputFiles()) == files
    assert sorted(
        collect_rows(read_current_products(store), "product_id", "price")
    ) == [(1, 2), (2, None), (3, 110), (4, 110)]

    price_updates = [
        make_product(4, price=9.0, row_no=8),
        make_product(1, price=8.0, row_no=9),
    ]
    master = read_master(
        spark, write_data_dir(tmp_path / "later", product_details=price_updates)
    )
    upsert_products(store, master.where("row_no = 8"), max_share)
    upsert_products(store, master, max_share=0)
    assert sorted(collect_rows(store.read(DIMENSION_TABLE), "product_id", "price")) == [
        (1, 8),
        (2, None),
        (3, 110),
        (4, 9),
    ]
    assert len(store.superseded_folders()) == 3


def test_refresh_restates_adds_and_removes_months(spark, tmp_path):
    late_arrival = {"loaded_at": datetime(2025, 2, 1)}
    sales = [
        sale(1, transaction_date="2024-01-10"),
        sale(2, transaction_date="2024-02-10"),
        sale(2, transaction_date="2024-02-10", payment_status="failed", **late_arrival),
        sale(3, transaction_date="2024-03-10", price=None),
        sale(4, transaction_date="2024-04-10", **late_arrival),
    ]
    master = [make_product(price=5.0), make_product(price=6.0, **late_arrival)]
    inputs = read_inputs(
        spark,
        write_data_dir(tmp_path / "in", retail_data1=sales, product_details=master),
    )
    store = TableStore(spark, str(tmp_path / "kpi"))
    is_new = F.col("loaded_at") >= start_of_day(date(2025, 1, 1))
    publish_monthly_kpi(store, inputs.where(~is_new))

    report = refresh_monthly_kpi(store, inputs, is_new)
    assert dict(collect_rows(report, "month", "status")) == {
        1: "unchanged",
        2: "removed",
        3: "restated",
        4: "new",
    }
    assert dict(collect_rows(store.read(MONTHLY_TABLE), "month", "total_revenue")) == {
        1: 100,
        3: 6,
        4: 100,
    }
    segments = store.snapshot().segments(MONTHLY_TABLE)
    assert set(collect_rows(refresh_monthly_kpi(store, inputs, is_new), "status")) == {
        ("unchanged",)
    }
    assert store.snapshot().segments(MONTHLY_TABLE) == segments


def test_refresh_skips_unaffected_partitions_and_ignores_unchanged_prices(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path / "kpi"))

    def make_inputs(name, **tables):
        return read_inputs(spark, write_data_dir(tmp_path / name, **tables))

    history = [sale(1, price=None), sale(2, transaction_date="2024-02-10")]
    publish_monthly_kpi(
        store,
        make_inputs(
            "history", retail_data1=history, product_details=[make_product(price=5.0)]
        ),
    )
    # Corrupt the January partition so that any read of it fails.
    (january_file,) = (tmp_path / "kpi" / SALES_LEDGER.entries).glob(
        "*/part=202401/*.parquet"
    )
    january_file.write_bytes(b"unreadable")

    renamed_inputs = make_inputs(
        "renamed", product_details=[make_product(10, "New name", price=5.0, row_no=2)]
    )
    refresh_monthly_kpi(store, renamed_inputs, F.lit(True))
    assert store.snapshot().written_in(MONTHLY_TABLE) == 1
    late_sale = sale(3, transaction_date="2024-02-11")
    repriced_product = make_product(price=8.0, row_no=3)
    later_inputs = make_inputs(
        "later", retail_data1=[late_sale], product_details=[repriced_product]
    )
    report = refresh_monthly_kpi(store, later_inputs, F.lit(True))
    assert dict(collect_rows(report, "month", "new_revenue")) == {1: 8, 2: 200}
