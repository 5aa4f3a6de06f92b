"""Tests for erasing lapsed customers' PII from a stored fact table. All names and contact details are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import collect_rows
from tests.support.tables import sale, write_data_dir
from tillbook.cleaning.fact import read_fact
from tillbook.cli import main
from tillbook.operators.staging import stage
from tillbook.plans.erasure import ErasableFact, erase_lapsed

CUTOFF = date(2024, 1, 1)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    sales = [
        sale(1, customer_id=1, customer_name="Lapsed", transaction_date="2023-12-31"),
        sale(2, customer_id=2, customer_name="Loyal", transaction_date="2023-02-01"),
        sale(3, customer_id=2, customer_name="Loyal", transaction_date="2024-01-01"),
        sale(
            4,
            customer_id=None,
            customer_name="Old guest",
            transaction_date="2023-06-01",
        ),
        sale(
            5,
            customer_id=None,
            customer_name="New guest",
            transaction_date="2024-06-01",
        ),
    ]
    return write_data_dir(tmp_path_factory.mktemp("buyers"), retail_data1=sales)


@pytest.fixture(scope="module")
def fact(spark, data_dir):
    return stage(read_fact(spark, data_dir))


@pytest.fixture
def stored(spark, fact, tmp_path):
    table = ErasableFact(spark, str(tmp_path))
    table.replace(fact)
    return table


def read_stored_customer_names(directory):
    return {
        row["customer_name"]
        for path in directory.rglob("*.parquet")
        for row in pq.read_table(path).to_pylist()
    }


def test_erasure_removes_pii_from_all_files_and_preserves_sales(
    stored, tmp_path, as_if_large
):
    assert erase_lapsed(stored, CUTOFF) == []
    assert read_stored_customer_names(tmp_path) == {None, "Loyal", "New guest"}
    erased_rows = collect_rows(
        stored.read().where("erased"), "transaction_id", "customer_id", "email", "phone"
    )
    assert sorted(erased_rows) == [(n, None, "***", "XXXXXXXXXX") for n in (1, 4)]
    assert collect_rows(stored.read(), "revenue") == [(100.0,)] * 5


def test_rerun_is_noop_and_later_cutoff_erases_more(stored, tmp_path):
    erase_lapsed(stored, CUTOFF)
    paths_before_rerun = set(tmp_path.rglob("*"))
    erase_lapsed(stored, CUTOFF)
    assert set(tmp_path.rglob("*")) == paths_before_rerun
    erase_lapsed(stored, date(2024, 1, 2))
    assert collect_rows(stored.read().where("NOT erased"), "transaction_id") == [(5,)]


def test_failed_write_preserves_fact_table_and_is_cleaned_up_by_next_write(
    stored, fact, tmp_path
):
    with pytest.raises(PySparkException):
        stored.replace(
            fact.withColumn("city", F.raise_error(F.lit("stopped")).cast("string"))
        )
    assert stored.read().count() == 5 and len(stored.superseded_folders()) == 1
    assert erase_lapsed(stored, CUTOFF) == []


def test_cli_reports_version_from_previous_run_without_deleting_it(
    spark, data_dir, tmp_path
):
    main(["store-fact", "--data", data_dir, "--output", str(tmp_path)])
    (previous_version_dir,) = tmp_path.glob("*/versions/*")
    with pytest.raises(SystemExit, match=previous_version_dir.name):
        main(
            ["erase-lapsed", "--output", str(tmp_path), "--cutoff", CUTOFF.isoformat()]
        )
    assert "Lapsed" in read_stored_customer_names(previous_version_dir)
    assert ErasableFact(spark, str(tmp_path)).read().where("erased").count() == 2
