"""Entry points for running the write jobs on a data folder. Each writes to a scratch folder and reads the result back."""

from collections.abc import Sequence
from datetime import date
from itertools import islice, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.cleaning.audit import quality_audit
from tillbook.cleaning.fact import assess_sales, read_fact
from tillbook.cleaning.master import product_lookup
from tillbook.functions.dates import start_of_day
from tillbook.operators.staging import create_scratch_folder, stage
from tillbook.plans import (
    batch_run,
    erasure,
    fact_ledger,
    monthly_kpi,
    product_dimension,
    star_schema,
)
from tillbook.schema import (
    DERIVED_COLUMNS,
    FEED_NAMES,
    PRODUCT_COLUMNS,
    ROW_ID,
    SALE_COLUMNS,
)
from tillbook.sources.tables import (
    read_csv_files,
    read_inputs,
    read_master,
    read_workbooks,
)
from tillbook.sources.workbooks import load_workbooks, build_workbook_inputs
from tillbook.storage.csv_exports import ExportFolder
from tillbook.storage.table_store import TableStore

LOAD_BOUNDARIES = (date(2023, 12, 1), date(2024, 6, 1), date(2024, 12, 1))
DIMENSION_BUILT_ON = date(2024, 1, 1)
LAST_PUBLISHED_ON = date(2025, 1, 1)
LAPSED_BEFORE = date(2024, 1, 1)
FAULTY_DELIVERIES = (FEED_NAMES[0], date(2024, 11, 1), date(2024, 12, 1))


def retail_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the stored feeds, and return the control totals of its eleven CSV outputs."""
    folder = create_scratch_folder(spark, "exports")
    batch_run.run_batch(read_inputs(spark, data_dir), folder)
    return batch_run.control_totals(ExportFolder(spark, folder))


def workbook_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on all workbooks, and return the control totals of its eleven CSV outputs."""
    folder = create_scratch_folder(spark, "exports")
    batch_run.run_workbook_batch(read_workbooks(spark, data_dir), folder)
    return batch_run.control_totals(ExportFolder(spark, folder))


def csv_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on all CSV deliveries and the stored product master, and return the control totals."""
    folder = create_scratch_folder(spark, "exports")
    quarantine = create_scratch_folder(spark, "quarantine")
    batch_run.run_csv_batch(
        read_csv_files(spark, data_dir),
        read_master(spark, data_dir),
        folder,
        quarantine,
    )
    return batch_run.control_totals(ExportFolder(spark, folder))


def workbook_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the cleaning on all workbooks, and count the rows that each stage would load, drop or repair."""
    report_store = TableStore(spark, create_scratch_folder(spark, "reports"))
    inputs = build_workbook_inputs(
        load_workbooks(read_workbooks(spark, data_dir), report_store.replace)
    )
    return quality_audit(inputs, assess_sales(inputs))


def export_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned fact table as CSV, and read it back."""
    exports = ExportFolder(spark, create_scratch_folder(spark, "exports"))
    batch_run.export_cleaned(read_fact(spark, data_dir), exports)
    return exports.read()[batch_run.FACT_OUTPUT]


def export_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten KPI tables as sorted CSV, and read their records back."""
    exports = ExportFolder(spark, create_scratch_folder(spark, "exports"))
    batch_run.export_kpis(read_fact(spark, data_dir), exports)
    return batch_run.read_published_kpi_records(exports)


def batch_run_restart(
    spark: SparkSession,
    data_dir: str,
    published_on: date = LAST_PUBLISHED_ON,
    stop_after: int = 5,
) -> DataFrame:
    """Simulate an interrupted run, and return the control totals visible to readers before and after its restart."""
    inputs = read_inputs(spark, data_dir)
    folder = create_scratch_folder(spark, "exports")
    exports = ExportFolder(spark, folder)

    def read_published_totals(phase: str) -> DataFrame:
        totals = batch_run.control_totals(exports)
        return totals.select(
            F.lit(phase).alias("moment"), "output_name", "row_count", "revenue"
        )

    batch_run.run_batch(inputs.where(_loaded_before(published_on)), folder)
    interrupted_run = exports.run()
    assessed, _ = batch_run.materialise_assessed_sales(interrupted_run, inputs)
    interrupted_run.write(
        dict(islice(batch_run.build_batch_outputs(assessed).items(), stop_after))
    )
    after_stop = read_published_totals("after_stop")
    batch_run.run_batch(inputs, folder, run_id=interrupted_run.run_id)
    return after_stop.union(read_published_totals("after_restart"))


def publish_dashboard_source(
    spark: SparkSession, data_dir: str, published_on: date = LAST_PUBLISHED_ON
) -> DataFrame:
    """Publish all rows, then the year-end snapshot, to the fixed dashboard paths. Return each run's control totals."""
    inputs = read_inputs(spark, data_dir)
    folder = create_scratch_folder(spark, "exports")
    exports = ExportFolder(spark, folder)
    run_totals = []
    for run_no, run_inputs in enumerate(
        (inputs, inputs.where(_loaded_before(published_on))), 1
    ):
        batch_run.run_batch(run_inputs, folder)
        batch_run.refresh_dashboard(exports)
        run_totals.append(
            stage(
                batch_run.dashboard_totals(exports).select(
                    F.lit(run_no).alias("run_no"), "*"
                )
            )
        )
    return DataFrame.union(*run_totals)


def incremental_fact_merge(
    spark: SparkSession, data_dir: str, boundaries: Sequence[date] = LOAD_BOUNDARIES
) -> DataFrame:
    """Merge the feeds into a stored fact table in loads split by delivery date, and return its change log."""
    inputs = read_inputs(spark, data_dir)
    store = TableStore(spark, create_scratch_folder(spark, "fact"))
    products = stage(product_lookup(inputs.master))
    cutoff_filters = [F.lit(False), *map(_loaded_before, boundaries), F.lit(True)]
    for load_no, (before_start, before_end) in enumerate(pairwise(cutoff_filters), 1):
        fact_ledger.merge_load(
            store, load_no, inputs.sales.where(before_end & ~before_start), products
        )
    changes = fact_ledger.read_change_log(store)
    return changes.select(
        F.col("load_no").cast("int"), *ROW_ID, "change", "transaction_id", "revenue"
    )


def withdraw_deliveries(
    spark: SparkSession,
    data_dir: str,
    deliveries: fact_ledger.Deliveries = FAULTY_DELIVERIES,
) -> DataFrame:
    """Withdraw a month of one source's deliveries, and return the sales labelled as kept, withdrawn or restored."""
    inputs = read_inputs(spark, data_dir)
    store = TableStore(spark, create_scratch_folder(spark, "fact"))
    products = stage(product_lookup(inputs.master))
    fact_ledger.merge_load(store, 1, inputs.sales, products)
    fact_ledger.withdraw_deliveries(store, deliveries, inputs.sales, products)
    columns = (*ROW_ID, "transaction_id", "transaction_date", "revenue")
    current = fact_ledger.FACT_LEDGER.current(store.snapshot()).where("valid")
    remaining = current.selectExpr(
        *columns, "if(load_no IS NULL, 'restored', 'kept') AS outcome"
    )
    return remaining.union(
        fact_ledger.read_change_log(store)
        .where("change = 'delete'")
        .selectExpr(*columns, "'withdrawn'")
    )


def erase_lapsed_customers(
    spark: SparkSession, data_dir: str, cutoff: date = LAPSED_BEFORE
) -> DataFrame:
    """Write the fact table, erase the PII of lapsed customers, and read it back."""
    fact_table = erasure.ErasableFact(spark, create_scratch_folder(spark, "fact"))
    fact_table.replace(read_fact(spark, data_dir))
    erasure.erase_lapsed(fact_table, cutoff)
    return fact_table.read().select(*ROW_ID, *SALE_COLUMNS, *DERIVED_COLUMNS, "erased")


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a star schema with customer, product and calendar dimensions, and return the denormalised sales."""
    store = TableStore(spark, create_scratch_folder(spark, "star"))
    star_schema.publish_star_schema(store, read_fact(spark, data_dir))
    sales = star_schema.read_denormalised_sales(store.snapshot())
    return sales.select(
        *ROW_ID, *star_schema.DIMENSIONS.values(), *SALE_COLUMNS, *DERIVED_COLUMNS
    )


def product_master_upsert(
    spark: SparkSession, data_dir: str, built_on: date = DIMENSION_BUILT_ON
) -> DataFrame:
    """Upsert later master rows into a stored product dimension, and return it with each product's ``action``."""
    master = read_master(spark, data_dir)
    store = TableStore(spark, create_scratch_folder(spark, "dimension"))
    product_dimension.upsert_products(store, master.where(_loaded_before(built_on)))
    actions = product_dimension.upsert_products(
        store, master.where(~_loaded_before(built_on))
    )
    dimension = product_dimension.read_current_products(store).join(
        actions, "product_id", "left"
    )
    return dimension.select(
        *PRODUCT_COLUMNS, F.coalesce("action", F.lit("unchanged")).alias("action")
    )


def monthly_restatement(
    spark: SparkSession, data_dir: str, published_on: date = LAST_PUBLISHED_ON
) -> DataFrame:
    """Refresh a stored monthly KPI with later deliveries, and show how they restate the published months."""
    inputs = read_inputs(spark, data_dir)
    store = TableStore(spark, create_scratch_folder(spark, "monthly"))
    monthly_kpi.publish_monthly_kpi(store, inputs.where(_loaded_before(published_on)))
    return monthly_kpi.refresh_monthly_kpi(
        store, inputs, is_new=~_loaded_before(published_on)
    )


def _loaded_before(day: date) -> Column:
    return F.col("loaded_at") < start_of_day(day)
