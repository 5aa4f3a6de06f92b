"""The batch job: clean the feeds, then publish the fact table and the ten KPI tables as CSV."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.cleaning import audit
from tillbook.cleaning.fact import (
    DEFAULT_OPTIONS,
    CleaningOptions,
    assess_sales,
    filter_valid_sales,
)
from tillbook.concurrency import run_jobs_concurrently
from tillbook.functions.money import sum_or_zero
from tillbook.operators.ordered import count_before, with_window_measures
from tillbook.operators.staging import scratch_scope, stage
from tillbook.reporting.kpis import KPI_INPUT_COLUMNS, KPI_TABLES, build_kpi_tables
from tillbook.schema import LINEAGE_COLUMNS
from tillbook.sources.csv_feeds import CSV_SOURCE, ingest_csv
from tillbook.sources.feeds import RawInputs, get_data_columns
from tillbook.sources.workbooks import load_workbooks, build_workbook_inputs
from tillbook.storage.csv_exports import (
    CSV_DIALECT,
    DASHBOARD_FOLDER,
    ExportFolder,
    ExportRun,
)

log = logging.getLogger(__name__)

FACT_OUTPUT = "retail_cleaned"
_CLEANING = "cleaning"


def run_batch(
    inputs: RawInputs,
    output_folder: str,
    options: CleaningOptions = DEFAULT_OPTIONS,
    run_id: str | None = None,
) -> dict[str, int]:
    """Atomically publish all eleven outputs, replacing the previous ones, and return the quality audit metrics.

    Readers see the previous run until the last output is written. Restarting an interrupted run with its ``run_id``
    writes only the missing outputs, from the same cleaned rows. Rerunning a completed run is a no-op.
    """
    spark = inputs.sales.sparkSession
    run = ExportFolder(spark, output_folder).run(run_id)
    assessed, input_counts = materialise_assessed_sales(run, inputs, options)
    metrics, _ = run_jobs_concurrently(
        spark,
        lambda: run.keep(
            "audit",
            audit.aggregate_audit_metrics(
                input_counts, audit.compute_metric_contributions(assessed)
            ),
        ),
        lambda: run.write(build_batch_outputs(assessed)),
    )
    run.publish()
    counts = dict(sorted(metrics.collect()))
    log.info(
        "Published run %s: %s",
        run.run_id,
        ", ".join(f"{metric}={value}" for metric, value in counts.items()),
    )
    return counts


def run_workbook_batch(
    deliveries: DataFrame,
    output_folder: str,
    options: CleaningOptions = DEFAULT_OPTIONS,
    run_id: str | None = None,
    extra_columns: Sequence[str] = (),
    text_ids: bool = False,
) -> dict[str, int]:
    """Run :func:`run_batch` on delivered workbooks.

    Unusable files and sheets are skipped with a warning and listed in the run's ``sheet_report`` table.
    """
    run = ExportFolder(deliveries.sparkSession, output_folder).run(run_id)
    with scratch_scope():
        inputs = build_workbook_inputs(
            load_workbooks(deliveries, run.keep), extra_columns, text_ids
        )
        return run_batch(inputs, output_folder, options, run.run_id)


def run_csv_batch(
    deliveries: DataFrame,
    master: DataFrame,
    output_folder: str,
    quarantine_folder: str,
    options: CleaningOptions = DEFAULT_OPTIONS,
    run_id: str | None = None,
    text_ids: bool = False,
    extra_columns: Sequence[str] = (),
) -> dict[str, int]:
    """Run :func:`run_batch` on CSV deliveries, which do not include a product master.

    Malformed records are quarantined with their PII unmasked, so keep that folder separate from the outputs.
    """
    with scratch_scope():
        feeds = {
            CSV_SOURCE: stage(
                ingest_csv(deliveries, quarantine_folder, text_ids, extra_columns)
            )
        }
        return run_batch(
            RawInputs.of(feeds, master, text_ids), output_folder, options, run_id
        )


def materialise_assessed_sales(
    run: ExportRun, inputs: RawInputs, options: CleaningOptions = DEFAULT_OPTIONS
) -> tuple[DataFrame, DataFrame]:
    """Checkpoint the run's cleaned, masked sales as Parquet, and return them with the input counts for the audit.

    Each output reads only the columns it needs. Both tables are committed together, so the audit never mixes results
    from different inputs.
    """

    def build_tables() -> dict[str, DataFrame]:
        assessed = assess_sales(inputs, options, count_variants=True).drop(
            *LINEAGE_COLUMNS
        )
        return {"assessed_sales": assessed, "input_counts": audit.input_terms(inputs)}

    with scratch_scope():
        checkpoint = run.keep_together(_CLEANING, build_tables)
    return checkpoint["assessed_sales"], checkpoint["input_counts"]


def refresh_dashboard(exports: ExportFolder) -> None:
    """Publish the outputs of the latest complete run to ``dashboard/<output>.csv``, a stable path for BI tools."""
    run = exports.run_of(FACT_OUTPUT)
    exports.show_on_dashboard(
        run, build_batch_outputs(run.kept_together(_CLEANING)["assessed_sales"])
    )


def build_batch_outputs(assessed: DataFrame) -> dict[str, DataFrame]:
    """Build the fact table and the ten KPI tables, keyed by output name."""
    fact = filter_valid_sales(assessed)
    return {FACT_OUTPUT: fact.select(*get_data_columns(fact)), **build_kpi_tables(fact)}


def export_cleaned(fact: DataFrame, exports: ExportFolder) -> None:
    """Publish only the fact table, without its provenance columns."""
    exports.publish({FACT_OUTPUT: fact.select(*get_data_columns(fact))})


def export_kpis(fact: DataFrame, exports: ExportFolder) -> None:
    """Publish only the summary and the nine grouped KPI tables, each in its own sort order."""
    with scratch_scope():
        exports.publish(build_kpi_tables(stage(fact.select(*KPI_INPUT_COLUMNS))))


def control_totals(exports: ExportFolder) -> DataFrame:
    """Return the header, row count and total revenue of each published output, read back from its files."""
    return _totals(exports.read())


def dashboard_totals(exports: ExportFolder) -> DataFrame:
    """Compute :func:`control_totals` by reading each output's fixed ``location`` with a plain CSV reader."""
    reader = exports.folder.spark.read.options(**CSV_DIALECT, multiLine="true")
    folder = exports.folder / DASHBOARD_FOLDER
    totals = _totals(
        {
            name: reader.csv((folder / f"{name}.csv").path)
            for name in (FACT_OUTPUT, *KPI_TABLES)
        }
    )
    return totals.selectExpr(
        "output_name",
        "output_name || '.csv' AS location",
        "header",
        "row_count",
        "revenue",
    )


def _totals(outputs: Mapping[str, DataFrame]) -> DataFrame:
    totals = (
        df.agg(
            F.lit(name).alias("output_name"),
            F.lit(",".join(df.columns)).alias("header"),
            F.count("*").alias("row_count"),
            sum_or_zero(
                KPI_TABLES[name].revenue_column if name in KPI_TABLES else "revenue"
            ).alias("revenue"),
        )
        for name, df in outputs.items()
    )
    return reduce(DataFrame.union, totals)


def read_published_kpi_records(exports: ExportFolder) -> DataFrame:
    """Return each published KPI record's row number in file order, a label built from its keys, and its revenue."""
    records = (
        table.select(
            F.lit(name).alias("output_name"),
            F.input_file_name().alias("file"),
            # Each file is read sequentially by a single task, so these IDs preserve row order within a file.
            F.monotonically_increasing_id().alias("read_order"),
            F.concat_ws(
                "|", *(F.concat_ws("", key) for key in KPI_TABLES[name].keys)
            ).alias("label"),
            F.col(KPI_TABLES[name].revenue_column).alias("revenue"),
        )
        for name, table in exports.read().items()
        if name in KPI_TABLES
    )
    all_records = reduce(DataFrame.union, records)
    numbered = with_window_measures(
        all_records, ["output_name"], ["file", "read_order"], earlier=count_before()
    )
    return numbered.select(
        "output_name", (F.col("earlier") + 1).alias("record_no"), "label", "revenue"
    )
