"""Clean retail sales feeds into a fact table and KPI reports."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import catalog
from tillbook.cleaning.fact import CleaningOptions, clean_sales
from tillbook.cleaning.master import product_lookup
from tillbook.cleaning.rejects import quarantine
from tillbook.functions.dates import DATE_LAYOUTS, start_of_day
from tillbook.functions.labels import CATEGORY_ALIASES
from tillbook.plans import (
    batch_run,
    erasure,
    fact_ledger,
    monthly_kpi,
    product_dimension,
    star_schema,
)
from tillbook.reporting.kpis import format_kpi_cards
from tillbook.schema import FEED_NAMES, MASTER_NAME
from tillbook.session import build_session
from tillbook.sources.csv_feeds import ingest_csv
from tillbook.sources.deliveries import read_deliveries
from tillbook.sources.tables import read_inputs, read_master, read_table, table_path
from tillbook.storage.csv_exports import ExportFolder
from tillbook.storage.table_store import TableStore
from tillbook.streaming import ingest, live_fact, monitors
from tillbook.streaming.sources import stream_deliveries, stream_sales

log = logging.getLogger(__name__)

_ARGUMENTS = {
    "--data": {
        "required": True,
        "metavar": "DIR",
        "help": "folder with the raw tables, each named <table>.parquet",
    },
    "--input": {
        "required": True,
        "metavar": "PATH",
        "help": "folder or .parquet archive of delivered files",
    },
    "--output": {
        "required": True,
        "metavar": "DIR",
        "help": "folder for the results; created if missing",
    },
    "--feeds": {
        "nargs": "+",
        "default": FEED_NAMES,
        "metavar": "TABLE",
        "help": "feed tables; earlier ones win ties",
    },
    "--run-id": {"help": "name of this run; give it again to resume after a stop"},
    "--quarantine": {
        "required": True,
        "metavar": "DIR",
        "help": "folder for what is turned away",
    },
    "--extra-columns": {
        "nargs": "+",
        "default": (),
        "metavar": "NAME",
        "help": "further columns to pass through",
    },
    "--optional-columns": {
        "nargs": "+",
        "default": (),
        "metavar": "NAME",
        "help": "columns that a file may lack",
    },
    "--no-dashboard": {
        "action": "store_true",
        "help": "do not move the outputs to <output>/dashboard/",
    },
    "--source": {
        "required": True,
        "metavar": "TABLE",
        "help": "the feed whose deliveries are faulty",
    },
    "--period": {
        "required": True,
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST_DAY", "DAY_AFTER"),
    },
    "--text-ids": {
        "action": "store_true",
        "help": "keep ids as text instead of reading them as numbers",
    },
    "--success-first": {
        "action": "store_true",
        "help": "let a successful report of a sale beat all others",
    },
    "--free-form-dates": {
        "action": "store_true",
        "help": "also recover dates that are in no listed layout",
    },
    "--date-layouts": {
        "nargs": "+",
        "default": DATE_LAYOUTS,
        "metavar": "LAYOUT",
        "help": "e.g. d/M/yyyy; first wins",
    },
    "--category-alias": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("SPELLING", "CATEGORY"),
        "help": "a further spelling of a category; may be repeated",
    },
    "--load-no": {
        "required": True,
        "type": int,
        "help": "number of this load; a repeated one is skipped",
    },
    "--since": {
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "day of the last refresh; without it, rebuild",
    },
    "--cutoff": {
        "required": True,
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "no sale since means lapsed",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, e.g. '5 minutes'; without it, catch up and stop",
    },
    "--save": {
        "metavar": "DIR",
        "help": "write the result to this new Parquet folder instead of showing it",
    },
    "name": {"help": "a name from 'tillbook list'"},
}
_CLEANING_ARGS = (
    "--success-first",
    "--free-form-dates",
    "--date-layouts",
    "--category-alias",
)
_RUN_ARGS = ("--output", "--run-id", "--no-dashboard", "--text-ids", *_CLEANING_ARGS)
_FEED_STREAM_ARGS = ("--data", "--output", "--feeds", "--optional-columns", "--every")
_LIVE_VIEWS = (live_fact.DAILY_REVENUE, live_fact.LEADING_CUSTOMERS)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean stored feeds and publish the fact and KPI tables as CSV."""
    inputs = read_inputs(spark, args.data, args.feeds, args.text_ids)
    batch_run.run_batch(inputs, args.output, _build_cleaning_options(args), args.run_id)
    _finish_run(spark, args)


def run_workbooks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean delivered workbooks and publish the fact and KPI tables as CSV."""
    deliveries = read_deliveries(spark, args.input, "xlsx")
    batch_run.run_workbook_batch(
        deliveries,
        args.output,
        _build_cleaning_options(args),
        args.run_id,
        args.extra_columns,
        args.text_ids,
    )
    _finish_run(spark, args)


def run_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean delivered CSV files using the product master and publish the fact and KPI tables as CSV."""
    deliveries = read_deliveries(spark, args.input, "csv")
    master = read_table(spark, args.data, MASTER_NAME)
    batch_run.run_csv_batch(
        deliveries,
        master,
        args.output,
        args.quarantine,
        _build_cleaning_options(args),
        args.run_id,
        args.text_ids,
        args.extra_columns,
    )
    _finish_run(spark, args)


def outputs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the directory of each published CSV output."""
    for name, path in ExportFolder(spark, args.output).paths().items():
        print(f"{name}\t{path}")


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print unreferenced output and table directories, which a retention job can delete between runs."""
    for store_cls in (ExportFolder, TableStore, erasure.ErasableFact):
        for path in store_cls(spark, args.output).superseded_folders():
            print(path)


def rejects(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine rejected feed rows with their rejection reasons and masked contact details."""
    quarantine(
        read_inputs(spark, args.data, args.feeds, args.text_ids),
        args.quarantine,
        _build_cleaning_options(args),
    )


def load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest delivered CSV files into a new Parquet feed and quarantine malformed input."""
    deliveries = read_deliveries(spark, args.input, "csv")
    ingest_csv(
        deliveries, args.quarantine, args.text_ids, args.extra_columns
    ).write.parquet(args.output)


def merge_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge an incremental load of feed rows into the fact table."""
    inputs = read_inputs(spark, args.data, args.feeds)
    store = TableStore(spark, args.output)
    if not fact_ledger.merge_load(
        store,
        args.load_no,
        inputs.sales,
        product_lookup(inputs.master),
        _build_cleaning_options(args),
    ):
        log.warning("Load %d is already in the fact; nothing was merged", args.load_no)
    fact_ledger.compact_ledger(store)


def withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back one feed's deliveries for a date range and restore the fact rows they superseded."""
    inputs = read_inputs(spark, args.data, args.feeds)
    store = TableStore(spark, args.output)
    delivery_range = (args.source, *args.period)
    products = product_lookup(inputs.master)
    fact_ledger.withdraw_deliveries(
        store, delivery_range, inputs.sales, products, _build_cleaning_options(args)
    )


def store_fact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean stored feeds into a Parquet fact table that supports customer data erasure."""
    fact = clean_sales(
        read_inputs(spark, args.data, args.feeds, args.text_ids),
        _build_cleaning_options(args),
    )
    erasure.ErasableFact(spark, args.output).replace(fact)


def erase_lapsed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase lapsed customers' personal data, and fail if earlier table versions still contain it."""
    if stale_paths := erasure.erase_lapsed(
        erasure.ErasableFact(spark, args.output), args.cutoff
    ):
        raise SystemExit(
            "\n".join(
                [
                    "The current fact is erased. To finish, expire its earlier versions:",
                    *stale_paths,
                ]
            )
        )


def build_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a star schema: a sales fact table with customer, product and calendar dimensions."""
    fact = clean_sales(
        read_inputs(spark, args.data, args.feeds, args.text_ids),
        _build_cleaning_options(args),
    )
    star_schema.publish_star_schema(TableStore(spark, args.output), fact)


def merge_products(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert product master rows into the product dimension."""
    product_dimension.upsert_products(
        TableStore(spark, args.output), read_master(spark, args.data)
    )


def refresh_monthly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the monthly KPI table, or refresh it incrementally and show the restated months."""
    inputs = read_inputs(spark, args.data, args.feeds)
    store = TableStore(spark, args.output)
    if args.since is None:
        monthly_kpi.publish_monthly_kpi(store, inputs, _build_cleaning_options(args))
        return
    is_new = F.col("loaded_at") >= start_of_day(args.since)
    months = monthly_kpi.refresh_monthly_kpi(
        store, inputs, is_new, _build_cleaning_options(args)
    )
    changed_months = months.where("status != 'unchanged'").orderBy("year", "month")
    changed_months.show(changed_months.count(), truncate=False)


def stream_workbooks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest workbooks into a raw table as they arrive."""
    deliveries = stream_deliveries(spark, args.input, "xlsx")
    ingest.ingest_workbooks(
        deliveries, args.output, args.every, args.extra_columns
    ).awaitTermination()


def stream_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the fact table, daily revenue and top customers as CSV files arrive."""
    deliveries = stream_deliveries(spark, args.input, "csv")
    master = read_master(spark, args.data)
    live_fact.maintain_fact_from_csv(
        deliveries,
        master,
        args.output,
        args.extra_columns,
        _LIVE_VIEWS,
        _build_cleaning_options(args),
        args.every,
    ).awaitTermination()


def stream_distinct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate the feed stream, emitting each distinct row once."""
    ingest.start_sales_deduplication(
        _read_feed_stream(spark, args), args.output, args.every
    ).awaitTermination()


def stream_fact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the fact table, daily revenue and top customers as feed files arrive."""
    sales = _read_feed_stream(spark, args)
    master = read_master(spark, args.data)
    live_fact.maintain_fact(
        sales,
        master,
        args.output,
        _LIVE_VIEWS,
        _build_cleaning_options(args),
        args.every,
    ).awaitTermination()


def stream_faults(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain weekly counts of data quality issues for each feed."""
    monitors.monitor_quality(
        _read_feed_stream(spark, args), args.output, every=args.every
    ).awaitTermination()


def stream_matches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Match two feed streams and record the sale lines that appear in both."""
    if len(args.feeds) != 2:
        raise SystemExit("Matching needs exactly two feeds")
    left_feed, right_feed = args.feeds
    sales = _read_feed_stream(spark, args)
    monitors.match_across_feeds(
        sales, left_feed, right_feed, args.output, every=args.every
    ).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query."""
    queries = catalog.get_all_queries()
    if args.name not in queries:
        raise SystemExit(f"There is no query {args.name!r}; see 'tillbook list'")
    result = queries[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


_COMMANDS: dict[Callable[[SparkSession, argparse.Namespace], None], tuple[str, ...]] = {
    run: ("--data", "--feeds", *_RUN_ARGS),
    run_workbooks: ("--input", "--extra-columns", *_RUN_ARGS),
    run_csv: ("--input", "--data", "--quarantine", "--extra-columns", *_RUN_ARGS),
    outputs: ("--output",),
    superseded: ("--output",),
    rejects: ("--data", "--quarantine", "--feeds", "--text-ids", *_CLEANING_ARGS),
    load_csv: ("--input", "--output", "--quarantine", "--extra-columns", "--text-ids"),
    merge_load: ("--data", "--output", "--load-no", "--feeds", *_CLEANING_ARGS),
    withdraw: (
        "--data",
        "--output",
        "--source",
        "--period",
        "--feeds",
        *_CLEANING_ARGS,
    ),
    store_fact: ("--data", "--output", "--feeds", "--text-ids", *_CLEANING_ARGS),
    erase_lapsed: ("--output", "--cutoff"),
    build_model: ("--data", "--output", "--feeds", "--text-ids", *_CLEANING_ARGS),
    merge_products: ("--data", "--output"),
    refresh_monthly: ("--data", "--output", "--since", "--feeds", *_CLEANING_ARGS),
    stream_workbooks: ("--input", "--output", "--extra-columns", "--every"),
    stream_csv: (
        "--input",
        "--data",
        "--output",
        "--extra-columns",
        "--every",
        *_CLEANING_ARGS,
    ),
    stream_distinct: (*_FEED_STREAM_ARGS, "--extra-columns"),
    stream_fact: (*_FEED_STREAM_ARGS, "--extra-columns", *_CLEANING_ARGS),
    stream_faults: _FEED_STREAM_ARGS,
    stream_matches: _FEED_STREAM_ARGS,
    query: ("name", "--data", "--save"),
}


def _build_cleaning_options(args: argparse.Namespace) -> CleaningOptions:
    aliases = {
        alias.strip().lower(): category for alias, category in args.category_alias
    }
    return CleaningOptions(
        category_aliases=CATEGORY_ALIASES | aliases,
        date_layouts=args.date_layouts,
        free_form_dates=args.free_form_dates,
        success_first=args.success_first,
    )


def _finish_run(spark: SparkSession, args: argparse.Namespace) -> None:
    exports = ExportFolder(spark, args.output)
    if not args.no_dashboard:
        batch_run.refresh_dashboard(exports)
    kpi_cards = format_kpi_cards(exports.read()["kpi_summary"]).first()
    for name, value in kpi_cards.asDict().items():
        log.info("%s: %s", name, value)


def _read_feed_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    paths = {name: table_path(args.data, name) for name in args.feeds}
    extra_columns = getattr(args, "extra_columns", ())
    return stream_sales(
        spark,
        paths,
        extra_columns=extra_columns,
        optional_columns=args.optional_columns,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in _COMMANDS.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def _list_queries() -> None:
    for area in catalog.AREAS:
        print(area)
        for name, query_fn in catalog.get_area_queries(area).items():
            print(f"  {name:<32}{inspect.getdoc(query_fn)}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. If an input is missing, exit with an error message before writing any output."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except FileNotFoundError as exc:
        raise SystemExit(str(exc)) from exc
