"""Tests for the batch job, including its CLI and recovery from interrupted runs. All inputs are synthetic."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, run_sql_definition, collect_rows
from tests.support.sessions import LARGE_DATA_CONF
from tests.support.tables import make_product, read_rows, sale, write_data_dir
from tests.support.workbooks import make_product_sheet, make_sales_sheet, workbook
from tillbook.cleaning import audit
from tillbook.cli import main
from tillbook.plans.batch_run import (
    FACT_OUTPUT,
    control_totals,
    dashboard_totals,
    refresh_dashboard,
    run_batch,
)
from tillbook.plans.fact_ledger import read_current_fact
from tillbook.plans.queries import (
    LAST_PUBLISHED_ON,
    batch_run_restart,
    publish_dashboard_source,
)
from tillbook.reporting.kpis import KPI_TABLES
from tillbook.schema import DERIVED_COLUMNS, FEED_NAMES, MASTER_NAME, SALE_COLUMNS
from tillbook.sources.tables import read_inputs
from tillbook.storage import csv_exports
from tillbook.storage.csv_exports import ExportFolder
from tillbook.storage.table_store import TableStore

OUTPUTS = (FACT_OUTPUT, *KPI_TABLES)


def test_interrupted_run_is_not_published_and_resumes_on_restart(
    spark, tmp_path, monkeypatch
):
    output = str(tmp_path / "output")

    def make_inputs(num_sales):
        return read_inputs(
            spark,
            write_data_dir(
                tmp_path / f"in-{num_sales}",
                retail_data1=[sale(n) for n in range(num_sales)],
            ),
        )

    def read_published_revenue():
        return dict(
            collect_rows(
                control_totals(ExportFolder(spark, output)), "output_name", "revenue"
            )
        )

    original_write_csv = csv_exports.write_csv
    written_outputs = []
    failing_outputs = set()

    def write_then_interrupt(df, path):
        original_write_csv(df, path)
        written_outputs.append(Path(path).parent.name)
        if Path(path).parent.name in failing_outputs:
            raise InterruptedError

    monkeypatch.setattr(csv_exports, "write_csv", write_then_interrupt)
    initial_inputs = make_inputs(1)
    run_batch(initial_inputs, output, run_id="monday")
    failing_outputs.update({FACT_OUTPUT, "kpi_summary"})
    with pytest.raises(InterruptedError):
        run_batch(make_inputs(2), output, run_id="tuesday")
    assert read_published_revenue() == dict.fromkeys(OUTPUTS, 100)

    failing_outputs.clear()
    written_outputs.clear()
    updated_inputs = make_inputs(3)
    assert run_batch(updated_inputs, output, run_id="tuesday")["rows_clean"] == 2
    run_batch(updated_inputs, output, run_id="tuesday")
    run_batch(initial_inputs, output, run_id="monday")
    assert sorted(written_outputs) == ["kpi_summary", FACT_OUTPUT]
    assert read_published_revenue() == dict.fromkeys(OUTPUTS, 200)


def test_restart_does_not_mix_input_versions_in_audit(spark, tmp_path, monkeypatch):
    output = str(tmp_path / "output")
    data_dirs = (
        write_data_dir(tmp_path / str(size), retail_data1=map(sale, range(size)))
        for size in (1, 3)
    )
    initial_inputs, updated_inputs = (
        read_inputs(spark, data_dir) for data_dir in data_dirs
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            audit,
            "input_terms",
            lambda _: spark.range(1).selectExpr("string(raise_error('stopped')) AS x"),
        )
        run_batch(initial_inputs, output, run_id="monday")
    counts = run_batch(updated_inputs, output, run_id="monday")
    assert (
        counts["rows_combined"],
        counts["key_duplicates"],
        counts["rows_clean"],
    ) == (3, 0, 3)


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_run_returns_quality_audit_counts(
    spark, odd_dir, tmp_path, configure, settings
):
    configure(settings)
    counts = run_batch(read_inputs(spark, odd_dir), str(tmp_path))
    assert counts == dict(run_sql_definition(odd_dir, "quality_audit").fetchall())
    exported_df = ExportFolder(spark, str(tmp_path)).read()[FACT_OUTPUT]
    assert_same_rows(
        exported_df.collect(), run_sql_definition(odd_dir, "export_cleaned").fetchall()
    )


@pytest.fixture
def year_end_dir(odd_dir, tmp_path):
    earlier_rows = {
        table: [
            row
            for row in read_rows(odd_dir, table)
            if row["loaded_at"].date() < LAST_PUBLISHED_ON
        ]
        for table in (*FEED_NAMES, MASTER_NAME)
    }
    return write_data_dir(tmp_path, **earlier_rows)


def test_each_run_is_published_to_stable_dashboard_paths(spark, odd_dir, year_end_dir):
    expected = [
        (run_no, name, f"{name}.csv", *totals)
        for run_no, data_dir in enumerate((odd_dir, year_end_dir), 1)
        for name, *totals in run_sql_definition(data_dir, "retail_batch_run").fetchall()
    ]
    assert_same_rows(publish_dashboard_source(spark, odd_dir).collect(), expected)


def test_dashboard_refresh_does_not_rewrite_part_files(spark, tmp_path):
    output = tmp_path / "output"
    run_batch(
        read_inputs(spark, write_data_dir(tmp_path / "in", retail_data1=[sale()])),
        str(output),
    )
    part_files = sorted(file.name for file in output.rglob("part-*"))
    exports = ExportFolder(spark, str(output))
    refresh_dashboard(exports)
    assert sorted(file.name for file in output.rglob("part-*")) == part_files
    for totals_df in (dashboard_totals(exports), control_totals(exports)):
        assert dict(collect_rows(totals_df, "output_name", "revenue")) == dict.fromkeys(
            OUTPUTS, 100
        )


def test_simulated_restart_reports_previous_run_then_completed_run(
    spark, odd_dir, year_end_dir
):
    data_dir_by_phase = {"after_stop": year_end_dir, "after_restart": odd_dir}
    expected = [
        (phase, name, row_count, revenue)
        for phase, data_dir in data_dir_by_phase.items()
        for name, _, row_count, revenue in run_sql_definition(
            data_dir, "retail_batch_run"
        ).fetchall()
    ]
    assert_same_rows(batch_run_restart(spark, odd_dir).collect(), expected)


def test_run_workbooks_writes_all_outputs_with_masked_contacts(
    spark, tmp_path, caplog, capsys
):
    landing = tmp_path / "landing"
    output = tmp_path / "output"
    landing.mkdir()
    columns = [*SALE_COLUMNS, "Till No", "ignored"]
    unpriced_sale = sale(1, price="ask", **{"Till No": 4, "ignored": "x"})
    first_workbook = workbook(
        retail_data1=make_sales_sheet(
            [unpriced_sale, sale(2, quantity="two")], columns
        ),
        product_details=make_product_sheet([make_product(price=1)]),
    )
    second_workbook = workbook(
        retail_data2=make_sales_sheet([unpriced_sale], columns[::-1]),
        product_details=make_product_sheet([make_product(price=7)]),
    )
    for name, content in {
        "a.xlsx": first_workbook,
        "b.xlsx": second_workbook,
        "c.xlsx": b"not a workbook",
    }.items():
        (landing / name).write_bytes(content)

    main(
        [
            "run-workbooks",
            "--input",
            str(landing),
            "--output",
            str(output),
            "--extra-columns",
            "Till No",
        ]
    )
    main(["outputs", "--output", str(output)])

    paths = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert sorted(paths) == sorted(OUTPUTS)
    (record,) = (
        row
        for file in Path(paths[FACT_OUTPUT]).glob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    )
    assert list(record) == [*SALE_COLUMNS, "till_no", *DERIVED_COLUMNS]
    assert (record["till_no"], record["revenue"], record["transaction_date"]) == (
        "4",
        "7.0",
        "2024-01-15 00:00:00",
    )
    expected_logs = (
        "unreadable",
        "missing_sheet",
        "exact_duplicates=1",
        "invalid_quantities=1",
        "total_revenue: ₹7.00",
    )
    assert all(message in caplog.text for message in expected_logs)
    (sheet_report_path,) = output.glob("runs/*/sheet_report/*")
    unreadable_df = spark.read.parquet(str(sheet_report_path)).where(
        "status = 'unreadable'"
    )
    assert {
        Path(name).name for (name,) in collect_rows(unreadable_df, "file_name")
    } == {"c.xlsx"}
    file_contents = [
        file.read_text() for file in output.rglob("*.csv") if file.is_file()
    ]
    file_contents += [
        str(pq.read_table(file).to_pylist()) for file in output.rglob("*.parquet")
    ]
    assert not any(
        unpriced_sale[pii_column] in text
        for text in file_contents
        for pii_column in ("email", "phone")
    )


@pytest.mark.parametrize("command", [["run", "--data"], ["run-workbooks", "--input"]])
def test_missing_input_fails_before_writing_output(spark, tmp_path, command):
    with pytest.raises(SystemExit, match="not found"):
        main([*command, str(tmp_path / "absent"), "--output", str(tmp_path / "output")])
    assert not (tmp_path / "output").exists()


def test_run_csv_writes_outputs_and_rerun_supersedes_them(spark, tmp_path, capsys):
    landing = tmp_path / "landing"
    output = str(tmp_path / "output")
    landing.mkdir()
    (landing / "a.csv").write_text(
        "Product ID,Quantity,Transaction Date,Payment Status\n10,2,45306,Successful\ncut\n"
    )
    path_args = [
        "--input",
        str(landing),
        "--output",
        output,
        "--quarantine",
        str(tmp_path / "quarantine"),
    ]
    for run_id, price in {"first": 5.0, "second": 6.0}.items():
        data_dir = write_data_dir(
            tmp_path / run_id, product_details=[make_product(price=price)]
        )
        main(["run-csv", *path_args, "--data", data_dir, "--run-id", run_id])
    main(["superseded", "--output", output])
    assert collect_rows(
        ExportFolder(spark, output).read()["kpi_summary"], "total_revenue"
    ) == [(12,)]
    assert capsys.readouterr().out == f"{output}/runs/first\n"
    dashboard_csvs = {
        file.parent.name: file.read_text()
        for file in Path(output, "dashboard").rglob("part-*.csv")
    }
    assert (
        sorted(dashboard_csvs) == sorted(f"{name}.csv" for name in OUTPUTS)
        and "\n12.0," in dashboard_csvs["kpi_summary.csv"]
    )


def test_merge_load_applies_custom_aliases_and_date_formats(spark, tmp_path):
    output = str(tmp_path / "fact")
    options = ["--category-alias", "Toy", "Toys", "--date-layouts", "d/M/yyyy"]
    toy_sale = sale(3, category="TOY", transaction_date="03/04/2024")
    for load_no, rows in enumerate(
        [[sale(1), sale(2)], [toy_sale, sale(1, payment_status="failed")]], 1
    ):
        data_dir = write_data_dir(tmp_path / f"load-{load_no}", retail_data1=rows)
        main(
            [
                "merge-load",
                "--data",
                data_dir,
                "--output",
                output,
                "--load-no",
                str(load_no),
                *options,
            ]
        )
    fact_df = read_current_fact(TableStore(spark, output))
    assert sorted(collect_rows(fact_df, "transaction_id", "category", "month")) == [
        (2, "Electronics", 1),
        (3, "Toys", 4),
    ]


def test_queries_are_listed_and_run_by_name(spark, tmp_path, capsys):
    main(["list"])
    main(
        [
            "query",
            "kpi_revenue_by_city",
            "--data",
            write_data_dir(tmp_path, retail_data1=[sale()]),
        ]
    )
    stdout = capsys.readouterr().out
    assert "Revenue per city, highest first." in stdout and "Mumbai" in stdout
