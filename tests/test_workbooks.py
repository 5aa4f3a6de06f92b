"""Tests for workbook ingestion. All workbooks built here, including the corrupt ones, are synthetic."""

import pytest

from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    collect_rows,
)
from tests.support.deliveries import (
    has_duplicate_names,
    normalize_headers,
    read_sample_workbooks,
    extract_sheet_rows,
    cast_sale_row,
)
from tests.support.tables import make_product, sale, write_data_dir
from tests.support.workbooks import (
    CUSTOM_DATE,
    DATE,
    MONEY,
    PERCENT,
    RawCellXml,
    make_product_sheet,
    make_sales_sheet,
    make_styled_cell,
    workbook,
)
from tillbook.plans.queries import workbook_batch_run, workbook_quality_audit
from tillbook.schema import FEED_NAMES, MASTER_NAME, PRODUCT_COLUMNS, SALE_COLUMNS
from tillbook.sources import queries, workbooks
from tillbook.sources.deliveries import read_deliveries
from tillbook.streaming.queries import stream_workbook_ingest

EXPECTED_COLUMNS = {
    **dict.fromkeys(FEED_NAMES, SALE_COLUMNS),
    MASTER_NAME: PRODUCT_COLUMNS,
}


def decode_workbook_contents(spark, *contents, with_rows=workbooks.SHEETS):
    files = [(n, f"{n}.xlsx", content) for n, content in enumerate(contents, 1)]
    deliveries = spark.createDataFrame(
        files, "file_id bigint, file_name string, content binary"
    )
    return workbooks.decode_workbooks(deliveries, with_rows)


def test_decodes_all_cell_types_as_strings(spark):
    cases = [
        (" padded\n<&> ", " padded\n<&> "),
        (RawCellXml('t="s"><v>1</v>'), "rich text"),
        (RawCellXml('t="s"><v>0</v>'), None),
        (RawCellXml('t="str"><f>A1</f><v>cached</v>'), "cached"),
        (RawCellXml("><f>1+1</f><v>2</v>"), "2"),
        (RawCellXml("><f>1+1</f>"), None),
        (RawCellXml('t="b"><v>1</v>'), "True"),
        (RawCellXml('t="b"><v>0</v>'), "False"),
        (RawCellXml('t="e"><v>#DIV/0!</v>'), None),
        (RawCellXml('t="d"><v>2024-01-15T10:30:00.6Z</v>'), "2024-01-15 10:30:01"),
        (RawCellXml('s="1">'), None),
        ("a_x000D_b_x005F_x000D_", "a\rb_x000D_"),
        ("N/A", None),
        (" N/A", " N/A"),
        (9876543210.0, "9876543210"),
        (RawCellXml("><v>7296.9399999999996</v>"), "7296.94"),
        (1.5e-7, "0.00000015"),
        (1e21, "1" + "0" * 21),
        (make_styled_cell(1246.5, MONEY), "1246.5"),
        (make_styled_cell(0.25, PERCENT), "0.25"),
        (make_styled_cell(45306, DATE), "2024-01-15 00:00:00"),
        (make_styled_cell(45306.999999, CUSTOM_DATE), "2024-01-16 00:00:00"),
        (make_styled_cell(1e12, DATE), None),
    ]
    shared_strings = "<si><t/></si><si><r><rPr><b/></rPr><t>rich </t></r><r><t>text</t></r><rPh><t>guide</t></rPh></si>"
    rows = [["phone", "city"], *([cell, "Pune"] for cell, _ in cases)]
    actual = workbooks.raw_sales(
        decode_workbook_contents(spark, workbook(shared_strings, retail_data1=rows))
    ).orderBy("sheet_row")
    assert [phone for (phone,) in collect_rows(actual, "phone")] == [
        expected for _, expected in cases
    ]


def test_preserves_row_numbers_and_matches_columns_by_name(spark):
    empty_cells = [None] * 30
    rows = [
        [" City", "Note", *empty_cells, "TRANSACTION DATE"],
        None,
        ["NA", "only a note"],
        [None, None, *empty_cells, make_styled_cell(0, DATE)],
    ]
    unnumbered_xml = '<row><c t="str"><v>city</v></c></row><row/><row><c t="str"><v>Goa</v></c></row>'
    chunks = decode_workbook_contents(
        spark,
        workbook(
            from_1904=True, notes=rows, retail_data2=rows, retail_data1=unnumbered_xml
        ),
    )
    actual = collect_rows(
        workbooks.raw_sales(chunks),
        "sheet",
        "sheet_row",
        "city",
        "transaction_date",
        "price",
    )
    assert sorted(actual) == [
        ("retail_data1", 3, "Goa", None, None),
        ("retail_data2", 4, None, "1904-01-01 00:00:00", None),
    ]


def test_preserves_all_rows_across_chunk_boundaries(spark):
    chunks = decode_workbook_contents(
        spark,
        workbook(retail_data1=[["transaction_id"], *([n] for n in range(2, 2503))]),
    )
    assert_same_rows(
        collect_rows(workbooks.raw_sales(chunks), "sheet_row", "transaction_id"),
        [(n, str(n)) for n in range(2, 2503)],
    )
    assert workbooks.build_schema_report(chunks).count() == 3


@pytest.mark.parametrize("with_rows", [workbooks.SHEETS, ["retail_data1"]])
def test_reports_and_skips_invalid_files_and_sheets(spark, with_rows):
    valid_sheet = make_sales_sheet([sale()])
    chunks = decode_workbook_contents(
        spark,
        workbook(
            retail_data1=valid_sheet,
            retail_data2=[["City", "city "], ["a", "b"]],
            Product_Details=[["price"]],
        ),
        workbook(
            retail_data1=[],
            retail_data2=valid_sheet[:1],
            product_details=[["price", "category"]],
        ),
        workbook(retail_data1=valid_sheet)[:-40],
        workbook(retail_data1=valid_sheet, retail_data2="<row><c>"),
        b"",
        with_rows=with_rows,
    )
    report = {
        (file_id, sheet): rest
        for file_id, _, sheet, *rest in collect_rows(
            workbooks.build_schema_report(chunks)
        )
    }
    assert report == {
        (1, "retail_data1"): ["ok", ""],
        (1, "retail_data2"): [
            "colliding_columns",
            ",".join(sorted(set(SALE_COLUMNS) - {"city"})),
        ],
        (1, "product_details"): ["missing_sheet", None],
        (2, "retail_data1"): ["missing_columns", ",".join(sorted(SALE_COLUMNS))],
        (2, "retail_data2"): ["ok", ""],
        (2, "product_details"): ["missing_columns", "product_id,product_name"],
        **{
            (file_id, sheet): ["unreadable", None]
            for file_id in (3, 4, 5)
            for sheet in EXPECTED_COLUMNS
        },
    }
    assert collect_rows(workbooks.raw_sales(chunks), "file_id", "sheet") == [
        (1, "retail_data1")
    ]


def test_parses_product_ids_consistently_from_text_and_numeric_cells(spark):
    products = [
        make_product(7, price=" 5.5 "),
        make_product(" 7.0", price="n.a."),
        make_product("#7", None, None, None),
    ]
    master = workbooks.extract_product_master(
        decode_workbook_contents(
            spark, workbook(product_details=make_product_sheet(products))
        )
    )
    assert sorted(collect_rows(master, "row_no", "product_id", "price")) == [
        (2, 7, 5.5),
        (3, 7, None),
        (4, None, None),
    ]


@pytest.mark.parametrize("with_rows", [workbooks.SHEETS, FEED_NAMES, ()])
def test_malformed_cells_become_null_without_rejecting_the_workbook(spark, with_rows):
    malformed_cells = [
        't="d"><v>9999-12-31T23:59:59.999</v>',
        "><v>n.a.</v>",
        't="s"><v>7</v>',
        't="s"><v>-1</v>',
    ]
    sales = make_sales_sheet([sale(price=RawCellXml(cell)) for cell in malformed_cells])
    bad_refs_xml = '<row r="x"><c r="?" t="str"><v>city</v></c></row><row r="99999999999"><c><v>5</v></c></row>'
    products = make_product_sheet(
        [make_product(price=RawCellXml(cell)) for cell in malformed_cells]
    )
    content = workbook(
        "<si><t>1</t></si>",
        retail_data1=sales,
        retail_data2=bad_refs_xml,
        product_details=products,
    )
    chunks = decode_workbook_contents(spark, content, with_rows=with_rows)
    assert sorted(collect_rows(workbooks.build_schema_report(chunks), "status")) == [
        ("missing_columns",),
        ("ok",),
        ("ok",),
    ]
    expected = (
        [("mumbai", None)] * len(malformed_cells) + [("5", None)] if with_rows else []
    )
    assert_same_rows(
        collect_rows(workbooks.raw_sales(chunks), "city", "price"), expected
    )


def test_assigns_file_ids_in_path_order(spark, tmp_path, caplog):
    (tmp_path / "empty %20.xlsx").touch()
    (tmp_path / "north").mkdir()
    for name in (
        "north/z.xlsx",
        "north/_y.XLSX",
        "b.Xlsx",
        "a +é.xlsx",
        "readme.txt",
        "_SUCCESS",
    ):
        (tmp_path / name).write_bytes(name.encode())
    files = read_deliveries(spark, str(tmp_path), "xlsx")
    contents = ["a +é.xlsx".encode(), b"b.Xlsx", b"", None, b"north/z.xlsx"]
    assert sorted(collect_rows(files, "file_id", "content")) == list(
        enumerate(contents, 1)
    )
    assert "empty %20.xlsx" in caplog.text and "_y.XLSX" in caplog.text
    statuses = dict(
        collect_rows(
            workbooks.build_schema_report(workbooks.decode_workbooks(files)),
            "file_id",
            "status",
        )
    )
    assert (statuses[3], statuses[4]) == ("unreadable", "hidden_file")
    with pytest.raises(FileNotFoundError):
        read_deliveries(spark, str(tmp_path / "absent"), "xlsx")


@pytest.fixture(scope="module")
def books(sample_dir):
    return read_sample_workbooks(sample_dir)


@pytest.mark.parametrize("query", [queries.ingest_workbooks, stream_workbook_ingest])
def test_sample_sales_match_reference_reader(spark, sample_dir, books, caplog, query):
    expected = [
        (file_id, sheet, row_no, *values.values())
        for sheet in FEED_NAMES
        for file_id, row_no, values in extract_sheet_rows(books, sheet, SALE_COLUMNS)
    ]
    assert_same_rows(query(spark, sample_dir).collect(), expected)
    assert "unreadable" in caplog.text and "colliding_columns" in caplog.text


def test_sample_products_match_reference_reader(spark, sample_dir, books):
    rows = extract_sheet_rows(books, MASTER_NAME, PRODUCT_COLUMNS)
    expected = [
        (file_id, row_no, *cast_sale_row(values).values())
        for file_id, row_no, values in rows
    ]
    assert_same_rows(
        queries.ingest_workbook_products(spark, sample_dir).collect(), expected
    )


def test_sample_headers_and_schemas_match_reference_reader(spark, sample_dir, books):
    headers, schemas = [], []
    for file_id, book in books.items():
        for sheet, columns in EXPECTED_COLUMNS.items():
            if sheet not in (book or {}):
                schemas.append(
                    (file_id, sheet, "missing_sheet" if book else "unreadable", None)
                )
                continue
            header_row = book[sheet].get(1, {})
            names = normalize_headers(header_row)
            for letter, name in names.items():
                is_duplicate = list(names.values()).count(name) > 1
                headers.append(
                    (
                        file_id,
                        sheet,
                        ord(letter) - 64,
                        header_row[letter],
                        name,
                        name in columns,
                        is_duplicate,
                    )
                )
            missing = sorted(set(columns) - set(names.values()))
            status = (
                "colliding_columns"
                if has_duplicate_names(names)
                else "missing_columns" if missing else "ok"
            )
            schemas.append((file_id, sheet, status, ",".join(missing)))
    assert_same_rows(queries.normalize_headers(spark, sample_dir).collect(), headers)
    assert_same_rows(queries.check_schema(spark, sample_dir).collect(), schemas)


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (workbook_batch_run, "retail_batch_run"),
        (workbook_quality_audit, "quality_audit"),
    ],
)
def test_workbook_jobs_match_sql_definitions_on_equivalent_feeds(
    spark, sample_dir, books, tmp_path, query, definition
):
    tables = {
        sheet: [
            cast_sale_row(values)
            for _, _, values in extract_sheet_rows(books, sheet, columns)
        ]
        for sheet, columns in EXPECTED_COLUMNS.items()
    }
    assert_matches_sql_definition(
        query(spark, sample_dir), write_data_dir(tmp_path, **tables), definition
    )
