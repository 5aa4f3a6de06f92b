"""Builders for small .xlsx files and a minimal reference parser for well-formed workbooks."""

import html
import io
import re
import zipfile
from datetime import datetime, timedelta

import numpy as np

from tillbook.schema import PRODUCT_COLUMNS, SALE_COLUMNS

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Cell style indices in the generated workbooks.
DATE, CUSTOM_DATE, MONEY, PERCENT = 1, 2, 3, 4
_STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="[$-409]d\\ mmm\\ yyyy"/>'
    '<numFmt numFmtId="165" formatCode="&quot;Rs&quot;\\ #,##0.00;[Red]\\-#,##0.00"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
    "<cellXfs>"
    + "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 165, 9))
    + "</cellXfs>"
)


class RawCellXml(str):
    """Raw XML for a cell's attributes and body, written without escaping."""


def make_styled_cell(number, style):
    return RawCellXml(f's="{style}"><v>{number}</v>')


def _render_cell(address, value):
    if isinstance(value, RawCellXml):
        return f'<c r="{address}" {value}</c>'
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{html.escape(value)}</t></is></c>'
    return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'


def _render_sheet(rows):
    def to_column_letters(index):
        return ("" if index < 26 else to_column_letters(index // 26 - 1)) + chr(
            ord("A") + index % 26
        )

    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            _render_cell(f"{to_column_letters(i)}{row_no}", value)
            for i, value in enumerate(row)
        )
        + "</row>"
        for row_no, row in enumerate(rows, 1)
        if row is not None
    )


def _relationships(*rels):
    entries = (
        f'<Relationship Id="r{n}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(rels)
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(entries)}</Relationships>'
    )


def workbook(shared_strings="", from_1904=False, **sheets):
    """Build an .xlsx file as bytes. Each sheet is a list of rows or raw row XML; ``None`` omits a row or cell."""
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{9 - n}" r:id="r{n}"/>'
        for n, name in enumerate(sheets)
    )
    parts = {
        "_rels/.rels": _relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">'
        f'<workbookPr date1904="{int(from_1904)}"/><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _relationships(
            *(("worksheet", f"/xl/data/{name}.xml") for name in sheets),
            ("styles", "styles.xml"),
            ("sharedStrings", "strings.xml"),
        ),
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{_STYLES}</styleSheet>',
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for name, rows in sheets.items():
        body = rows if isinstance(rows, str) else _render_sheet(rows)
        parts[f"xl/data/{name}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


def make_sales_sheet(sales, columns=SALE_COLUMNS):
    return [list(columns), *([row.get(column) for column in columns] for row in sales)]


def make_product_sheet(products):
    return make_sales_sheet(products, PRODUCT_COLUMNS)


def parse_workbook_with_regex(content):
    """Parse a sample workbook's XML with regexes into ``{sheet: {row number: {column letter: text}}}``."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {
            name.removeprefix("xl/"): archive.read(name).decode()
            for name in archive.namelist()
        }

    def extract_text(xml):
        return html.unescape("".join(re.findall(r"<t(?: [^>]*)?>([^<]*)</t>", xml)))

    shared_strings = [
        extract_text(item)
        for item in re.findall(
            r"(?s)<si>(.*?)</si>", parts.get("sharedStrings.xml", "")
        )
    ]
    formats = re.findall(
        r'<xf numFmtId="(\d+)"', parts["styles.xml"].split("<cellXfs")[1]
    )
    date_formats = {
        "14",
        "22",
        *re.findall(r'numFmtId="(\d+)" formatCode="[^"]*yy', parts["styles.xml"]),
    }
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in parts["workbook.xml"]
        else datetime(1899, 12, 30)
    )

    def parse_cell(attributes, body):
        attributes = dict(re.findall(r'(\w+)="(.*?)"', attributes))
        value_match = re.search("<v>(.+)</v>", body)
        if attributes.get("t") == "inlineStr":
            return extract_text(body)
        if not value_match or attributes.get("t") == "e":
            return None
        if "t" in attributes:
            return (
                shared_strings[int(value_match[1])]
                if attributes["t"] == "s"
                else html.unescape(value_match[1])
            )
        if formats[int(attributes.get("s", 0))] in date_formats:
            return str(epoch + timedelta(seconds=round(float(value_match[1]) * 86400)))
        return np.format_float_positional(float(value_match[1]), trim="-")

    targets = dict(
        re.findall(r'Id="(\w+)"[^>]*Target="(.*?)"', parts["_rels/workbook.xml.rels"])
    )
    return {
        name: {
            int(row_no): {
                column: parse_cell(attributes, body)
                for column, attributes, body in re.findall(
                    r'(?s)<c r="([A-Z]+)\d+"([^>]*)>(.*?)</c>', cells
                )
            }
            for row_no, cells in re.findall(
                r'(?s)<row r="(\d+)">(.*?)</row>', parts[targets[rel_id]]
            )
        }
        for name, rel_id in re.findall(
            r'<sheet name="(.*?)"[^>]*r:id="(\w+)"', parts["workbook.xml"]
        )
    }
