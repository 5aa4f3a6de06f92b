"""Decode the cells of an .xlsx file as strings.

This module runs on the executors and imports nothing from the library, so Spark can serialize it with the task.
Header matching, missing-value handling and type casting happen downstream in Spark.

Only a corrupt archive or malformed XML makes a file unreadable. Invalid cells become null, so whether a file
can be read never depends on which of its sheets are decoded.
"""

import io
import posixpath
import re
import zlib
from collections.abc import Collection, Iterator, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from functools import reduce
from itertools import chain, count, islice
from xml.etree import ElementTree
from xml.parsers import expat
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

ROWS_PER_CHUNK = 1000

# Built-in number formats for dates and times (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_CORRUPT_ARCHIVE_ERRORS = (BadZipFile, zlib.error, EOFError, OSError, RuntimeError)
_CORRUPT_CONTENT_ERRORS = (
    ElementTree.ParseError,
    expat.ExpatError,
    LookupError,
    ValueError,
)
_INVALID_VALUE_ERRORS = (ValueError, OverflowError, LookupError, RecursionError)

SheetRow = tuple[int, list[str | None]]


def decode_batches(
    batches: Iterator[pa.RecordBatch],
    sheets: Sequence[str],
    with_rows: Collection[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Decode each file's ``content`` into at least one chunk per sheet, passing through the file's other columns.

    Sheets not in ``with_rows`` yield only their headers. Chunks are buffered as compact Arrow batches until the
    whole file has been read, so a corrupt file never produces partial output.
    """

    def to_record_batches(
        metadata: dict, chunks: Iterator[dict]
    ) -> list[pa.RecordBatch]:
        return [
            pa.RecordBatch.from_pylist([{**metadata, "chunk_no": 0, **chunk}], schema)
            for chunk in chunks
        ]

    for batch in batches:
        for metadata, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            try:
                workbook = Workbook(content.as_py())
                chunks = chain.from_iterable(
                    _iter_sheet_chunks(workbook, name, name in with_rows)
                    for name in sheets
                )
                decoded = to_record_batches(metadata, chunks)
            except (*_CORRUPT_ARCHIVE_ERRORS, *_CORRUPT_CONTENT_ERRORS):
                fault = "unreadable" if content.is_valid else "hidden_file"
                decoded = to_record_batches(
                    metadata, ({"sheet": name, "fault": fault} for name in sheets)
                )
            yield from decoded


def _iter_sheet_chunks(
    workbook: "Workbook", sheet: str, with_rows: bool
) -> Iterator[dict]:
    if sheet not in workbook.sheet_paths:
        yield {"sheet": sheet, "fault": "missing_sheet"}
        return
    rows = workbook.rows(sheet)
    first_row = next(rows, (1, []))
    headers = first_row[1] if first_row[0] == 1 else []
    if not with_rows:
        workbook.verify(sheet)
        yield {"sheet": sheet, "headings": headers}
        return
    data_rows = (row for row in chain([first_row], rows) if row[0] > 1)
    for chunk_no in count():
        chunk = list(islice(data_rows, ROWS_PER_CHUNK))
        yield {"sheet": sheet, "chunk_no": chunk_no, "headings": headers, "rows": chunk}
        if len(chunk) < ROWS_PER_CHUNK:
            return


class Workbook:
    """A minimal .xlsx reader that parses only the parts needed to resolve cell values."""

    def __init__(self, content: bytes):
        self._zip = ZipFile(io.BytesIO(content))
        workbook_path = dict(self._relationships("").values())["officeDocument"]
        root = self._xml(workbook_path)
        relationships = self._relationships(workbook_path)
        part_paths = dict(relationships.values())
        self.sheet_paths = {
            sheet.get("name"): relationships[value][1]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        }
        uses_1904_epoch = any(
            setting.get("date1904") in ("1", "true")
            for setting in root.iterfind("{*}workbookPr")
        )
        self._epoch = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        shared_strings = (
            self._stream(part_paths["sharedStrings"], "si")
            if "sharedStrings" in part_paths
            else ()
        )
        self._strings = dict(enumerate(map(_extract_text, shared_strings)))
        self._date_styles = (
            _date_styles(self._xml(part_paths["styles"]))
            if "styles" in part_paths
            else set()
        )

    def rows(self, sheet: str) -> Iterator[SheetRow]:
        """Yield each row's number and cells, starting at column A. Omitted, blank, error and invalid cells are ``None``.

        A row or cell without a valid reference is placed after the previous one.
        """
        row_no = 0
        column_cache: dict[str, int] = {}
        for row in self._stream(self.sheet_paths[sheet], "row"):
            row_ref = row.get("r", "")
            row_no = (
                int(row_ref)
                if row_ref.isdecimal() and len(row_ref) < 10
                else row_no + 1
            )
            cells: list[str | None] = []
            for cell in row:
                if ref := cell.get("r", "").rstrip("0123456789"):
                    column_no = column_cache.get(ref) or column_cache.setdefault(
                        ref, _column_letters_to_number(ref)
                    )
                    cells += [None] * (column_no - 1 - len(cells))
                try:
                    cells.append(self._value(cell))
                except _INVALID_VALUE_ERRORS:
                    cells.append(None)
            yield row_no, cells

    def verify(self, sheet: str) -> None:
        """Raise an error if the sheet is corrupt. This is much cheaper than decoding its cells."""
        with self._zip.open(self.sheet_paths[sheet]) as part:
            expat.ParserCreate(namespace_separator="}").ParseFile(part)

    def _value(self, cell: ElementTree.Element) -> str | None:
        kind = cell.get("t", "n")
        for child in cell:
            if child.tag.endswith("}v") and child.text:
                if kind == "n":
                    return self._number(float(child.text), cell.get("s", "0"))
                return (
                    self._strings[int(child.text)]
                    if kind == "s"
                    else _parse_cell_literal(kind, child.text)
                )
            if child.tag.endswith("}is"):
                return _extract_text(child)
        return None

    def _number(self, number: float, style_id: str) -> str:
        if style_id not in self._date_styles:
            text = repr(number + 0.0)
            return (
                format(Decimal(text), "f") if "e" in text else text.removesuffix(".0")
            )
        return (self._epoch + timedelta(seconds=(number * 86400 + 0.5) // 1)).isoformat(
            " "
        )

    def _xml(self, path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._zip.read(path))

    def _stream(self, path: str, tag: str) -> Iterator[ElementTree.Element]:
        """Yield the elements with this tag, clearing each after use to limit memory usage."""
        suffix = "}" + tag
        with self._zip.open(path) as part:
            for _, element in ElementTree.iterparse(part):
                if element.tag.endswith(suffix):
                    yield element
                    element.clear()

    def _relationships(self, path: str) -> dict[str, tuple[str, str]]:
        """Return the type and target path of each of this part's relationships, keyed by relationship id."""
        folder, name = posixpath.split(path)
        relationships = {}
        for rel in self._xml(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join("/", folder, rel.attrib["Target"])
            )
            relationships[rel.attrib["Id"]] = (
                posixpath.basename(rel.attrib["Type"]),
                target[1:],
            )
        return relationships


def _column_letters_to_number(letters: str) -> int:
    if not re.fullmatch("[A-Z]{1,3}", letters):
        return 0
    return reduce(lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0)


def _parse_cell_literal(kind: str, value: str) -> str | None:
    if kind == "b":
        return str(value in ("1", "true"))
    if kind == "d":
        return (
            datetime.fromisoformat(value).replace(tzinfo=None) + timedelta(seconds=0.5)
        ).isoformat(" ", "seconds")
    return _unescape(value) if kind == "str" else None


def _extract_text(string: ElementTree.Element) -> str:
    """Extract plain or rich text, ignoring phonetic guides."""
    parts = (part for part in string if part.tag.endswith(("}r", "}t")))
    return "".join(
        _extract_text(part) if part.tag.endswith("}r") else _unescape(part.text or "")
        for part in parts
    )


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the ids of the cell styles that have a date or time format."""
    is_date = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date[custom_format.get("numFmtId")] = bool(
            re.search("[ymdhs]", placeholders, re.IGNORECASE)
        )
    cell_styles = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(index)
        for index, style in enumerate(cell_styles)
        if is_date.get(style.get("numFmtId"))
    }
