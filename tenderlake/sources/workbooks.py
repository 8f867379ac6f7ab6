"""Reading zipped spreadsheet exports into flat line rows.

Spark has no spreadsheet source, so archives are read with the
``binaryFile`` source (one row per archive, listed and split by Spark) and
decoded on the executors with ``mapInArrow``: per archive, the first
``.xlsx`` member in archive order is opened, its first sheet is found through
the workbook relationships and streamed with ``iterparse``.  Row 8 holds the
headers in columns B..O; columns are bound by header name, data starts at
row 9, and every cell is kept as text; numeric cells of the two date
columns are date serials and become ``yyyy-MM-dd HH:mm:ss`` text.
Parallelism is one task per group of archives; an archive is held whole in
memory, as the file source does.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tenderlake import schemas
from tenderlake.config import NULL_TOKENS, SHEET_FIRST_COL, SHEET_HEADER_ROW, SHEET_HEADERS, SHEET_LAST_COL

# Decoding runs in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_FIELDS = schemas.LINE_FIELDS
LINE_SCHEMA = schemas.LINES

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


class WorkbookError(ValueError):
    """An archive or workbook that cannot be read as an export."""


def column_index(letters: str) -> int:
    """1-based index of a spreadsheet column (A is 1, Z is 26, AA is 27)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def first_workbook(archive: zipfile.ZipFile, name: str, suffix: str = ".xlsx") -> str:
    """Name of the first member, in archive order, ending with the suffix (case-sensitive)."""
    for info in archive.infolist():
        if info.filename.endswith(suffix):
            return info.filename
    raise WorkbookError(f"no {suffix} workbook in archive {name}")


def _text_of(elem) -> str:
    """Concatenated text of ``<t>`` descendants (plain and rich text runs)."""
    return "".join(t.text or "" for t in elem.iter(f"{_MAIN}t"))


def shared_strings(book: zipfile.ZipFile) -> list[str]:
    """The workbook's shared string table (empty when absent)."""
    try:
        data = book.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ET.fromstring(data)
    return [_text_of(si) for si in root.iter(f"{_MAIN}si")]


# Line fields whose numeric cells are spreadsheet date serials.
DATE_FIELDS = ("publishDate", "closeDate")


def serial_to_text(serial: str, date1904: bool) -> str | None:
    """A spreadsheet date serial as ``yyyy-MM-dd HH:mm:ss`` text (day 0 is 1899-12-30, or 1904-01-01)."""
    try:
        days = float(serial)
    except ValueError:
        return serial
    origin = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    try:
        moment = origin + dt.timedelta(seconds=round(days * 86400))
    except OverflowError:
        return serial
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def uses_1904_dates(book: zipfile.ZipFile) -> bool:
    """True when the workbook counts dates from 1904 (its ``date1904`` property)."""
    wb = ET.fromstring(book.read("xl/workbook.xml"))
    pr = wb.find(f"{_MAIN}workbookPr")
    return pr is not None and pr.get("date1904", "0").lower() in ("1", "true")


def first_sheet_path(book: zipfile.ZipFile) -> str:
    """Archive path of the workbook's first sheet, through the workbook relationships."""
    wb = ET.fromstring(book.read("xl/workbook.xml"))
    sheet = next(wb.iter(f"{_MAIN}sheet"), None)
    if sheet is None:
        raise WorkbookError("workbook has no sheet")
    rid = sheet.get(f"{_REL}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise WorkbookError(f"relationship {rid} of the first sheet not found")


Cells = dict[int, tuple[str, bool]]


def iter_rows(book: zipfile.ZipFile, sheet: str, strings: list[str]) -> Iterator[tuple[int, Cells]]:
    """Yield ``(row number, {column index: (text, is_number)})`` for every row of a sheet, streaming."""
    with book.open(sheet) as fh:
        for _, elem in ET.iterparse(fh, events=("end",)):
            if elem.tag != f"{_MAIN}row":
                continue
            cells: Cells = {}
            row_no = int(elem.get("r")) if elem.get("r") else None
            for pos, c in enumerate(elem.iter(f"{_MAIN}c"), start=1):
                ref = c.get("r")
                m = _CELL_REF.match(ref) if ref else None
                col = column_index(m.group(1)) if m else pos
                if m and row_no is None:
                    row_no = int(m.group(2))
                kind = c.get("t")
                number = kind in (None, "n")
                if kind == "inlineStr":
                    is_ = c.find(f"{_MAIN}is")
                    value = _text_of(is_) if is_ is not None else None
                else:
                    v = c.find(f"{_MAIN}v")
                    value = v.text if v is not None else None
                    if kind == "s" and value is not None:
                        value = strings[int(value)]
                if value is not None:
                    cells[col] = (value, number)
            elem.clear()
            if row_no is not None:
                yield row_no, cells


def read_export(name: str, content: bytes, null_tokens: frozenset[str]) -> list[tuple]:
    """Line rows of one export archive: ``(source_file, row_ord, *LINE_FIELDS)``."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        member = first_workbook(archive, name)
        return read_workbook(name, archive.read(member), null_tokens)


def read_workbook(name: str, workbook: bytes, null_tokens: frozenset[str]) -> list[tuple]:
    """Line rows of one workbook's first sheet, reported under the export ``name``."""
    with zipfile.ZipFile(io.BytesIO(workbook)) as book:
        strings = shared_strings(book)
        sheet = first_sheet_path(book)
        date1904 = uses_1904_dates(book)
        lo, hi = column_index(SHEET_FIRST_COL), column_index(SHEET_LAST_COL)
        binding: dict[int, str] | None = None
        out: list[tuple] = []
        for row_no, cells in iter_rows(book, sheet, strings):
            if row_no < SHEET_HEADER_ROW:
                continue
            if row_no == SHEET_HEADER_ROW:
                binding = {col: SHEET_HEADERS[text.strip()] for col, (text, _) in cells.items()
                           if lo <= col <= hi and text.strip() in SHEET_HEADERS}
                missing = set(SHEET_HEADERS.values()) - set(binding.values())
                if missing:
                    raise WorkbookError(f"archive {name}: headers missing for {sorted(missing)}")
                continue
            if binding is None:
                raise WorkbookError(f"archive {name}: no header row {SHEET_HEADER_ROW}")
            values = {field: None for field in LINE_FIELDS}
            for col, field in binding.items():
                text, number = cells.get(col, (None, False))
                if text is not None and number and field in DATE_FIELDS:
                    text = serial_to_text(text, date1904)
                values[field] = None if text is None or text in null_tokens else text
            if not cells:
                continue
            out.append((name, row_no, *[values[f] for f in LINE_FIELDS]))
        if binding is None:
            raise WorkbookError(f"archive {name}: no header row {SHEET_HEADER_ROW}")
        return out


def _decode_batches(root: str, null_tokens: tuple[str, ...]):
    tokens = frozenset(null_tokens)
    names = ["source_file", "row_ord", *LINE_FIELDS]
    types = [pa.string(), pa.int64(), *[pa.string()] * len(LINE_FIELDS)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths, contents):
                name = relative_name(path, root)
                rows = read_export(name, content, tokens)
                cols = list(zip(*rows)) if rows else [[] for _ in names]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(cols, types)], names=names)

    return decode


def relative_name(path: str, root: str) -> str:
    """File path relative to the landing root (the export name kept in line rows)."""
    marker = root.rstrip("/") + "/"
    pos = path.find(marker)
    return path[pos + len(marker):] if pos >= 0 else path


WORKBOOK_SCHEMA = "path string, member string, content binary"


def _extract_batches(root: str, suffix: str):
    names = ["path", "member", "content"]
    types = [pa.string(), pa.string(), pa.binary()]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                name = relative_name(path, root)
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    member = first_workbook(archive, name, suffix)
                    rows.append((name, member, archive.read(member)))
            cols = list(zip(*rows)) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(cols, types)], names=names)

    return extract


def extract_workbooks(archives: DataFrame, root: str = "", suffix: str = ".xlsx") -> DataFrame:
    """Per archive (rows of the ``binaryFile`` source): its first member ending in ``suffix``.

    Output ``(path, member, content)`` with ``path`` relative to ``root``.  An
    archive without such a member fails the job with its name.
    """
    return archives.select("path", "content").mapInArrow(_extract_batches(root, suffix), WORKBOOK_SCHEMA)


def _scan_batches(null_tokens: tuple[str, ...]):
    tokens = frozenset(null_tokens)
    names = ["source_file", "row_ord", *LINE_FIELDS]
    types = [pa.string(), pa.int64(), *[pa.string()] * len(LINE_FIELDS)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                rows = read_workbook(path, content, tokens)
                cols = list(zip(*rows)) if rows else [[] for _ in names]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(cols, types)], names=names)

    return scan


def scan_xlsx_lines(workbooks: DataFrame, null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Line rows of workbooks ``(path, content)``: header row 8, columns B..O bound by name."""
    return workbooks.select("path", "content").mapInArrow(_scan_batches(null_tokens), LINE_SCHEMA)


def scan_export_workbooks(spark: SparkSession, root: str, pattern: str = "*.zip",
                          null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Line rows of every export archive under ``root`` (searched recursively).

    ``source_file`` is the archive path relative to ``root``; ``row_ord`` is
    the sheet row number.  The schema is declared, never inferred.  An
    archive without a workbook fails the job with its name.  This is
    ``extract_workbooks`` followed by ``scan_xlsx_lines`` in one Python pass,
    so workbook bytes cross into Python once.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(root).select("path", "content"))
    return files.mapInArrow(_decode_batches(root, null_tokens), LINE_SCHEMA)
