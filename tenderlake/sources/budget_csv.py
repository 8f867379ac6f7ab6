"""Reading the semicolon-separated budget files.

Budget files of different runs may order their columns differently and some
start with a byte-order mark.  Spark's CSV source binds one header to all
files of a read, so files are read with the ``binaryFile`` source and parsed
per file on the executors with ``mapInArrow``, binding columns by header
name.  Quoted fields may hold ``;``, doubled quotes and newlines.  Only the
id, currency and budget are kept, all as text.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tenderlake import schemas
from tenderlake.config import BUDGET_HEADERS, NULL_TOKENS
from tenderlake.sources.workbooks import relative_name

# Parsing runs in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUDGET_SCHEMA = schemas.BUDGET_FILE_ROWS


class BudgetFileError(ValueError):
    """A budget file lacking one of the required headers."""


def read_budget_file(name: str, content: bytes, headers: dict[str, str],
                     null_tokens: frozenset[str]) -> list[tuple]:
    """Rows ``(source_file, row_ord, id, currency, budget)`` of one budget file."""
    text = content.decode("utf-8-sig")
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=";", quotechar='"', doublequote=True)
    header = next(reader, None)
    if header is None:
        raise BudgetFileError(f"budget file {name} is empty")
    position = {h.strip(): i for i, h in enumerate(header)}
    missing = [h for h in headers if h not in position]
    if missing:
        raise BudgetFileError(f"budget file {name} lacks headers {missing}")
    idx = {field: position[h] for h, field in headers.items()}
    out = []
    for n, row in enumerate(filter(None, reader), start=1):  # a blank line is no row
        def cell(field: str):
            i = idx[field]
            value = row[i] if i < len(row) else None
            return None if value is None or value in null_tokens else value
        out.append((name, n, cell("id"), cell("currency"), cell("budget")))
    return out


def _parse_batches(root: str, headers: dict[str, str], null_tokens: tuple[str, ...]):
    tokens = frozenset(null_tokens)
    names = ["source_file", "row_ord", "id", "currency", "budget"]
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                rows = read_budget_file(relative_name(path, root), content, headers, tokens)
                cols = list(zip(*rows)) if rows else [[] for _ in names]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(cols, types)], names=names)

    return parse


def scan_budget_csv(spark: SparkSession, root: str, pattern: str = "*.csv",
                    headers: dict[str, str] | None = None,
                    null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Budget rows of every file under ``root``: source_file, data row number from 1, id, currency, budget."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(root).select("path", "content"))
    return files.mapInArrow(_parse_batches(root, dict(headers or BUDGET_HEADERS), null_tokens), BUDGET_SCHEMA)
