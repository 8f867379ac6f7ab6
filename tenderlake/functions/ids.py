"""Tender id, link and export-path expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlake.config import CATEGORY_CODES, LINK_PREFIX


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_category_code(col: Column | str, codes: tuple[str, ...] = CATEGORY_CODES) -> Column:
    """True when the id contains any code anywhere, case-sensitively; null ids give null.

    Written as a disjunction of ``contains`` so it stays a simple codegen
    predicate instead of a regular expression.
    """
    c = _col(col)
    cond = None
    for code in codes:
        term = c.contains(code)
        cond = term if cond is None else (cond | term)
    return cond


_CODE_PART = r"^(.+)(\d{2})$"


def _last_part(col: Column) -> Column:
    return F.element_at(F.split(col, "-", -1), -1)


def category_code_raw(col: Column | str) -> Column:
    """Code part of an id: its last '-'-part minus two trailing digits; null when malformed."""
    c = _col(col)
    last = _last_part(c)
    ok = c.contains("-") & last.rlike(_CODE_PART)
    return F.when(ok, F.regexp_extract(last, _CODE_PART, 1))


def category_code(col: Column | str) -> Column:
    """Upper-cased code part of a well-formed id (see ``category_code_raw``); null when malformed."""
    return F.upper(category_code_raw(col))


def report_code(col: Column | str) -> Column:
    """Category code as the reports group by it: the id's last '-'-part without its final
    two characters, upper-cased (no check that those are digits)."""
    last = _last_part(_col(col))
    return F.upper(last.substr(F.lit(1), F.greatest(F.length(last) - 2, F.lit(0))))


def id_year(col: Column | str) -> Column:
    """2000 plus the two trailing digits of the id's last part; null when malformed."""
    c = _col(col)
    last = _last_part(c)
    ok = c.contains("-") & last.rlike(_CODE_PART)
    return F.when(ok, F.regexp_extract(last, _CODE_PART, 2).cast("int") + 2000)


def build_link(col: Column | str, prefix: str = LINK_PREFIX) -> Column:
    """Detail-page link: the prefix followed by the id as stored, unescaped."""
    return F.concat(F.lit(prefix), _col(col))


def link_matches_id(link: Column | str, id_col: Column | str) -> Column:
    """True when the link ends with '=' followed by the id exactly."""
    return _col(link).endswith(F.concat(F.lit("="), _col(id_col)))


def budget_file_of(export: Column | str) -> Column:
    """Budget file paired with an export archive: same path, ``.csv`` instead of ``.zip``."""
    return F.regexp_replace(_col(export), r"\.zip$", ".csv")


def export_of_budget_file(path: Column | str) -> Column:
    """Export archive paired with a budget file; null for paths not ending in ``.csv``."""
    c = _col(path)
    return F.when(c.endswith(".csv"), F.regexp_replace(c, r"\.csv$", ".zip"))


def run_dir(path: Column | str) -> Column:
    """Folder of a file path: the text up to its last '/'."""
    return F.regexp_extract(_col(path), r"^(.*)/[^/]*$", 1)


def feed_of_path(path: Column | str) -> Column:
    """Feed named in an export path as ``feed=NAME``; null when absent."""
    return F.nullif(F.regexp_extract(_col(path), r"feed=([^/]+)", 1), F.lit(""))
