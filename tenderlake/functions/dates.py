"""Date and timestamp parsing without time zones, as native column expressions.

Export dates are wall-clock texts in a few known layouts.  Each layout is
turned into an anchored regular expression; the fields of the first layout
whose expression matches the whole text stand at fixed places and are handed to ``try_make_timestamp_ntz``, so impossible dates (31/02) give null and no
session time zone or daylight-saving rule can move a value.
"""

from __future__ import annotations

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlake.config import DATE_FORMATS

_FIELDS = {"yyyy": ("year", r"(\d{4})"), "MM": ("month", r"(\d{2})"), "dd": ("day", r"(\d{2})"),
           "HH": ("hour", r"(\d{2})"), "mm": ("minute", r"(\d{2})"), "ss": ("second", r"(\d{2})")}
_TOKEN = re.compile("yyyy|MM|dd|HH|mm|ss")


def format_regex(fmt: str) -> tuple[str, list[str]]:
    """Anchored regex for a layout such as ``dd/MM/yyyy HH:mm`` and its fields in order."""
    parts, fields, pos = ["^"], [], 0
    for m in _TOKEN.finditer(fmt):
        parts.append(re.escape(fmt[pos:m.start()]))
        name, rx = _FIELDS[m.group()]
        fields.append(name)
        parts.append(rx)
        pos = m.end()
    parts.append(re.escape(fmt[pos:]) + "$")
    return "".join(parts), fields


def _parse_one(text: Column, fmt: str) -> tuple[Column, Column]:
    """(matches, timestamp) for one layout; every field is as wide as its token and stands where that does."""
    places = {_FIELDS[m.group()][0]: (m.start() + 1, len(m.group())) for m in _TOKEN.finditer(fmt)}

    def part(name: str) -> Column:
        return text.substr(*places[name]).cast("int") if name in places else F.lit(0)

    second, year = part("second"), part("year")
    ts = F.try_make_timestamp_ntz(year, part("month"), part("day"), part("hour"), part("minute"), second)
    return text.rlike(format_regex(fmt)[0]), F.when((second < 60) & (year >= 1), ts)


def coerce_timestamp(col: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Parse trimmed date text with the first layout that matches it whole; else null."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(c)
    out = None
    for fmt in formats:
        matches, ts = _parse_one(text, fmt)
        out = F.when(matches, ts) if out is None else out.when(matches, ts)
    return out.cast("timestamp_ntz")


def saved_day(col: Column | str) -> Column:
    """Day of a saved watermark: ``yyyy-MM-dd`` optionally followed by ``HH:mm:ss``; else null."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    ts = coerce_timestamp(c, ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss"))
    return F.to_date(ts)


def run_day_of_path(col: Column | str) -> Column:
    """Run day encoded in an export path as ``run_date=YYYY-MM-DD``; null when absent or invalid."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_extract(c, r"run_date=(\d{4}-\d{2}-\d{2})", 1)
    return F.to_date(coerce_timestamp(text, ("yyyy-MM-dd",)))


def default_window_start(day: Column) -> Column:
    """Start of the default look-back for a run day: 4 days back on Mondays, else 1."""
    monday = F.weekday(day) == 0
    start = F.date_sub(day, F.when(monday, F.lit(4)).otherwise(F.lit(1)))
    return start.cast("timestamp_ntz")


def midnight(day: Column) -> Column:
    """The day's 00:00 as a zone-less timestamp."""
    return day.cast("timestamp_ntz")


def ts_literal(value: str | datetime | date) -> Column:
    """A zone-less timestamp literal from ``yyyy-MM-dd[ HH:mm[:ss]]`` text, a datetime or a date.

    The value is validated in Python and cast from ISO text, which involves
    no time zone.
    """
    if isinstance(value, datetime):
        moment = value.replace(tzinfo=None)
    elif isinstance(value, date):
        moment = datetime(value.year, value.month, value.day)
    else:
        moment = datetime.fromisoformat(value.strip())
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def day_literal(value: str | date) -> Column:
    """A date literal from ``yyyy-MM-dd`` text or a date."""
    if isinstance(value, datetime):
        value = value.date()
    if not isinstance(value, date):
        value = date.fromisoformat(value.strip())
    return F.lit(value.isoformat()).cast("date")
