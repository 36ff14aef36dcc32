"""Column expressions: calendar keys, NaN handling, safe ratios and audit keys.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

NULL_PART = "<null>"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: ColumnOrName) -> Column:
    """Wall-clock calendar date of a zoneless timestamp (no zone conversion)."""
    return F.to_date(_col(ts))


def parse_day(day) -> "dt.date | None":
    """A reporting day given as a date or ``YYYY-MM-DD`` text; None when it is not a valid day.

    Checked in Python because Spark would read partial text such as ``2025-08``
    as a full date.
    """
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    if isinstance(day, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", day):
        try:
            return dt.date.fromisoformat(day)
        except ValueError:
            return None
    return None


def on_day(ts: ColumnOrName, day) -> Column:
    """Predicate: the timestamp falls on ``day`` (wall clock); always false for an invalid day.

    Written as a half-open timestamp range so Parquet scans can skip row groups.
    """
    d = parse_day(day)
    if d is None:
        return F.lit(False)
    start = dt.datetime.combine(d, dt.time())
    end = start + dt.timedelta(days=1)
    c = _col(ts)
    lo = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")
    return (c >= lo) & (c < hi)


def hour_start(ts: ColumnOrName) -> Column:
    """The zoneless timestamp truncated to its clock hour.

    Built from its parts so that the result stays ``timestamp_ntz`` whatever the
    session time zone is.
    """
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def present(c: ColumnOrName) -> Column:
    """The value with NaN turned into NULL, so aggregates treat both as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or either side is NULL."""
    return F.try_divide(_col(numerator), _col(denominator))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """(end - start) in seconds as a double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / 1e6


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """(end - start) in minutes as a double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / 6e7


EPOCH_NTZ = "1970-01-01 00:00:00"


def wall_clock_instant(ts: ColumnOrName) -> Column:
    """A zoned timestamp whose UTC reading equals the zoneless wall clock.

    Event-time watermarks need a zoned timestamp; this mapping keeps clock
    hours aligned with the wall clock whatever the session time zone is.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), _col(ts))
    return F.timestamp_micros(micros)


def wall_clock_from_instant(ts: ColumnOrName) -> Column:
    """Inverse of ``wall_clock_instant``: back to the zoneless wall clock."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def timestamp_text(ts: ColumnOrName) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` with a trailing fraction only when it is non-zero.

    Casting a zoneless timestamp to text keeps the wall clock and drops trailing
    zeros of the fraction of a second.
    """
    return _col(ts).cast("string")


def record_key(*parts: ColumnOrName) -> Column:
    """Key columns rendered as text and joined with ``|``; NULL parts read ``<null>``."""
    rendered = []
    for p in parts:
        c = _col(p)
        rendered.append(F.coalesce(c.cast("string"), F.lit(NULL_PART)))
    return F.concat_ws("|", *rendered)


def strip_ws(c: ColumnOrName) -> Column:
    """Text with surrounding white space (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def reason_key(reason: ColumnOrName) -> Column:
    """Normalized stoppage reason.

    The text before the first `` - `` (crew notes follow it), trimmed, runs of
    white space collapsed to one space, lower-cased.  NULL stays NULL.
    """
    head = F.substring_index(_col(reason), " - ", 1)
    return F.lower(F.regexp_replace(strip_ws(head), r"\s+", " "))
