"""Column expressions: durations, calendar parts, rounding, key text.

Everything here is a built-in Catalyst expression, so it stays inside
whole-stage code generation. Wall-clock times are ``timestamp_ntz`` and every
duration is computed on the wall clock, independent of the session time zone:
a trip across the spring clock change lasts what its meter shows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_EPOCH = _dt.datetime(1970, 1, 1)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_seconds(ts: ColumnOrName) -> Column:
    """Whole seconds of a wall-clock timestamp since 1970-01-01 00:00:00.

    Built from the value's own date and clock fields, so no time zone is ever
    applied: a wall-clock time inside a spring-forward gap keeps its value in
    any session time zone. A fraction of a second is dropped.
    """
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit(_EPOCH.date())).cast("long")
    return (days * F.lit(86400) + F.hour(ts).cast("long") * F.lit(3600)
            + F.minute(ts).cast("long") * F.lit(60) + F.second(ts).cast("long"))


def wall_minute_index(ts: ColumnOrName) -> Column:
    """Index of the clock minute a wall-clock timestamp falls in (floor)."""
    s = wall_seconds(ts)
    return ((s - F.pmod(s, F.lit(60))) / F.lit(60)).cast("long")


def boundary_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Clock-minute boundaries crossed from ``start`` to ``end``, as a bigint.

    Both times are truncated to the minute first: 10:00:59 to 10:01:00 is 1,
    10:00:00 to 15:00:20 is 300.
    """
    return (wall_minute_index(end) - wall_minute_index(start)).cast("long")


def elapsed_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Elapsed wall-clock seconds from ``start`` to ``end`` divided by 60, a double."""
    return (wall_seconds(end) - wall_seconds(start)) / F.lit(60.0)


def round_half_away(c: ColumnOrName, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero."""
    return F.round(_col(c), places)


def month_label(d: ColumnOrName) -> Column:
    """``yyyy-MM`` of a date or timestamp."""
    return F.date_format(_col(d), "yyyy-MM")


def monday_week_of_year(d: ColumnOrName) -> Column:
    """Monday-based week number as two digits ``00``-``53``.

    Days before the year's first Monday are week ``00``; that Monday starts
    ``01``. This is not the ISO week.
    """
    d = _col(d)
    week = F.floor((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7))
    return F.lpad(week.cast("string"), 2, "0")


def sunday_day_of_week(d: ColumnOrName) -> Column:
    """Day of week counting Sunday = 0 to Saturday = 6."""
    return (F.dayofweek(_col(d)) - F.lit(1)).cast("int")


def is_weekend(d: ColumnOrName) -> Column:
    """True on Saturday and Sunday."""
    return sunday_day_of_week(d).isin(0, 6)


def plain_double_text(c: ColumnOrName) -> Column:
    """A double as the shortest decimal that reads back exactly, never in exponent form.

    ``12.5``, ``10.0``, ``-3.0``; ``1.0E7`` becomes ``10000000.0``. Values Spark
    prints in exponent form are re-printed through a wide decimal and stripped
    of trailing zeros, keeping one digit after the point.
    """
    c = _col(c)
    text = c.cast("string")
    widened = text.try_cast("decimal(38,18)").cast("string")
    stripped = F.regexp_replace(F.regexp_replace(widened, "0+$", ""), r"\.$", ".0")
    return (F.when(c.isNull(), F.lit(None).cast("string"))
             .when(F.instr(text, "E") > 0, F.coalesce(stripped, text))
             .otherwise(text))


def key_part_text(c: ColumnOrName, data_type: str) -> Column:
    """Text of one surrogate-key part; NULL becomes the empty string.

    Integers print in decimal, timestamps as ``yyyy-MM-dd HH:mm:ss`` with a
    fraction only when non-zero, doubles by :func:`plain_double_text`.
    """
    c = _col(c)
    text = plain_double_text(c) if data_type == "double" else c.cast("string")
    return F.coalesce(text, F.lit(""))


def md5_key(parts: list[tuple[ColumnOrName, str]], sep: str = "|") -> Column:
    """Lower-case hex MD5 of the key parts joined by ``sep``."""
    return F.md5(F.concat_ws(sep, *[key_part_text(c, t) for c, t in parts]))


def share_pct(part: ColumnOrName, whole: ColumnOrName, places: int = 2) -> Column:
    """100 * part / whole, rounded; NULL when ``whole`` is zero or NULL."""
    whole = _col(whole)
    return round_half_away(
        F.when(whole != 0, F.lit(100.0) * _col(part) / whole), places)


def guarded_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` where ``den > 0``, else NULL: the input of a conditional mean."""
    den = _col(den)
    return F.when(den > 0, _col(num) / den)
