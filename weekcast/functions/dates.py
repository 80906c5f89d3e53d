"""Day parsing and the week bucket counted backwards from an anchor date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _digit(text: Column, pos: int) -> Column:
    ch = F.substring(text, pos, 1)
    return (ch >= F.lit("0")) & (ch <= F.lit("9"))


def parse_day(col: Column | str, fmt: str = "yyyyMMdd") -> Column:
    """Parse day text; text that is not a valid date fails the job.

    ``yyyyMMdd`` takes a fast path: the eight characters are rearranged to
    ``yyyy-MM-dd`` and cast, which avoids a date formatter per row.  The cast
    rejects impossible days (``20180230``) and the length and digit checks
    reject text the cast would tolerate.  Other formats use ``try_to_date``.
    Either way a NULL parse of non-NULL text raises, whatever the session's
    ANSI setting, so no row is dropped silently.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    if fmt == "yyyyMMdd":
        iso = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
        shaped = (F.length(text) == 8) & _digit(text, 1) & _digit(text, 8)
        parsed = F.when(shaped, iso.try_cast("date"))
    else:
        parsed = F.try_to_date(text, fmt)
    # coalesce computes the parse once; testing it for NULL first would compute it twice for every row.
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(F.concat(F.lit("invalid date text: "), text)).cast("date")))


def week_of(day: Column | str, anchor: dt.date) -> Column:
    """``floor((anchor - day) / 7 days)`` as an int; days after the anchor give negative weeks.

    Floor, not truncation: the day after the anchor is week -1, not week 0.
    """
    d = F.col(day) if isinstance(day, str) else day
    return F.floor(F.datediff(F.lit(anchor), d) / F.lit(7)).cast("int")


def minus_days(day: Column | str, days: Column | str) -> Column:
    """``day - days`` for an integral day count of any width."""
    d = F.col(day) if isinstance(day, str) else day
    n = F.col(days) if isinstance(days, str) else days
    return F.date_sub(d, n.cast("int"))
