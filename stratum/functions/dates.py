"""Date parsing and display formatting for API feeds.

Feeds deliver dates as ISO text, bare years, comma lists of years or
``/Date(...)/`` epoch wrappers. All parsing here is zone-free: values become
TIMESTAMP_NTZ built from their parts (or from the epoch offset), are shifted
by a fixed number of hours, and are printed in the display form
``MM/dd/yyyy hh:mm:ss a``. The session time zone never enters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DISPLAY = "MM/dd/yyyy hh:mm:ss a"
ISO = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)\d*(?:Z|[+-]\d{2}:?\d{2})?$"
EPOCH = "1970-01-01 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: dt.datetime | str | Column) -> Column:
    """A zone-less timestamp literal built from text, so the session's time zone doesn't shift it."""
    return (value if isinstance(value, Column) else F.lit(str(value))).cast("timestamp_ntz")


def iso_to_ntz(v: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.fff]`` (a trailing zone mark is ignored) as TIMESTAMP_NTZ; NULL if invalid."""
    v = _col(v)

    def g(i: int) -> Column:
        return F.regexp_extract(v, ISO, i)

    ok = v.rlike(ISO)
    ts = F.try_make_timestamp_ntz(g(1).cast("int"), g(2).cast("int"), g(3).cast("int"), g(4).cast("int"),
                                  g(5).cast("int"), g(6).cast("decimal(8,6)"))
    return F.when(ok, ts)


def shift_and_format(ts: Column, shift_hours: int) -> Column:
    return F.date_format(F.timestamp_add("HOUR", F.lit(shift_hours), ts), DISPLAY)


def parse_mixed_date(v: str | Column, shift_hours: int = 8) -> Column:
    """Display form of a mixed date text; '' when the text is not a date-time or a year.

    Longer than 18 characters: an ISO date-time read as UTC. Exactly four
    characters: that year on 1 January at 12:00. Anything else (plain dates,
    'null', empty, NULL, unparsable) gives ''. The instant is shifted by
    ``shift_hours``.
    """
    v = _col(v)
    year = F.when(v.rlike(r"^\d{4}$"),
                  F.try_make_timestamp_ntz(v.cast("int"), F.lit(1), F.lit(1), F.lit(12), F.lit(0), F.lit(0)))
    ts = F.when(F.length(v) > 18, iso_to_ntz(v)).when(F.length(v) == 4, year)
    return F.coalesce(shift_and_format(ts, shift_hours), F.lit(""))


def parse_epoch_date(v: str | Column, shift_hours: int = 8) -> Column:
    """Display form of the first digit run of ``v`` as epoch time; NULL unless it has 10 or 13 digits.

    Ten digits are seconds, thirteen milliseconds (truncated to seconds). A
    sign or offset after the digits is ignored.
    """
    v = _col(v)
    digits = F.regexp_extract(v, r"(\d+)", 1)
    secs = (F.when(F.length(digits) == 10, digits.cast("long"))
            .when(F.length(digits) == 13, F.floor(digits.cast("long") / F.lit(1000)).cast("long")))
    ts = F.timestamp_add("SECOND", secs, ntz(EPOCH))
    return F.when(secs.isNotNull(), shift_and_format(ts, shift_hours))


def parse_date_list(v: str | Column, shift_hours: int = 8) -> Column:
    """Comma list of dates: each parsed as ``parse_mixed_date``, blanks dropped, rejoined in input order."""
    parts = F.split(_col(v), ",")
    formatted = F.transform(parts, lambda p: parse_mixed_date(p, shift_hours))
    return F.coalesce(F.array_join(F.filter(formatted, lambda s: s != ""), ","), F.lit(""))
