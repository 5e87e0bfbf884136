"""Event-time parsing and calendar parts.

Raw event times arrive as text in several forms.  Two are accepted:

* ISO: ``yyyy-MM-dd`` then a space or ``T``, ``HH:mm:ss``, an optional
  fraction of 1 to 6 digits and optionally ``Z`` or an offset ``+HH:MM``;
* US short: ``M/d/yy H:mm`` (one- or two-digit month, day and hour, a
  two-digit year meaning 20yy, two-digit minutes).

Text without an offset is UTC.  Anything else, and impossible calendar
values, parse to null.  Calendar parts are derived from epoch microseconds,
so they never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logsift.functions.addresses import strip_space

_ISO = (r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
        r"(?:\.[0-9]{1,6})?(?:Z|[+-][0-9]{2}:[0-9]{2})?$")
_US_SHORT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_event_time(raw: Column) -> Column:
    """Parse raw event-time text into a UTC ``timestamp``; null where unreadable.

    A regular expression tells the accepted forms apart; the cast, which knows more forms than these, reads the
    values and gives null for impossible ones.
    """
    text = strip_space(raw)
    zoned = (F.substring(text, -1, 1) == "Z") | F.substring(text, -6, 1).isin("+", "-")
    iso = F.when(zoned, text).otherwise(F.concat(text, F.lit("Z")))
    us = F.regexp_replace(text, _US_SHORT, "20$3-$1-$2 $4:$5:00Z")
    return F.when(text.rlike(_ISO), iso.try_cast("timestamp")).when(text.rlike(_US_SHORT), us.try_cast("timestamp"))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a ``timestamp`` (null stays null)."""
    return F.unix_micros(ts)


def whole_units(us: Column, unit: int) -> Column:
    """How many whole ``unit`` microseconds ``us`` is past the epoch, rounded down, in integer arithmetic."""
    return F.call_function("div", us - F.pmod(us, F.lit(unit)), F.lit(unit))


def floor_minute(ts: Column) -> Column:
    """The timestamp truncated to its UTC minute."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_MINUTE)))


def time_part_columns(ts: Column) -> dict[str, Column]:
    """UTC date, hour, minute, weekday (Monday = 0) and weekend flag of ``ts``.

    All parts are null when ``ts`` is null, except ``is_weekend``, which is 0.
    """
    us = F.unix_micros(ts)
    days = whole_units(us, MICROS_PER_DAY)
    weekday = F.pmod(days + F.lit(3), F.lit(7)).cast("int")  # 1970-01-01 was a Thursday
    return {
        "date": F.date_from_unix_date(days.cast("int")),
        "hour": F.pmod(whole_units(us, MICROS_PER_HOUR), F.lit(24)).cast("int"),
        "minute": F.pmod(whole_units(us, MICROS_PER_MINUTE), F.lit(60)).cast("int"),
        "weekday": weekday,
        "is_weekend": F.when(weekday.isin(5, 6), F.lit(1)).otherwise(F.lit(0)).cast("int"),
    }
