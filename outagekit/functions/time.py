"""Calendar arithmetic on wall-clock timestamps (``timestamp_ntz``).

Everything stays in zone-less timestamps and dates so results never depend on
the session time zone or daylight-saving changes.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start_date(ts: Column) -> Column:
    """First day of the month of ``ts`` as a date."""
    return F.trunc(ts.cast("date"), "month")


def month_start(ts: Column) -> Column:
    """First instant of the month of ``ts``."""
    return month_start_date(ts).cast("timestamp_ntz")


def next_month_start(ts: Column) -> Column:
    """First instant of the month after the month of ``ts``."""
    return F.add_months(month_start_date(ts), 1).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds (NULL if either is NULL)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds."""
    return F.timestamp_diff("SECOND", start, end)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts)


def order_number(ts: Column, tie: Column) -> Column:
    """One number that orders rows by time, no time last, then by the long ``tie``. Its greatest and least values are
    found by a hash aggregate, those of a struct only after a sort."""
    micros = F.coalesce(epoch_micros(ts), F.lit(10**18)).cast("decimal(19,0)")
    return micros * F.lit(Decimal(2 * 10**19)) + tie.cast("decimal(19,0)")


def month_seconds(year: Column, month: Column) -> Column:
    """Length in seconds of calendar month ``year``-``month``."""
    days = F.day(F.last_day(F.make_date(year, month, F.lit(1))))
    return days.cast("long") * F.lit(86_400)


def ntz_literal(text: str) -> Column:
    """A wall-clock timestamp literal, independent of the session time zone."""
    return F.lit(text).cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to its clock hour, kept zone-less."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0))
