"""Exact rounding for uptime figures.

Uptime is a ratio of large microsecond counts. Going through floating point
or a rounded decimal quotient can move a value that lies exactly on a
half-hundredth, so the ratio is rounded with integer arithmetic instead:
for ``n >= 0`` and ``d > 0``, ``n / d`` rounded half up is
``(2n + d) div (2d)``. Products are kept in ``decimal(38,0)`` because
microsecond capacities times 10,000 overflow a long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def int_div(a: Column, b: Column) -> Column:
    """Exact integer division (SQL ``div``), truncating toward zero."""
    return F.call_function("div", a, b)


def round_half_up_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to an integer;
    NULL unless the denominator is positive."""
    n = numerator.cast(_WIDE)
    d = denominator.cast(_WIDE)
    q = int_div(F.abs(n) * 2 + d, d * 2)
    return F.when(d > 0, F.when(n < 0, -q).otherwise(q))


def capacity_us(seconds: Column, devices: Column) -> Column:
    """Microseconds that so many devices could be up; wide, as a large fleet
    exceeds a long."""
    return seconds.cast(_WIDE) * F.lit(1_000_000).cast("decimal(7,0)") * devices.cast("decimal(19,0)")


def uptime_percentage(downtime_us: Column, capacity_us: Column) -> Column:
    """``round(100 - 100 * downtime / capacity, 2)`` rounded half up, as
    ``decimal(9,2)``; NULL when the capacity is 0 or NULL."""
    cap = capacity_us.cast(_WIDE)
    hundredths = round_half_up_ratio((cap - downtime_us.cast(_WIDE)) * 10_000, cap)
    return (hundredths.cast("decimal(20,0)") / 100).cast("decimal(9,2)")


def seconds_half_up(micros: Column) -> Column:
    """Whole seconds of a non-negative microsecond count, rounded half up."""
    return int_div(micros.cast("long") + 500_000, F.lit(1_000_000))
