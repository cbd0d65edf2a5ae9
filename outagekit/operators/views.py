"""Ordered report views for looking at results.

Every ordering puts NULLs last when ascending and first when descending, and
breaks remaining ties with the other columns in their order, so a listing is
the same on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outagekit.functions.time import micros_between


def ordered(df: DataFrame, *keys: str | tuple[str, bool]) -> DataFrame:
    """Sort by ``keys`` (a name, or (name, descending)), then by every other
    column ascending."""
    order: list[Column] = []
    used = set()
    for k in keys:
        name, desc = (k, False) if isinstance(k, str) else k
        used.add(name)
        order.append(F.col(name).desc_nulls_first() if desc else F.col(name).asc_nulls_last())
    order += [F.col(c).asc_nulls_last() for c in df.columns if c not in used]
    return df.orderBy(*order)


def worst_devices(by_device: DataFrame) -> DataFrame:
    """Devices, lowest uptime first."""
    return ordered(by_device, "up_percentage")


def worst_types(by_type: DataFrame) -> DataFrame:
    """Device types, lowest uptime first."""
    return ordered(by_type, "up_percentage")


def worst_manufacturers(by_type_and_manufacturer: DataFrame) -> DataFrame:
    """Type and manufacturer pairs, lowest uptime first."""
    return ordered(by_type_and_manufacturer, "up_percentage")


def monthly_trend(by_month: DataFrame) -> DataFrame:
    """Each type's months in time order."""
    return ordered(by_month, "type", "year", "month")


def device_history(by_device_and_month: DataFrame, obj: str) -> DataFrame:
    """One device's months (exact name match)."""
    return ordered(by_device_and_month.where(F.col("object") == F.lit(obj)), "type", "year", "month")


def worst_device_months(by_device_and_month: DataFrame) -> DataFrame:
    """All device-months, lowest uptime first."""
    return ordered(by_device_and_month, "up_percentage")


def most_disconnects(by_device_and_month: DataFrame) -> DataFrame:
    """Newest month first, most disconnects first within it."""
    return ordered(by_device_and_month, ("year", True), ("month", True), ("disconnects", True))


def worst_in_month(by_device_and_month: DataFrame, year: int | Column, month: int | Column) -> DataFrame:
    """One month's devices, lowest uptime first."""
    df = by_device_and_month.where((F.col("year") == year) & (F.col("month") == month))
    return ordered(df, "up_percentage")


def worst_of_type_in_month(by_device_and_month: DataFrame, type_: str, year: int | Column, month: int | Column) -> DataFrame:
    """One month's devices of one type, lowest uptime first."""
    df = by_device_and_month.where((F.col("type") == F.lit(type_)) & (F.col("year") == year) & (F.col("month") == month))
    return ordered(df, "up_percentage")


def offline_since(by_last_seen: DataFrame, as_of: str | Column) -> DataFrame:
    """Offline devices with ``offline_us`` = as_of − last disconnect time;
    ``as_of`` is a time text or a timestamp column."""
    as_of_ts = (as_of if isinstance(as_of, Column) else F.lit(as_of)).cast("timestamp_ntz")
    return by_last_seen.withColumn("offline_us", micros_between(F.col("at"), as_of_ts))


def currently_offline(by_last_seen: DataFrame, as_of: str | Column) -> DataFrame:
    """Offline devices, longest offline first (earliest disconnect first)."""
    return ordered(offline_since(by_last_seen, as_of), "at")


def currently_offline_of_type(by_last_seen: DataFrame, type_: str, as_of: str | Column) -> DataFrame:
    """``currently_offline`` for one type."""
    return currently_offline(by_last_seen.where(F.col("type") == F.lit(type_)), as_of)


def device_summary(by_device: DataFrame) -> DataFrame:
    """Short per-device list, lowest uptime first."""
    cols = ["type", "object", "ag", "manufacturer", "disconnects", "up_percentage"]
    return ordered(by_device.select(*cols), "up_percentage")
