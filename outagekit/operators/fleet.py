"""Further fleet statistics derived from the outages."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outagekit.config import MICROS_PER_SECOND, AnalysisConfig
from outagekit.functions.numeric import capacity_us, uptime_percentage
from outagekit.functions.time import epoch_micros, hour_start, month_seconds
from outagekit.operators.outages import latest_types, with_device_parts
from outagekit.operators.reports import counted, months_of


def _with_range_seconds(df: DataFrame, obs_range: DataFrame) -> DataFrame:
    return df.withColumn("_range_seconds", obs_range.select("seconds").scalar())


def fleet_uptime_all_devices(events: DataFrame, closed: DataFrame, obs_range: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Uptime per type over every device that logged an event of that type,
    so healthy devices count in the capacity."""
    devices = (
        events.where(F.col("type").isNotNull())
        .groupBy("type", "object")
        .agg(F.count(F.lit(1)).alias("_events"))
        .groupBy("type")
        .agg(F.count("object").alias("devices"))
    )
    down = counted(closed, config).where(F.col("type").isNotNull()).groupBy("type").agg(F.sum("duration_us").alias("_down"))
    joined = _with_range_seconds(devices.join(down, "type", "left"), obs_range)
    downtime = F.coalesce(F.col("_down"), F.lit(0).cast("long"))
    cap = capacity_us(F.col("_range_seconds"), F.col("devices"))
    return joined.select("type", "devices", downtime.alias("downtime_us"), uptime_percentage(downtime, cap).alias("up_percentage"))


def device_list(events: DataFrame, device_types: DataFrame | None, config: AnalysisConfig) -> DataFrame:
    """Every device of the log with its type, that of its latest typed event, and its manufacturer."""
    return with_device_parts(latest_types(events), device_types, config).select("object", "type", "manufacturer")


def availability_cube(devices: DataFrame, pieces: DataFrame, obs_range: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Uptime per type, manufacturer and month of the observation range, and for every combination of the three taken
    as totals (``all_types``, ``all_manufacturers``, ``all_months``).

    Every device of ``devices`` counts in every month, under its own type and manufacturer. ``pieces`` are the outages
    cut at month starts. A device has one row a month and one for all months, so that counting rows counts devices.
    """
    year, month = F.year("month_start"), F.month("month_start")
    months = months_of(obs_range).select(F.lit(False).alias("all_months"), year.alias("year"), month.alias("month"), month_seconds(year, month).alias("seconds"))
    whole = obs_range.where(F.col("seconds").isNotNull()).select(F.lit(True).alias("all_months"), F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"), "seconds")
    months = months.unionByName(whole)

    def totals(df: DataFrame, keys: list[str], *sums: Column) -> DataFrame:
        flags = F.grouping("type").cast("boolean").alias("all_types"), F.grouping("manufacturer").cast("boolean").alias("all_manufacturers")
        sets = [[*keys, *group] for group in (["type", "manufacturer"], ["type"], ["manufacturer"], [])]
        return df.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in [*keys, "type", "manufacturer"]]).agg(*flags, *sums)

    monthly = counted(pieces, config).where(F.col("object").isNotNull()).groupBy("object", "year", "month").agg(F.sum("duration_us").alias("us"))
    each = monthly.withColumn("all_months", F.lit(False)).unionByName(
        monthly.groupBy("object").agg(F.sum("us").alias("us")).withColumn("all_months", F.lit(True)), allowMissingColumns=True
    )
    down = totals(each.join(devices, "object"), ["all_months", "year", "month"], F.count(F.lit(1)).alias("devices_down"), F.sum("us").alias("downtime_us"))
    fleet = totals(devices, [], F.count(F.lit(1)).alias("devices")).join(months)
    keys = ["all_types", "all_manufacturers", "all_months", "type", "manufacturer", "year", "month"]
    same = reduce(and_, [fleet[c].eqNullSafe(down[c]) for c in keys])
    joined = fleet.join(down, same, "left").select(*[fleet[c] for c in keys], "devices", "seconds", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("devices_down", "downtime_us")])
    return joined.select(*keys, "devices", "devices_down", "downtime_us", uptime_percentage(F.col("downtime_us"), capacity_us(F.col("seconds"), F.col("devices"))).alias("up_percentage"))


def repair_and_failure_times(closed: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Mean time to repair and mean time between failures per device.

    A device's outages do not overlap, so the gaps between consecutive
    counted outages add up to (last end − first start − total duration); the
    mean follows from plain aggregates, with no ordering of the outages.
    """
    c = counted(closed, config).where(F.col("object").isNotNull())
    start, end = epoch_micros(F.col("starting")), epoch_micros(F.col("ending"))
    g = c.groupBy("object").agg(
        F.count(F.lit(1)).alias("outages"),
        F.sum("duration_us").alias("_down"),
        F.min(start).alias("_first_start"),
        F.max(end).alias("_last_end"),
    )
    gaps = F.col("_last_end") - F.col("_first_start") - F.col("_down")
    return g.select(
        "object",
        "outages",
        (F.col("_down") / F.col("outages") / MICROS_PER_SECOND).alias("mttr_s"),
        F.when(F.col("outages") > 1, gaps / (F.col("outages") - 1) / MICROS_PER_SECOND).alias("mtbf_s"),
    )


def outage_duration_quantiles(closed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact outage count and approximate median, 90th and 99th percentile of
    outage length (s) per type; rank error is at most 1/accuracy."""
    secs = F.col("duration_us") / MICROS_PER_SECOND
    g = closed.groupBy("type").agg(
        F.count(F.lit(1)).alias("outages"),
        F.percentile_approx(secs, [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select("type", "outages", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50_s", "p90_s", "p99_s"])])


def top_worst_devices_per_type(closed: DataFrame, config: AnalysisConfig, top: int = 10) -> DataFrame:
    """The ``top`` devices with the most counted downtime in each type; ties
    by name, NULL last. The per-type limit is applied before the shuffle."""
    per_device = counted(closed, config).groupBy("type", "object").agg(F.sum("duration_us").alias("downtime_us"))
    w = Window.partitionBy("type").orderBy(F.col("downtime_us").desc(), F.col("object").asc_nulls_last())
    ranked = per_device.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("type", "rank", "object", "downtime_us")


def uptime_by_intersection(closed: DataFrame, obs_range: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Uptime per road intersection over its devices with a counted outage."""
    c = counted(closed, config).where(F.col("ag").isNotNull() & (F.col("ag") != ""))
    per_device = c.groupBy("ag", "object").agg(F.sum("duration_us").alias("_down"))
    g = per_device.groupBy("ag").agg(F.count("object").alias("devices"), F.sum("_down").alias("downtime_us"))
    joined = _with_range_seconds(g, obs_range)
    cap = capacity_us(F.col("_range_seconds"), F.col("devices"))
    return joined.select("ag", "devices", "downtime_us", uptime_percentage(F.col("downtime_us"), cap).alias("up_percentage"))


def month_over_month_change(by_device_and_month: DataFrame) -> DataFrame:
    """Change of a device's monthly uptime from the calendar month before,
    where both months have a row of the same type. The window per device and
    type holds at most one row per month."""
    typed = by_device_and_month.where(F.col("type").isNotNull())
    month_index = F.col("year") * 12 + F.col("month")
    w = Window.partitionBy("object", "type").orderBy("year", "month")
    df = typed.select(
        "object", "type", "year", "month", "up_percentage",
        F.lag(month_index).over(w).alias("_prev_index"),
        F.lag("up_percentage").over(w).alias("_prev_up"),
    )
    change = (F.col("up_percentage") - F.col("_prev_up")).cast("decimal(9,2)")
    return df.where(F.col("_prev_index") == month_index - 1).select(
        "object", "type", "year", "month", "up_percentage", change.alias("change")
    )


def hourly_outage_profile(closed: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Counted outages by type, weekday (1 Monday to 7 Sunday) and hour of
    the start."""
    c = counted(closed, config)
    return c.groupBy(
        "type",
        (F.weekday("starting") + 1).alias("weekday"),
        F.hour("starting").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("outages"), F.sum("duration_us").alias("downtime_us"))


def flapping_devices(closed: DataFrame, minimum_starts: int = 5) -> DataFrame:
    """Devices with at least ``minimum_starts`` outages starting within one
    clock hour, any length."""
    g = closed.groupBy("object", hour_start(F.col("starting")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("outages"), F.sum("duration_us").alias("downtime_us")
    )
    return g.where(F.col("outages") >= minimum_starts)
