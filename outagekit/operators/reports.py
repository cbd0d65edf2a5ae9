"""Uptime reports.

Every report divides downtime by a capacity and rounds the uptime exactly
(half up, two places). Only outages, or monthly pieces, of at least the
configured minimum count. Aggregation is done in two levels: first per
device, which shrinks the data map-side even for the busiest device, then per
report group, where distinct devices are simply the non-NULL device rows. The
one-row observation range is joined after aggregating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagekit.config import (
    MICROS_PER_SECOND,
    SECONDS_GAINED_PER_TEXT_YEAR,
    SECONDS_PER_TEXT_MONTH,
    AnalysisConfig,
)
from outagekit.functions.numeric import capacity_us, int_div, uptime_percentage
from outagekit.functions.time import month_seconds, month_start, next_month_start, seconds_between

RANGE_COLUMNS = ["first_year", "first_month", "last_year", "last_month", "starting", "ending", "seconds"]
BY_DEVICE_COLUMNS = ["type", "object", "ag", "type_code", "manufacturer", "nr", "disconnects", "up_percentage", "sum_us", "avg_us", "max_us"]
BY_TYPE_COLUMNS = ["type", "devices", "up_percentage", "disconnects", "sum_us", "avg_us", "max_us"]
BY_TYPE_AND_MANUFACTURER_COLUMNS = [
    "type", "manufacturer", "devices", "up_percentage", "disconnects", "disconnects_per_device", "sum_us", "avg_us", "max_us",
]
BY_MONTH_COLUMNS = ["type", "manufacturer", "year", "month", "devices", "up_percentage", "disconnects", "avg_us", "max_us"]
BY_DEVICE_AND_MONTH_COLUMNS = [
    "type", "manufacturer", "ag", "object", "year", "month", "up_percentage", "disconnects", "sum_us", "avg_us", "max_us",
]

_US_TEXT_MONTH = SECONDS_PER_TEXT_MONTH * MICROS_PER_SECOND


def observation_range(events: DataFrame) -> DataFrame:
    """The whole calendar months the log covers, from events of any kind.

    ``first_month`` and ``last_month`` are the least and greatest month
    numbers regardless of year. An empty log gives one row of NULLs.
    """
    timed = events.where(F.col("at").isNotNull())
    agg = timed.agg(
        F.min("at").alias("_lo"),
        F.max("at").alias("_hi"),
        F.min(F.month("at")).alias("first_month"),
        F.max(F.month("at")).alias("last_month"),
    )
    starting = month_start(F.col("_lo"))
    ending = next_month_start(F.col("_hi"))
    return agg.select(
        F.year("_lo").alias("first_year"),
        "first_month",
        F.year("_hi").alias("last_year"),
        "last_month",
        starting.alias("starting"),
        ending.alias("ending"),
        seconds_between(starting, ending).alias("seconds"),
    )


def months_of(obs_range: DataFrame) -> DataFrame:
    """The calendar months of the observation range, by their first day (``month_start``)."""
    last = F.add_months(F.col("ending").cast("date"), -1)
    return obs_range.select(F.explode(F.sequence(F.col("starting").cast("date"), last, F.expr("INTERVAL 1 MONTH"))).alias("month_start"))


def counted(df: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Outages or pieces long enough to count (inclusive); NULL lengths drop."""
    return df.where(F.col("duration_us") >= F.lit(config.minimum_outage_us))


def _text_year_bonus_us(blocks: F.Column, config: AnalysisConfig) -> F.Column:
    """Extra downtime (µs) for every 12 whole 30-day blocks, unless exact."""
    if config.exact_seconds:
        return F.lit(0).cast("long")
    return int_div(blocks, F.lit(12)) * F.lit(SECONDS_GAINED_PER_TEXT_YEAR * MICROS_PER_SECOND)


def device_totals(outage_rows: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Counted closed outages per device (type, object and name parts)."""
    d = F.col("duration_us")
    return counted(outage_rows, config).groupBy("type", "object", "ag", "type_code", "manufacturer", "nr").agg(
        F.count(d).alias("_n"),
        F.count("type").alias("_typed"),
        F.sum(d).alias("sum_us"),
        F.max(d).alias("max_us"),
        F.sum(int_div(d, F.lit(_US_TEXT_MONTH))).alias("_blocks"),
    )


def _with_capacity(df: DataFrame, obs_range: DataFrame) -> DataFrame:
    """Attach the range's seconds as a scalar subquery: the range is one
    row, computed once and inlined into every row's expression."""
    return df.withColumn("_range_seconds", obs_range.select("seconds").scalar())


def by_device(totals: DataFrame, obs_range: DataFrame, config: AnalysisConfig, text_years: bool = False) -> DataFrame:
    """Per device: outage count, uptime over the whole range, and the sum,
    mean and maximum outage length. Downtime is the plain sum; with
    ``text_years`` it gains 453,600 s per 12 whole 30-day months."""
    df = _with_capacity(totals, obs_range)
    down = F.col("sum_us") + _text_year_bonus_us(F.col("_blocks"), config) if text_years else F.col("sum_us")
    cap = F.col("_range_seconds") * MICROS_PER_SECOND
    return df.select(
        "type", "object", "ag", "type_code", "manufacturer", "nr",
        F.col("_n").alias("disconnects"),
        uptime_percentage(down, cap).alias("up_percentage"),
        "sum_us",
        (F.col("sum_us") / F.col("_n")).alias("avg_us"),
        "max_us",
    )


def _group_totals(totals: DataFrame, keys: list[str]) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.count("object").alias("devices"),
        F.sum("_typed").alias("disconnects"),
        F.sum("sum_us").alias("sum_us"),
        F.sum("_n").alias("_n"),
        F.max("max_us").alias("max_us"),
        F.sum("_blocks").alias("_blocks"),
    )


def _fleet_uptime(df: DataFrame, config: AnalysisConfig) -> F.Column:
    down = F.col("sum_us") + _text_year_bonus_us(F.col("_blocks"), config)
    cap = capacity_us(F.col("_range_seconds"), F.col("devices"))
    return uptime_percentage(down, cap)


def by_type(totals: DataFrame, obs_range: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Per type: devices with a counted outage, uptime over range × devices,
    outage count (typed outages only) and length statistics."""
    df = _with_capacity(_group_totals(totals, ["type"]), obs_range)
    return df.select(
        "type", "devices",
        _fleet_uptime(df, config).alias("up_percentage"),
        "disconnects", "sum_us",
        (F.col("sum_us") / F.col("_n")).alias("avg_us"),
        "max_us",
    )


def by_type_and_manufacturer(totals: DataFrame, obs_range: DataFrame, config: AnalysisConfig) -> DataFrame:
    """As ``by_type`` per type and manufacturer, plus whole disconnects per device."""
    df = _with_capacity(_group_totals(totals, ["type", "manufacturer"]), obs_range)
    per_device = F.when(F.col("devices") != 0, int_div(F.col("disconnects"), F.col("devices")))
    return df.select(
        "type", "manufacturer", "devices",
        _fleet_uptime(df, config).alias("up_percentage"),
        "disconnects",
        per_device.alias("disconnects_per_device"),
        "sum_us",
        (F.col("sum_us") / F.col("_n")).alias("avg_us"),
        "max_us",
    )


def device_month_totals(pieces: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Counted month pieces per device and month. Open outages have NULL type
    and manufacturer, so a device can have a second, untyped row in a month."""
    d = F.col("duration_us")
    return counted(pieces, config).groupBy("type", "manufacturer", "ag", "object", "year", "month").agg(
        F.count("type").alias("disconnects"),
        F.count(d).alias("_n"),
        F.sum(d).alias("sum_us"),
        F.max(d).alias("max_us"),
    )


def by_device_and_month(month_totals: DataFrame) -> DataFrame:
    """Per device and month: uptime over the month's seconds and piece statistics."""
    cap = month_seconds(F.col("year"), F.col("month")) * MICROS_PER_SECOND
    return month_totals.select(
        "type", "manufacturer", "ag", "object", "year", "month",
        uptime_percentage(F.col("sum_us"), cap).alias("up_percentage"),
        "disconnects", "sum_us",
        (F.col("sum_us") / F.col("_n")).alias("avg_us"),
        "max_us",
    )


def by_month(month_totals: DataFrame) -> DataFrame:
    """Per type, manufacturer and month: devices, uptime over month seconds ×
    devices, typed piece count and piece length mean and maximum."""
    g = month_totals.groupBy("type", "manufacturer", "year", "month").agg(
        F.countDistinct("object").alias("devices"),
        F.sum("disconnects").alias("disconnects"),
        F.sum("sum_us").alias("sum_us"),
        F.sum("_n").alias("_n"),
        F.max("max_us").alias("max_us"),
    )
    cap = capacity_us(month_seconds(F.col("year"), F.col("month")), F.col("devices"))
    return g.select(
        "type", "manufacturer", "year", "month", "devices",
        uptime_percentage(F.col("sum_us"), cap).alias("up_percentage"),
        "disconnects",
        (F.col("sum_us") / F.col("_n")).alias("avg_us"),
        "max_us",
    )


def outage_stddev(outage_rows: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Per device: counted outages, their mean and sample standard deviation
    in seconds (NULL for a single outage)."""
    secs = F.col("duration_us") / MICROS_PER_SECOND
    return counted(outage_rows, config).groupBy("object").agg(
        F.count(secs).alias("outages"),
        F.avg(secs).alias("mean_s"),
        F.stddev_samp(secs).alias("stddev_s"),
    )
