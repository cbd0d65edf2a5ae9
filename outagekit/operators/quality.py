"""Checks on the raw event log: unknown event texts, records exported more
than once, and how late events reach the central system."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outagekit.config import AnalysisConfig
from outagekit.functions.time import hour_start, micros_between, month_start, next_month_start
from outagekit.operators.classify import _collect_small
from outagekit.operators.copies import split_copies
from outagekit.operators.reports import months_of


def event_vocabulary_audit(events: DataFrame, vocabulary: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Event texts (NULL included) that are not exactly a vocabulary entry,
    with row count, distinct devices and first and last time seen.

    Rows are first reduced per (event, object), so a device that floods the
    log with one bad text is combined map-side."""
    rows = _collect_small(vocabulary.select("event").where(F.col("event").isNotNull()), config.dimension_collect_limit)
    if rows is not None:
        known = [r["event"] for r in rows]
        unknown = events.where(F.col("event").isNull() | ~F.col("event").isin(known))
    else:
        vocab = vocabulary.select(F.col("event").alias("_known")).distinct()
        unknown = events.join(vocab, events["event"] == vocab["_known"], "left_anti")
    per_device = unknown.groupBy("event", "object").agg(
        F.count(F.lit(1)).alias("rows"), F.min("at").alias("first_at"), F.max("at").alias("last_at")
    )
    return per_device.groupBy("event").agg(
        F.sum("rows").alias("rows"),
        F.count("object").alias("devices"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def repeated_records(log: DataFrame) -> DataFrame:
    """Records exported more than once: rows equal in every column except
    ``line_no`` (NULL equals NULL). Only records that may have a copy are
    grouped. Count and minimum combine map-side, so a large group of copies
    is never gathered in one place."""
    content = [c for c in log.columns if c != "line_no"]
    groups = split_copies(log, content)[0].groupBy(*content).agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select("first_line_no", "copies", "object", "at", "event")


def reception_delay(events: DataFrame) -> DataFrame:
    """Per type, year and month of ``at``: delay from event to reception in
    seconds (mean, maximum) and the rows over ten minutes late."""
    timed = events.where(F.col("at").isNotNull() & F.col("at_external").isNotNull())
    delay = micros_between(F.col("at"), F.col("at_external")) / 1_000_000
    return timed.groupBy("type", F.year("at").alias("year"), F.month("at").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(delay).alias("mean_delay_s"),
        F.max(delay).alias("max_delay_s"),
        F.count(F.when(delay > 600, 1)).alias("late_rows"),
    )


def active_devices_per_month_approx(events: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """Approximate distinct reporting devices per type and month (HyperLogLog++,
    mergeable partial sketches)."""
    timed = events.where(F.col("at").isNotNull())
    return timed.groupBy("type", F.year("at").alias("year"), F.month("at").alias("month")).agg(
        F.approx_count_distinct("object", rsd=relative_sd).alias("devices_approx")
    )


def log_coverage(events: DataFrame, obs_range: DataFrame) -> DataFrame:
    """For every type and calendar month of the observation range: its events, the days without any and the longest
    stretch without any.

    Events are first put together by time, then by hour with the longest gap inside each, so that no step holds more
    than an hour's times or a month's hours of a type, however many events there are.
    """
    times = events.where(F.col("at").isNotNull()).groupBy("type", "at").agg(F.count(F.lit(1)).alias("n")).withColumn("hour", hour_start(F.col("at")))
    earlier = F.lag("at").over(Window.partitionBy("type", "hour").orderBy("at"))
    hours = times.withColumn("gap", micros_between(earlier, F.col("at"))).groupBy("type", "hour").agg(
        F.sum("n").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"), F.max("gap").alias("gap")
    )
    before = F.lag("last").over(Window.partitionBy("type", month_start(F.col("hour"))).orderBy("hour"))
    hours = hours.withColumn("silence", F.greatest("gap", micros_between(F.coalesce(before, month_start(F.col("hour"))), F.col("first"))))
    heard = hours.groupBy("type", month_start(F.col("hour")).alias("month")).agg(
        F.sum("n").alias("n"), F.countDistinct(F.col("hour").cast("date")).alias("days"), F.max("silence").alias("silence"), F.max("last").alias("last")
    )
    months = months_of(obs_range).select(F.col("month_start").cast("timestamp_ntz").alias("start"))
    grid = heard.select(F.col("type").alias("of_type")).distinct().join(months)
    joined = grid.join(heard, grid["of_type"].eqNullSafe(heard["type"]) & (grid["start"] == heard["month"]), "left")
    start, end = F.col("start"), next_month_start(F.col("start"))
    return joined.select(
        F.col("of_type").alias("type"), F.year(start).alias("year"), F.month(start).alias("month"), F.coalesce("n", F.lit(0).cast("long")).alias("events"),
        (F.datediff(end, start) - F.coalesce("days", F.lit(0))).cast("int").alias("silent_days"),
        F.greatest("silence", micros_between(F.coalesce("last", start), end)).alias("longest_silence_us"),
    )
