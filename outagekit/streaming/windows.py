"""Disconnect counts in event-time windows, kept exact under late rows.

Each micro-batch counts its own down events per key and hour (a partial
aggregate that combines map-side) and stores these partial counts under its
batch id, replacing them if the batch is replayed. The final count of a
window is the sum of its partial counts, so a row arriving days late still
lands in its window, no state has to be held in memory for open windows and
no watermark has to decide when a row is too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outagekit.config import MICROS_PER_SECOND, AnalysisConfig
from outagekit.functions.time import epoch_micros, hour_start
from outagekit.operators.classify import DOWN, with_state


def down_events(events: DataFrame, vocabulary: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Timed events whose text is a disconnect of the vocabulary."""
    return with_state(events, vocabulary, config).where((F.col("state") == DOWN) & F.col("at").isNotNull())


def hourly_counts(down: DataFrame, key: str = "type") -> DataFrame:
    """Down events per ``key`` and one-hour window [start, start + 1 h)."""
    return down.groupBy(key, hour_start(F.col("at")).alias("window_start")).agg(F.count(F.lit(1)).alias("disconnects"))


def sliding_counts(hourly: DataFrame, key: str = "object", hours: int = 24) -> DataFrame:
    """Sums over windows of ``hours`` that start on every hour, from one count per ``key`` and hour; an hour counts in
    every window that holds it.

    Every window is made by the first of its hours that has a count, from the counts up to ``hours`` ahead. So windows
    come up once each, and none have to be put together."""
    number = F.floor(epoch_micros(F.col("window_start")) / (3600 * MICROS_PER_SECOND))
    w = Window.partitionBy(key).orderBy("_hour")
    ahead = F.collect_list(F.struct("_hour", "disconnects")).over(w.rangeBetween(0, hours - 1))
    since = F.coalesce(F.col("_hour") - F.lag("_hour").over(w), F.lit(hours))
    near = hourly.withColumn("_hour", number).select(key, "window_start", "_hour", ahead.alias("_ahead"), F.least(since, F.lit(hours)).alias("_starts"))
    spread = near.withColumn("_back", F.explode(F.sequence(F.lit(0), F.col("_starts").cast("int") - 1)))
    inside = F.filter("_ahead", lambda c: c["_hour"] < F.col("_hour") - F.col("_back") + hours)
    return spread.select(
        key, (F.col("window_start") - F.make_dt_interval(hours=F.col("_back"))).alias("window_start"),
        F.aggregate(inside, F.lit(0).cast("long"), lambda total, c: total + c["disconnects"]).alias("disconnects"),
    )


def window_totals(partials: DataFrame, keys: list[str]) -> DataFrame:
    return partials.groupBy(*keys).agg(F.sum("disconnects").alias("disconnects"))


def begun_later(totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The finished windows (a later one has begun) and the open ones."""
    last = totals.agg(F.max("window_start").alias("_last"))
    marked = totals.join(last)
    return marked.where(F.col("window_start") < F.col("_last")).drop("_last"), marked.where(F.col("window_start") == F.col("_last")).drop("_last")
