"""Which events announce an outage: how much oftener one follows within a day than is usual for the same devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagekit.config import AnalysisConfig
from outagekit.functions.time import micros_between
from outagekit.operators.reports import counted
from outagekit.operators.sequence import TimeSlots, running_sum, with_neighbours


def times_before_outages(closed: DataFrame, slots: TimeSlots, config: AnalysisConfig, hours: int = 24) -> DataFrame:
    """The time within ``hours`` before the start of any counted outage, per device, as spans [since, until) that
    neither overlap nor touch."""
    starts = counted(closed, config).where(F.col("object").isNotNull()).select("object", "starting", "id")
    starts = with_neighbours(starts, "object", "starting", "id", ["starting"], slots)
    window = F.make_dt_interval(hours=F.lit(hours))
    apart = F.coalesce((F.col("starting") - window > F.col("prev_starting")).cast("int"), F.lit(1))
    starts = running_sum(starts.withColumn("apart", apart), "object", "starting", ["id"], "apart", "span", slots)
    return starts.groupBy("object", "span").agg((F.min("starting") - window).alias("since"), F.max("starting").alias("until")).drop("span")


def outage_precursors(events: DataFrame, vocabulary: DataFrame, before: DataFrame, obs_range: DataFrame) -> DataFrame:
    """For every type and event text of class other: how many such ``signs`` there were, on how many devices, how many
    an outage ``followed``, how many would be ``expected`` if signs said nothing, and the ratio of the two (``lift``).

    ``before`` holds the spans before outages. Each is at least a day long, so a device and day has two at most, and
    signs find theirs by device and day.
    """
    other = vocabulary.where(F.col("class") == "other").select("event").distinct()
    signs = events.where(F.col("at").isNotNull() & F.col("object").isNotNull()).join(other, "event")
    signs = signs.groupBy("type", "event", "object", "at").agg(F.count(F.lit(1)).alias("n")).withColumn("day", F.col("at").cast("date"))
    days = before.select("object", "since", "until", F.explode(F.sequence(F.col("since").cast("date"), F.col("until").cast("date"))).alias("day"))
    days = days.groupBy("object", "day").agg(F.collect_list(F.struct("since", "until")).alias("spans"))
    followed = F.exists("spans", lambda s: (s["since"] <= F.col("at")) & (F.col("at") < s["until"]))
    found = signs.join(days, ["object", "day"], "left").groupBy("type", "event", "object").agg(F.sum("n").alias("n"), F.sum(F.when(followed, F.col("n")).otherwise(0)).alias("followed"))

    starting, ending = obs_range.select("starting").scalar(), obs_range.select("ending").scalar()
    inside = F.greatest(F.lit(0), micros_between(F.greatest("since", starting), F.least("until", ending)))
    usual = before.groupBy("object").agg((F.sum(inside) / F.max(micros_between(starting, ending))).alias("share"))
    found = found.join(usual, "object", "left").groupBy("type", "event").agg(
        F.sum("n").alias("signs"), F.count(F.lit(1)).alias("devices"), F.sum("followed").alias("followed"), F.sum(F.col("n") * F.coalesce("share", F.lit(0.0))).alias("expected")
    )
    return found.withColumn("lift", F.when(F.col("expected") > 0, F.col("followed") / F.col("expected")))
