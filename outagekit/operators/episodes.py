"""Outages seen together: a device's outages merged into episodes, and the
times when several devices of one intersection were down at once.

Both are gaps-and-islands problems over a time-ordered sequence per key.
They are solved with the hot-key-safe neighbour and running-sum operators,
so one busy device or intersection is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outagekit.config import MICROS_PER_SECOND
from outagekit.functions.time import micros_between, order_number
from outagekit.operators.sequence import TimeSlots, by_slot, running_sum, with_neighbours


def merged_episodes(closed: DataFrame, slots: TimeSlots, max_gap_seconds: int = 600) -> DataFrame:
    """Per device, outages (ordered by start, then id) join one episode while
    each starts less than ``max_gap_seconds`` after the previous one ends.

    One row per episode: its first start, last end, number of outages and
    summed outage length. Episodes are put together within each time slot,
    in one pass; then only the first and last of every slot can go on in
    another one.
    """
    rows = by_slot(closed.select("id", "object", "starting", "ending", "duration_us"), "object", "starting", slots, "_part")
    w = Window.partitionBy("object", "_part").orderBy("starting", "id")
    upto = (Window.unboundedPreceding, Window.currentRow)

    def apart(end: Column, start: str) -> Column:
        return F.coalesce(micros_between(end, F.col(start)) >= max_gap_seconds * MICROS_PER_SECOND, F.lit(True))

    opens = apart(F.lag("ending").over(w), "starting").cast("int")
    rows = rows.withColumns({"_opens": opens, "_last": F.lead("id").over(w).isNull()}).withColumn("_number", F.sum("_opens").over(w.rowsBetween(*upto)))
    found = rows.groupBy("object", "_part", "_number").agg(
        F.min("starting").alias("episode_start"),
        F.max("ending").alias("episode_end"),
        F.count(F.lit(1)).alias("outages"),
        F.sum("duration_us").alias("down_us"),
        F.max_by("ending", order_number(F.col("starting"), F.col("id"))).alias("_end"),
        F.max("_last").alias("_last"),
    )
    columns = ["object", "episode_start", "episode_end", "outages", "down_us"]
    if slots.starts is None:
        return found.select(*columns)
    at_edge = (F.col("_number") == 1) | F.col("_last")
    along = Window.partitionBy("object").orderBy("_part", "_number")
    opens = ((F.col("_number") > 1) | apart(F.lag("_end").over(along), "episode_start")).cast("int")
    edges = found.where(at_edge).withColumn("_opens", opens).withColumn("_episode", F.sum("_opens").over(along.rowsBetween(*upto)))
    joined = edges.groupBy("object", "_episode").agg(
        F.min("episode_start").alias("episode_start"), F.max("episode_end").alias("episode_end"), F.sum("outages").alias("outages"), F.sum("down_us").alias("down_us")
    )
    return found.where(~at_edge).select(*columns).unionByName(joined.select(*columns))


def intersection_wide_outages(closed: DataFrame, slots: TimeSlots, minimum_devices: int = 2) -> DataFrame:
    """Per non-empty intersection (``ag``), the maximal intervals
    [starting, ending) during which at least ``minimum_devices`` of its
    devices are inside an outage, with the most devices down at once.

    Outages of one device never overlap, so open outages count distinct
    devices. Starts and ends become +1 and -1 steps, netted per instant
    (map-side), then a running sum per intersection gives how many are down
    from each instant to the next.
    """
    c = closed.where(F.col("ag").isNotNull() & (F.col("ag") != ""))
    steps = c.select("ag", F.col("starting").alias("t"), F.lit(1).alias("d")).unionByName(
        c.select("ag", F.col("ending").alias("t"), F.lit(-1).alias("d"))
    )
    net = steps.groupBy("ag", "t").agg(F.sum("d").alias("d"))
    counted = running_sum(net, "ag", "t", [], "d", "down", slots)
    linked = with_neighbours(counted, "ag", "t", "t", ["down"], slots)
    busy = F.col("down") >= minimum_devices
    was_busy = F.coalesce(F.col("prev_down") >= minimum_devices, F.lit(False))
    flagged = linked.withColumn("_opens", F.when(busy & ~was_busy, 1).otherwise(0))
    islands = running_sum(flagged, "ag", "t", [], "_opens", "_island", slots)
    return (
        islands.where(busy)
        .groupBy("ag", "_island")
        .agg(F.min("t").alias("starting"), F.max("next_t").alias("ending"), F.max("down").cast("long").alias("peak"))
        .drop("_island")
    )
