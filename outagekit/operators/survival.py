"""How long devices stay up after an outage: survival curves with spells that are still running (Kaplan-Meier)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outagekit.config import MICROS_PER_SECOND, SECONDS_PER_DAY, AnalysisConfig
from outagekit.functions.numeric import int_div
from outagekit.functions.time import micros_between
from outagekit.operators.reports import counted
from outagekit.operators.sequence import TimeSlots, with_neighbours


def uptime_spells(closed: DataFrame, offline_now: DataFrame, events: DataFrame, slots: TimeSlots, config: AnalysisConfig) -> DataFrame:
    """The spell of uptime after every counted outage: type and manufacturer of the outage, whole ``days`` and whether
    the spell ``failed``.

    It fails at the device's next counted outage or, after its last one, when the device went offline for good
    (``offline_now`` lists such devices with that time). Otherwise it was still running at the log's last event.
    """
    ends = counted(closed, config).where(F.col("object").isNotNull()).select("id", "object", "type", "manufacturer", "starting", "ending")
    ends = with_neighbours(ends, "object", "ending", "id", ["type", "manufacturer", "ending"], slots)
    between = ends.where(F.col("prev_id").isNotNull()).select(
        F.col("prev_type").alias("type"), F.col("prev_manufacturer").alias("manufacturer"), F.col("prev_ending").alias("since"), F.col("starting").alias("until"), F.lit(True).alias("failed")
    )
    gone = offline_now.where(F.col("at").isNotNull()).select("object", "at")
    last = ends.where(F.col("next_id").isNull()).join(gone, "object", "left")
    last = last.select("type", "manufacturer", F.col("ending").alias("since"), F.coalesce("at", events.agg(F.max("at")).scalar()).alias("until"), F.col("at").isNotNull().alias("failed"))
    days = int_div(micros_between(F.col("since"), F.col("until")), F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND))
    return between.unionByName(last).select("type", "manufacturer", days.cast("int").alias("days"), "failed")


def survival_curves(spells: DataFrame) -> DataFrame:
    """For every type, manufacturer and length (``day``) at which a spell fails: the spells of that length or longer
    (``at_risk``), the ``failures`` and the share ``surviving`` beyond it.

    Spells are first counted by length, so the windows hold one row for each length of a group.
    """
    group = ["type", "manufacturer"]
    lengths = spells.groupBy(*group, F.col("days").alias("day")).agg(F.count(F.lit(1)).alias("spells"), F.count(F.when(F.col("failed"), 1)).alias("failures"))
    longer = Window.partitionBy(*group).orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    shorter = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    steps = lengths.withColumn("at_risk", F.sum("spells").over(longer)).where(F.col("failures") > 0)
    return steps.select(*group, "day", "at_risk", "failures", F.product(1 - F.col("failures") / F.col("at_risk")).over(shorter).alias("surviving"))
