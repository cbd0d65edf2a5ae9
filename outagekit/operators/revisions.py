"""How monthly uptime changed after it was first reported, through events that arrived late.

The first report of a month knows only the events received before the month's end. What it says about a month
depends on the device's known events of that month, the last known one before and the first known one after. So each
event goes through the timeline once, in its own month, and of earlier and later months only those two neighbours
are added, set on the month's edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outagekit.config import MICROS_PER_SECOND, AnalysisConfig
from outagekit.functions.numeric import int_div, uptime_percentage
from outagekit.functions.time import micros_between, month_seconds, order_number
from outagekit.operators.classify import DOWN, UP
from outagekit.operators.reports import counted, observation_range
from outagekit.operators.sequence import TimeSlots, find_slots, with_neighbours

_STATES = (None, DOWN, UP)


def _month_number(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def _month_start(number: Column) -> Column:
    return F.make_date(int_div(number, F.lit(12)).cast("int"), number % 12 + 1, F.lit(1)).cast("timestamp_ntz")


def _state_of(ranked: Column) -> Column:
    return F.get(F.array(*[F.lit(s) for s in _STATES]), F.pmod(ranked, F.lit(4)).cast("int"))


def first_reported(events: DataFrame, slots: TimeSlots, config: AnalysisConfig) -> DataFrame:
    """Counted downtime (``sum_us``) per object, year and month as known at the month's end.

    ``events`` has a ``state``. An event is known from ``at_external`` on, or else from ``at``; one without either was
    always known. ``slots`` are those of the events' busy devices."""
    code = F.when(F.col("state") == DOWN, 1).when(F.col("state") == UP, 2).otherwise(0)
    known = events.select(
        "id", "at", "object", "state",
        _month_number(F.col("at")).alias("own"),
        _month_number(F.coalesce("at_external", "at")).alias("received"),
        (order_number(F.col("at"), F.col("id")) * 4 + code).alias("ranked"),
    )
    # Of a device's events with the same two months, other months need only the first and the last. These few rows are
    # stored: the range of months and the steps below would each read the log for them otherwise.
    ends = known.groupBy("object", "own", "received").agg(F.min("ranked").alias("first"), F.max("ranked").alias("last")).checkpoint()
    obs_range = observation_range(ends.select(_month_start(F.col("own")).alias("at")))
    first = obs_range.select(_month_number(F.col("starting"))).scalar()
    last = obs_range.select(_month_number(F.col("ending")) - 1).scalar()
    received = F.coalesce("received", first)
    ends = ends.withColumn("received", received)
    inside = known.where(received <= F.col("own")).select("object", F.col("own").alias("month"), "id", "at", "state", F.lit(True).alias("inside"))

    # The last event before a month: that of the latest month in which an event became a known earlier one.
    turns = ends.where(F.col("own").isNotNull()).groupBy("object", F.greatest(F.col("own") + 1, F.col("received")).alias("since")).agg(F.max("last").alias("ranked"))
    order = Window.partitionBy("object").orderBy("since")
    turns = turns.where(F.col("since") <= last).select(
        "object", "since", F.max("ranked").over(order).alias("ranked"), F.coalesce(F.lead("since").over(order) - 1, last).alias("until")
    )
    before = turns.select("object", F.explode(F.sequence("since", "until")).alias("month"), F.lit(-(2**63)).alias("id"), _state_of(F.col("ranked")).alias("state"))
    before = before.withColumn("at", _month_start(F.col("month")))

    # The first event after a month that was known by then: its clock ran ahead, or it has no time.
    early = ends.where(F.col("own").isNull() | (F.col("received") < F.col("own"))).withColumnRenamed("first", "ranked")
    early = early.withColumns({"received": F.greatest("received", first), "until": F.coalesce(F.col("own") - 1, last)}).where(F.col("received") <= F.col("until"))
    early = early.select("object", F.explode(F.sequence("received", "until")).alias("month"), F.struct("ranked", F.col("own").isNotNull().alias("timed")).alias("next"))
    after = early.groupBy("object", "month").agg(F.min("next").alias("next"))
    after = after.select("object", "month", F.lit(2**63 - 1).alias("id"), _state_of(F.col("next.ranked")).alias("state"), F.when(F.col("next.timed"), _month_start(F.col("month") + 1)).alias("at"))

    edges = before.unionByName(after).withColumn("inside", F.lit(False))
    rows = inside.unionByName(edges).select(F.struct("object", "month").alias("part"), "id", "at", "state", "inside")
    busy = slots if slots.starts is None else find_slots(rows, "part", "at", config)
    rows = with_neighbours(rows, "part", "at", "id", ["id", "at", "state"], busy)

    up, down = F.col("state") == UP, F.col("state") == DOWN
    month = F.col("part.month")
    length = (
        F.when(up & (F.col("prev_state") == DOWN), micros_between(F.col("prev_at"), F.col("at")))
        .when(F.col("inside") & up & F.col("prev_id").isNull(), micros_between(_month_start(month), F.col("at")))
        .when(F.col("inside") & down & F.col("next_id").isNull(), micros_between(F.col("at"), _month_start(month + 1)))
    )
    pieces = rows.select("part.object", int_div(month, F.lit(12)).cast("int").alias("year"), (month % 12 + 1).alias("month"), length.alias("duration_us"))
    return counted(pieces, config).groupBy("object", "year", "month").agg(F.sum("duration_us").alias("sum_us"))


def report_revisions(first: DataFrame, current: DataFrame) -> DataFrame:
    """Downtime and uptime of every device and month in the first and in the current report, and the change.

    Both have ``object``, ``year``, ``month`` and ``sum_us``, in any number of rows; a month missing in one had no downtime."""
    keys = ["object", "year", "month"]
    none = F.lit(0).cast("long")
    both = first.select(*keys, F.col("sum_us").alias("first_us"), none.alias("current_us")).unionByName(
        current.select(*keys, none.alias("first_us"), F.col("sum_us").alias("current_us"))
    )
    both = both.groupBy(*keys).agg(F.sum("first_us").alias("first_us"), F.sum("current_us").alias("current_us"))
    capacity = month_seconds(F.col("year"), F.col("month")) * MICROS_PER_SECOND
    both = both.withColumns({"first_up": uptime_percentage(F.col("first_us"), capacity), "current_up": uptime_percentage(F.col("current_us"), capacity)})
    return both.withColumn("change", (F.col("current_up") - F.col("first_up")).cast("decimal(9,2)"))
