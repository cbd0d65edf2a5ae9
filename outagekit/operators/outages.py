"""Outages rebuilt from each device's event sequence, and their month pieces.

A device's events are ordered by time (events without a time last), then by
id. An outage is a connect event directly after a disconnect event of the same
device; any other event in between cancels the pair, so after repeated
disconnects only the last one counts and of repeated connects only the first
closes the outage. A closed outage takes its attributes from the connect row.
A device whose history starts with a connect has a leading open outage (no
start); one whose history ends with a disconnect has a trailing open outage
(no end). Open outages carry only the device name, intersection, month, event
and their one time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outagekit.config import AnalysisConfig
from outagekit.functions.devices import DEVICE_PARTS, device_parts
from outagekit.functions.time import micros_between, order_number
from outagekit.operators.classify import DOWN, UP, with_state, with_structured
from outagekit.operators.sequence import TimeSlots, with_neighbours

DOWNTIME_COLUMNS = ["id", "type", "object", "year", "month", "ag", "starting", "ending", "duration_us", "prev_event", "event"]
PERIOD_COLUMNS = ["object", "type", "manufacturer", "year", "month", "starting", "ending", "duration_us"]


def classified_events(events: DataFrame, vocabulary: DataFrame | None, config: AnalysisConfig) -> DataFrame:
    """Add ``state``: down, up or NULL for any other event text."""
    return with_state(events, vocabulary, config)


def with_device_parts(df: DataFrame, device_types: DataFrame | None, config: AnalysisConfig) -> DataFrame:
    """Add ag, type_code, manufacturer and nr from each row's type and name."""
    flagged = with_structured(df, device_types, config)
    return flagged.withColumns(device_parts(F.col("object"), F.col("structured"))).drop("structured")


def enriched_events(
    events: DataFrame,
    vocabulary: DataFrame | None,
    device_types: DataFrame | None,
    config: AnalysisConfig,
) -> DataFrame:
    """Events with state, device-name parts and the calendar year and month
    of ``at``, for queries over single events."""
    df = with_device_parts(classified_events(events, vocabulary, config), device_types, config)
    return df.withColumns({"year": F.year("at"), "month": F.month("at")})


def device_timeline(events: DataFrame, slots: TimeSlots) -> DataFrame:
    """Each classified event with its device's previous event (``prev_id``,
    ``prev_at``, ``prev_event``, ``prev_state``) and the id of the next one
    (``next_id``).

    Only the columns the pairing needs travel through the shuffle; name parts
    and calendar fields are derived afterwards from the far fewer outage rows.
    """
    narrow = events.select("id", "at", "type", "object", "event", "state")
    return with_neighbours(narrow, "object", "at", "id", ["id", "at", "event", "state"], slots)


def _is_closed():
    return (
        (F.col("prev_state") == DOWN)
        & (F.col("state") == UP)
        & F.col("prev_at").isNotNull()
        & F.col("at").isNotNull()
    )


def _is_leading():
    return F.col("prev_id").isNull() & (F.col("state") == UP)


def _is_trailing():
    return F.col("next_id").isNull() & (F.col("state") == DOWN)


def outages(timeline: DataFrame, device_types: DataFrame | None, config: AnalysisConfig) -> DataFrame:
    """All outages in one pass over the timeline: closed, leading and trailing.

    Besides the public columns it keeps type_code, manufacturer, nr and
    ``kind`` (closed, leading or trailing) for later steps.
    """
    closed, leading, trailing = _is_closed(), _is_leading(), _is_trailing()
    kept = timeline.where(closed | leading | trailing).select(
        "id", "type", "object", "at", "event", "prev_at", "prev_event",
        F.when(closed, "closed").when(leading, "leading").otherwise("trailing").alias("kind"),
    )
    kept = with_device_parts(kept, device_types, config)
    is_closed = F.col("kind") == "closed"

    def closed_only(c: str):
        return F.when(is_closed, F.col(c)).alias(c)

    return kept.select(
        closed_only("id"),
        closed_only("type"),
        "object",
        F.when(is_closed, F.year("at")).alias("year"),
        F.month("at").alias("month"),
        "ag",
        closed_only("type_code"),
        closed_only("manufacturer"),
        closed_only("nr"),
        F.when(is_closed, F.col("prev_at")).when(F.col("kind") == "trailing", F.col("at")).alias("starting"),
        F.when(F.col("kind") != "trailing", F.col("at")).alias("ending"),
        F.when(is_closed, micros_between(F.col("prev_at"), F.col("at"))).alias("duration_us"),
        F.when(is_closed, F.col("prev_event")).alias("prev_event"),
        "event",
        "kind",
    )


def is_edge() -> Column:
    """Whether outages are built from a timeline row."""
    return _is_closed() | _is_leading() | _is_trailing()


def closed_outages(outage_rows: DataFrame) -> DataFrame:
    return outage_rows.where(F.col("kind") == "closed")


def downtime(outage_rows: DataFrame) -> DataFrame:
    """The public outage table."""
    return outage_rows.select(*DOWNTIME_COLUMNS)


def month_pieces(outage_rows: DataFrame) -> DataFrame:
    """Every outage cut at month starts.

    The months run from the month of the earlier to the month of the later of
    its two times, so an open outage stays in its own month and reaches that
    month's edge, and an outage ending exactly at a month start adds a
    zero-length piece in the new month. An outage with no time at all gives
    one piece with NULL month and times.
    """
    lo = F.trunc(F.least("starting", "ending").cast("date"), "month")
    hi = F.trunc(F.greatest("starting", "ending").cast("date"), "month")
    exploded = outage_rows.select(
        "object", "type", "manufacturer", "ag", "starting", "ending",
        F.explode_outer(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("period"),
    )
    period_start = F.col("period").cast("timestamp_ntz")
    period_end = F.add_months(F.col("period"), 1).cast("timestamp_ntz")
    start = F.greatest(period_start, F.col("starting"))
    end = F.least(period_end, F.col("ending"))
    return exploded.select(
        "object", "type", "manufacturer", "ag",
        F.year("period").alias("year"),
        F.month("period").alias("month"),
        start.alias("starting"),
        end.alias("ending"),
        micros_between(start, end).alias("duration_us"),
    )


def downtime_periods(pieces: DataFrame) -> DataFrame:
    """The public month-piece table."""
    return pieces.select(*PERIOD_COLUMNS)


def offline_runs(events: DataFrame, slots: TimeSlots) -> DataFrame:
    """Spans from a device's first disconnect to its next connect, whatever other events lie between; the last
    span has no end if no connect followed. What a span shows up to some moment never depends on later events.

    ``events`` has a ``state`` column. Returns object, type, down_at, reconnected_at and down_event."""
    carry = ["id", "at", "state", "type", "event"]
    known = events.where(F.col("state").isNotNull() & F.col("at").isNotNull()).select("object", *carry)
    first = with_neighbours(known, "object", "at", "id", ["state"], slots)
    first = first.where(~F.col("state").eqNullSafe(F.col("prev_state"))).select("object", *carry)
    turns = with_neighbours(first, "object", "at", "id", carry, slots)
    still = (F.col("state") == DOWN) & F.col("next_id").isNull()
    closed = (F.col("state") == UP) & (F.col("prev_state") == DOWN)

    def of_down(c: str) -> Column:
        return F.when(still, F.col(c)).otherwise(F.col(f"prev_{c}"))

    return turns.where(closed | still).select(
        "object", of_down("type").alias("type"), of_down("at").alias("down_at"),
        F.when(~still, F.col("at")).alias("reconnected_at"), of_down("event").alias("down_event"),
    )


def last_events(events: DataFrame, few_devices: bool = False) -> DataFrame:
    """Each device's latest event: greatest time (no time counts as latest),
    ties to the highest id, which must be unique. Time and id are aggregated as
    one number, without a sort; its row is then looked up. For ``few_devices``
    these numbers go to where the events are, which then need no shuffle."""
    ranked = events.select("type", "object", "event", "description", "at", "state", order_number(F.col("at"), F.col("id")).alias("_rank"))
    latest = ranked.groupBy(F.col("object").alias("_object")).agg(F.max("_rank").alias("_latest"))
    latest = F.broadcast(latest) if few_devices else latest
    return ranked.join(latest, F.col("object").eqNullSafe(F.col("_object")) & (F.col("_rank") == F.col("_latest")), "left_semi").drop("_rank")


def latest_types(events: DataFrame) -> DataFrame:
    """Every named device with its ``type``, that of its latest event with a type and a time; NULL if it has none.

    The latest event of each type is found as one number, so that the log is not sorted; what is left has a row per
    device and type."""
    at_and_id = order_number(F.col("at"), F.coalesce("id", F.lit(-(2**63))))
    rank = F.when(F.col("type").isNotNull() & F.col("at").isNotNull(), at_and_id)
    per_type = events.where(F.col("object").isNotNull()).groupBy("object", "type").agg(F.max(rank).alias("_latest"))
    return per_type.groupBy("object").agg(F.max_by("type", "_latest").alias("type"))


def by_last_seen(events: DataFrame, few_devices: bool = False) -> DataFrame:
    """Devices whose latest event is a disconnect, i.e. offline now."""
    return last_events(events, few_devices).where(F.col("state") == DOWN).select("type", "object", "event", "description", "at")


__all__ = [
    "DEVICE_PARTS",
    "classified_events",
    "enriched_events",
    "with_device_parts",
    "device_timeline",
    "outages",
    "is_edge",
    "closed_outages",
    "downtime",
    "month_pieces",
    "downtime_periods",
    "offline_runs",
    "last_events",
    "latest_types",
    "by_last_seen",
]
