"""Event classes and device-type flags from small lookup tables.

The event vocabulary and the device-type list are dimension tables of a few
dozen rows. Up to ``dimension_collect_limit`` rows they are inlined into an
``IN`` set, which keeps classification inside whole-stage code generation and
needs no join; a larger table is joined instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outagekit.config import (
    DEFAULT_CONNECT_EVENTS,
    DEFAULT_DISCONNECT_EVENTS,
    DEFAULT_STRUCTURED_TYPES,
    AnalysisConfig,
)

DOWN = "down"
UP = "up"


@dataclass(frozen=True)
class EventClasses:
    """Exact event texts that open (disconnect) and close (connect) an outage."""

    disconnect: tuple[str, ...] = DEFAULT_DISCONNECT_EVENTS
    connect: tuple[str, ...] = DEFAULT_CONNECT_EVENTS

    def state(self, event: Column) -> Column:
        """'down', 'up' or NULL (any other text, or NULL)."""
        return F.when(event.isin(list(self.disconnect)), F.lit(DOWN)).when(event.isin(list(self.connect)), F.lit(UP))

    def is_down(self, event: Column) -> Column:
        return event.isin(list(self.disconnect))


def _collect_small(table: DataFrame, limit: int) -> list | None:
    """The rows of ``table`` if it has at most ``limit`` rows, else None.
    One job reads at most ``limit + 1`` rows."""
    rows = table.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def event_classes(vocabulary: DataFrame, config: AnalysisConfig) -> EventClasses | None:
    """Classes from a vocabulary table (``event``, ``class``), or None when the
    table is too large to inline."""
    rows = _collect_small(vocabulary.select("event", "class").where(F.col("event").isNotNull()), config.dimension_collect_limit)
    if rows is None:
        return None
    down = tuple(sorted({r["event"] for r in rows if r["class"] == "disconnect"}))
    up = tuple(sorted({r["event"] for r in rows if r["class"] == "connect"}))
    return EventClasses(down, up)


def with_state(events: DataFrame, vocabulary: DataFrame | None, config: AnalysisConfig) -> DataFrame:
    """Add ``state``: 'down' for a disconnect text, 'up' for a connect text,
    NULL otherwise. Matching is exact: case, spaces and punctuation count. A
    text listed under both classes is a disconnect."""
    if vocabulary is None:
        return events.withColumn("state", EventClasses().state(F.col("event")))
    classes = event_classes(vocabulary, config)
    if classes is not None:
        return events.withColumn("state", classes.state(F.col("event")))
    lookup = (
        vocabulary.where(F.col("class").isin("disconnect", "connect"))
        .groupBy("event")
        .agg(F.max("class").alias("_class"))
        .select(F.col("event").alias("_vocab_event"), F.when(F.col("_class") == "disconnect", DOWN).otherwise(UP).alias("state"))
    )
    return events.join(lookup, events["event"] == lookup["_vocab_event"], "left").drop("_vocab_event")


def structured_types(device_types: DataFrame, config: AnalysisConfig) -> tuple[str, ...] | None:
    rows = _collect_small(device_types.where(F.col("structured") & F.col("type").isNotNull()).select("type"), config.dimension_collect_limit)
    if rows is None:
        return None
    return tuple(sorted({r["type"] for r in rows}))


def with_structured(events: DataFrame, device_types: DataFrame | None, config: AnalysisConfig) -> DataFrame:
    """Add boolean ``structured``: true when the row's type names its devices
    as prefix-ag-type_code-manufacturer-nr."""
    if device_types is None:
        return events.withColumn("structured", F.col("type").isin(list(DEFAULT_STRUCTURED_TYPES)))
    types = structured_types(device_types, config)
    if types is not None:
        return events.withColumn("structured", F.coalesce(F.col("type").isin(list(types)), F.lit(False)))
    lookup = device_types.where(F.col("structured")).select(F.col("type").alias("_st_type")).distinct()
    joined = events.join(lookup, events["type"] == lookup["_st_type"], "left")
    return joined.withColumn("structured", F.col("_st_type").isNotNull()).drop("_st_type")
