"""The events that begin and end outages, kept current as events arrive in any order.

A new event changes only the pairs with its neighbours: the events just before and after it on its device. They lie in
the months that the batch has events in, or are the last event before such a month or the first after it, which a small
table of every device's first and last event a month tells. So a batch links only the stored events of its own months,
and writes rows for its own events and their neighbours, however long the log has grown.

Events are first linked within a device's month. What is left then are the first and last events of the months, few
rows, which are linked with each other and with those of the device's other months.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outagekit.config import AnalysisConfig
from outagekit.functions.time import order_number
from outagekit.operators.classify import DOWN, UP, with_state
from outagekit.operators.outages import is_edge
from outagekit.operators.sequence import find_slots, with_neighbours
from outagekit.sinks.output import join_path
from outagekit.streaming.versions import VersionedTable, merge_batches, read_batches, same, write_batch

EVENTS = "id bigint, at timestamp_ntz, type string, object string, event string"
_EVENT = "struct<id: bigint, at: timestamp_ntz, type: string, event: string>"
MONTH_ENDS = f"object string, month int, first {_EVENT}, last {_EVENT}"
EDGES = (
    "object string, id bigint, at timestamp_ntz, type string, event string, state string, "
    "prev_id bigint, prev_at timestamp_ntz, prev_event string, prev_state string"
)
#: What a linked event has of the events before and after it. ``new`` tells events of the batch.
_LINKS = ["prev_id", "prev_new", "prev_at", "prev_event", "prev_state", "next_id", "next_new"]
#: Month of events without a time, which come after all others.
_NO_TIME = 10**6


def _month(at: Column) -> Column:
    return F.coalesce(F.year(at) * 12 + F.month(at) - 1, F.lit(_NO_TIME)).cast("int")


def _in_month(number: int) -> Column:
    if number == _NO_TIME:
        return F.col("at").isNull()
    start, end = (F.lit(f"{n // 12:04d}-{n % 12 + 1:02d}-01 00:00:00").cast("timestamp_ntz") for n in (number, number + 1))
    return (F.col("at") >= start) & (F.col("at") < end)


def _month_ends(rows: DataFrame) -> DataFrame:
    """One row a device and month of the first and the last event among ``rows`` of this form."""
    first, last = (order_number(F.col(f"{c}.at"), F.col(f"{c}.id")) for c in ("first", "last"))
    return rows.groupBy("object", "month").agg(F.min_by("first", first).alias("first"), F.max_by("last", last).alias("last"))


def _at_border() -> Column:
    """Whether a linked event has no neighbour on one side."""
    return F.col("prev_id").isNull() | F.col("next_id").isNull()


def _edge() -> Column:
    return F.coalesce(is_edge(), F.lit(False))


def _changed() -> Column:
    """Whether a batch may have changed what outages a linked event begins or ends. New events have no earlier rows to
    replace, so they count only as edges."""
    follows_new, precedes_new = (F.coalesce(F.col(c), F.lit(False)) for c in ("prev_new", "next_new"))
    return F.when(F.col("new"), _edge()).otherwise(((F.col("state") == UP) & follows_new) | ((F.col("state") == DOWN) & precedes_new))


class OutageEdges:
    def __init__(self, spark: SparkSession, root: str, vocabulary: DataFrame, config: AnalysisConfig):
        self.spark = spark
        self.vocabulary = vocabulary
        self.config = config
        self.events_path = join_path(root, "events")
        self.ends_path = join_path(root, "month_ends")
        self.edges = VersionedTable(spark, join_path(root, "outage_edges"), EDGES, ["object", "id"])

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        # As they arrive: Spark's Parquet reader skips no rows by a time without a zone, so sorting them would gain nothing.
        write_batch(batch.select("id", "at", "type", "object", "event"), self.events_path, batch_id)
        merge_batches(self.spark, self.events_path, EVENTS, batch_id)

    def _store_ends(self, borders: DataFrame, batch_id: int) -> None:
        event = F.struct("id", "at", "type", "event")
        write_batch(_month_ends(borders.select("object", "month", event.alias("first"), event.alias("last"))), self.ends_path, batch_id)
        merge_batches(self.spark, self.ends_path, MONTH_ENDS, batch_id, lambda rows, first: _month_ends(rows))

    def _linked(self, rows: DataFrame, part: str) -> DataFrame:
        """``rows`` with their neighbours (``_LINKS``) of the same ``part``."""
        rows = rows.withColumn("key", F.struct("id", "new"))
        linked = with_neighbours(rows, part, "at", "key", ["key", "at", "event", "state"], find_slots(rows, part, "at", self.config))
        keys = {f"{side}_{c}": F.col(f"{side}_key.{c}") for side in ("prev", "next") for c in ("id", "new")}
        return linked.withColumns(keys).drop("key", "prev_key", "next_key")

    def _linked_months(self, borders: DataFrame, touched: DataFrame, batch_id: int) -> DataFrame:
        """The first and last events of the batch's months, ``borders``, and of its devices' other months, each with its
        neighbours in its own month and in the months next to it."""
        devices = touched.select("object").distinct()
        ends = read_batches(self.spark, self.ends_path, MONTH_ENDS, before=batch_id)
        ends = ends.join(devices, same(ends, devices, ["object"]), "left_semi")
        ends = _month_ends(ends.join(touched, same(ends, touched, ["object", "month"]), "left_anti"))
        ends = ends.select("object", "month", F.explode(F.array_distinct(F.array("first", "last"))).alias("event"))
        others = with_state(ends.select("object", "month", "event.*", F.lit(False).alias("new")), self.vocabulary, self.config)
        own = borders.withColumn("within", F.struct(*_LINKS)).drop(*_LINKS)
        linked = self._linked(own.unionByName(others, allowMissingColumns=True), "object")

        def nearest(c: str) -> Column:
            return F.when(F.col(f"within.{c[:4]}_id").isNull(), F.col(c)).otherwise(F.col(f"within.{c}"))

        return linked.withColumns({c: nearest(c) for c in _LINKS}).drop("within")

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch of events (event-log layout) and pair them with their neighbours. Returns the batch's devices."""
        self._store(batch, batch_id)
        month = _month(F.col("at")).alias("month")
        own = read_batches(self.spark, self.events_path, EVENTS, batch_id, batch_id + 1, narrower_than=2).select("*", month)
        touched = own.select("object", "month").distinct().checkpoint()
        months = [r["month"] for r in touched.select("month").distinct().collect()]
        if not months:
            return touched.select("object")

        earlier = read_batches(self.spark, self.events_path, EVENTS, before=batch_id).where(reduce(or_, map(_in_month, months))).select("*", month)
        earlier = earlier.join(touched, same(earlier, touched, ["object", "month"]), "left_semi")
        inside = own.withColumn("new", F.lit(True)).unionByName(earlier.withColumn("new", F.lit(False)))
        rows = with_state(inside, self.vocabulary, self.config)
        rows = rows.select(F.struct("object", "month").alias("part"), "id", "new", "at", "type", "event", "state")
        linked = self._linked(rows, "part").select("part.*", "*").drop("part").where(_at_border() | _changed()).checkpoint()

        borders = linked.where(_at_border())
        self._store_ends(borders, batch_id)
        across = self._linked_months(borders, touched, batch_id).where(_changed()).checkpoint()
        changed = linked.where(~_at_border()).unionByName(across)
        self.edges.replace(changed.where(_edge()), changed.select("object", "id"), batch_id)
        return touched.select("object").distinct()

    def timeline(self, devices: DataFrame | None = None) -> DataFrame:
        """The rows of the device timeline that outages are built from, of all devices or of the given ones."""
        # An event that is kept for being its device's last has no next one; for the others it doesn't matter.
        return self.edges.current(devices=devices).withColumn("next_id", F.lit(None).cast("long"))
