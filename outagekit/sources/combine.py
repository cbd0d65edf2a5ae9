"""One event log from several exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagekit.operators.copies import split_copies

#: Events that are equal in these fields are copies of one record, whichever export they come from.
RECORD_FIELDS = ["at", "type", "object", "event", "description"]


def in_order(logs: list[DataFrame]) -> DataFrame:
    """The events of all logs (event-log layout), numbered on from log to log; ``id`` keeps the order within each."""
    shifted, before = [], F.lit(0).cast("long")
    for log in logs:
        shifted.append(log.withColumn("id", F.col("id") + before))
        before = before + F.coalesce(log.agg(F.max("id")).scalar(), F.lit(0))
    return reduce(DataFrame.unionByName, shifted)


def first_copies(events: DataFrame) -> DataFrame:
    """The event with the smallest ``id`` of every record. NULLs equal each other, but not ''. Events without a copy stay
    where they are. Copies combine before the shuffle, so a record that is repeated very often is no burden."""
    copied, single = split_copies(events, RECORD_FIELDS)
    rest = [c for c in events.columns if c not in RECORD_FIELDS and c != "id"]
    first = copied.groupBy(*RECORD_FIELDS).agg(F.min(F.struct("id", *rest)).alias("_first"))
    first = first.select("_first.id", *RECORD_FIELDS, *[f"_first.{c}" for c in rest]).select(*events.columns)
    return first.unionByName(single) if single else first
