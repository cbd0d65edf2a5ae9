"""Device status: every device's latest event, kept batch by batch.

The latest event is the one with the greatest time, where no time counts as
latest, ties to the highest line number. Picking it is a ``max_by``, which
gives the same answer whatever the order or repetition of the batches. So a
batch only adds its own devices' latest events, and reading the status picks
the latest among the batches. Every ten batches are merged, so few are left to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagekit.streaming.versions import merge_batches, read_batches, write_batch

STATUS = "object string, type string, event string, description string, at timestamp_ntz, line_no bigint"
STATUS_COLUMNS = ["object", "type", "event", "description", "at", "line_no"]


def latest_per_device(events: DataFrame) -> DataFrame:
    """One row per device (NULL is one device) with its latest event."""
    rank = F.struct(F.col("at").isNull(), F.col("at"), F.col("line_no"))
    latest = events.groupBy("object").agg(F.max_by(F.struct(*STATUS_COLUMNS), rank).alias("_s"))
    return latest.select("_s.*")


def merge_status(status_path: str, batch: DataFrame, batch_id: int) -> None:
    """Merge a batch of events (event-log layout with ``line_no`` or ``id``)
    into the status table at ``status_path``."""
    if "line_no" not in batch.columns:
        batch = batch.withColumnRenamed("id", "line_no")
    write_batch(latest_per_device(batch.select(*STATUS_COLUMNS)), status_path, batch_id)
    merge_batches(batch.sparkSession, status_path, STATUS, batch_id, lambda rows, first: latest_per_device(rows))


def read_status(status_path: str, spark) -> DataFrame:
    return latest_per_device(read_batches(spark, status_path, STATUS).drop("batch_id"))
