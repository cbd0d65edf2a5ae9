"""Outages, the device-month report and alerts over an event log that arrives batch by batch.

Outages follow from the events that begin and end them, of which a batch changes only those next to its own events (see
`timeline`). The report is worked out anew from the outages of the batch's devices, and only rows that differ from the
stored ones are written, as a new version beside the old ones (see `versions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagekit.config import DEFAULT_CONFIG, AnalysisConfig
from outagekit.operators import outages as O
from outagekit.operators import reports as R
from outagekit.operators.classify import with_state
from outagekit.operators.sequence import find_slots
from outagekit.sinks.output import join_path
from outagekit.streaming.timeline import EVENTS, OutageEdges
from outagekit.streaming.versions import VersionedTable, folders_of, merge_batches, read_batches, same, write_batch

RUNS = "object string, type string, down_at timestamp_ntz, reconnected_at timestamp_ntz, down_event string"
MONTHS = (
    "type string, manufacturer string, ag string, object string, year int, month int, up_percentage decimal(9,2), "
    "disconnects bigint, sum_us bigint, avg_us double, max_us bigint"
)
OUTAGE_COLUMNS = ["id", "type", "object", "starting", "ending", "duration_us", "prev_event", "event"]


def alerts(runs: DataFrame, log_end: DataFrame, delay_minutes: int = 30) -> DataFrame:
    """One alert for every offline run that lasted ``delay_minutes`` without a connect, once the log (its last
    time is ``log_end``'s only value) has reached that moment."""
    due = F.col("down_at") + F.expr(f"INTERVAL {delay_minutes} MINUTES")
    late = runs.join(log_end.toDF("_log_end")).withColumn("alert_at", due)
    late = late.where((F.col("alert_at") <= F.col("_log_end")) & (F.col("reconnected_at").isNull() | (F.col("reconnected_at") > F.col("alert_at"))))
    return late.select("object", "type", "down_at", "alert_at", "reconnected_at", "down_event")


class OutageStore:
    """Closed outages and the device-month report over the outage edges of all batches so far."""

    def __init__(self, root: str, vocabulary: DataFrame, device_types: DataFrame | None = None, config: AnalysisConfig = DEFAULT_CONFIG):
        self.device_types = device_types
        self.config = config
        self.edges = OutageEdges(vocabulary.sparkSession, root, vocabulary, config)
        self.months = VersionedTable(vocabulary.sparkSession, join_path(root, "by_device_and_month"), MONTHS, ["object", "year", "month"])

    def outages(self, devices: DataFrame | None = None) -> DataFrame:
        return O.outages(self.edges.timeline(devices), self.device_types, self.config)

    def closed_outages(self) -> DataFrame:
        return O.closed_outages(self.outages()).select(*OUTAGE_COLUMNS)

    def refresh_month_report(self, batch: DataFrame, batch_id: int) -> None:
        devices = self.edges.add(batch, batch_id).checkpoint()
        report = R.by_device_and_month(R.device_month_totals(O.month_pieces(self.outages(devices)), self.config))
        self.months.merge(report, batch_id, devices)


class AlertStore:
    """Offline runs, worked out anew for the devices of each batch from all their stored events."""

    def __init__(self, root: str, vocabulary: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG):
        self.spark = vocabulary.sparkSession
        self.vocabulary = vocabulary
        self.config = config
        self.events_path = join_path(root, "events")
        self.runs = VersionedTable(self.spark, join_path(root, "offline_runs"), RUNS, ["object", "down_at"])

    def refresh(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("id", "at", "type", "object", "event"), self.events_path, batch_id)
        merge_batches(self.spark, self.events_path, EVENTS, batch_id)
        stored = read_batches(self.spark, self.events_path, EVENTS, before=batch_id + 1)
        devices = stored.where(F.col("batch_id") == batch_id).select("object").distinct().checkpoint()
        if folders_of(self.spark, self.events_path, before=batch_id):  # else all events are of the batch's devices
            stored = stored.join(devices, same(stored, devices, ["object"]), "left_semi")
        theirs = with_state(stored, self.vocabulary, self.config)
        self.runs.merge(O.offline_runs(theirs, find_slots(theirs, "object", "at", self.config)), batch_id, devices)

    def alerts(self, delay_minutes: int = 30) -> DataFrame:
        log_end = read_batches(self.spark, self.events_path, EVENTS).agg(F.max("at"))
        return alerts(self.runs.current(), log_end, delay_minutes)
