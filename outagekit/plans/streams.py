"""Jobs over the event log read as a stream, and jobs that merge it batch by
batch.

Each job keeps its checkpoint and tables in its own folder under the output
directory, named after the job and its source, so rerunning it resumes where
it stopped and another source never mixes in. ``source`` may name any folder
or glob of event-log Parquet files; by default it is the ``device_log`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outagekit.config import DEFAULT_CONFIG
from outagekit.operators.classify import DOWN, with_state
from outagekit.sinks.output import join_path
from outagekit.sources import tables
from outagekit.streaming import status as ST
from outagekit.streaming import windows as W
from outagekit.streaming.outage_store import AlertStore, OutageStore
from outagekit.streaming.runner import event_stream, job_dir, run_available
from outagekit.streaming.versions import VersionedTable, merge_batches, read_batches, write_batch


def _source(data_dir: str, source: str | None) -> str:
    return source or tables.table_path(data_dir, "device_log")


def outage_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Closed outages, kept current as events arrive in reception order."""
    src = _source(data_dir, source)
    home = job_dir(spark, "outage_stream", src, output_dir)
    store = OutageStore(join_path(home, "timeline"), tables.read_event_vocabulary(spark, data_dir))

    def process(batch: DataFrame, batch_id: int) -> None:
        store.edges.add(batch, batch_id)

    run_available(event_stream(spark, src, max_files_per_trigger), process, join_path(home, "timeline_checkpoint"))
    return store.closed_outages()


def offline_alert_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Alerts for devices that stay offline for 30 minutes after a disconnect."""
    src = _source(data_dir, source)
    home = job_dir(spark, "offline_alert_stream", src, output_dir)
    store = AlertStore(join_path(home, "store"), tables.read_event_vocabulary(spark, data_dir))

    def process(batch: DataFrame, batch_id: int) -> None:
        store.refresh(batch, batch_id)

    run_available(event_stream(spark, src, max_files_per_trigger), process, join_path(home, "checkpoint"))
    return store.alerts()


def monthly_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The device-month report, updated per batch of arriving events; only
    months a batch changes are rewritten."""
    src = _source(data_dir, source)
    home = job_dir(spark, "monthly_refresh", src, output_dir)
    store = OutageStore(
        join_path(home, "timeline"), tables.read_event_vocabulary(spark, data_dir), tables.read_device_types(spark, data_dir)
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        store.refresh_month_report(batch, batch_id)

    run_available(event_stream(spark, src, max_files_per_trigger), process, join_path(home, "timeline_checkpoint"))
    return store.months.current()


def last_seen_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Devices whose latest event is a disconnect, from a status table
    that every batch upserts into."""
    src = _source(data_dir, source)
    home = job_dir(spark, "last_seen_stream", src, output_dir)
    status_path = join_path(home, "status")

    def process(batch: DataFrame, batch_id: int) -> None:
        ST.merge_status(status_path, batch, batch_id)

    run_available(event_stream(spark, src, max_files_per_trigger), process, join_path(home, "checkpoint"))
    latest = with_state(ST.read_status(status_path, spark), tables.read_event_vocabulary(spark, data_dir), DEFAULT_CONFIG)
    return latest.where(F.col("state") == DOWN).select("type", "object", "event", "description", "at")


def device_status_merge(spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 4) -> DataFrame:
    """Merge ``device_log`` into the device status table in ``batches``
    line-number ranges and return the table."""
    log = spark.read.parquet(tables.table_path(data_dir, "device_log"))
    home = job_dir(spark, "device_status_merge", tables.table_path(data_dir, "device_log"), output_dir)
    status_path = join_path(home, "status")
    bounds = log.agg(F.min("line_no").alias("lo"), F.max("line_no").alias("hi")).collect()[0]
    if bounds["lo"] is not None:
        width = (bounds["hi"] - bounds["lo"]) // batches + 1
        for i in range(batches):
            lo = bounds["lo"] + i * width
            ST.merge_status(status_path, log.where((F.col("line_no") >= lo) & (F.col("line_no") < lo + width)), i)
    return ST.read_status(status_path, spark)


def _hourly_partials(spark, data_dir, name, key, output_dir, source, max_files_per_trigger, after=None) -> tuple[DataFrame, str]:
    """Runs a stream that stores each batch's down events per ``key`` and hour; returns all counts and the job's
    folder. ``after`` gets the counts stored so far, the folder and the batch id after each batch."""
    src = _source(data_dir, source)
    home = job_dir(spark, name, src, output_dir)
    partials = join_path(home, "hours")
    vocabulary = tables.read_event_vocabulary(spark, data_dir)
    schema = f"{key} string, window_start timestamp_ntz, disconnects bigint"

    def totals() -> DataFrame:
        return W.window_totals(read_batches(spark, partials, schema), [key, "window_start"])

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(W.hourly_counts(W.down_events(batch, vocabulary, DEFAULT_CONFIG), key), partials, batch_id)
        merge_batches(spark, partials, schema, batch_id, lambda rows, first: W.window_totals(rows, [key, "window_start"]))
        if after:
            after(totals(), home, batch_id)

    run_available(event_stream(spark, src, max_files_per_trigger), process, join_path(home, "checkpoint"))
    return totals(), home


def _finished_windows(spark: SparkSession, home: str) -> VersionedTable:
    return VersionedTable(spark, join_path(home, "finished"), "type string, window_start timestamp_ntz, disconnects bigint", ["type", "window_start"])


def hourly_disconnects_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Disconnects per type and one-hour window of event time.

    After each batch, windows that finished are appended to a table, and so are new counts of finished windows
    that late rows changed. The result holds that table and the windows still open."""

    def append(totals: DataFrame, home: str, batch_id: int) -> None:
        _finished_windows(spark, home).merge(W.begun_later(totals)[0], batch_id)

    totals, home = _hourly_partials(spark, data_dir, "hourly_disconnects_stream", "type", output_dir, source, max_files_per_trigger, append)
    return _finished_windows(spark, home).current().unionByName(W.begun_later(totals)[1])


def sliding_disconnect_rate_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Disconnects per device over 24-hour windows advancing hourly."""
    hourly, _ = _hourly_partials(spark, data_dir, "sliding_disconnect_rate_stream", "object", output_dir, source, max_files_per_trigger)
    return W.sliding_counts(hourly)
