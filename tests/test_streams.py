"""Stream and batch-merge jobs give the batch results, also when the log
arrives in several files, the job stops halfway and resumes later, and a
batch is merged twice."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from outagekit.operators.reports import BY_DEVICE_AND_MONTH_COLUMNS
from outagekit.plans import streams as STR
from outagekit.plans.availability import Availability
from outagekit.streaming import status as ST
from outagekit.streaming import timeline, versions
from outagekit.streaming.outage_store import OUTAGE_COLUMNS
from outagekit.streaming.windows import down_events, hourly_counts, sliding_counts
from tests.fixtures import TL, make_log, make_vocabulary, ts

PARTS = 3


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def split_log(spark, sf):
    """device_log cut into line-number ranges, one Parquet folder each."""
    log = spark.read.parquet(f"{sf}/device_log.parquet")
    lo, hi = log.agg(F.min("line_no"), F.max("line_no")).collect()[0]
    width = (hi - lo) // PARTS + 1
    root = tempfile.mkdtemp(prefix="outagekit-log-")
    parts = []
    for i in range(PARTS):
        path = os.path.join(root, f"part{i}")
        log.where((F.col("line_no") >= lo + i * width) & (F.col("line_no") < lo + (i + 1) * width)).write.parquet(path)
        parts.append(path)
    return parts


@pytest.fixture(scope="module")
def batch(spark, sf):
    return Availability.from_tables(spark, sf)


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _arrive(parts, inbox, upto):
    """Hard-link the first ``upto`` parts' files into the watched folder."""
    for i, part in enumerate(parts[:upto]):
        for name in sorted(os.listdir(part)):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(inbox, f"{i}-{name}")):
                os.link(os.path.join(part, name), os.path.join(inbox, f"{i}-{name}"))


def test_outage_stream_resumes_to_batch_result(spark, sf, split_log, batch):
    inbox, out = tempfile.mkdtemp(prefix="outagekit-inbox-"), tempfile.mkdtemp(prefix="outagekit-out-")
    _arrive(split_log, inbox, 1)
    STR.outage_stream(spark, sf, out, source=inbox, max_files_per_trigger=1)
    _arrive(split_log, inbox, PARTS)
    got = STR.outage_stream(spark, sf, out, source=inbox, max_files_per_trigger=1)
    assert _rows(got, OUTAGE_COLUMNS) == _rows(batch.closed_outages, OUTAGE_COLUMNS)
    again = STR.outage_stream(spark, sf, out, source=inbox, max_files_per_trigger=1)
    assert again.count() == got.count()


def test_monthly_refresh_matches_device_month_report(spark, sf, split_log, batch):
    inbox, out = tempfile.mkdtemp(prefix="outagekit-inbox-"), tempfile.mkdtemp(prefix="outagekit-out-")
    _arrive(split_log, inbox, 2)
    STR.monthly_refresh(spark, sf, out, source=inbox, max_files_per_trigger=1)
    _arrive(split_log, inbox, PARTS)
    got = STR.monthly_refresh(spark, sf, out, source=inbox, max_files_per_trigger=1)
    assert _rows(got, BY_DEVICE_AND_MONTH_COLUMNS) == _rows(batch.by_device_and_month, BY_DEVICE_AND_MONTH_COLUMNS)


def test_last_seen_stream_matches_batch(spark, sf, split_log, batch):
    inbox, out = tempfile.mkdtemp(prefix="outagekit-inbox-"), tempfile.mkdtemp(prefix="outagekit-out-")
    _arrive(split_log, inbox, PARTS)
    got = STR.last_seen_stream(spark, sf, out, source=inbox, max_files_per_trigger=1)
    cols = ["type", "object", "event", "description", "at"]
    assert _rows(got, cols) == _rows(batch.by_last_seen, cols)


def test_window_streams_count_every_late_row(spark, sf, split_log, batch):
    inbox, out = tempfile.mkdtemp(prefix="outagekit-inbox-"), tempfile.mkdtemp(prefix="outagekit-out-")
    _arrive(split_log, inbox, PARTS)
    down = down_events(batch.raw_events, batch.vocabulary, batch.config)
    hourly = STR.hourly_disconnects_stream(spark, sf, out, source=inbox, max_files_per_trigger=1)
    assert _rows(hourly, ["type", "window_start", "disconnects"]) == _rows(hourly_counts(down), ["type", "window_start", "disconnects"])
    sliding = STR.sliding_disconnect_rate_stream(spark, sf, out, source=inbox, max_files_per_trigger=1)
    cols = ["object", "window_start", "disconnects"]
    assert _rows(sliding, cols) == _rows(sliding_counts(hourly_counts(down, "object")), cols)
    # Every down event falls in 24 hourly-started windows.
    assert sliding.agg(F.sum("disconnects")).collect()[0][0] == 24 * down.count()


def test_status_merge_any_order_and_replay(spark, sf, split_log):
    path = os.path.join(tempfile.mkdtemp(prefix="outagekit-status-"), "status")
    for batch_id, part in enumerate([split_log[2], split_log[0], split_log[2], split_log[1]]):
        ST.merge_status(path, spark.read.parquet(part), batch_id)
    ST.merge_status(path, spark.read.parquet(split_log[0]), 1)
    log = spark.read.parquet(f"{sf}/device_log.parquet")
    expected = ST.latest_per_device(log.select(*ST.STATUS_COLUMNS))
    assert _rows(ST.read_status(path, spark), ST.STATUS_COLUMNS) == _rows(expected, ST.STATUS_COLUMNS)


@pytest.fixture()
def arriving(spark):
    """A folder of tables, and a function that adds a file of made-up events to the log."""
    home = tempfile.mkdtemp(prefix="outagekit-arriving-")
    make_vocabulary(spark).write.parquet(f"{home}/event_vocabulary.parquet")
    spark.createDataFrame([(TL, True)], "type string, structured boolean").write.parquet(f"{home}/device_types.parquet")
    count = 0

    def add(*records):
        nonlocal count
        log = make_log(spark, [(at, TL, device, event, None) for at, device, event in records])
        log = log.withColumn("line_no", F.col("line_no") + count).coalesce(1)
        log.write.mode("append").parquet(f"{home}/log")
        count += len(records)

    return home, add


def test_a_late_event_cancels_an_outage(spark, arriving):
    home, add = arriving
    run = {job: lambda job=job: getattr(STR, job)(spark, home, f"{home}/out", source=f"{home}/log") for job in ("outage_stream", "monthly_refresh")}
    add(("2028-03-01 08:00:00", "A", "Disconnected"), ("2028-03-01 10:00:00", "A", "Connected"))
    assert [job().count() for job in run.values()] == [1, 1]
    add(("2028-03-01 09:00:00", "A", "Status report"))
    assert run["outage_stream"]().count() == 0
    log = spark.read.parquet(f"{home}/log")
    left = Availability(log, make_vocabulary(spark), spark.read.parquet(f"{home}/device_types.parquet")).by_device_and_month
    assert _rows(run["monthly_refresh"](), BY_DEVICE_AND_MONTH_COLUMNS) == _rows(left, BY_DEVICE_AND_MONTH_COLUMNS) == []


def test_streams_over_a_log_without_disconnects(spark, arriving):
    home, add = arriving
    add(("2028-03-01 08:00:00", "A", "Status report"))
    for job in (STR.outage_stream, STR.monthly_refresh, STR.offline_alert_stream, STR.hourly_disconnects_stream, STR.sliding_disconnect_rate_stream):
        assert job(spark, home, f"{home}/out", source=f"{home}/log").count() == 0


def test_alerts_once_the_log_reaches_them(spark, arriving):
    home, add = arriving

    def alerted():
        found = STR.offline_alert_stream(spark, home, f"{home}/out", source=f"{home}/log").collect()
        assert {r["type"] for r in found} <= {TL}
        return {r["object"]: (r["alert_at"], r["reconnected_at"]) for r in found}

    add(
        ("2028-03-01 08:00:00", "twice", "Disconnected"), ("2028-03-01 09:00:00", "twice", "Disconnected"), ("2028-03-01 09:05:00", "twice", "Connected"),
        ("2028-03-01 08:00:00", "reporting", "Disconnected"), ("2028-03-01 08:10:00", "reporting", "Status report"),
        ("2028-03-01 08:00:00", "brief", "Disconnected"), ("2028-03-01 08:30:00", "brief", "Connected"),
        ("2028-03-01 09:59:00", "recent", "Disconnected"), ("2028-03-01 10:00:00", "clock", "Status report"),
    )
    first = {"twice": (ts("2028-03-01 08:30:00"), ts("2028-03-01 09:05:00")), "reporting": (ts("2028-03-01 08:30:00"), None)}
    assert alerted() == first
    add(("2028-03-01 10:29:00", "clock", "Status report"))
    assert alerted() == first | {"recent": (ts("2028-03-01 10:29:00"), None)}


def test_finished_windows_are_appended(spark, arriving):
    home, add = arriving
    add(("2028-03-01 08:10:00", "A", "Disconnected"), ("2028-03-01 09:10:00", "B", "Disconnected"))
    STR.hourly_disconnects_stream(spark, home, f"{home}/out", source=f"{home}/log")
    add(("2028-03-01 08:20:00", "C", "Disconnected"), ("2028-03-01 11:00:00", "A", "Disconnected"))
    got = STR.hourly_disconnects_stream(spark, home, f"{home}/out", source=f"{home}/log")
    assert {(r["window_start"].hour, r["disconnects"]) for r in got.collect()} == {(8, 2), (9, 1), (11, 1)}
    job = STR.job_dir(spark, "hourly_disconnects_stream", f"{home}/log", f"{home}/out")
    assert {r["window_start"].hour for r in STR._finished_windows(spark, job).current().collect()} == {8, 9}


def test_merged_batches_give_the_same_table(spark, scratch_dir, monkeypatch):
    """Made-up tables over 27 batches, merged three at a time, with batches that run again and a merge that breaks off."""
    monkeypatch.setattr(versions, "MERGED_AT_ONCE", 3)
    table = versions.VersionedTable(spark, scratch_dir, "object string, n long", ["object"])
    rows = {}
    for batch_id in range(27):
        changes = {f"d{batch_id % 5}": batch_id, f"d{batch_id}": None if batch_id % 4 == 0 else 1}
        rows = {k: v for k, v in (rows | changes).items() if v is not None}
        fresh = spark.createDataFrame(list(rows.items()), "object string, n long").coalesce(1)
        for _ in range(1 + (batch_id in (8, 17, 20))):  # a batch can run again after a stop
            table.merge(fresh, batch_id)
        if batch_id == 11:
            os.remove(f"{table.rows_path}/_merged/{9:09d}-{11:09d}/_SUCCESS")  # as if the job had stopped while merging
        if batch_id in (7, 11, 20, 26):
            assert {r.object: r.n for r in table.current().collect()} == rows
            assert len(versions.folders_of(spark, table.rows_path)) <= 6
    assert [os.path.basename(f) for f in versions.folders_of(spark, table.keys_path)] == [f"{0:09d}-{26:09d}"]


def test_streams_over_merged_batches(spark, arriving, monkeypatch):
    monkeypatch.setattr(versions, "MERGED_AT_ONCE", 2)
    home, add = arriving
    for hour in range(5):
        add((f"2028-03-01 0{hour}:00:00", "A", "Disconnected"), (f"2028-03-01 0{hour}:20:00", "A", "Connected"), (f"2028-03-01 0{hour}:30:00", f"B{hour}", "Disconnected"))
    found = {job: getattr(STR, job)(spark, home, f"{home}/out", source=f"{home}/log", max_files_per_trigger=1) for job in ("outage_stream", "last_seen_stream", "hourly_disconnects_stream")}
    assert sorted((r.object, r.starting.hour) for r in found["outage_stream"].collect()) == [("A", hour) for hour in range(5)]
    assert sorted(r.object for r in found["last_seen_stream"].collect()) == [f"B{hour}" for hour in range(5)]
    assert sorted((r.window_start.hour, r.disconnects) for r in found["hourly_disconnects_stream"].collect()) == [(hour, 2) for hour in range(5)]


def test_windows_come_up_once_each(spark):
    # Made up: two devices, one without a name, with hours apart, together and exactly a window apart.
    hours = {"A": {0: 2, 1: 1, 24: 4, 60: 1}, None: {5: 3, 28: 1}}
    rows = [(name, hour, n) for name, found in hours.items() for hour, n in found.items()]
    start = "timestamp_ntz '2028-01-02 00:00:00' + make_dt_interval(0, hour) AS window_start"
    hourly = spark.createDataFrame(rows, "object string, hour int, disconnects bigint").selectExpr("object", start, "disconnects")
    expected = {}
    for name, hour, n in rows:
        for first in range(hour - 23, hour + 1):
            expected[name, first] = expected.get((name, first), 0) + n
    sliding = sliding_counts(hourly)
    number = "CAST(timestampdiff(HOUR, timestamp_ntz '2028-01-02 00:00:00', window_start) AS int)"
    assert sorted(map(str, sliding.selectExpr("object", number, "disconnects").collect())) == sorted(
        str(r) for r in spark.createDataFrame([(*k, n) for k, n in expected.items()], sliding.selectExpr("object", number, "disconnects").schema).collect()
    )
    # The windows of an hour are no rows of a shuffle.
    plan = sliding._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Exchange") and plan.count("Exchange") == 1


def test_a_first_batch_lists_only_the_events_of_outages(spark, arriving):
    home, add = arriving
    add(("2028-02-01 08:00:00", "A", "Status report"), ("2028-02-28 08:00:00", "A", "Disconnected"), ("2028-03-01 10:00:00", "A", "Connected"), ("2028-03-01 11:00:00", "A", "Status report"))
    found = STR.outage_stream(spark, home, f"{home}/out", source=f"{home}/log")
    assert found.count() == 1 and "Join" not in found._jdf.queryExecution().executedPlan().toString()
    (keys,) = [d for d, _, _ in os.walk(home) if d.endswith("outage_edges/keys")]
    assert spark.read.parquet(keys).count() == 1


def test_late_events_between_months(spark, arriving):
    """Made-up events around month borders, also of a device without a name and without times, that arrive out of order."""
    home, add = arriving
    add(("2028-02-10 00:00:00", None, "Connected"), ("2028-03-03 00:00:00", "A", "Status report"), ("2028-01-20 00:00:00", "A", "Status report"), ("2028-04-01 00:00:00", "B", "Connected"))
    add(("2028-01-31 23:00:00", None, "Disconnected"), ("2028-03-01 01:00:00", None, "Connected"), ("2028-02-10 00:00:00", "A", "Connected"), (None, "A", "Connected"))
    add(("2028-02-29 23:00:00", None, "Disconnected"), ("2028-01-25 00:00:00", "A", "Disconnected"), ("2028-05-05 00:00:00", "A", "Disconnected"), ("2028-03-31 00:00:00", "B", "Disconnected"))
    found = [job(spark, home, f"{home}/out", source=f"{home}/log", max_files_per_trigger=1) for job in (STR.outage_stream, STR.monthly_refresh)]
    whole = Availability(spark.read.parquet(f"{home}/log"), make_vocabulary(spark), spark.read.parquet(f"{home}/device_types.parquet"))
    for got, expected in zip(found, (whole.closed_outages, whole.by_device_and_month)):
        assert _rows(got, got.columns) == _rows(expected, got.columns) != []


def test_a_first_batch_is_linked_as_it_is_stored(spark, arriving, monkeypatch):
    """Without a join or an aggregate, which would shuffle or sort all events once more."""
    plans = []

    def linked(rows, *args):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return timeline_link(rows, *args)

    timeline_link = timeline.with_neighbours
    monkeypatch.setattr(timeline, "with_neighbours", linked)
    home, add = arriving
    add(("2028-02-28 08:00:00", "A", "Disconnected"), ("2028-03-01 10:00:00", "A", "Connected"))
    assert STR.outage_stream(spark, home, f"{home}/out", source=f"{home}/log").count() == 1
    assert "Join" not in plans[0] and "Aggregate" not in plans[0]


def test_events_are_stored_as_they_arrive(spark, arriving):
    """A sort by time would hold a task's whole part of the log, and no reader gains from it."""
    home, add = arriving
    add(("2028-03-01 10:00:00", "A", "Connected"), ("2028-03-01 08:00:00", "A", "Disconnected"), ("2028-03-01 09:00:00", "B", "Connected"))
    assert STR.outage_stream(spark, home, f"{home}/out", source=f"{home}/log").count() == 1
    (events,) = [d for d, _, _ in os.walk(home) if d.endswith("timeline/events")]
    assert [r.id for r in spark.read.parquet(events).collect()] == [1, 2, 3]
