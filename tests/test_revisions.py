"""First and current monthly reports against reports made from the events known at each month's end."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from outagekit.config import AnalysisConfig
from outagekit.plans import queries as Q
from outagekit.plans.availability import Availability
from tests.fixtures import LOG_SCHEMA, make_device_types, make_vocabulary, ts


def _downtime(report, keep=lambda r: True) -> Counter:
    found = Counter()
    for r in report.collect():
        if keep(r):
            found[r.object, r.year, r.month] += r.sum_us
    return found


@pytest.mark.parametrize("rows_per_slot", [4_000_000, 7])
def test_equals_a_report_for_each_month(spark, odd_dir, rows_per_slot, monkeypatch):
    config = AnalysisConfig(rows_per_slot=rows_per_slot)
    monkeypatch.setattr(Q, "analysis", lambda s, d: Availability.from_tables(s, d, config))
    whole = Availability.from_tables(spark, odd_dir)
    received = F.coalesce("at_external", "at")
    first = Counter()
    span = whole.range.first()
    months = [(k // 12, k % 12 + 1) for k in range(span.starting.year * 12 + span.starting.month - 1, span.ending.year * 12 + span.ending.month - 1)]
    for year, month in months:
        end = ts(f"{year + month // 12}-{month % 12 + 1:02d}-01 00:00:00")
        known = whole.raw_events.where(received.isNull() | (received < F.lit(end).cast("timestamp_ntz")))
        report = Availability(known, whole.vocabulary, whole.device_types).by_device_and_month
        first += _downtime(report, lambda r: (r.year, r.month) == (year, month))
    current = _downtime(whole.by_device_and_month)
    rows = Q.monthly_report_revisions(spark, odd_dir).collect()
    assert {(r.object, r.year, r.month): (r.first_us, r.current_us) for r in rows} == {k: (first[k], current[k]) for k in first | current}
    assert len(rows) == len(first | current) and any(r.change for r in rows)


def test_late_and_early_events(spark, scratch_dir):
    # Made up: (time, time of reception, device, event).
    log = [
        ("2028-01-31 12:00:00", None, "A", "Disconnected"),
        ("2028-01-31 18:00:00", "2028-02-01 06:00:00", "A", "Connected"),  # received too late for January
        ("2028-01-01 00:00:00", None, "B", "Disconnected"),
        ("2028-03-01 00:00:00", "2028-02-20 00:00:00", "B", "Connected"),  # known before it happened
        ("2028-02-10 00:00:00", None, "C", "Disconnected"),
        (None, None, "C", "Connected"),  # always known, so the outage is never an open one
    ]
    rows = [(i, ts(at), ts(seen), "Server", device, None, event, None, None) for i, (at, seen, device, event) in enumerate(log)]
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{scratch_dir}/device_log.parquet")
    make_vocabulary(spark).write.parquet(f"{scratch_dir}/event_vocabulary.parquet")
    make_device_types(spark).write.parquet(f"{scratch_dir}/device_types.parquet")
    hour = 3_600_000_000
    report = Q.monthly_report_revisions(spark, scratch_dir)
    # The log is read for the first and for the current report, not for each edge of a month.
    assert report._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2
    found = {(r.object, r.month): (r.first_us, r.current_us, str(r.change)) for r in report.collect()}
    assert found == {
        ("A", 1): (12 * hour, 6 * hour, "0.80"),  # 6 of 744 hours, after rounding
        ("B", 1): (31 * 24 * hour, 31 * 24 * hour, "0.00"),
        ("B", 2): (29 * 24 * hour, 29 * 24 * hour, "0.00"),
    }
