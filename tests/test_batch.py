"""The batch run stores nothing twice but the outages, and finds offline devices where the events are."""

import os

from outagekit.operators.outages import by_last_seen
from outagekit.plans.availability import TABLE_NAMES, Availability
from outagekit.plans.batch import run_batch
from tests.fixtures import GOLDEN, make_log


def test_batch_writes_its_tables_and_the_outages_only(spark, scratch_dir):
    a = Availability(make_log(spark, GOLDEN))
    out = run_batch(a, scratch_dir)
    assert set(os.listdir(os.path.join(scratch_dir, "tables"))) == {*TABLE_NAMES, "_outages"}
    plain = Availability(make_log(spark, GOLDEN))
    for name in ("downtime_periods", "by_month", "by_device_and_month", "by_last_seen"):
        assert sorted(map(str, out.tables[name].collect())) == sorted(map(str, plain.table(name).collect()))


def test_events_stay_where_they_are_if_devices_are_few(spark):
    events = Availability(make_log(spark, GOLDEN)).classified
    few, many = by_last_seen(events, few_devices=True), by_last_seen(events)
    assert few.count() > 0 and sorted(map(str, few.collect())) == sorted(map(str, many.collect()))
    assert "rightHint=(strategy=broadcast)" in few._jdf.queryExecution().optimizedPlan().toString()
