"""Outages of events that arrive in any order, against the same events analysed at once."""

import random

from pyspark.sql import functions as F

from outagekit.plans.availability import Availability
from outagekit.operators.reports import BY_DEVICE_AND_MONTH_COLUMNS
from outagekit.streaming import versions
from outagekit.streaming.outage_store import OUTAGE_COLUMNS, OutageStore
from outagekit.streaming.versions import read_batches
from outagekit.sources.tables import as_event_log
from tests.compare import assert_same_rows
from tests.fixtures import TL, make_device_types, make_log, make_vocabulary


def test_any_order_of_arrival(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(versions, "MERGED_AT_ONCE", 2)
    rng = random.Random(5)
    # Made up: few events a month, so that outages cross months without events; equal times; some without a time.
    devices = ["X-0001-TL-AAA-01", "X-0001-TL-AAA-02", "Sign 4", None]
    events = ["Disconnected", "No communication", "Connected", "Ok", "Status report"]
    times = [f"20{27 + m // 12}-{m % 12 + 1:02d}-{d:02d} {h:02d}:00:00" for m in range(8, 18) for d in (1, 15) for h in (0, 6)] + [None]
    log = as_event_log(make_log(spark, [(rng.choice(times), TL, rng.choice(devices), rng.choice(events), None) for _ in range(150)])).cache()
    order = list(range(1, 151))
    rng.shuffle(order)

    vocabulary, types = make_vocabulary(spark), make_device_types(spark)
    store = OutageStore(scratch_dir, vocabulary, types)
    bounds = [0, 60, 61, 75, 150]
    for batch_id, (start, end) in enumerate(zip(bounds, bounds[1:])):
        store.refresh_month_report(log.where(F.col("id").isin(order[start:end])), batch_id)
    store.refresh_month_report(log.where(F.col("id").isin(order[75:150])), 3)  # run again after a stop

    whole = Availability(log, vocabulary, types)
    assert_same_rows(store.closed_outages(), whole.closed_outages.select(*OUTAGE_COLUMNS).collect())
    assert_same_rows(store.outages(), whole.outages.collect())
    assert_same_rows(store.months.current().select(*BY_DEVICE_AND_MONTH_COLUMNS), whole.by_device_and_month.select(*BY_DEVICE_AND_MONTH_COLUMNS).collect())
    # A batch of one event writes that event and its two neighbours at most.
    keys = read_batches(spark, store.edges.edges.keys_path, store.edges.edges.key_schema, 1, 2, narrower_than=2)
    assert 1 <= keys.count() <= 3
