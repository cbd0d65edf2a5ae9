"""Coverage, quantiles, approximate counts and a device's history against plain versions; models of short logs."""

import calendar
import datetime as dt
from collections import defaultdict

import numpy as np
from outagekit.operators.outages import offline_runs
from outagekit.plans import queries as Q
from tests.compare import assert_same_rows, duckdb_rows, normalise


def test_coverage_equals_a_plain_version(spark, odd_dir):
    times = defaultdict(list)
    for type_, at in duckdb_rows(odd_dir, 'SELECT type, "at" FROM device_log WHERE "at" IS NOT NULL'):
        times[type_].append(at)
    months = sorted({(at.year, at.month) for own in times.values() for at in own})
    expected = []
    for type_, own in times.items():
        for year, month in months:
            days = calendar.monthrange(year, month)[1]
            start = dt.datetime(year, month, 1)
            inside = sorted(at for at in own if (at.year, at.month) == (year, month))
            bounds = [start, *inside, start + dt.timedelta(days=days)]
            longest = max(b - a for a, b in zip(bounds, bounds[1:])) // dt.timedelta(microseconds=1)
            expected.append((type_, year, month, len(inside), days - len({at.date() for at in inside}), longest))
    assert_same_rows(Q.log_coverage(spark, odd_dir), expected)


def test_quantiles_lie_near_the_exact_ones(spark, sf001):
    lengths = defaultdict(list)
    for r in Q.analysis(spark, sf001).closed_outages.select("type", "duration_us").collect():
        lengths[r.type].append(r.duration_us / 1e6)
    rows = Q.outage_duration_quantiles(spark, sf001).collect()
    assert {r.type: r.outages for r in rows} == {t: len(own) for t, own in lengths.items()}
    for r in rows:
        for found, share in ((r.p50_s, 0.5), (r.p90_s, 0.9), (r.p99_s, 0.99)):
            own = np.sort(lengths[r.type])
            low, high = np.searchsorted(own, found, "left"), np.searchsorted(own, found, "right")
            assert low - 1 <= share * len(own) <= high + 1


def test_approximate_device_counts(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    exact = {r[:3]: r[3] for r in duckdb_rows(data_dir, 'SELECT type, year("at"), month("at"), count(DISTINCT object) FROM device_log WHERE "at" IS NOT NULL GROUP BY ALL')}
    found = {(r.type, r.year, r.month): r.devices_approx for r in Q.active_devices_per_month_approx(spark, data_dir).collect()}
    assert found.keys() == exact.keys()
    assert sum(abs(found[k] - exact[k]) <= 0.02 * exact[k] for k in exact) >= 0.95 * len(exact)


def test_history_of_a_device_that_exists(spark, odd_dir):
    rows = Q.by_device_and_month(spark, odd_dir).collect()
    name = max((r.object for r in rows if r.object), key=[r.object for r in rows].count)
    found = Q.device_history(spark, odd_dir, name).collect()
    assert len(found) > 2 and normalise(found) == normalise(r for r in rows if r.object == name)
