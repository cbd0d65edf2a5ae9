"""The availability cube, survival curves and the combined log against plain Python versions."""

import datetime as dt
import itertools
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from outagekit.config import AnalysisConfig
from outagekit.plans import queries as Q
from outagekit.plans.availability import Availability
from tests.compare import assert_same_rows, duckdb_rows
from tests.fixtures import GOLDEN, TL, make_device_types, make_log, make_vocabulary

MINUTES = 60_000_000
DAY = dt.timedelta(days=1)


def rows_of(data_dir, sql):
    return duckdb_rows(data_dir, sql)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_cube_equals_separate_groups(spark, data_root, scratch_dir, table):
    data_dir = os.path.join(data_root, table)
    structured = {t for t, s in rows_of(data_dir, "SELECT type, structured FROM device_types") if s}
    latest = {}
    for obj, type_, at, line in rows_of(data_dir, 'SELECT object, type, "at", line_no FROM device_log WHERE object IS NOT NULL'):
        latest.setdefault(obj, (dt.datetime.min, 0, None))
        if type_ is not None and at is not None:
            latest[obj] = max(latest[obj], (at, line, type_))
    maker = lambda obj, t: ([*obj.split("-"), "", "", ""][3] if t in structured else None)
    devices = {obj: (t, maker(obj, t)) for obj, (_, _, t) in latest.items()}
    down = defaultdict(int)
    for p in Q.downtime_periods(spark, data_dir).collect():
        if p.object is not None and (p.duration_us or 0) >= 5 * MINUTES:
            down[p.object, (p.year, p.month)] += p.duration_us
    first, last = rows_of(data_dir, "SELECT date_trunc('month', min(\"at\")), date_trunc('month', max(\"at\")) FROM device_log")[0]
    months = [(y, m) for y in range(first.year, last.year + 1) for m in range(1, 13) if (first.year, first.month) <= (y, m) <= (last.year, last.month)]
    length = {(y, m): (dt.datetime(y + m // 12, m % 12 + 1, 1) - dt.datetime(y, m, 1)) // dt.timedelta(microseconds=1) for y, m in months}
    expected = []
    for no_type, no_maker, no_month in itertools.product([False, True], repeat=3):
        groups = defaultdict(set)
        for obj, (t, m) in devices.items():
            groups[None if no_type else t, None if no_maker else m].add(obj)
        for (t, m), own in groups.items():
            for span in [months] if no_month else [[x] for x in months]:
                us = {obj: sum(down.get((obj, x), 0) for x in span) for obj in own}
                capacity = len(own) * sum(length[x] for x in span)
                up = (Decimal(100) - Decimal(100 * sum(us.values())) / capacity).quantize(Decimal("0.01"), ROUND_HALF_UP)
                expected.append((no_type, no_maker, no_month, t, m, *((None, None) if no_month else span[0]), len(own), sum(map(bool, us.values())), sum(us.values()), up))
    assert_same_rows(Q.fleet_availability_cube(spark, data_dir, scratch_dir), expected)


def curves(outages, offline, end):
    """`outages` are (object, type, manufacturer, starting, ending) in time order."""
    spells = defaultdict(list)
    for k, (obj, type_, maker, _, ending) in enumerate(outages):
        following = next((o[3] for o in outages[k + 1 :] if o[0] == obj), None) or offline.get(obj)
        spells[type_, maker].append((((following or end) - ending) // DAY, following is not None))
    for group, own in spells.items():
        surviving = 1.0
        for day in sorted({d for d, failed in own if failed}):
            at_risk, failures = sum(d >= day for d, _ in own), own.count((day, True))
            surviving *= 1 - failures / at_risk
            yield *group, day, at_risk, failures, surviving


@pytest.mark.parametrize("rows_per_slot", [4_000_000, 7])
def test_curves_equal_a_plain_version(spark, odd_dir, rows_per_slot, monkeypatch):
    monkeypatch.setattr(Q, "analysis", lambda s, d: Availability.from_tables(s, d, AnalysisConfig(rows_per_slot=rows_per_slot)))
    closed = [r for r in Q.analysis(spark, odd_dir).closed_outages.collect() if r.object is not None and r.duration_us >= 5 * MINUTES]
    outages = [(r.object, r.type, r.manufacturer, r.starting, r.ending) for r in sorted(closed, key=lambda r: (r.ending, r.id))]
    offline = {r.object: r.at for r in Q.by_last_seen(spark, odd_dir).collect()}
    end = rows_of(odd_dir, 'SELECT max("at") FROM device_log')[0][0]
    assert_same_rows(Q.time_to_failure_curves(spark, odd_dir), list(curves(outages, offline, end)))


def test_curve_of_a_small_log(spark, scratch_dir):
    make_log(spark, GOLDEN).write.parquet(f"{scratch_dir}/device_log.parquet")
    make_vocabulary(spark).write.parquet(f"{scratch_dir}/event_vocabulary.parquet")
    make_device_types(spark).write.parquet(f"{scratch_dir}/device_types.parquet")
    found = {(r.type, r.manufacturer, r.day): (r.at_risk, r.failures, round(r.surviving, 9)) for r in Q.time_to_failure_curves(spark, scratch_dir).collect()}
    # The first device fails after 21 and 14 days and then stays up for 28; the second stays up for 11.
    assert {k: v for k, v in found.items() if k[0] == TL} == {(TL, "AAA", 14): (3, 1, 0.666666667), (TL, "AAA", 21): (2, 1, 0.333333333)}
    assert found["Radar", "BBB", 19] == (1, 1, 0.0)  # offline at the end of the log


@pytest.mark.parametrize("rows_per_slot", [4_000_000, 7])
def test_precursors_equal_a_plain_version(spark, odd_dir, rows_per_slot, monkeypatch):
    monkeypatch.setattr(Q, "analysis", lambda s, d: Availability.from_tables(s, d, AnalysisConfig(rows_per_slot=rows_per_slot)))
    starts = defaultdict(list)
    for r in Q.analysis(spark, odd_dir).closed_outages.collect():
        if r.object is not None and r.duration_us >= 5 * MINUTES:
            starts[r.object].append(r.starting)
    span = Q.observation_range(spark, odd_dir).first()
    share = {}
    for obj, own in starts.items():
        covered, read = dt.timedelta(0), span.starting
        for start in sorted(own):
            since = max(start - DAY, read)
            covered += max(start - since, dt.timedelta(0))
            read = max(read, start)
        share[obj] = covered / (span.ending - span.starting)
    other = {e for (e,) in rows_of(odd_dir, "SELECT event FROM event_vocabulary WHERE class = 'other'")}
    signs = defaultdict(list)
    for type_, event, obj, at in rows_of(odd_dir, 'SELECT type, event, object, "at" FROM device_log WHERE "at" IS NOT NULL AND object IS NOT NULL'):
        if event in other:
            signs[type_, event].append((obj, any(at < s <= at + DAY for s in starts[obj])))
    expected = {k: (len(own), len({obj for obj, _ in own}), sum(hit for _, hit in own), sum(share.get(obj, 0) for obj, _ in own)) for k, own in signs.items()}
    found = {(r.type, r.event): r for r in Q.outage_precursors(spark, odd_dir).collect()}
    assert {k: (r.signs, r.devices, r.followed) for k, r in found.items()} == {k: v[:3] for k, v in expected.items()}
    for k, (_, _, followed, usual) in expected.items():
        assert found[k].expected == pytest.approx(usual) and found[k].lift == (pytest.approx(followed / usual) if usual else None)
