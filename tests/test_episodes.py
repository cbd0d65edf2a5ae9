"""Episodes and intersection-wide outages against plain Python versions
computed from the same outages, with and without hot-key time slots."""

import os

import pytest

from outagekit.config import AnalysisConfig
from outagekit.operators.episodes import intersection_wide_outages, merged_episodes
from outagekit.operators.sequence import find_slots
from outagekit.plans.availability import Availability

S = 1_000_000


@pytest.fixture(scope="module", params=[AnalysisConfig(), AnalysisConfig(rows_per_slot=50)], ids=["plain", "slotted"])
def closed(spark, data_root, request):
    a = Availability.from_tables(spark, os.path.join(data_root, "sf0.01"), request.param)
    return a.closed_outages.cache(), a


def _us(a, b):
    return int((b - a).total_seconds() * S)


def test_merged_episodes_match_brute_force(closed):
    df, a = closed
    rows = df.select("id", "object", "starting", "ending", "duration_us").collect()
    by_object = {}
    for r in rows:
        by_object.setdefault(r["object"], []).append(r)
    expected = []
    for obj, outs in by_object.items():
        outs.sort(key=lambda r: (r["starting"], r["id"]))
        cur = None
        for r in outs:
            if cur is not None and _us(cur[2], r["starting"]) < 600 * S:
                cur = [obj, cur[1], max(cur[2], r["ending"]), cur[3] + 1, cur[4] + r["duration_us"]]
            else:
                if cur is not None:
                    expected.append(tuple(cur))
                cur = [obj, r["starting"], r["ending"], 1, r["duration_us"]]
        expected.append(tuple(cur))
    got = [tuple(r) for r in merged_episodes(df, a.slots).collect()]
    key = lambda t: (t[0] or "", t[1])
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_intersection_wide_outages_match_brute_force(closed):
    df, a = closed
    rows = df.where("ag is not null and ag != ''").select("ag", "starting", "ending").collect()
    by_ag = {}
    for r in rows:
        by_ag.setdefault(r["ag"], []).append((r["starting"], r["ending"]))
    expected = []
    for ag, spans in by_ag.items():
        instants = sorted({t for s in spans for t in s})
        current = None
        for i, t in enumerate(instants[:-1]):
            down = sum(1 for s, e in spans if s <= t < e)
            if down >= 2:
                if current is None:
                    current = [ag, t, instants[i + 1], down]
                else:
                    current[2] = instants[i + 1]
                    current[3] = max(current[3], down)
            elif current is not None:
                expected.append(tuple(current))
                current = None
        if current is not None:
            expected.append(tuple(current))
    got = [tuple(r) for r in intersection_wide_outages(df, a.intersection_slots).collect()]
    assert sorted(got) == sorted(expected)
    assert got, "the sample should hold at least one overlap"


def test_flapping_devices_on_hand_built_log(spark):
    from outagekit.operators.fleet import flapping_devices
    from tests.fixtures import make_device_types, make_log, make_vocabulary

    records = []
    # Five short outages starting inside 10:00-11:00, one more at 11:00 sharp.
    for minute in (0, 10, 20, 30, 59):
        records.append((f"2028-01-05 10:{minute:02d}:00", "Radar", "FLAP-1", "Disconnected", None))
        records.append((f"2028-01-05 10:{minute:02d}:30", "Radar", "FLAP-1", "Connected", None))
    records.append(("2028-01-05 11:00:00", "Radar", "FLAP-1", "Disconnected", None))
    records.append(("2028-01-05 11:00:10", "Radar", "FLAP-1", "Connected", None))
    # Only four outages in one hour: not flapping.
    for minute in (0, 5, 10, 15):
        records.append((f"2028-01-05 10:{minute:02d}:00", "Radar", "CALM-1", "Disconnected", None))
        records.append((f"2028-01-05 10:{minute:02d}:01", "Radar", "CALM-1", "Connected", None))
    a = Availability(make_log(spark, records), make_vocabulary(spark), make_device_types(spark))
    rows = [tuple(r) for r in flapping_devices(a.closed_outages).collect()]
    import datetime as dt

    assert rows == [("FLAP-1", dt.datetime(2028, 1, 5, 10, 0), 5, 5 * 30 * S)]


def test_outages_are_dealt_once_for_their_episodes(spark):
    # Made up: 400 outages of one device, every fifth of them an hour after the one before.
    rows = spark.range(400).selectExpr("id", "'busy' AS object", "timestamp_ntz '2028-01-01 00:00:00' + make_dt_interval(0, id DIV 5, id % 5) AS starting")
    closed = rows.selectExpr("*", "starting + make_dt_interval(0, 0, 0, 30) AS ending", "30000000L AS duration_us")
    slots = find_slots(closed, "object", "starting", AnalysisConfig(rows_per_slot=33))
    found = merged_episodes(closed, slots)
    assert sorted(r["outages"] for r in found.collect()) == [5] * 80
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows reuse before it runs
    try:
        plan = found.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("Range (") == 1
