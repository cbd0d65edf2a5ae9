"""Model jobs: the forecast line against numpy, anomaly flags on a series
built by hand, and the text classifier on misspelt vocabulary texts."""

import os

import numpy as np
import pytest
from outagekit.operators.outages import offline_runs
from outagekit.plans.availability import Availability
from tests.fixtures import TL, make_log


def _normalized(text):
    return " ".join("".join(ch for ch in text.lower() if ch.isalnum() or ch == " ").split())


#: Made-up events: one device offline since 2 May, one that was down for an hour in March.
OFFLINE = [
    ("2028-03-01 00:00:00", TL, "X-0101-TL-AAA-01", "Connected", None),
    ("2028-05-02 00:00:00", TL, "X-0101-TL-AAA-01", "Disconnected", None),
    ("2028-03-05 10:00:00", TL, "X-0101-TL-AAA-02", "Disconnected", None),
    ("2028-03-05 11:00:00", TL, "X-0101-TL-AAA-02", "Connected", None),
    ("2028-05-31 23:00:00", TL, "X-0101-TL-AAA-02", "Status report", None),
]


def test_offline_runs_take_one_look_at_their_ends(spark):
    log = [("2028-01-01 00:00:00", TL, "a", "Disconnected", None), ("2028-01-01 00:05:00", "Radar", "a", "No communication", None),
           ("2028-01-01 00:10:00", "Radar", "a", "Ok", None), ("2028-01-02 00:00:00", "Radar", "a", "Connect error", None)]
    a = Availability(make_log(spark, log))
    runs = offline_runs(a.classified, a.slots)
    assert [(r["type"], r["down_at"].day, r["reconnected_at"] and r["reconnected_at"].minute, r["down_event"]) for r in runs.orderBy("down_at").collect()] == [
        (TL, 1, 10, "Disconnected"), ("Radar", 2, None, "Connect error")]
    assert "Union" not in runs._jdf.queryExecution().sparkPlan().toString()
