"""The golden log against results worked out by hand."""

from decimal import Decimal

import pytest

from outagekit.config import AnalysisConfig
from outagekit.plans.availability import Availability
from tests.fixtures import GOLDEN, make_device_types, make_log, make_vocabulary

S = 1_000_000


@pytest.fixture(scope="module", params=[AnalysisConfig(), AnalysisConfig(rows_per_slot=2)], ids=["plain", "slotted"])
def golden(spark, request):
    return Availability(make_log(spark, GOLDEN), make_vocabulary(spark), make_device_types(spark), request.param)


def test_range(golden):
    r = golden.range.collect()[0].asDict()
    assert (r["first_year"], r["first_month"], r["last_year"], r["last_month"]) == (2018, 1, 2019, 12)
    assert str(r["starting"]) == "2018-12-01 00:00:00"
    assert str(r["ending"]) == "2019-03-01 00:00:00"
    assert r["seconds"] == 7_776_000


def test_device_parts(golden):
    rows = {r["object"]: r for r in golden.events.select("object", "ag", "type_code", "manufacturer", "nr").distinct().collect()}
    assert tuple(rows["X-0303-RD-BBB-01"][1:]) == ("0303", "RD", "BBB", "01")
    assert tuple(rows["Sign 4"][1:]) == ("", "", "", "")
    assert tuple(rows["CORE-1"][1:]) == (None, None, None, None)


def test_downtime(golden):
    rows = sorted(
        (r["object"], r["id"] or 0, r["duration_us"], r["starting"] is None, r["ending"] is None)
        for r in golden.downtime.collect()
    )
    assert rows == sorted(
        [
            ("X-0101-TL-AAA-01", 3, 3600 * S, False, False),
            ("X-0101-TL-AAA-01", 5, 480 * S, False, False),
            ("X-0101-TL-AAA-01", 7, 300 * S, False, False),
            ("X-0101-TL-AAA-01", 9, 299 * S, False, False),
            ("X-0202-TL-AAA-02", 11, 3_715_200 * S, False, False),
            ("X-0303-RD-BBB-01", 0, None, True, False),
            ("X-0303-RD-BBB-01", 14, 21_600 * S, False, False),
            ("X-0303-RD-BBB-01", 0, None, False, True),
            ("Sign 4", 20, 43_200 * S, False, False),
            ("CORE-1", 22, 0, False, False),
            ("CORE-1", 24, 86_400 * S, False, False),
        ]
    )
    open_rows = golden.downtime.where("id IS NULL").collect()
    assert all(r["type"] is None and r["year"] is None and r["month"] == 1 and r["ag"] == "0303" for r in open_rows)


def test_periods(golden):
    rows = sorted((r["object"], r["month"], r["duration_us"] // S) for r in golden.downtime_periods.collect())
    assert rows == sorted(
        [
            ("X-0101-TL-AAA-01", 12, 3600),
            ("X-0101-TL-AAA-01", 12, 240),
            ("X-0101-TL-AAA-01", 1, 240),
            ("X-0101-TL-AAA-01", 1, 300),
            ("X-0101-TL-AAA-01", 1, 299),
            ("X-0202-TL-AAA-02", 12, 1_036_800),
            ("X-0202-TL-AAA-02", 1, 2_678_400),
            ("X-0202-TL-AAA-02", 2, 0),
            ("X-0303-RD-BBB-01", 1, 172_800),
            ("X-0303-RD-BBB-01", 1, 21_600),
            ("X-0303-RD-BBB-01", 1, 172_800),
            ("Sign 4", 2, 43_200),
            ("CORE-1", 2, 0),
            ("CORE-1", 2, 86_400),
        ]
    )


def test_by_device(golden):
    got = {r["object"]: (r["disconnects"], r["up_percentage"], r["sum_us"] // S, r["avg_us"] / S, r["max_us"] // S) for r in golden.by_device.collect()}
    assert got == {
        "X-0101-TL-AAA-01": (3, Decimal("99.94"), 4380, 1460.0, 3600),
        "X-0202-TL-AAA-02": (1, Decimal("52.22"), 3_715_200, 3_715_200.0, 3_715_200),
        "X-0303-RD-BBB-01": (1, Decimal("99.72"), 21_600, 21_600.0, 21_600),
        "Sign 4": (1, Decimal("99.44"), 43_200, 43_200.0, 43_200),
        "CORE-1": (1, Decimal("98.89"), 86_400, 86_400.0, 86_400),
    }


def test_by_type_and_manufacturer(golden):
    got = {
        (r["type"], r["manufacturer"]): (r["devices"], r["up_percentage"], r["disconnects"], r["disconnects_per_device"], r["sum_us"] // S, r["avg_us"] / S, r["max_us"] // S)
        for r in golden.by_type_and_manufacturer.collect()
    }
    assert got == {
        ("RSMP traffic light", "AAA"): (2, Decimal("76.08"), 4, 2, 3_719_580, 929_895.0, 3_715_200),
        ("Radar", "BBB"): (1, Decimal("99.72"), 1, 1, 21_600, 21_600.0, 21_600),
        ("RSMP VMS", ""): (1, Decimal("99.44"), 1, 1, 43_200, 43_200.0, 43_200),
        ("Server", None): (1, Decimal("98.89"), 1, 1, 86_400, 86_400.0, 86_400),
    }
    by_type = {r["type"]: (r["devices"], r["up_percentage"], r["disconnects"]) for r in golden.by_type.collect()}
    assert by_type == {k[0]: (v[0], v[1], v[2]) for k, v in got.items()}


def test_by_month(golden):
    got = {
        (r["type"], r["manufacturer"], r["year"], r["month"]): (r["devices"], r["up_percentage"], r["disconnects"], r["avg_us"] / S, r["max_us"] // S)
        for r in golden.by_month.collect()
    }
    assert got == {
        ("RSMP traffic light", "AAA", 2018, 12): (2, Decimal("80.58"), 2, 520_200.0, 1_036_800),
        ("RSMP traffic light", "AAA", 2019, 1): (2, Decimal("49.99"), 2, 1_339_350.0, 2_678_400),
        ("Radar", "BBB", 2019, 1): (1, Decimal("99.19"), 1, 21_600.0, 21_600),
        ("RSMP VMS", "", 2019, 2): (1, Decimal("98.21"), 1, 43_200.0, 43_200),
        ("Server", None, 2019, 2): (1, Decimal("96.43"), 1, 86_400.0, 86_400),
        (None, None, 2019, 1): (1, Decimal("87.10"), 0, 172_800.0, 172_800),
    }


def test_by_device_and_month(golden):
    got = {
        (r["type"], r["object"], r["year"], r["month"]): (r["up_percentage"], r["disconnects"], r["sum_us"] // S, r["avg_us"] / S, r["max_us"] // S)
        for r in golden.by_device_and_month.collect()
    }
    assert got == {
        (TL := "RSMP traffic light", "X-0101-TL-AAA-01", 2018, 12): (Decimal("99.87"), 1, 3600, 3600.0, 3600),
        (TL, "X-0101-TL-AAA-01", 2019, 1): (Decimal("99.99"), 1, 300, 300.0, 300),
        (TL, "X-0202-TL-AAA-02", 2018, 12): (Decimal("61.29"), 1, 1_036_800, 1_036_800.0, 1_036_800),
        (TL, "X-0202-TL-AAA-02", 2019, 1): (Decimal("0.00"), 1, 2_678_400, 2_678_400.0, 2_678_400),
        ("Radar", "X-0303-RD-BBB-01", 2019, 1): (Decimal("99.19"), 1, 21_600, 21_600.0, 21_600),
        ("RSMP VMS", "Sign 4", 2019, 2): (Decimal("98.21"), 1, 43_200, 43_200.0, 43_200),
        ("Server", "CORE-1", 2019, 2): (Decimal("96.43"), 1, 86_400, 86_400.0, 86_400),
        (None, "X-0303-RD-BBB-01", 2019, 1): (Decimal("87.10"), 0, 345_600, 172_800.0, 172_800),
    }


def test_by_last_seen(golden):
    rows = [tuple(r) for r in golden.by_last_seen.collect()]
    assert len(rows) == 1
    assert rows[0][:4] == ("Radar", "X-0303-RD-BBB-01", "Connection stopped", "trailing")
    assert str(rows[0][4]) == "2019-01-30 00:00:00"
