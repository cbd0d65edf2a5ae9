"""Reports over long logs and large fleets, and the exported files."""

import csv
import os

from pyspark.sql import functions as F

from outagekit.config import DEFAULT_CONFIG
from outagekit.operators import outages as O
from outagekit.operators import reports as R

DAY_US = 86_400_000_000


def _range(spark, days):
    return spark.range(1).select(F.lit(days * 86_400).cast("long").alias("seconds"))


def test_long_outages_count_as_they_are_unless_asked_otherwise(spark):
    one = spark.sql(f"SELECT 'Radar' AS type, 'D' AS object, '' AS ag, '' AS type_code, '' AS manufacturer, '' AS nr, {380 * DAY_US} AS duration_us")
    totals = R.device_totals(one, DEFAULT_CONFIG)
    plain, text_years = (R.by_device(totals, _range(spark, 400), DEFAULT_CONFIG, t).first()["up_percentage"] for t in (False, True))
    assert (float(plain), float(text_years)) == (5.0, 3.69)


def test_uptime_of_a_type_with_very_many_devices(spark):
    columns = ["'' AS ag", "'' AS type_code", "'' AS manufacturer", "'' AS nr"]
    many = spark.range(700_000).selectExpr("'Radar' AS type", "CAST(id AS string) AS object", *columns, f"{DAY_US} AS duration_us")
    row = R.by_type(R.device_totals(many, DEFAULT_CONFIG), _range(spark, 200), DEFAULT_CONFIG).first()
    assert (row["devices"], float(row["up_percentage"])) == (700_000, 99.5)


def test_offline_list_reads_no_ordered_timeline(spark):
    rows = [(1, "2028-01-01 00:00:00", "a", "Disconnected"), (2, "2028-01-02 00:00:00", "a", "Connected"), (3, "2028-01-01 00:00:00", "b", "Connected"), (4, None, "b", "Disconnected")]
    events = spark.createDataFrame(rows, "id long, at string, object string, event string").select(
        "id", F.col("at").cast("timestamp_ntz").alias("at"), "object", "event", F.lit("Radar").alias("type"), F.lit("x").alias("description"),
        F.when(F.col("event") == "Connected", "up").otherwise("down").alias("state"),
    )
    assert [r["object"] for r in O.by_last_seen(events).collect()] == ["b"]
