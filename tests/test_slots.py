"""Busy devices are cut into slots of even size, also when their events come in a burst."""

from pyspark.sql import functions as F

from outagekit.config import AnalysisConfig
from outagekit.operators import sequence
from outagekit.plans.availability import Availability


def test_a_burst_is_spread_over_slots(spark):
    # Made up: 2,000 events within half an hour, and two events months before and after.
    second = F.when(F.col("id") == 0, -10_000_000).when(F.col("id") == 1, 10_000_000).otherwise(F.col("id") % 1800)
    busy = spark.range(2_002).select("id", F.lit("busy").alias("object"), second.alias("s"))
    calm = spark.range(5_000, 5_050).select("id", F.lit(None).cast("string").alias("object"), F.col("id").alias("s"))
    events = busy.unionByName(calm).select("id", "object", (F.lit("2028-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("s"))).alias("at"))
    config = AnalysisConfig(rows_per_slot=100)
    slots = sequence.find_slots(events, "object", "at", config)
    slotted = sequence._slotted(events, "object", "at", slots)
    sizes = {(r["object"], r[sequence._SLOT]): r["count"] for r in slotted.groupBy("object", sequence._SLOT).count().collect()}
    assert sizes.pop((None, 0)) == 50
    assert len(sizes) >= 20 and max(sizes.values()) <= 102 and sum(sizes.values()) == 2_002
    linked = sequence.with_neighbours(events, "object", "at", "id", ["at"], slots).where("object = 'busy'").orderBy("at", "id").collect()
    assert [r.prev_id for r in linked] == [None, *[r.id for r in linked[:-1]]]


def test_long_logs_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sequence, "ROWS_PER_TASK", 100)
    events = spark.range(2_000).selectExpr("id", "CAST(id % 50 AS string) AS object", "timestamp_ntz '2028-01-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS at")
    slots = sequence.find_slots(events, "object", "at", AnalysisConfig())
    linked = sequence.with_neighbours(events, "object", "at", "id", ["id"], slots)
    assert slots.tasks == 21 and linked.rdd.getNumPartitions() == 21
    assert linked.where("prev_id = id - 50").count() == 1_950


def test_a_log_is_shuffled_once(spark):
    events = spark.range(2_000).selectExpr("id", "CAST(id DIV 2000 AS string) AS object", "timestamp_ntz '2028-01-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS at")
    slots = sequence.find_slots(events, "object", "at", AnalysisConfig(rows_per_slot=100))
    linked = sequence.with_neighbours(events, "object", "at", "id", ["id"], slots)
    assert linked.where("prev_id = id - 1 AND coalesce(next_id, 2000) = id + 1").count() == 1_999
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows reuse before it runs
    try:
        plan = linked.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("Range (") == 1 and "], Exchange hashpartitioning(object#" in plan


def test_tasks_stay_small_when_partitions_are_many(spark, monkeypatch):
    monkeypatch.setattr(sequence, "ROWS_PER_TASK", 100)
    events = spark.range(4_000).selectExpr("id", "CAST(id % 200 AS string) AS object", "timestamp_ntz '2028-01-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS at")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        linked = sequence.with_neighbours(events, "object", "at", "id", ["id"], sequence.find_slots(events, "object", "at", AnalysisConfig()))
        assert linked.rdd.getNumPartitions() == 41
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_outages_of_busy_devices_shuffle_the_log_once(spark, scratch_dir):
    spark.range(2_000).selectExpr(
        "id", "timestamp_ntz '2028-01-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS at", "'Radar' AS type",
        "CAST(id DIV 2000 AS string) AS object", "IF(id % 2 = 0, 'Disconnected', 'Connected') AS event",
    ).write.parquet(f"{scratch_dir}/log")
    rows = Availability(spark.read.parquet(f"{scratch_dir}/log"), config=AnalysisConfig(rows_per_slot=100)).downtime_periods
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows reuse before it runs
    try:
        plan = rows.select("*")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1 and "], Exchange hashpartitioning(object#" in plan
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert rows.count() == 1_000
