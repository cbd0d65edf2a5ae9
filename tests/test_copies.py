"""Copies are looked for by hashes, so that records without a copy are neither shuffled nor sorted."""

from outagekit.operators import copies
from outagekit.operators.quality import repeated_records
from outagekit.sources.combine import first_copies
from outagekit.sources.tables import as_event_log


def _log(spark):
    # Made up: 1,000 different records, of which 0 to 9 come again, and one without any field that comes 50 times.
    each = spark.range(1_010).selectExpr("id AS line_no", "CAST(id % 1000 AS string) AS object", "'Connected' AS event", "timestamp_ntz '2028-01-01 00:00:00' AS at")
    return each.unionByName(spark.range(2_000, 2_050).selectExpr("id AS line_no"), allowMissingColumns=True)


def test_only_possible_copies_are_compared(spark):
    some, rest = copies.split_copies(_log(spark), ["object", "event", "at"])
    assert (some.count(), rest.count()) == (70, 990)


def test_copies_are_found_however_many_there_are(spark, monkeypatch):
    log = _log(spark)
    for most in (copies.MOST_HASHES, 0):
        monkeypatch.setattr(copies, "MOST_HASHES", most)
        found = {r["first_line_no"]: r["copies"] for r in repeated_records(log).collect()}
        assert found == {**{n: 2 for n in range(10)}, 2_000: 50}
        assert sorted(r["id"] for r in first_copies(as_event_log(log)).collect()) == [*range(1_000), 2_000]
