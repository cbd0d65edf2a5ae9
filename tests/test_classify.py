"""Event classes are the same whether the vocabulary is inlined or joined."""

from outagekit.config import AnalysisConfig
from outagekit.operators.classify import with_state


def test_inlined_and_joined_vocabularies_agree(spark):
    vocabulary = spark.createDataFrame([("Down", "disconnect"), ("Up", "connect"), ("Both", "connect"), ("Both", "disconnect"), ("Door", "other"), (None, "connect")], "event string, class string")
    events = spark.createDataFrame([("Down",), ("Up",), ("Both",), ("Door",), ("down",), (None,)], "event string")
    inlined, joined = (
        {r["event"]: r["state"] for r in with_state(events, vocabulary, AnalysisConfig(dimension_collect_limit=n)).collect()} for n in (100, 0)
    )
    assert inlined == joined == {"Down": "down", "Up": "up", "Both": "down", "Door": None, "down": None, None: None}
