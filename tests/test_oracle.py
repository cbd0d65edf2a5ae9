"""Spark jobs against the plain SQL statements of the same results."""

import pytest

from outagekit.config import AnalysisConfig
from outagekit.plans import queries as Q
from outagekit.plans.availability import Availability
from outagekit.plans.reference_sql import ANALYSIS_SQL, CORE_SQL, VIEW_SQL
from tests.compare import assert_same_rows, duckdb_rows, normalise_value


@pytest.mark.parametrize("name", sorted(CORE_SQL))
def test_core_query_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(Q, name)(spark, sf001), duckdb_rows(sf001, CORE_SQL[name]))


@pytest.mark.parametrize("name", ["downtime", "downtime_periods", "by_device_and_month", "by_last_seen", "by_type"])
def test_core_query_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(Q, name)(spark, odd_dir), duckdb_rows(odd_dir, CORE_SQL[name]))


@pytest.mark.parametrize("name", ["downtime", "by_device_and_month", "by_last_seen"])
def test_slotted_timeline_matches_sql(spark, odd_dir, name):
    """A tiny slot size cuts every device's timeline into many slots."""
    analysis = Availability.from_tables(spark, odd_dir, AnalysisConfig(rows_per_slot=7))
    assert_same_rows(analysis.table(name), duckdb_rows(odd_dir, CORE_SQL[name]))


def _ordered_rows(rows):
    return [tuple(normalise_value(v) for v in r) for r in rows]


@pytest.mark.parametrize("name", sorted(VIEW_SQL))
def test_view_matches_sql_in_order(spark, odd_dir, name):
    got = [tuple(r) for r in getattr(Q, name)(spark, odd_dir).collect()]
    assert _ordered_rows(got) == _ordered_rows(duckdb_rows(odd_dir, VIEW_SQL[name]))


@pytest.mark.parametrize("name", sorted(ANALYSIS_SQL))
def test_analysis_matches_sql(spark, odd_dir, name):
    assert_same_rows(getattr(Q, name)(spark, odd_dir), duckdb_rows(odd_dir, ANALYSIS_SQL[name]))
