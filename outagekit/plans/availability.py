"""The availability analysis as one lazily built set of tables.

``Availability`` derives, on first use, every table of the analysis from one
event log: prepared events, the device timeline, outages, month pieces, the
observation range and the six reports. Tables share their inputs, so a batch
that writes several of them can persist the few that feed many others.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from outagekit.config import DEFAULT_CONFIG, AnalysisConfig
from outagekit.operators import outages as O
from outagekit.operators import reports as R
from outagekit.operators.sequence import TimeSlots, find_slots
from outagekit.sources import tables

TABLE_NAMES = (
    "events",
    "range",
    "downtime",
    "downtime_periods",
    "by_device",
    "by_type",
    "by_type_and_manufacturer",
    "by_month",
    "by_device_and_month",
    "by_last_seen",
)


class Availability:
    """All tables of an availability analysis over one event log."""

    def __init__(
        self,
        events: DataFrame,
        vocabulary: DataFrame | None = None,
        device_types: DataFrame | None = None,
        config: AnalysisConfig = DEFAULT_CONFIG,
    ):
        self.raw_events = tables.as_event_log(events)
        self.vocabulary = vocabulary
        self.device_types = device_types
        self.config = config

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG) -> Availability:
        """Analysis of ``device_log`` with the vocabulary and type tables under ``data_dir``."""
        return cls(
            tables.read_device_log(spark, data_dir),
            tables.read_event_vocabulary(spark, data_dir),
            tables.read_device_types(spark, data_dir),
            config,
        )

    @cached_property
    def events(self) -> DataFrame:
        """Events with state, device-name parts, year and month."""
        return O.enriched_events(self.raw_events, self.vocabulary, self.device_types, self.config)

    @cached_property
    def classified(self) -> DataFrame:
        """Events with their state only: the input of the device timeline."""
        return O.classified_events(self.raw_events, self.vocabulary, self.config)

    @cached_property
    def slots(self) -> TimeSlots:
        """Time slots of busy devices, for every step along the events or outages of a device."""
        return find_slots(self.raw_events, "object", "at", self.config)

    @cached_property
    def intersection_slots(self) -> TimeSlots:
        """Time slots of busy intersections."""
        named = O.with_device_parts(self.raw_events.select("type", "object", "at"), self.device_types, self.config)
        return find_slots(named.where("ag <> ''"), "ag", "at", self.config)

    @cached_property
    def timeline(self) -> DataFrame:
        return O.device_timeline(self.classified, self.slots)

    @cached_property
    def outages(self) -> DataFrame:
        return O.outages(self.timeline, self.device_types, self.config)

    @cached_property
    def closed_outages(self) -> DataFrame:
        return O.closed_outages(self.outages)

    @cached_property
    def downtime(self) -> DataFrame:
        return O.downtime(self.outages)

    @cached_property
    def pieces(self) -> DataFrame:
        return O.month_pieces(self.outages)

    @cached_property
    def downtime_periods(self) -> DataFrame:
        return O.downtime_periods(self.pieces)

    @cached_property
    def range(self) -> DataFrame:
        return R.observation_range(self.raw_events)

    @cached_property
    def device_totals(self) -> DataFrame:
        return R.device_totals(self.closed_outages, self.config)

    @cached_property
    def by_device(self) -> DataFrame:
        return R.by_device(self.device_totals, self.range, self.config)

    @cached_property
    def by_device_text_years(self) -> DataFrame:
        """The device report with downtime as spreadsheets of justified intervals add it up."""
        return R.by_device(self.device_totals, self.range, self.config, text_years=True)

    @cached_property
    def by_type(self) -> DataFrame:
        return R.by_type(self.device_totals, self.range, self.config)

    @cached_property
    def by_type_and_manufacturer(self) -> DataFrame:
        return R.by_type_and_manufacturer(self.device_totals, self.range, self.config)

    @cached_property
    def device_month_totals(self) -> DataFrame:
        return R.device_month_totals(self.pieces, self.config)

    @cached_property
    def by_month(self) -> DataFrame:
        return R.by_month(self.device_month_totals)

    @cached_property
    def by_device_and_month(self) -> DataFrame:
        return R.by_device_and_month(self.device_month_totals)

    @cached_property
    def by_last_seen(self) -> DataFrame:
        return O.by_last_seen(self.classified)

    @cached_property
    def outage_stddev(self) -> DataFrame:
        return R.outage_stddev(self.closed_outages, self.config)

    def table(self, name: str) -> DataFrame:
        if name == "events":
            return self.raw_events
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        """The ten named tables of the analysis."""
        return {name: self.table(name) for name in TABLE_NAMES}

    def register_views(self, prefix: str = "") -> list[str]:
        """Create or replace a temporary view per table so SQL can query them."""
        names = []
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
        return names
