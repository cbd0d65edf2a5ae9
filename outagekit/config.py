"""Settings shared by the availability jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Event texts that mean a device lost its connection (default vocabulary).
DEFAULT_DISCONNECT_EVENTS = (
    "Disconnected due to fatal error",
    "No communication",
    "Disconnected",
    "Connection problem",
    "RSU communication error",
    "RSU not available",
    "Communication failed",
    "Connection stopped",
    "Connection error",
    "Connect error",
)

# Event texts that mean a device is connected again (default vocabulary).
DEFAULT_CONNECT_EVENTS = ("Connected", "Connection started", "Ok", "RSU ok")

# Device types whose names follow the pattern prefix-ag-type_code-manufacturer-nr.
DEFAULT_STRUCTURED_TYPES = (
    "RSU Device",
    "ViSense camera",
    "RSMP traffic light",
    "RSMP VMS",
    "Radar",
    "Image display",
    "Counting station",
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
# A justified interval month is 30 days; a year of 12 such months is 360 days.
SECONDS_PER_TEXT_MONTH = 30 * SECONDS_PER_DAY
# Epoch extraction values a year at 365.25 days, so every 12 justified months
# of a duration gain 365.25 - 360 = 5.25 days = 453,600 s.
SECONDS_GAINED_PER_TEXT_YEAR = 453_600


@dataclass(frozen=True)
class AnalysisConfig:
    """Parameters of an availability analysis.

    minimum_outage_seconds: outages (and monthly pieces) shorter than this are
        ignored by the uptime reports; the bound is inclusive.
    exact_seconds: when False (the default) uptime of the whole-log reports
        and exported ``*_sec`` columns add 453,600 s per 12 whole 30-day
        months, as spreadsheets built from justified intervals do; when True
        durations are taken at face value.
    rows_per_slot: a device with more events than this has its timeline cut
        into time slots of about this many rows, so one busy device is spread
        over many tasks instead of one.
    dimension_collect_limit: small lookup tables (event vocabulary, device
        types) up to this many rows are inlined into expressions; bigger ones
        are joined.
    broadcast_row_limit: largest number of rows a computed side table (hot
        devices, slot offsets) may have to be broadcast; beyond it a
        shuffle join is used.
    """

    minimum_outage_seconds: int = 300
    exact_seconds: bool = False
    rows_per_slot: int = 500_000
    dimension_collect_limit: int = 100_000
    broadcast_row_limit: int = 1_000_000

    @property
    def minimum_outage_us(self) -> int:
        return self.minimum_outage_seconds * MICROS_PER_SECOND


DEFAULT_CONFIG = AnalysisConfig()
