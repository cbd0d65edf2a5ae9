"""Small event logs built in the tests, with hand-worked results."""

from __future__ import annotations

import datetime as dt

from outagekit.config import DEFAULT_CONNECT_EVENTS, DEFAULT_DISCONNECT_EVENTS, DEFAULT_STRUCTURED_TYPES

LOG_SCHEMA = (
    "line_no bigint, at timestamp_ntz, at_external timestamp_ntz, type string, object string, "
    "category string, event string, user_name string, description string"
)

OTHER_EVENTS = ("Status report", "Door open")


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def log_rows(records):
    """(at, type, object, event, description) records numbered from 1 in order."""
    return [
        (i + 1, ts(at), None, type_, obj, None, event, None, desc)
        for i, (at, type_, obj, event, desc) in enumerate(records)
    ]


def make_log(spark, records):
    return spark.createDataFrame(log_rows(records), LOG_SCHEMA)


def make_vocabulary(spark):
    rows = [(e, "disconnect") for e in DEFAULT_DISCONNECT_EVENTS]
    rows += [(e, "connect") for e in DEFAULT_CONNECT_EVENTS]
    rows += [(e, "other") for e in OTHER_EVENTS]
    return spark.createDataFrame(rows, "event string, class string")


def make_device_types(spark):
    rows = [(t, True) for t in DEFAULT_STRUCTURED_TYPES] + [("Server", False)]
    return spark.createDataFrame(rows, "type string, structured boolean")


TL = "RSMP traffic light"

# A log of 24 events covering repeated disconnects, month crossings, the
# five-minute bound, open outages at both ends, a cancelled pair and a tie.
GOLDEN = [
    ("2018-12-10 08:00:00", TL, "X-0101-TL-AAA-01", "Disconnected", "superseded"),
    ("2018-12-10 09:00:00", TL, "X-0101-TL-AAA-01", "No communication", "last disconnect counts"),
    ("2018-12-10 10:00:00", TL, "X-0101-TL-AAA-01", "Connected", None),
    ("2018-12-31 23:56:00", TL, "X-0101-TL-AAA-01", "Disconnected", "splits 4 + 4 minutes"),
    ("2019-01-01 00:04:00", TL, "X-0101-TL-AAA-01", "Connected", None),
    ("2019-01-15 12:00:00", TL, "X-0101-TL-AAA-01", "Connection error", "exactly the minimum"),
    ("2019-01-15 12:05:00", TL, "X-0101-TL-AAA-01", "Ok", None),
    ("2019-01-16 12:00:00", TL, "X-0101-TL-AAA-01", "Disconnected", "one second short"),
    ("2019-01-16 12:04:59", TL, "X-0101-TL-AAA-01", "Connected", None),
    ("2018-12-20 00:00:00", TL, "X-0202-TL-AAA-02", "Communication failed", "43 days"),
    ("2019-02-01 00:00:00", TL, "X-0202-TL-AAA-02", "Connection started", "ends on a boundary"),
    ("2019-01-03 00:00:00", "Radar", "X-0303-RD-BBB-01", "Connected", "leading"),
    ("2019-01-10 00:00:00", "Radar", "X-0303-RD-BBB-01", "Disconnected", None),
    ("2019-01-10 06:00:00", "Radar", "X-0303-RD-BBB-01", "Connected", None),
    ("2019-01-30 00:00:00", "Radar", "X-0303-RD-BBB-01", "Connection stopped", "trailing"),
    ("2019-02-05 00:00:00", "RSMP VMS", "Sign 4", "Disconnected", None),
    ("2019-02-05 01:00:00", "RSMP VMS", "Sign 4", "Status report", "cancels the pair"),
    ("2019-02-05 02:00:00", "RSMP VMS", "Sign 4", "Connected", None),
    ("2019-02-06 00:00:00", "RSMP VMS", "Sign 4", "Disconnected", None),
    ("2019-02-06 12:00:00", "RSMP VMS", "Sign 4", "Connected", None),
    ("2019-02-10 00:00:00", "Server", "CORE-1", "Disconnected", "tie"),
    ("2019-02-10 00:00:00", "Server", "CORE-1", "Connected", "tie"),
    ("2019-02-11 00:00:00", "Server", "CORE-1", "Connect error", None),
    ("2019-02-12 00:00:00", "Server", "CORE-1", "Ok", None),
]
