"""Plain SQL statements of what the core jobs return, for DuckDB.

They read the tables ``device_log``, ``event_vocabulary`` and
``device_types`` as views and state each result directly with one global
window per device, so they serve as an independent check of the Spark jobs,
which compute the same results with slotted windows and two-level
aggregation. Timestamps are plain (zone-less) timestamps; durations are
microseconds.
"""

from __future__ import annotations

from outagekit.plans.queries import DEFAULT_OBJECT, DEFAULT_TYPE

# Shared steps: classified events, each device's neighbours, the outages
# (closed, leading, trailing) and the observation range.
OUTAGE_STEPS_SQL = """
WITH ev AS (
  SELECT d.line_no AS id, d."at", d.type, d.object, d.event, d.description,
         CASE v.class WHEN 'disconnect' THEN 'down' WHEN 'connect' THEN 'up' END AS state,
         CASE WHEN t.structured THEN split_part(d.object, '-', 2) END AS ag,
         CASE WHEN t.structured THEN split_part(d.object, '-', 3) END AS type_code,
         CASE WHEN t.structured THEN split_part(d.object, '-', 4) END AS manufacturer,
         CASE WHEN t.structured THEN split_part(d.object, '-', 5) END AS nr
  FROM device_log d
  LEFT JOIN event_vocabulary v ON v.event = d.event
  LEFT JOIN device_types t ON t.type = d.type
),
seq AS (
  SELECT *,
         lag(id) OVER w AS prev_id, lag("at") OVER w AS prev_at,
         lag(event) OVER w AS prev_event, lag(state) OVER w AS prev_state,
         lead(id) OVER w AS next_id
  FROM ev
  WINDOW w AS (PARTITION BY object ORDER BY "at" ASC NULLS LAST, id ASC)
),
kinds AS (
  SELECT *,
         CASE WHEN prev_state = 'down' AND state = 'up' AND prev_at IS NOT NULL AND "at" IS NOT NULL THEN 'closed'
              WHEN prev_id IS NULL AND state = 'up' THEN 'leading'
              WHEN next_id IS NULL AND state = 'down' THEN 'trailing' END AS kind
  FROM seq
),
outages AS (
  SELECT CASE WHEN kind = 'closed' THEN id END AS id,
         CASE WHEN kind = 'closed' THEN type END AS type,
         object,
         CASE WHEN kind = 'closed' THEN CAST(year("at") AS INTEGER) END AS year,
         CAST(month("at") AS INTEGER) AS month,
         ag,
         CASE WHEN kind = 'closed' THEN type_code END AS type_code,
         CASE WHEN kind = 'closed' THEN manufacturer END AS manufacturer,
         CASE WHEN kind = 'closed' THEN nr END AS nr,
         CASE WHEN kind = 'closed' THEN prev_at WHEN kind = 'trailing' THEN "at" END AS starting,
         CASE WHEN kind <> 'trailing' THEN "at" END AS ending,
         CASE WHEN kind = 'closed' THEN epoch_us("at") - epoch_us(prev_at) END AS duration_us,
         CASE WHEN kind = 'closed' THEN prev_event END AS prev_event,
         event
  FROM kinds WHERE kind IS NOT NULL
),
rng AS (
  SELECT CAST(year(min("at")) AS INTEGER) AS first_year,
         CAST(min(month("at")) AS INTEGER) AS first_month,
         CAST(year(max("at")) AS INTEGER) AS last_year,
         CAST(max(month("at")) AS INTEGER) AS last_month,
         CAST(date_trunc('month', min("at")) AS TIMESTAMP) AS starting,
         CAST(date_trunc('month', max("at")) + INTERVAL 1 MONTH AS TIMESTAMP) AS ending
  FROM device_log WHERE "at" IS NOT NULL
),
months AS (
  SELECT o.*, CAST(m.p AS TIMESTAMP) AS p
  FROM outages o
  LEFT JOIN LATERAL (
    SELECT unnest(generate_series(date_trunc('month', least(o.starting, o.ending)),
                                  date_trunc('month', greatest(o.starting, o.ending)),
                                  INTERVAL 1 MONTH)) AS p
  ) m ON true
),
pieces AS (
  SELECT object, type, manufacturer, ag,
         CAST(year(p) AS INTEGER) AS year, CAST(month(p) AS INTEGER) AS month,
         greatest(p, starting) AS starting,
         least(CAST(p + INTERVAL 1 MONTH AS TIMESTAMP), ending) AS ending,
         epoch_us(least(CAST(p + INTERVAL 1 MONTH AS TIMESTAMP), ending)) - epoch_us(greatest(p, starting)) AS duration_us
  FROM months
)
"""


def _uptime(down_us: str, cap_us: str) -> str:
    """Half-up rounded uptime percentage in exact integer arithmetic."""
    n = f"(10000 * (CAST({cap_us} AS HUGEINT) - CAST({down_us} AS HUGEINT)))"
    d = f"CAST({cap_us} AS HUGEINT)"
    return f"CAST(CASE WHEN {d} > 0 THEN sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) END / 100.0 AS DECIMAL(9,2))"


_RANGE_US = "(SELECT (epoch_us(ending) - epoch_us(starting)) FROM rng)"
_BLOCKS = "sum(duration_us // 2592000000000)"
_BONUS = f"(453600000000 * ({_BLOCKS} // 12))"

OBSERVATION_RANGE_SQL = OUTAGE_STEPS_SQL + """
SELECT first_year, first_month, last_year, last_month, starting, ending,
       CAST((epoch_us(ending) - epoch_us(starting)) // 1000000 AS BIGINT) AS seconds
FROM rng
"""

DOWNTIME_SQL = OUTAGE_STEPS_SQL + """
SELECT id, type, object, year, month, ag, starting, ending, duration_us, prev_event, event FROM outages
"""

DOWNTIME_PERIODS_SQL = OUTAGE_STEPS_SQL + """
SELECT object, type, manufacturer, year, month, starting, ending, duration_us FROM pieces
"""

def _by_device(downtime: str) -> str:
    return f"""
SELECT type, object, ag, type_code, manufacturer, nr,
       count(duration_us) AS disconnects,
       {_uptime(downtime, _RANGE_US)} AS up_percentage,
       CAST(sum(duration_us) AS BIGINT) AS sum_us, avg(duration_us) AS avg_us, max(duration_us) AS max_us
FROM outages WHERE duration_us >= 300000000
GROUP BY type, object, ag, type_code, manufacturer, nr
"""


BY_DEVICE_SELECT = _by_device("sum(duration_us)")

BY_TYPE_SELECT = f"""
SELECT type, count(DISTINCT object) AS devices,
       {_uptime(f"sum(duration_us) + {_BONUS}", f"{_RANGE_US} * count(DISTINCT object)")} AS up_percentage,
       count(type) AS disconnects,
       CAST(sum(duration_us) AS BIGINT) AS sum_us, avg(duration_us) AS avg_us, max(duration_us) AS max_us
FROM outages WHERE duration_us >= 300000000
GROUP BY type
"""

BY_TYPE_AND_MANUFACTURER_SELECT = f"""
SELECT type, manufacturer, count(DISTINCT object) AS devices,
       {_uptime(f"sum(duration_us) + {_BONUS}", f"{_RANGE_US} * count(DISTINCT object)")} AS up_percentage,
       count(type) AS disconnects,
       CASE WHEN count(DISTINCT object) > 0 THEN count(type) // count(DISTINCT object) END AS disconnects_per_device,
       CAST(sum(duration_us) AS BIGINT) AS sum_us, avg(duration_us) AS avg_us, max(duration_us) AS max_us
FROM outages WHERE duration_us >= 300000000
GROUP BY type, manufacturer
"""

_MONTH_US = "(CAST(day(last_day(make_date(year, month, 1))) AS BIGINT) * 86400000000)"

BY_MONTH_SELECT = f"""
SELECT type, manufacturer, year, month, count(DISTINCT object) AS devices,
       {_uptime("sum(duration_us)", f"{_MONTH_US} * count(DISTINCT object)")} AS up_percentage,
       count(type) AS disconnects, avg(duration_us) AS avg_us, max(duration_us) AS max_us
FROM pieces WHERE duration_us >= 300000000
GROUP BY type, manufacturer, year, month
"""

BY_DEVICE_AND_MONTH_SELECT = f"""
SELECT type, manufacturer, ag, object, year, month,
       {_uptime("sum(duration_us)", _MONTH_US)} AS up_percentage,
       count(type) AS disconnects,
       CAST(sum(duration_us) AS BIGINT) AS sum_us, avg(duration_us) AS avg_us, max(duration_us) AS max_us
FROM pieces WHERE duration_us >= 300000000
GROUP BY type, manufacturer, ag, object, year, month
"""

BY_LAST_SEEN_SELECT = """
SELECT type, object, event, description, "at" FROM seq WHERE next_id IS NULL AND state = 'down'
"""

BY_DEVICE_SQL = OUTAGE_STEPS_SQL + BY_DEVICE_SELECT
BY_TYPE_SQL = OUTAGE_STEPS_SQL + BY_TYPE_SELECT
BY_TYPE_AND_MANUFACTURER_SQL = OUTAGE_STEPS_SQL + BY_TYPE_AND_MANUFACTURER_SELECT
BY_MONTH_SQL = OUTAGE_STEPS_SQL + BY_MONTH_SELECT
BY_DEVICE_AND_MONTH_SQL = OUTAGE_STEPS_SQL + BY_DEVICE_AND_MONTH_SELECT
BY_LAST_SEEN_SQL = OUTAGE_STEPS_SQL + BY_LAST_SEEN_SELECT

OUTAGE_STDDEV_SQL = OUTAGE_STEPS_SQL + """
SELECT object, count(duration_us) AS outages, avg(duration_us / 1e6) AS mean_s, stddev_samp(duration_us / 1e6) AS stddev_s
FROM outages WHERE duration_us >= 300000000 GROUP BY object
"""

# Ordered views of the reports. Parameters use the jobs' defaults; times
# since the last disconnect are measured to the end of the observation range.
_COLUMNS = {
    "by_device": ["type", "object", "ag", "type_code", "manufacturer", "nr", "disconnects", "up_percentage",
                  "sum_us", "avg_us", "max_us"],
    "by_type": ["type", "devices", "up_percentage", "disconnects", "sum_us", "avg_us", "max_us"],
    "by_type_and_manufacturer": ["type", "manufacturer", "devices", "up_percentage", "disconnects",
                                 "disconnects_per_device", "sum_us", "avg_us", "max_us"],
    "by_month": ["type", "manufacturer", "year", "month", "devices", "up_percentage", "disconnects", "avg_us", "max_us"],
    "by_device_and_month": ["type", "manufacturer", "ag", "object", "year", "month", "up_percentage", "disconnects",
                            "sum_us", "avg_us", "max_us"],
}
_SELECTS = {
    "by_device": BY_DEVICE_SELECT,
    "by_type": BY_TYPE_SELECT,
    "by_type_and_manufacturer": BY_TYPE_AND_MANUFACTURER_SELECT,
    "by_month": BY_MONTH_SELECT,
    "by_device_and_month": BY_DEVICE_AND_MONTH_SELECT,
}


def _order_by(columns: list[str], *keys: str) -> str:
    """Keys first ('-name' for descending, NULLs first), then every other
    column ascending with NULLs last."""
    parts, used = [], set()
    for k in keys:
        name = k.lstrip("-")
        used.add(name)
        parts.append(f'"{name}" DESC NULLS FIRST' if k.startswith("-") else f'"{name}" ASC NULLS LAST')
    parts += [f'"{c}" ASC NULLS LAST' for c in columns if c not in used]
    return "ORDER BY " + ", ".join(parts)


def _view(report: str, *keys: str, where: str = "TRUE", columns: list[str] | None = None) -> str:
    cols = columns or _COLUMNS[report]
    select = ", ".join(f'"{c}"' for c in cols)
    return (
        OUTAGE_STEPS_SQL
        + f", report AS ({_SELECTS[report]})\nSELECT {select} FROM report WHERE {where}\n"
        + _order_by(cols, *keys)
    )



WORST_DEVICES_SQL = _view("by_device", "up_percentage")
WORST_TYPES_SQL = _view("by_type", "up_percentage")
WORST_MANUFACTURERS_SQL = _view("by_type_and_manufacturer", "up_percentage")
MONTHLY_TREND_SQL = _view("by_month", "type", "year", "month")
DEVICE_HISTORY_SQL = _view("by_device_and_month", "type", "year", "month", where=f"object = '{DEFAULT_OBJECT}'")
WORST_DEVICE_MONTHS_SQL = _view("by_device_and_month", "up_percentage")
MOST_DISCONNECTS_SQL = _view("by_device_and_month", "-year", "-month", "-disconnects")
# By default the month views show the log's last calendar month.
_LAST_MONTH = (
    "year = (SELECT year(ending - INTERVAL 1 MONTH) FROM rng) AND month = (SELECT month(ending - INTERVAL 1 MONTH) FROM rng)"
)
WORST_IN_MONTH_SQL = _view("by_device_and_month", "up_percentage", where=_LAST_MONTH)
WORST_OF_TYPE_IN_MONTH_SQL = _view(
    "by_device_and_month", "up_percentage", where=f"{_LAST_MONTH} AND type = '{DEFAULT_TYPE}'"
)
DEVICE_SUMMARY_SQL = _view(
    "by_device", "up_percentage", columns=["type", "object", "ag", "manufacturer", "disconnects", "up_percentage"]
)

_OFFLINE_COLUMNS = ["type", "object", "event", "description", "at", "offline_us"]


def _offline(where: str) -> str:
    return (
        OUTAGE_STEPS_SQL
        + f""", last_seen AS ({BY_LAST_SEEN_SELECT})
SELECT type, object, event, description, "at",
       (SELECT epoch_us(ending) FROM rng) - epoch_us("at") AS offline_us
FROM last_seen WHERE {where}
"""
        + _order_by(_OFFLINE_COLUMNS, "at")
    )


CURRENTLY_OFFLINE_SQL = _offline("TRUE")
CURRENTLY_OFFLINE_OF_TYPE_SQL = _offline(f"type = '{DEFAULT_TYPE}'")

# Further analyses over the same outages. "Counted" outages are closed ones
# of at least 300 s.
_COUNTED = "(SELECT * FROM outages WHERE duration_us >= 300000000)"

UPTIME_BY_INTERSECTION_SQL = OUTAGE_STEPS_SQL + f"""
SELECT ag, count(DISTINCT object) AS devices, CAST(sum(duration_us) AS BIGINT) AS downtime_us,
       {_uptime("sum(duration_us)", f"{_RANGE_US} * count(DISTINCT object)")} AS up_percentage
FROM {_COUNTED} c WHERE ag IS NOT NULL AND ag <> ''
GROUP BY ag
"""

FLEET_UPTIME_ALL_DEVICES_SQL = OUTAGE_STEPS_SQL + f""",
devices AS (
  SELECT type, count(DISTINCT object) AS devices FROM device_log WHERE type IS NOT NULL GROUP BY type
),
down AS (SELECT type, sum(duration_us) AS down_us FROM {_COUNTED} c GROUP BY type)
SELECT d.type, d.devices, CAST(coalesce(w.down_us, 0) AS BIGINT) AS downtime_us,
       {_uptime("coalesce(w.down_us, 0)", f"{_RANGE_US} * d.devices")} AS up_percentage
FROM devices d LEFT JOIN down w ON w.type = d.type
"""

TOP_WORST_DEVICES_PER_TYPE_SQL = OUTAGE_STEPS_SQL + f""",
per_device AS (SELECT type, object, sum(duration_us) AS downtime_us FROM {_COUNTED} c GROUP BY type, object),
ranked AS (
  SELECT type, CAST(row_number() OVER (PARTITION BY type ORDER BY downtime_us DESC, object ASC NULLS LAST) AS INTEGER) AS rank,
         object, CAST(downtime_us AS BIGINT) AS downtime_us
  FROM per_device
)
SELECT * FROM ranked WHERE rank <= 10
"""

REPAIR_AND_FAILURE_TIMES_SQL = OUTAGE_STEPS_SQL + f""",
gaps AS (
  SELECT object, duration_us,
         epoch_us(starting) - epoch_us(lag(ending) OVER (PARTITION BY object ORDER BY starting, ending, id)) AS gap_us
  FROM {_COUNTED} c WHERE object IS NOT NULL
)
SELECT object, count(*) AS outages, avg(duration_us) / 1e6 AS mttr_s, avg(gap_us) / 1e6 AS mtbf_s
FROM gaps GROUP BY object
"""

HOURLY_OUTAGE_PROFILE_SQL = OUTAGE_STEPS_SQL + f"""
SELECT type, CAST(isodow(starting) AS INTEGER) AS weekday, CAST(hour(starting) AS INTEGER) AS hour,
       count(*) AS outages, CAST(sum(duration_us) AS BIGINT) AS downtime_us
FROM {_COUNTED} c GROUP BY ALL
"""

FLAPPING_DEVICES_SQL = OUTAGE_STEPS_SQL + """
SELECT object, CAST(date_trunc('hour', starting) AS TIMESTAMP) AS hour_start,
       count(*) AS outages, CAST(sum(duration_us) AS BIGINT) AS downtime_us
FROM outages WHERE duration_us IS NOT NULL
GROUP BY ALL HAVING count(*) >= 5
"""

MERGED_OUTAGE_EPISODES_SQL = OUTAGE_STEPS_SQL + """,
closed AS (SELECT * FROM outages WHERE duration_us IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN epoch_us(starting) - epoch_us(lag(ending) OVER w) < 600000000 THEN 0 ELSE 1 END AS opens
  FROM closed WINDOW w AS (PARTITION BY object ORDER BY starting, id)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY object ORDER BY starting, id ROWS UNBOUNDED PRECEDING) AS episode
  FROM flagged
)
SELECT object, min(starting) AS episode_start, max(ending) AS episode_end,
       count(*) AS outages, CAST(sum(duration_us) AS BIGINT) AS down_us
FROM numbered GROUP BY object, episode
"""

MONTH_OVER_MONTH_CHANGE_SQL = OUTAGE_STEPS_SQL + f""", report AS ({BY_DEVICE_AND_MONTH_SELECT})
SELECT r.object, r.type, r.year, r.month, r.up_percentage,
       CAST(r.up_percentage - p.up_percentage AS DECIMAL(9,2)) AS change
FROM report r
JOIN report p ON p.object IS NOT DISTINCT FROM r.object AND p.type = r.type
 AND p.year * 12 + p.month = r.year * 12 + r.month - 1
WHERE r.type IS NOT NULL
"""

EVENT_VOCABULARY_AUDIT_SQL = """
SELECT d.event, count(*) AS rows, count(DISTINCT d.object) AS devices,
       min(d."at") AS first_at, max(d."at") AS last_at
FROM device_log d
WHERE d.event IS NULL OR d.event NOT IN (SELECT event FROM event_vocabulary)
GROUP BY d.event
"""

REPEATED_RECORDS_SQL = """
SELECT min(line_no) AS first_line_no, count(*) AS copies, object, "at", event
FROM device_log
GROUP BY "at", at_external, type, object, category, event, user_name, description
HAVING count(*) >= 2
"""

RECEPTION_DELAY_SQL = """
WITH d AS (
  SELECT type, CAST(year("at") AS INTEGER) AS year, CAST(month("at") AS INTEGER) AS month,
         (epoch_us(at_external) - epoch_us("at")) / 1e6 AS delay_s
  FROM device_log WHERE "at" IS NOT NULL AND at_external IS NOT NULL
)
SELECT type, year, month, count(*) AS rows, avg(delay_s) AS mean_delay_s, max(delay_s) AS max_delay_s,
       count(*) FILTER (WHERE delay_s > 600) AS late_rows
FROM d GROUP BY type, year, month
"""

INTERSECTION_WIDE_OUTAGES_SQL = OUTAGE_STEPS_SQL + """,
closed AS (SELECT * FROM outages WHERE duration_us IS NOT NULL AND ag IS NOT NULL AND ag <> ''),
steps AS (
  SELECT ag, starting AS t, 1 AS d FROM closed
  UNION ALL SELECT ag, ending AS t, -1 AS d FROM closed
),
net AS (SELECT ag, t, sum(d) AS d FROM steps GROUP BY ag, t),
level AS (
  SELECT ag, t, sum(d) OVER (PARTITION BY ag ORDER BY t ROWS UNBOUNDED PRECEDING) AS down,
         lead(t) OVER (PARTITION BY ag ORDER BY t) AS next_t
  FROM net
),
flagged AS (
  SELECT *, CASE WHEN down >= 2 AND coalesce(lag(down) OVER (PARTITION BY ag ORDER BY t) < 2, TRUE) THEN 1 ELSE 0 END AS opens
  FROM level
),
islands AS (
  SELECT *, sum(opens) OVER (PARTITION BY ag ORDER BY t ROWS UNBOUNDED PRECEDING) AS island FROM flagged
)
SELECT ag, min(t) AS starting, max(next_t) AS ending, CAST(max(down) AS BIGINT) AS peak
FROM islands WHERE down >= 2 GROUP BY ag, island
"""

EXPORT_BY_LAST_SEEN_SQL = OUTAGE_STEPS_SQL + f""", last_seen AS ({BY_LAST_SEEN_SELECT})
SELECT type, object, event, description, "at" FROM last_seen
""" + _order_by(["type", "object", "event", "description", "at"], "type", "at")

# The whole batch run returns its per-device report.
AVAILABILITY_BATCH_SQL = OUTAGE_STEPS_SQL + _by_device(f"sum(duration_us) + {_BONUS}")

INGEST_SHORT_LOG_SQL = """
SELECT line_no AS id, "at", CAST(NULL AS TIMESTAMP) AS at_external, type, object,
       CAST(NULL AS VARCHAR) AS category, event, CAST(NULL AS VARCHAR) AS user_name, description
FROM device_log_short
"""

VIEW_SQL = {
    "worst_devices": WORST_DEVICES_SQL,
    "worst_types": WORST_TYPES_SQL,
    "worst_manufacturers": WORST_MANUFACTURERS_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "device_history": DEVICE_HISTORY_SQL,
    "worst_device_months": WORST_DEVICE_MONTHS_SQL,
    "most_disconnects": MOST_DISCONNECTS_SQL,
    "worst_in_month": WORST_IN_MONTH_SQL,
    "worst_of_type_in_month": WORST_OF_TYPE_IN_MONTH_SQL,
    "device_summary": DEVICE_SUMMARY_SQL,
    "currently_offline": CURRENTLY_OFFLINE_SQL,
    "currently_offline_of_type": CURRENTLY_OFFLINE_OF_TYPE_SQL,
}

ANALYSIS_SQL = {
    "uptime_by_intersection": UPTIME_BY_INTERSECTION_SQL,
    "fleet_uptime_all_devices": FLEET_UPTIME_ALL_DEVICES_SQL,
    "top_worst_devices_per_type": TOP_WORST_DEVICES_PER_TYPE_SQL,
    "repair_and_failure_times": REPAIR_AND_FAILURE_TIMES_SQL,
    "hourly_outage_profile": HOURLY_OUTAGE_PROFILE_SQL,
    "flapping_devices": FLAPPING_DEVICES_SQL,
    "merged_outage_episodes": MERGED_OUTAGE_EPISODES_SQL,
    "month_over_month_change": MONTH_OVER_MONTH_CHANGE_SQL,
    "event_vocabulary_audit": EVENT_VOCABULARY_AUDIT_SQL,
    "repeated_records": REPEATED_RECORDS_SQL,
    "reception_delay": RECEPTION_DELAY_SQL,
    "intersection_wide_outages": INTERSECTION_WIDE_OUTAGES_SQL,
    "availability_batch": AVAILABILITY_BATCH_SQL,
    "ingest_short_log": INGEST_SHORT_LOG_SQL,
}


CORE_SQL = {
    "observation_range": OBSERVATION_RANGE_SQL,
    "downtime": DOWNTIME_SQL,
    "downtime_periods": DOWNTIME_PERIODS_SQL,
    "by_device": BY_DEVICE_SQL,
    "by_type": BY_TYPE_SQL,
    "by_type_and_manufacturer": BY_TYPE_AND_MANUFACTURER_SQL,
    "by_month": BY_MONTH_SQL,
    "by_device_and_month": BY_DEVICE_AND_MONTH_SQL,
    "by_last_seen": BY_LAST_SEEN_SQL,
    "outage_stddev": OUTAGE_STDDEV_SQL,
}
