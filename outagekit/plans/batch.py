"""The whole batch run: event log in, outage tables, six reports and five CSV
exports out.

The expensive step is the per-device timeline (one shuffle of the event log
and a window per device). The outages found by it, far fewer than the events,
are written once; month pieces and the reports are then built from the written
files rather than recomputed from the log. Every table is written
with overwrite, so a rerun replaces the earlier output, and each is
registered as a temporary view for SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from outagekit.operators import outages as O
from outagekit.plans.availability import Availability
from outagekit.sinks.csv_reports import export_report
from outagekit.sinks.output import join_path, write_table

EVENT_TABLE_COLUMNS = [
    "id", "at", "at_external", "type", "object", "category", "event", "user_name", "description",
    "year", "month", "ag", "type_code", "manufacturer", "nr",
]
REPORTS = ("by_device", "by_type", "by_type_and_manufacturer", "by_month", "by_device_and_month", "by_last_seen")
EXPORTS = ("by_device", "by_type", "by_month", "by_device_and_month", "by_last_seen")


@dataclass
class BatchOutput:
    tables: dict[str, DataFrame]
    exports: dict[str, DataFrame]
    output_dir: str


def table_dir(output_dir: str, name: str) -> str:
    return join_path(output_dir, "tables", name)


def export_path(output_dir: str, name: str) -> str:
    return join_path(output_dir, "exports", f"{name}.csv")


def run_batch(
    analysis: Availability,
    output_dir: str,
    single_file: bool = True,
    view_prefix: str = "",
) -> BatchOutput:
    """Write all tables and exports of ``analysis`` under ``output_dir``."""
    a = analysis
    tables: dict[str, DataFrame] = {}
    tables["events"] = write_table(a.events.select(*EVENT_TABLE_COLUMNS), table_dir(output_dir, "events"))
    tables["range"] = write_table(a.range, table_dir(output_dir, "range"))
    a.__dict__["range"] = tables["range"]

    a.__dict__["outages"] = write_table(a.outages, table_dir(output_dir, "_outages"))
    tables["downtime"] = write_table(a.downtime, table_dir(output_dir, "downtime"))
    tables["downtime_periods"] = write_table(a.downtime_periods, table_dir(output_dir, "downtime_periods"))

    a.__dict__["by_last_seen"] = O.by_last_seen(a.classified, few_devices=a.slots.keys <= a.config.broadcast_row_limit)
    for name in REPORTS:
        report = a.by_device_text_years if name == "by_device" else getattr(a, name)
        tables[name] = write_table(report, table_dir(output_dir, name))
    for name, df in tables.items():
        df.createOrReplaceTempView(view_prefix + name)

    exports = {
        name: export_report(name, tables[name], export_path(output_dir, name), a.config, single_file)
        for name in EXPORTS
    }
    return BatchOutput(tables, exports, output_dir)
