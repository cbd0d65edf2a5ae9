"""Named jobs over a folder of tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``device_log``, ``event_vocabulary``, ``device_types``, ...) and returns the
job's result as a DataFrame. Parameters of the look-up jobs have defaults and
can be passed by keyword.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outagekit.config import DEFAULT_CONFIG, AnalysisConfig
from outagekit.operators import episodes as EP
from outagekit.operators import fleet as FL
from outagekit.operators import precursors as PR
from outagekit.operators import quality as QC
from outagekit.operators import revisions as RV
from outagekit.operators import survival as SV
from outagekit.operators import views as V
from outagekit.operators.outages import offline_runs
from outagekit.plans.availability import Availability
from outagekit.plans.batch import run_batch
from outagekit.sinks.output import join_path, output_root, write_table
from outagekit.sources import tables
from outagekit.sources.combine import first_copies, in_order
from outagekit.sources.export_files import read_export_files
from outagekit.sources.export_lines import check_lines, number_lines

DEFAULT_OBJECT = "X-0000-T2-M2-2"
DEFAULT_TYPE = "RSMP traffic light"


def analysis(spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_CONFIG) -> Availability:
    return Availability.from_tables(spark, data_dir, config)


def by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uptime and outage statistics per device over the whole log."""
    return analysis(spark, data_dir).by_device


def by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uptime and outage statistics per device type."""
    return analysis(spark, data_dir).by_type


def by_type_and_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uptime and outage statistics per device type and manufacturer."""
    return analysis(spark, data_dir).by_type_and_manufacturer


def by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly uptime per type and manufacturer."""
    return analysis(spark, data_dir).by_month


def by_device_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly uptime per device."""
    return analysis(spark, data_dir).by_device_and_month


def by_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose latest event is a disconnect."""
    return analysis(spark, data_dir).by_last_seen


def downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """All outages, closed and open."""
    return analysis(spark, data_dir).downtime


def downtime_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """All outages cut into calendar-month pieces."""
    return analysis(spark, data_dir).downtime_periods


def observation_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole calendar months covered by the log."""
    return analysis(spark, data_dir).range


def outage_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of outage length per device."""
    return analysis(spark, data_dir).outage_stddev


def worst_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.worst_devices(by_device(spark, data_dir))


def worst_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.worst_types(by_type(spark, data_dir))


def worst_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.worst_manufacturers(by_type_and_manufacturer(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.monthly_trend(by_month(spark, data_dir))


def device_history(spark: SparkSession, data_dir: str, obj: str = DEFAULT_OBJECT) -> DataFrame:
    return V.device_history(by_device_and_month(spark, data_dir), obj)


def worst_device_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.worst_device_months(by_device_and_month(spark, data_dir))


def most_disconnects(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.most_disconnects(by_device_and_month(spark, data_dir))


def _month_or_last(a: Availability, year: int | None, month: int | None) -> tuple[int | Column, int | Column]:
    """The given month, or else the log's last calendar month (the one before
    the observation range ends), as scalar subqueries over the range."""
    last = a.range.select(F.add_months(F.col("ending"), -1).alias("m"))
    return (
        last.select(F.year("m")).scalar() if year is None else year,
        last.select(F.month("m")).scalar() if month is None else month,
    )


def _as_of_or_end(a: Availability, as_of: str | None) -> str | Column:
    """The given time, or else the end of the observation range."""
    return a.range.select("ending").scalar() if as_of is None else as_of


def worst_in_month(spark: SparkSession, data_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """One month's devices, lowest uptime first; the log's last month by default."""
    a = analysis(spark, data_dir)
    return V.worst_in_month(a.by_device_and_month, *_month_or_last(a, year, month))


def worst_of_type_in_month(
    spark: SparkSession,
    data_dir: str,
    type_: str = DEFAULT_TYPE,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """One month's devices of one type, lowest uptime first; the log's last month by default."""
    a = analysis(spark, data_dir)
    return V.worst_of_type_in_month(a.by_device_and_month, type_, *_month_or_last(a, year, month))


def currently_offline(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Offline devices with the time since their last disconnect, measured to
    ``as_of`` (by default the end of the observation range)."""
    a = analysis(spark, data_dir)
    return V.currently_offline(a.by_last_seen, _as_of_or_end(a, as_of))


def currently_offline_of_type(
    spark: SparkSession, data_dir: str, type_: str = DEFAULT_TYPE, as_of: str | None = None
) -> DataFrame:
    """``currently_offline`` for one type."""
    a = analysis(spark, data_dir)
    return V.currently_offline_of_type(a.by_last_seen, type_, _as_of_or_end(a, as_of))


def device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.device_summary(by_device(spark, data_dir))


def fleet_uptime_all_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uptime per type over every device that logged an event of that type."""
    a = analysis(spark, data_dir)
    return FL.fleet_uptime_all_devices(a.raw_events, a.closed_outages, a.range, a.config)


def fleet_availability_cube(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Monthly uptime over every device that ever logged an event, with all totals across type, manufacturer and month.

    The device list is written as a table."""
    a = analysis(spark, data_dir)
    home = join_path(_output_dir(spark, output_dir), "fleet_availability_cube")
    devices = write_table(FL.device_list(a.raw_events, a.device_types, a.config), join_path(home, "devices"))
    return FL.availability_cube(devices, a.pieces, a.range, a.config)


def time_to_failure_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long devices of each type and manufacturer stay up after an outage."""
    a = analysis(spark, data_dir)
    return SV.survival_curves(SV.uptime_spells(a.closed_outages, a.by_last_seen, a.raw_events, a.slots, a.config))


def outage_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much oftener an outage follows a warning or other event within a day than is usual for the same devices."""
    a = analysis(spark, data_dir)
    return PR.outage_precursors(a.raw_events, a.vocabulary, PR.times_before_outages(a.closed_outages, a.slots, a.config), a.range)


def repair_and_failure_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time to repair and mean time between failures per device."""
    a = analysis(spark, data_dir)
    return FL.repair_and_failure_times(a.closed_outages, a.config)


def outage_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of outage length per type."""
    return FL.outage_duration_quantiles(analysis(spark, data_dir).closed_outages)


def top_worst_devices_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten devices with the most counted downtime in each type."""
    a = analysis(spark, data_dir)
    return FL.top_worst_devices_per_type(a.closed_outages, a.config)


def uptime_by_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uptime per road intersection over its devices with a counted outage."""
    a = analysis(spark, data_dir)
    return FL.uptime_by_intersection(a.closed_outages, a.range, a.config)


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each device's monthly uptime from the month before."""
    return FL.month_over_month_change(by_device_and_month(spark, data_dir))


def monthly_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's monthly uptime as reported at the month's end and as known now."""
    a = analysis(spark, data_dir)
    return RV.report_revisions(RV.first_reported(a.classified, a.slots, a.config), a.device_month_totals)


def hourly_outage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted outages by type, weekday and hour of their start."""
    a = analysis(spark, data_dir)
    return FL.hourly_outage_profile(a.closed_outages, a.config)


def flapping_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices with at least five outages starting within one clock hour."""
    return FL.flapping_devices(analysis(spark, data_dir).closed_outages)


def event_vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event texts that are not in the vocabulary, with counts."""
    return QC.event_vocabulary_audit(
        tables.read_device_log(spark, data_dir), tables.read_event_vocabulary(spark, data_dir), DEFAULT_CONFIG
    )


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records exported more than once under different line numbers."""
    return QC.repeated_records(spark.read.parquet(tables.table_path(data_dir, "device_log")))


def reception_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from event time to reception per type and month."""
    return QC.reception_delay(tables.read_device_log(spark, data_dir))


def log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, silent days and the longest silence of every type and month: does the log cover whole months?"""
    a = analysis(spark, data_dir)
    return QC.log_coverage(a.raw_events, a.range)


def active_devices_per_month_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting devices per type and month."""
    return QC.active_devices_per_month_approx(tables.read_device_log(spark, data_dir))


def _output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or output_root(spark)


def availability_batch(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole batch: writes the ten tables and five exports, registers
    the tables as views and returns the written per-device report."""
    out = run_batch(analysis(spark, data_dir), _output_dir(spark, output_dir))
    return out.tables["by_device"]


def ingest_export_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse the raw export lines (``log_lines``) into the event log; bad
    lines go to a quarantine table with file, line number and reason."""
    lines = tables.read_log_lines(spark, data_dir).where(F.col("line_no") > 1)
    return _write_parsed(lines, join_path(_output_dir(spark, output_dir), "ingest_export_files"))


def _write_parsed(records: DataFrame, home: str) -> DataFrame:
    """Parse record lines once, write the good ones as an event log and the bad ones to quarantine, all under ``home``."""
    parsed = number_lines(write_table(check_lines(records), join_path(home, "parsed_lines")))
    write_table(parsed.rejected, join_path(home, "quarantine"))
    return write_table(parsed.events, join_path(home, "events"))


def import_export_folder(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Import all CSV export files of ``folder``, in the long or the short layout, into one event log.

    Records are numbered by file name, then by their place in the file. Bad ones go to a quarantine table with file,
    record number and reason."""
    home = join_path(_output_dir(spark, output_dir), "import_export_folder")
    return _write_parsed(read_export_files(spark, folder, home), home)


def ingest_short_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the five-field export (``device_log_short``) into the event-log
    layout and write it as a table."""
    out = _output_dir(spark, output_dir)
    return write_table(tables.read_short_log(spark, data_dir), join_path(out, "tables", "short_events"))


def merged_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A device's outages less than ten minutes apart merged into episodes."""
    a = analysis(spark, data_dir)
    return EP.merged_episodes(a.closed_outages, a.slots)


def intersection_wide_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals when two or more devices of one intersection were down."""
    a = analysis(spark, data_dir)
    return EP.intersection_wide_outages(a.closed_outages, a.intersection_slots)
