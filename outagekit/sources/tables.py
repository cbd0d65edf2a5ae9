"""Event-log tables in the layout every job works on.

The event log has one row per event: ``id`` (position in the export, unique),
``at`` (event time), ``at_external`` (time the central system received it),
``type``, ``object`` (device name), ``category``, ``event`` (event text),
``user_name`` and ``description``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("at", T.TimestampNTZType()),
        T.StructField("at_external", T.TimestampNTZType()),
        T.StructField("type", T.StringType()),
        T.StructField("object", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)
EVENT_LOG_COLUMNS = [f.name for f in EVENT_LOG_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def as_event_log(df: DataFrame) -> DataFrame:
    """Project a log with ``line_no`` (or ``id``) onto the event-log layout;
    columns it lacks become typed NULLs.

    Columns that fit already get no new name: Spark keeps a needless one in some uses of the log and drops it in others,
    takes those for different data and shuffles the log once for each."""
    cols = []
    for field in EVENT_LOG_SCHEMA.fields:
        if field.name == "id" and "id" not in df.columns:
            cols.append(F.col("line_no").cast("long").alias("id"))
        elif field.name in df.columns and df.schema[field.name].dataType == field.dataType:
            cols.append(F.col(field.name))
        elif field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_device_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full eight-field event log (``device_log``), numbered by ``line_no``."""
    return as_event_log(spark.read.parquet(table_path(data_dir, "device_log")))


def read_short_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-field export layout (``device_log_short``: at, type, object,
    event, description) in the event-log layout; the other three fields are
    NULL and values are kept exactly as they are."""
    return as_event_log(spark.read.parquet(table_path(data_dir, "device_log_short")))


def read_event_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known event texts and their class: disconnect, connect or other."""
    return spark.read.parquet(table_path(data_dir, "event_vocabulary")).select("event", "class")


def read_device_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device types and whether their device names are structured."""
    return spark.read.parquet(table_path(data_dir, "device_types")).select("type", "structured")


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of export files: file_name, line_no, line."""
    return spark.read.parquet(table_path(data_dir, "log_lines")).select("line_id", "file_name", "line_no", "line")
