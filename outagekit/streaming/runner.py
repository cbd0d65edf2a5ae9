"""Running a stream of the event log to its current end.

The event log is read with ``readStream`` from a folder (or glob) of Parquet
files; each new file is new input. Work is done per micro-batch in
``foreachBatch`` and every write there is idempotent (a batch writes folders
named by its number), so when a stopped job restarts from its checkpoint and replays the last batch, nothing is
counted twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from outagekit.sinks.output import join_path, output_root
from outagekit.sources.tables import as_event_log


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event log at ``path`` as a stream in the event-log layout."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        # A file source watches a folder; a single table file is named by a
        # one-entry glob so that it alone is the input.
        folder, name = path.rstrip("/").rsplit("/", 1)
        path = f"{folder}/{{{name}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return as_event_log(reader.parquet(path))


def job_dir(spark: SparkSession, name: str, source: str, output_dir: str | None = None) -> str:
    """Folder of one streaming job over one source: its checkpoint and tables."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return join_path(output_dir or output_root(spark), "streams", f"{name}-{tag}")


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process all input available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")
