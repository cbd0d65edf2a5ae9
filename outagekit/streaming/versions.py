"""Tables that change batch by batch without rewriting what they hold.

A batch writes only new folders, named by its number. `VersionedTable` stores, for every key whose rows the
batch changed, the key and its new rows; the rows of a key are those of the last batch that lists it, so a key
listed without rows has none any more. A stop in the middle of a write leaves earlier batches as they were, and
running the batch again replaces its own folders only.

Every ten batches are merged into one folder, every ten of those into a larger one, and so on, so that reading after
n batches opens some 9 * log10(n) folders and each row is rewritten log10(n) times. A merged folder counts once its
write is complete, in one step; until then, and for batches run again, the folders it was made from serve. They are
never changed or removed here.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outagekit.sinks.output import join_path

#: Batches, or folders of merged ones, that are merged at a time.
MERGED_AT_ONCE = 10


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of one batch beside those of other batches."""
    df.write.mode("overwrite").parquet(join_path(path, f"batch_id={batch_id}"))


def _complete(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` whose writes are complete."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    return [s.getPath().getName() for s in files.listStatus(folder) if files.exists(hadoop.Path(s.getPath(), "_SUCCESS"))]


def folders_of(spark: SparkSession, path: str, first: int = 0, before: int | None = None, narrower_than: float = float("inf")) -> list[str]:
    """The fewest folders that hold the batches from ``first`` to before ``before``, each batch once. Merged folders of
    ``narrower_than`` batches or more are left aside."""
    spans = {int(m[1]): (int(m[1]), name) for name in _complete(spark, path) if (m := re.fullmatch(r"batch_id=(\d+)", name))}
    for name in _complete(spark, join_path(path, "_merged")):
        start, last = map(int, name.split("-"))
        if (before is None or last < before) and last - start + 1 < narrower_than:
            spans[start] = max(spans.get(start, (-1, "")), (last, f"_merged/{name}"))
    found, read = [], first - 1
    for start, (last, name) in sorted(spans.items()):
        if start > read and (before is None or start < before):
            found.append(join_path(path, name))
            read = last
    return found


def read_batches(spark: SparkSession, path: str, schema: str, first: int = 0, before: int | None = None, narrower_than: float = float("inf")) -> DataFrame:
    """The rows of all batches, or of those from ``first`` to before ``before``, with their ``batch_id``."""
    schema = f"{schema}, batch_id int"
    folders = folders_of(spark, path, first, before, narrower_than)
    merged = [f for f in folders if "/_merged/" in f]
    single = [f for f in folders if f not in merged]
    found = [spark.read.schema(schema).parquet(*merged)] if merged else []
    if single:
        found.append(spark.read.schema(schema).option("basePath", path).parquet(*single))
    # The limit tells Spark's optimizer that there are no rows, so that it leaves out joins with them.
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema).limit(0)


def merge_batches(spark: SparkSession, path: str, schema: str, batch_id: int, combine: Callable[[DataFrame, int], DataFrame] = lambda rows, first: rows) -> None:
    """After batch ``batch_id``: merge the last ten batches, hundred batches and so on that are full by now.

    ``combine`` gets their rows and the number of the first batch, and may put together rows or leave out those that
    no longer count."""
    span = MERGED_AT_ONCE
    while (batch_id + 1) % span == 0:
        first = batch_id + 1 - span
        rows = combine(read_batches(spark, path, schema, first, batch_id + 1, narrower_than=span), first)
        if "batch_id" not in rows.columns:
            rows = rows.withColumn("batch_id", F.lit(batch_id))
        rows.write.mode("overwrite").parquet(join_path(path, "_merged", f"{first:09d}-{batch_id:09d}"))
        span *= MERGED_AT_ONCE


def same(left: DataFrame, right: DataFrame, columns: list[str]):
    """Join condition that treats NULL as a value."""
    return reduce(and_, [left[c].eqNullSafe(right[c]) for c in columns])


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str]):
        self.spark = spark
        self.rows_path = join_path(path, "rows")
        self.keys_path = join_path(path, "keys")
        self.schema = schema
        self.keys = keys
        empty = spark.createDataFrame([], schema)
        self.columns = empty.columns
        self.key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in empty.select(*keys).schema)

    def _last_listed(self, listed: DataFrame) -> DataFrame:
        return listed.groupBy(*self.keys).agg(F.max("batch_id").alias("batch_id"))

    def _valid(self, rows: DataFrame, listed: DataFrame) -> DataFrame:
        """Rows of the last batch that lists their key."""
        last = self._last_listed(listed)
        return rows.join(last, same(rows, last, [*self.keys, "batch_id"]), "left_semi")

    def current(self, before: int | None = None, devices: DataFrame | None = None) -> DataFrame:
        """The table's rows, or those it had before a batch, or only those of the given ``object`` values."""
        rows = read_batches(self.spark, self.rows_path, self.schema, before=before)
        if devices is not None:
            rows = rows.join(devices, same(rows, devices, ["object"]), "left_semi")
        written, complete = ([f.removeprefix(p) for f in folders_of(self.spark, p, before=before)] for p in (self.rows_path, self.keys_path))
        if len(written) == 1 and written == complete:
            # No other batch can have replaced any of these rows.
            return rows.select(*self.columns)
        listed = read_batches(self.spark, self.keys_path, self.key_schema, before=before)
        if devices is not None:
            listed = listed.join(devices, same(listed, devices, ["object"]), "left_semi")
        return self._valid(rows, listed).select(*self.columns)

    def merge(self, fresh: DataFrame, batch_id: int, devices: DataFrame | None = None) -> None:
        """Make ``fresh`` the table's rows, or its rows of ``devices``; only keys whose rows differ are written."""
        fresh = fresh.select(*self.columns).checkpoint()
        if not folders_of(self.spark, self.rows_path, before=batch_id):
            # There are no rows yet that could be the same.
            self.replace(fresh, fresh.select(*self.keys).distinct(), batch_id)
            return
        old = self.current(batch_id, devices)
        both = fresh.withColumn("_n", F.lit(1)).unionByName(old.withColumn("_n", F.lit(-1)))
        changed = both.groupBy(*self.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0").select(*self.keys).distinct().checkpoint()
        self.replace(fresh.join(changed, same(fresh, changed, self.keys), "left_semi"), changed, batch_id)

    def replace(self, rows: DataFrame, keys: DataFrame, batch_id: int) -> None:
        """Make ``rows`` the table's rows of ``keys``. Reads nothing of the table."""
        # The keys come last: without them, rows of a half-written batch do not count.
        write_batch(rows.select(*self.columns), self.rows_path, batch_id)
        write_batch(keys, self.keys_path, batch_id)

        def valid(rows: DataFrame, first: int) -> DataFrame:
            return self._valid(rows, read_batches(self.spark, self.keys_path, self.key_schema, first, batch_id + 1))

        merge_batches(self.spark, self.keys_path, self.key_schema, batch_id, lambda listed, first: self._last_listed(listed))
        merge_batches(self.spark, self.rows_path, self.schema, batch_id, valid)
