"""Rows that come more than once in a large table, found without comparing all rows in full."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagekit.operators.sequence import ROWS_PER_TASK

_HASH = "_copy_hash"
#: Most hashes that are broadcast.
MOST_HASHES = 5_000_000


def split_copies(df: DataFrame, fields: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ``df`` that may equal another one in ``fields``, and those that surely don't.

    Equal rows have equal hashes, so only hashes are shuffled to find the few rows that need a full comparison. If
    hashes that come twice are too many to broadcast, all rows may have copies, and there is no second part."""
    hashed = df.withColumn(_HASH, F.xxhash64(*fields))
    tasks = df.count() // ROWS_PER_TASK + 1
    hashes = hashed.select(_HASH).repartition(tasks, _HASH).groupBy(_HASH).agg(F.count(F.lit(1)).alias("_n"))
    repeated = hashes.where("_n > 1").select(_HASH).checkpoint()
    if repeated.count() > MOST_HASHES:
        return df, None
    repeated = F.broadcast(repeated)
    return hashed.join(repeated, _HASH, "left_semi").drop(_HASH), hashed.join(repeated, _HASH, "left_anti").drop(_HASH)
