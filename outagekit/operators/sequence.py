"""Previous and next rows along each key's time-ordered sequence.

The plain form is one window partitioned by the key. A single busy key (one
device can hold a large share of a fleet's events) would then land in one
task, so keys with more than ``rows_per_slot`` rows are cut into time slots of
about that many rows each, however unevenly they are spread over time:
the window runs per (key, slot), and only the first and last row of every
slot go through a second, much smaller window per key that links each slot
to its neighbours. The result is the same as the plain window; the work for a
hot key is spread over as many tasks as it has slots. Long logs are dealt to
so many tasks that each sorts about ``ROWS_PER_TASK`` rows, in memory.

Finding the busy keys takes a pass over the rows. An analysis of several steps
does that once, on its log, and hands the slots to every step: what a step
derives from the log has no busier keys than the log itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outagekit.config import AnalysisConfig
from outagekit.functions.time import epoch_micros

_SLOT = "_slot"
_HOT_KEY = "_hot_key"
_CUTS = "_slot_starts"
_FIRST = "_slot_first"
_LAST = "_slot_last"
#: Rows that a task sorts, about.
ROWS_PER_TASK = 500_000
_LAST_SLOT = 2**62  # slot of rows without a time; they sort after every timed row


def _rows_by_key(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Rows and timed rows of every key. Counts combine map-side, also those of a hot key."""
    return df.groupBy(F.col(key).alias(_HOT_KEY)).agg(F.count(F.lit(1)).alias("rows"), F.count(time_col).alias("timed"))


def slot_starts(df: DataFrame, hot: DataFrame, key: str, time_col: str, rows_per_slot: int, most: int) -> DataFrame:
    """The seconds at which the time slots of the ``hot`` keys start, as a sorted array.

    They are quantiles of the key's times, from sketches that combine map-side, so that no task holds all times of a
    key. ``hot`` has the keys and their numbers of timed rows; ``most`` is the largest number of slots of a key."""
    timed = df.where(F.col(time_col).isNotNull()).select(F.col(key).alias("_key"), _second(time_col).alias("_second"))
    own = timed.join(hot, timed["_key"].eqNullSafe(hot[_HOT_KEY]))
    fractions = [k / most for k in range(most)]
    found = own.groupBy(_HOT_KEY, "timed").agg(F.percentile_approx("_second", fractions, max(10_000, 20 * most)).alias("_all"))
    n = F.ceil(F.col("timed") / rows_per_slot)
    chosen = F.transform(F.sequence(F.lit(0).cast("long"), n - 1), lambda k: F.get("_all", F.floor(k * most / n).cast("int")))
    return found.select(_HOT_KEY, chosen.alias(_CUTS))


def _second(time_col: str) -> Column:
    return F.floor(epoch_micros(F.col(time_col)) / 1_000_000)


def _slot_of(second: Column) -> Column:
    """The last slot that starts at or before ``second``: its place among the sorted starts.

    Higher-order functions would do as well, but Spark never takes two plans with one for the same, and would shuffle
    the rows anew for each use."""
    place = F.array_position(F.sort_array(F.array_append(_CUTS, second + 1)), second + 1)
    return F.greatest(place - 2, F.lit(0))


@dataclass(frozen=True)
class TimeSlots:
    """Where the time slots of busy keys start, one row a key; None if no key is busy. ``tasks`` is the number of
    tasks that all rows fill, ``keys`` the number of keys."""

    starts: DataFrame | None
    tasks: int = 1
    keys: int = 0

    def deal(self, df: DataFrame, *keys: str) -> DataFrame:
        """``df`` dealt to ``tasks`` tasks by ``keys``, if those are more than run at once. Left to itself, Spark joins
        small partitions, by their compressed size, into tasks of millions of rows."""
        at_once = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(self.tasks, *keys) if self.tasks > at_once else df


def find_slots(df: DataFrame, key: str, time_col: str, config: AnalysisConfig) -> TimeSlots:
    """The time slots of the keys of ``df``. Reads it once, and once more if a key is busy."""
    counts = _rows_by_key(df, key, time_col)
    is_hot = F.col("timed") > config.rows_per_slot
    rows, n_hot, busiest, keys = counts.agg(F.sum("rows"), F.count_if(is_hot), F.max("timed"), F.count(F.lit(1))).first()
    tasks = (rows or 0) // ROWS_PER_TASK + 1
    if n_hot == 0:
        return TimeSlots(None, tasks, keys)
    most = -(-busiest // config.rows_per_slot)
    hot = counts.where(is_hot).select(_HOT_KEY, "timed")
    few = n_hot <= config.broadcast_row_limit
    side = slot_starts(df, _as_plain_rows(hot) if few else hot, key, time_col, config.rows_per_slot, most)
    return TimeSlots(_as_plain_rows(side) if few else side, tasks, keys)


def _as_plain_rows(df: DataFrame) -> DataFrame:
    """A small table for joins, so that chained steps don't repeat its whole plan."""
    return F.broadcast(df.sparkSession.createDataFrame(df.collect(), df.schema))


def _slotted(df: DataFrame, key: str, time_col: str, slots: TimeSlots) -> DataFrame | None:
    """``df`` with a ``_slot`` column cutting hot keys into time slots (0 for
    other keys, last for rows without a time), or None when no key is hot."""
    side = slots.starts
    if side is None:
        return None
    joined = df.join(side, F.col(key).eqNullSafe(F.col(_HOT_KEY)), "left").drop(_HOT_KEY)
    slot: Column = (
        F.when(F.col(time_col).isNull(), F.lit(_LAST_SLOT))
        .when(F.col(_CUTS).isNull(), F.lit(0))
        .otherwise(_slot_of(_second(time_col)))
        .cast("long")
    )
    return joined.withColumn(_SLOT, slot).drop(_CUTS)


def by_slot(df: DataFrame, key: str, time_col: str, slots: TimeSlots, slot: str) -> DataFrame:
    """``df`` dealt to tasks by ``key`` and time slot, which is added as ``slot``; keys that aren't busy have one slot."""
    slotted = _slotted(df, key, time_col, slots)
    if slotted is None:
        return slots.deal(df, key).withColumn(slot, F.lit(0).cast("long"))
    return slots.deal(slotted.withColumnRenamed(_SLOT, slot), key, slot)


def running_sum(
    df: DataFrame,
    key: str,
    time_col: str,
    ties: list[str],
    value: str,
    out: str,
    slots: TimeSlots,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this and all earlier rows of
    the same ``key``, rows ordered by ``time_col`` (NULLs last) then ``ties``.

    For a hot key each time slot sums its own rows, and the totals of the
    slots before it, taken from a table of one row per (key, slot), are added.
    """
    order = [F.col(time_col).asc_nulls_last(), *[F.col(c).asc() for c in ties]]
    upto = (Window.unboundedPreceding, Window.currentRow)
    slotted = _slotted(df, key, time_col, slots)
    if slotted is None:
        w = Window.partitionBy(key).orderBy(*order).rowsBetween(*upto)
        return slots.deal(df, key).withColumn(out, F.sum(value).over(w))
    w1 = Window.partitionBy(key, _SLOT).orderBy(*order).rowsBetween(*upto)
    local = slots.deal(slotted, key, _SLOT).withColumn(out, F.sum(value).over(w1))
    totals = slotted.groupBy(key, _SLOT).agg(F.sum(value).alias("_slot_total"))
    before = Window.partitionBy(key).orderBy(_SLOT).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(key).alias("_offset_key"), F.col(_SLOT).alias("_offset_slot"),
        F.coalesce(F.sum("_slot_total").over(before), F.lit(0)).alias("_offset"),
    )
    joined = local.join(
        offsets, local[key].eqNullSafe(offsets["_offset_key"]) & (local[_SLOT] == offsets["_offset_slot"]), "left"
    )
    return joined.withColumn(out, F.col(out) + F.col("_offset")).drop("_offset_key", "_offset_slot", "_offset", _SLOT)


def with_neighbours(
    df: DataFrame,
    key: str,
    time_col: str,
    tie_col: str,
    carry: list[str],
    slots: TimeSlots,
) -> DataFrame:
    """Add ``prev_<c>`` for every column in ``carry`` and ``next_<tie_col>``.

    Rows are ordered per ``key`` (NULL is one key) by ``time_col`` with NULLs
    last, then by ``tie_col``, which must be unique and non-NULL. The first
    row of a key has NULL ``prev_*`` values and the last a NULL
    ``next_<tie_col>``.
    """
    order = [F.col(time_col).asc_nulls_last(), F.col(tie_col).asc()]
    carry = list(carry) if tie_col in carry else [*carry, tie_col]
    prev_names = [f"prev_{c}" for c in carry]
    next_name = f"next_{tie_col}"
    prev_tie = f"prev_{tie_col}"

    slotted = _slotted(df, key, time_col, slots)
    if slotted is None:
        w = Window.partitionBy(key).orderBy(*order)
        cols = [F.lag(c).over(w).alias(p) for c, p in zip(carry, prev_names)]
        return slots.deal(df, key).select("*", *cols, F.lead(tie_col).over(w).alias(next_name))

    w1 = Window.partitionBy(key, _SLOT).orderBy(*order)
    stepped = slots.deal(slotted, key, _SLOT).select(
        "*",
        *[F.lag(c).over(w1).alias(p) for c, p in zip(carry, prev_names)],
        F.lead(tie_col).over(w1).alias(next_name),
    )
    inner = stepped.where(F.col(prev_tie).isNotNull() & F.col(next_name).isNotNull())

    edges = stepped.where(F.col(prev_tie).isNull() | F.col(next_name).isNull()).withColumns(
        {_FIRST: F.col(prev_tie).isNull(), _LAST: F.col(next_name).isNull()}
    )
    w2 = Window.partitionBy(key).orderBy(F.col(_SLOT), *order)
    linked = edges.withColumns(
        {
            **{p: F.when(F.col(_FIRST), F.lag(c).over(w2)).otherwise(F.col(p)) for c, p in zip(carry, prev_names)},
            next_name: F.when(F.col(_LAST), F.lead(tie_col).over(w2)).otherwise(F.col(next_name)),
        }
    ).drop(_FIRST, _LAST)
    return inner.unionByName(linked).drop(_SLOT)
