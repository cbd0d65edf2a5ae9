"""Exact similarity join of texts by the Jaccard index of their word shingles, in the metric space of 1 - index.

1. Texts with equal sets are one point of the space.
2. Regions. Unrelated texts are all at distance 1 from each other, so pivots are chosen where texts lie close:
   the hash range is cut into more parts than two linked sets can differ in, so that linked sets agree on a
   whole part. Texts that agree on a part share a region around the smallest id among them; a text on the
   boundary of several regions is copied to each. No link leaves a region.
3. A large region is split again: each text's distance to the pivot is measured, texts within reach are linked
   to it, and by the triangle inequality only texts in the same or a neighbouring ring of distances can still
   be linked. Rings are cut into blocks, and pairs of blocks go to separate tasks.
4. A task joins its texts exactly, pivot after pivot, and skips a pivot when every text within its window is
   already connected to it. Only a spanning star of each connected group leaves the task.

Texts without words have empty sets and no links. Rows with a null id keep their counts but take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outagekit.llm.components import connected_components
from outagekit.llm.shingles import mixed, shingle_sets
from outagekit.llm.storage import id_and_bytes, releasing, stored

#: Shingles that one task compares at once, about; a larger region is split.
BLOCK_SHINGLES = 1_000_000
#: Shingles of all pivots that may be sent to every executor (8 bytes each).
CENTRE_SHINGLES = 4_000_000
#: Bytes of sets that a task hands over at once, about.
SENT_BYTES = 1 << 22
#: Rows of a table that may be sent to every executor (some 40 bytes each).
BROADCAST_ROWS = 500_000


@lru_cache(maxsize=8)
def _size_classes(percent: int, largest: int) -> list[tuple[int, int]]:
    """Classes of set sizes as (first size, parts); parts outnumber the shingles in which a linked pair can differ."""
    classes, first = [], 1
    while first <= largest:
        beyond = max(int(first * max(1.5, 100 / percent)) + 1, first + 1)
        differ = 2 * (beyond - 1) * (100 - percent) // (100 + percent)
        classes.append((first, differ * 6 // 5 + 1))
        first = beyond
    return classes


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two linked sets share at least one.

    A pair belongs to the size class of its larger set, so a set also has keys in the next class if a set of
    that class can still be linked to it. A set of n shingles and a linked one differ in at most `reach` shingles,
    so at most so many parts of the hash range hold a difference. If parts are ranked alike in all sets, the first
    `reach` + 1 of each set therefore include one that both share. Parts with most shingles rank first, as chance
    or a common passage hardly fills those alike. For a set that chance put into few parts, the first shingles in
    hash order serve besides: two linked sets share one of those.
    """
    n = len(shingles)
    if not n:
        return shingles
    classes = _size_classes(percent, 1 << (2 * n).bit_length())
    reach = n * (100 - percent) // percent
    own = max(k for k, c in enumerate(classes) if c[0] <= n)
    keys = []
    for k in (own, own + 1):
        first, parts = classes[k]
        if k > own and 100 * n < percent * first:
            break
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sums = np.add.reduceat(mixed(shingles), starts)
        found = mixed(sums + part[starts] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(2 * k))
        keys.append(found[np.lexsort((found, -np.diff(starts, append=n)))[: reach + 1]])
        if len(starts) <= reach:
            keys.append(mixed(shingles[: n - -(-percent * n // 100) + 1] + np.uint64(2 * k + 1)))
    return np.concatenate(keys)


def joined_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first place among the sets that links (100 * shared >= percent * all) lead to."""
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    if count == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([0, 0 if 100 * shared >= percent * (sizes.sum() - shared) else 1])
    _, value = np.unique(np.concatenate(sets), return_inverse=True)
    holder = np.repeat(np.arange(count), sizes)[np.argsort(value, kind="stable")]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(value))])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    group = np.arange(count)
    reach = 1 - percent / 100 + 1e-9
    distance = None  # to the first pivot
    for pivot in range(count):
        if distance is not None and (group[np.abs(distance - distance[pivot]) <= reach] == group[pivot]).all():
            continue
        own = value[starts[pivot] : starts[pivot + 1]]
        shared = np.bincount(np.concatenate([holder[bounds[v] : bounds[v + 1]] for v in own]), minlength=count)
        union = sizes + sizes[pivot] - shared
        if distance is None:
            distance = 1 - shared / union
        joined = np.unique(group[100 * shared >= percent * union])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    return group


def _by_id(table: DataFrame, ids: DataFrame, how: str = "inner") -> DataFrame:
    """Joins a wide table with a stored table of ids, which is sent to all executors if its size allows."""
    return table.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, "id", how)


def _sets_for(rows: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """`at`, `id` and packed `shingles` for every row (at, id) of `wanted`, computed from the texts of `rows`.

    Sets take more room than texts, so they are made where they are sent from and never written to a table.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, 32):
            found = [s.tobytes() for s in shingle_sets(part.column("body").to_pylist(), words)]
            for own, places, shingles in zip(part.column("id").to_pylist(), part.column("places").to_pylist(), found):
                step = max(1, SENT_BYTES // max(1, len(shingles)))
                for k in range(0, len(places), step):
                    to = places[k : k + step]
                    yield pa.RecordBatch.from_arrays([pa.array(to, pa.int64()), pa.array([own] * len(to), pa.int64()), pa.array([shingles] * len(to), pa.binary())], ["at", "id", "shingles"])

    places = stored(wanted.groupBy("id").agg(F.collect_list("at").alias("places")), "destinations")
    return _by_id(rows, places).mapInArrow(releasing(pack), "at long, id long, shingles binary")


def _links_in_cells(rows: DataFrame, percent: int) -> DataFrame:
    """Joins the rows (at, id, shingles) of each cell `at`; returns a spanning star of each connected group."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def cells():
            flat = (row for batch in _slices(batches) for row in zip(batch.column("at").to_pylist(), batch.column("id").to_pylist(), batch.column("shingles").to_pylist()))
            return groupby(flat, key=lambda row: row[0])

        a: list[int] = []
        b: list[int] = []
        for _, members in cells():
            _, ids, packed = zip(*members)
            if len(ids) > 1:
                group = joined_groups([np.frombuffer(p, np.uint64) for p in packed], percent)
                for k in np.flatnonzero(group != np.arange(len(ids))):
                    a.append(ids[k])
                    b.append(ids[group[k]])
            if len(a) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
                a, b = [], []
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return rows.repartition("at").sortWithinPartitions("at").mapInArrow(releasing(join), "a long, b long")


def _split_regions(rows: DataFrame, texts: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links of the texts of large regions (pivot, id, n) to their pivots, and the cells (at, id) that remain."""

    @F.pandas_udf("double")
    def distance(own, other):
        import pandas as pd

        def one(a: bytes, b: bytes) -> float:
            x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            union = len(x) + len(y) - shared
            return -1.0 if 100 * shared >= percent * union else 1 - shared / union

        return pd.Series([one(a, b) for a, b in zip(own, other)], dtype="float64")

    pivots = stored(rows.where("id = pivot").select("id", "n").dropDuplicates(["id"]), "pivots")
    centres = _sets_for(texts, pivots.select("id", F.col("id").alias("at")), words).dropDuplicates(["id"]).select(F.col("id").alias("pivot"), F.col("shingles").alias("centre"))
    few = (pivots.agg(F.sum("n")).first()[0] or 0) <= CENTRE_SHINGLES
    near = _sets_for(texts, rows.select("id", F.col("pivot").alias("at")), words).withColumnRenamed("at", "pivot")
    near = near.join(F.broadcast(centres) if few else centres, "pivot")
    measured = stored(near.select("pivot", "id", (F.length("shingles") / 8).cast("long").alias("n"), distance("shingles", "centre").alias("distance")), "distances")
    links = measured.where("distance < 0 AND id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b"))
    # Ring 0 is linked to the pivot as a whole; two texts whose rings are not neighbours are too far apart.
    ring = F.when(F.col("distance") < 0, 0).otherwise(F.greatest(F.lit(1), F.floor(F.col("distance") / (1 - percent / 100) - 1e-9))).cast("int")
    placed = measured.withColumn("ring", ring)
    sizes = placed.groupBy("pivot", "ring").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    blocks = sizes.groupBy("pivot").agg(F.map_from_entries(F.collect_list(F.struct("ring", "blocks"))).alias("blocks"))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")[F.col("ring")]).cast("int")
    placed = placed.join(blocks, "pivot").withColumn("block", mine)
    cells = F.expr("""
        concat(
            CASE WHEN ring > 0 THEN transform(sequence(0, blocks[ring] - 1), x -> struct(pivot, ring AS r, least(block, x) AS x, ring AS s, greatest(block, x) AS y)) ELSE array() END,
            CASE WHEN blocks[ring + 1] > 0 THEN transform(sequence(0, blocks[ring + 1] - 1), x -> struct(pivot, ring AS r, block AS x, ring + 1 AS s, x AS y)) ELSE array() END,
            CASE WHEN blocks[ring - 1] > 0 THEN transform(sequence(0, blocks[ring - 1] - 1), x -> struct(pivot, ring - 1 AS r, x AS x, ring AS s, block AS y)) ELSE array() END)
    """)
    placed = placed.withColumn("at", F.explode(cells))
    return links, placed.select(F.xxhash64("at").alias("at"), "id")


def _shared_keys(keys: DataFrame) -> DataFrame:
    """`pivot` and `id` for every text that shares a key (columns key, id) with a smaller id.

    Keys that very many texts share are found on a sample; their smallest ids combine before the shuffle, so
    that no task gets all holders of such a key. Others are compared within their key.
    """
    sampled = keys.where("pmod(xxhash64(id), 64) = 0").groupBy("key").count().where("count >= 32")
    common = stored(sampled.orderBy(F.desc("count"), "key").limit(BROADCAST_ROWS // 4).select("key"), "common-keys")
    hot = keys.join(F.broadcast(common), "key")
    least = hot.groupBy("key").agg(F.min("id").alias("pivot"))
    hot = hot.join(F.broadcast(least), "key").select("pivot", "id")
    cold = keys.join(F.broadcast(common), "key", "left_anti").withColumn("pivot", F.min("id").over(Window.partitionBy("key")))
    return hot.unionAll(cold.select("pivot", "id")).where("id <> pivot").distinct()


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Parts of batches, so that a worker holds the shingles of few texts at once."""
    return (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))


def near_duplicate_classes(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups texts that chains of links connect; two texts link when their shingle sets of `words` words share
    at least `percent` per cent (50 to 100) of all their shingles.

    Returns `id_column`, `n_shingles` and `component_id`, the smallest id of the group, for each row of `docs`.
    """
    if not 50 <= percent <= 100:
        raise ValueError(f"percent must be from 50 to 100, not {percent}")
    rows = id_and_bytes(docs, id_column, text_column)
    texts = rows.where("id IS NOT NULL")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            found = np.array([(len(s), s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)) for s in shingle_sets(part.column("body").to_pylist(), words)], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, found.view(np.int64).T)], ["id", "n", "x", "y"])

    points = stored(rows.mapInArrow(releasing(measure), "id long, n long, x long, y long"), "shingle-sets")
    known = points.where("id IS NOT NULL AND n > 0")
    copies = stored(known.groupBy("n", "x", "y").agg(F.min("id").alias("first"), F.count("*").alias("rows")).where("rows > 1"), "copies")
    # Of the largest groups of copies only the first text is searched for; the copies of the others join as near ones do.
    many = copies.where("rows > 8").orderBy(F.desc("rows"), "first").limit(BROADCAST_ROWS // 4)
    spared = stored(known.join(F.broadcast(many), ["n", "x", "y"]).where("id <> first").select("id"), "spared-copies")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            found = [part_keys(s, percent) for s in shingle_sets(part.column("body").to_pylist(), words)]
            ids = np.repeat(part.column("id").to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(ids)], ["key", "id"])

    pairs = stored(_shared_keys(_by_id(texts, spared, "left_anti").mapInArrow(releasing(search), "key long, id long")), "regions")

    members = pairs.unionAll(pairs.select("pivot", F.col("pivot").alias("id")).distinct())
    members = members.join(known.groupBy("id").agg(F.max("n").alias("n")), "id")
    regions = stored(members.join(members.groupBy("pivot").agg(F.sum("n").alias("region")), "pivot"), "region-members")
    to_pivots, cells = _split_regions(stored(regions.where(F.col("region") > BLOCK_SHINGLES).drop("region"), "large-regions"), texts, words, percent)
    small = regions.where(F.col("region") <= BLOCK_SHINGLES).select(F.xxhash64("pivot").alias("at"), "id")
    links = to_pivots.unionAll(_links_in_cells(_sets_for(texts, small.unionAll(cells), words), percent))
    same = known.join(copies, ["n", "x", "y"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links.unionAll(same))
    found = points.select("id", F.col("n").alias("n_shingles")).join(groups, "id", "left")
    return found.withColumn("component_id", F.coalesce("component_id", "id")).withColumnRenamed("id", id_column)
