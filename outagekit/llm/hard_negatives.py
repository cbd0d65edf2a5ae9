"""Hard negatives for contrastive training, found by the threshold algorithm of Fagin.

Vectors are dealt into cells of bounded size. A cell keeps, for every dimension, the list of its rows sorted by that
component. An anchor reads the lists from their best end: from the top where its own component is positive, from the
bottom where it is negative. Every row met in some list is scored in full. No row still unmet can score higher than
the last values read, taken together (the threshold), so reading stops once the threshold lies strictly below the last
place of every range of scores that the anchor asks for; rows that tie with that place are then all known.
The best rows of the cells compete once more for the final places.

Components are floored to whole numbers, so that scores are exact. Rows without label or vector, or with a null, NaN or
infinite component, take no part. Of rows with the same id, the one with the smallest label and vector counts. Missing
components of shorter vectors count as 0. Scores must fit into a long.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outagekit.llm.storage import send_package, stored

#: Vectors in a cell and anchors in a chunk, about. Each pair of a cell and a chunk is a group of its own.
CELL_ROWS = 4096
CHUNK_ROWS = 1024

_ALL_SCORES = "array(struct(id AS key, -9223372036854775808L AS low, 9223372036854775807L AS high))"


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    found = np.zeros((len(lengths), max(lengths, default=0)), np.int64)
    found[np.arange(found.shape[1]) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    # Products of small numbers are exact in floating point, which is much faster.
    largest = float(np.abs(found).max(initial=0))
    return found.astype(np.float64) if largest < 2**20 and found.shape[1] < 2**13 else found


def _with_lists(cell: pa.Table) -> pa.Table:
    vectors = _matrix(cell["vector"])
    content = cell["id"].to_numpy(), cell["label"].to_numpy(), vectors, np.argsort(vectors, axis=0).astype(np.int32)
    return pa.table({"cell": cell["cell"][:1], "rows": pa.array([pickle.dumps(content)], pa.binary())})


def _as_chunk(anchors: pa.Table) -> pa.Table:
    content = anchors["id"].to_pylist(), anchors["label"].to_pylist(), _matrix(anchors["vector"]), anchors["windows"].to_pylist()
    return pa.table({"chunk": anchors["chunk"][:1], "anchors": pa.array([pickle.dumps(content)], pa.binary())})


def best_rows(ids: np.ndarray, vectors: np.ndarray, lists: np.ndarray, allowed: np.ndarray, anchor: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores (low, high): the first `k` allowed rows inside it, as places and scores; higher scores
    come first, then smaller ids."""
    count, used = len(ids), np.flatnonzero(anchor)
    rising = anchor[used] < 0
    scores, met = np.zeros(count, np.int64), np.zeros(count, bool)
    found: list = [None] * len(windows)
    depth = 0
    while None in found:
        upto = min(count, max(8, 2 * depth)) if len(used) else count
        steps = np.arange(depth, upto)[:, None]
        read = lists[np.where(rising, steps, count - 1 - steps), used]
        fresh = np.zeros(count, bool)
        fresh[read if len(used) else slice(None)] = True
        fresh = np.flatnonzero(fresh & ~met)
        met[fresh] = True
        scores[fresh] = vectors[fresh] @ anchor
        threshold = vectors[read[-1], used] @ anchor[used] if upto < count else -np.inf
        known = np.flatnonzero(met & allowed)
        for place, (low, high) in enumerate(windows):
            if found[place] is None:
                inside = known[(scores[known] >= low) & (scores[known] <= high)]
                inside = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
                if threshold < (scores[inside[-1]] if len(inside) == k else low) or upto == count:
                    found[place] = inside, scores[inside]
        depth = upto
    return found


def _nearest(anchors: DataFrame, lists: DataFrame, cells: int, k: int, same_label: bool) -> DataFrame:
    """The first `k` rows of the same label (or of other labels) in each of the anchors' `windows` (key, low, high):
    anchor, key, id, score, rank."""

    def search(pair: pa.Table) -> pa.Table:
        ids, labels, vectors, lists = pickle.loads(pair["rows"][0].as_py())
        columns: list[list] = [[], [], [], []]
        for own, label, anchor, windows in zip(*pickle.loads(pair["anchors"][0].as_py())):
            width = min(len(anchor), vectors.shape[1])
            allowed = (labels == label) & (ids != own) if same_label else labels != label
            ranges = [(w["low"], w["high"]) for w in windows]
            for w, (places, scores) in zip(windows, best_rows(ids, vectors[:, :width], lists, allowed, anchor[:width], ranges, k)):
                for column, values in zip(columns, ([own] * len(places), [w["key"]] * len(places), ids[places], scores)):
                    column.extend(values)
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(("anchor", "key", "id", "score"), columns)})

    chunks = -(-anchors.count() // CHUNK_ROWS) or 1
    packed = anchors.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks))).groupBy("chunk").applyInArrow(_as_chunk, "chunk long, anchors binary")
    everywhere = packed.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1)).cast("array<long>")))
    everyone = lists.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)).cast("array<long>")))
    # Each side holds a copy for every pair, which is too much to broadcast, however small the tables look.
    found = everywhere.hint("merge").join(everyone, ["cell", "chunk"]).groupBy("cell", "chunk").applyInArrow(search, "anchor long, key long, id long, score long")
    order = Window.partitionBy("anchor", "key").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    low_percent: int = 80,
    high_percent: int = 100,
    scale: float = 256.0,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
) -> DataFrame:
    """For every row that `is_anchor` chooses and each of its `positives` best rows of the same label: the first
    `negatives` rows of other labels that score between `low_percent` and `high_percent` per cent of the positive.

    The score is the inner product with the anchor after each component became `floor(scale * component)`.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    send_package(vectors.sparkSession)
    finite = F.forall(vector_column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & finite)
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.struct(F.col(label_column).cast("long").alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).alias("row"))
    known = stored(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")

    cells = -(-known.count() // CELL_ROWS) or 1
    dealt = known.select(F.pmod(F.xxhash64("id"), F.lit(cells)).alias("cell"), "id", "label", "vector")
    lists = stored(dealt.groupBy("cell").applyInArrow(_with_lists, "cell long, rows binary"), "sorted-lists")
    anchors = known.where("is_anchor")

    near = _nearest(anchors.withColumn("windows", F.expr(_ALL_SCORES)), lists, cells, positives, same_label=True)
    near = stored(near.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low = F.ceil(F.col("positive_score") * low_percent / F.lit(100).cast("decimal(3,0)")).cast("long")
    high = F.floor(F.col("positive_score") * high_percent / F.lit(100).cast("decimal(3,0)")).cast("long")
    windows = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("key"), low.alias("low"), high.alias("high"))).alias("windows"))
    hard = _nearest(anchors.join(windows, "id"), lists, cells, negatives, same_label=False)
    hard = hard.select("anchor", F.col("key").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(hard, ["anchor", "positive_id"]).select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
