"""Quality rules for documents: fixed limits, then an isolation forest over the rule statistics.

Words are runs of characters other than ASCII white space. A document fails the fixed limits with fewer than
50 words or with more than half of its words in repeated three-word windows. Documents that pass go through a
forest of random splits over symbol, repetition and word-length statistics: a document that few splits isolate
is an anomaly. The splits favour statistics that tell labelled good rows from bad ones, and the limit on the
anomaly score is the one that separates all labelled rows best.

Null and empty texts have no words, so they fail the limits. Without labelled rows of both kinds, only the
fixed limits decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagekit.llm.storage import id_and_bytes, releasing, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
TREES = 100
ROWS_PER_TREE = 256
SCORE_STEPS = 1000
#: Power to which a feature's separation of good and bad rows counts when splits are drawn.
FOCUS = 4

_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"
_FOLLOWING = bytes(range(0x80, 0xC0))  # all but the first byte of a character
_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated three-word windows."""
    words = text.split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        covered = 0  # words before this place are counted
        for at, window in enumerate(windows):
            if times[window] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _SPACES + _FOLLOWING)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def document_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`text_statistics` of every document, with `base_failed`."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_statistics(t.as_py() or b"") for t in batch.column("body")], np.int64).reshape(-1, len(_STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, rows.T)], ["id", *_STATISTICS])

    found = id_and_bytes(docs, id_column, text_column).mapInArrow(releasing(measure), "id long, " + ", ".join(f"{s} long" for s in _STATISTICS))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return found.withColumn("base_failed", failed)


class Forest(NamedTuple):
    trees: list[np.ndarray]  # of each node: feature or -1, split, path length, right child; the left one follows
    rows: int


def _features(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) -> np.ndarray:
    """Shares, so that a long document looks like a short one of the same kind."""
    words = np.maximum(np.asarray(n_words, float), 1)
    return np.stack([np.asarray(n_symbols) / np.maximum(word_chars, 1), np.asarray(n_repeat_words) / words, np.asarray(n_dup_lines) / words, np.asarray(word_chars) / words], axis=1)


def _expected_path(rows: float) -> float:
    """Mean path length of an unsuccessful search in a binary tree over so many rows."""
    return 0.0 if rows <= 1 else 1.0 if rows == 2 else 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows


def _separation(good: np.ndarray, bad: np.ndarray) -> float:
    """How far the chance that a bad row exceeds a good one lies from a half, times two."""
    good = np.sort(good)
    above = (np.searchsorted(good, bad, "left") + np.searchsorted(good, bad, "right")) / (2 * len(good))
    return abs(2 * above.mean() - 1)


def grow_forest(features: np.ndarray, good: np.ndarray, seed: int = 11) -> Forest:
    """Isolation trees over random subsets of the good rows.

    Splits fall anywhere in the space that all rows span, so that places without good rows are cut off early,
    and features are drawn by how well they tell good rows from bad ones.
    """
    rng = np.random.default_rng(seed)
    weight = np.array([_separation(f[good], f[~good]) for f in features.T]) ** FOCUS + 1e-4
    rows = features[good]
    size = min(ROWS_PER_TREE, len(rows))
    limit = int(np.ceil(np.log2(max(size, 2))))
    trees = []
    for _ in range(TREES):
        nodes: list[list[float]] = []

        def grow(x: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int) -> None:
            me = len(nodes)
            nodes.append([-1, 0.0, depth + _expected_path(len(x)), 0])
            can = (high > low) * weight
            if depth >= limit or len(x) <= 1 or not can.any():
                return
            k = rng.choice(len(can), p=can / can.sum())
            split = rng.uniform(low[k], high[k])
            nodes[me][:2] = [k, split]
            side = np.arange(len(low)) == k
            grow(x[x[:, k] <= split], low, np.where(side, split, high), depth + 1)
            nodes[me][3] = len(nodes)
            grow(x[x[:, k] > split], np.where(side, split, low), high, depth + 1)

        grow(rows[rng.choice(len(rows), size, replace=False)], features.min(axis=0), features.max(axis=0), 0)
        trees.append(np.array(nodes))
    return Forest(trees, size)


def anomaly_scores(forest: Forest, features: np.ndarray) -> np.ndarray:
    """0 to 1; near 1 where few random splits isolate a row."""
    total = np.zeros(len(features))
    for nodes in forest.trees:
        at = np.zeros(len(features), int)
        while True:
            feature = nodes[at, 0].astype(int)
            inner = feature >= 0
            if not inner.any():
                break
            left = features[np.arange(len(features)), feature] <= nodes[at, 1]
            at = np.where(inner, np.where(left, at + 1, nodes[at, 3].astype(int)), at)
        total += nodes[at, 2]
    return 2 ** (-total / len(forest.trees) / max(_expected_path(forest.rows), 1e-9))


def best_limit(counts: dict[tuple[int, bool], int]) -> float:
    """The score limit that loses the smallest share of good rows plus kept share of bad rows, given the count
    of rows by score step and label; in the middle of a gap without rows. Over 1 (keep all) if a kind lacks."""
    steps = np.zeros((2, SCORE_STEPS + 1))
    for (step, good), n in counts.items():
        steps[int(good), step] += n
    if not steps.sum(axis=1).all():
        return 2.0
    shares = np.cumsum(steps / steps.sum(axis=1, keepdims=True), axis=1)
    loss = np.round((1 - shares[1]) + shares[0], 9)  # rejecting what lies above each step
    best = np.flatnonzero(loss == loss.min())
    run = best[: np.flatnonzero(np.diff(best, append=best[-1] + 2) > 1)[0] + 1]
    return float((run[0] + run[-1]) / 2 + 1) / SCORE_STEPS


def apply_quality_rules(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", sample_rows: int = 20_000) -> DataFrame:
    """Statistics and verdict for every document.

    `labels` holds `id_column` and `label_column` (1 good, 0 bad). The forest grows on about `sample_rows`
    labelled rows at most; the score limit is set over all labelled rows. Returns `id_column`, the five
    statistics, `base_failed`, `anomaly` (null where the limits failed) and `kept`.
    """
    statistics = stored(document_statistics(docs, id_column, text_column), "text-statistics")
    labelled = (
        labels.select(F.col(id_column).cast("long").alias("id"), (F.col(label_column) > 0).alias("good"))
        .where("id IS NOT NULL AND good IS NOT NULL")
        .groupBy("id")
        .agg(F.min("good").alias("good"))
    )
    rows = statistics.where(~F.col("base_failed")).join(labelled, "id")
    count = max(1, rows.count())
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < min(1.0, sample_rows / count) * 1_000_000).orderBy("id", *_STATISTICS).toPandas()
    good = sample["good"].to_numpy(bool) if len(sample) else np.zeros(0, bool)
    forest = grow_forest(_features(*(sample[s] for s in _STATISTICS)), good) if good.any() and not good.all() else None

    @F.pandas_udf("double")
    def anomaly(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words):
        import pandas as pd

        return pd.Series(anomaly_scores(forest, _features(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)))

    limit = 2.0
    score = F.lit(0.0)
    if forest:
        score = anomaly(*_STATISTICS)
        steps = rows.select("good", score.alias("score")).groupBy("good", F.floor(F.col("score") * SCORE_STEPS).cast("int").alias("step")).count()
        limit = best_limit({(r["step"], r["good"]): r["count"] for r in steps.collect()})
    scored = statistics.withColumn("anomaly", F.when(~F.col("base_failed"), score))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < limit)).withColumnRenamed("id", id_column)
