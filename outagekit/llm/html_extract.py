"""Extracts the article of a web page with gradient-boosted trees over the nodes of its document tree.

The trees estimate for every block element and every run of text whether it holds article text. A node can only
hold some if its ancestors do, so the choice for a page is the most likely one among those without such a
contradiction. Kept blocks appear in page order, one a line, with white space collapsed.

A null or empty page, and one without article text, gives an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagekit.llm.dom import Page, node_features, read_page
from outagekit.llm.page_layouts import MARK, annotated_pages
from outagekit.llm.storage import releasing, send_package

DEPTH = 5
BINS = 32


class Trees(NamedTuple):
    features: np.ndarray  # [trees, 2**DEPTH - 1], of inner nodes in breadth-first order
    limits: np.ndarray  # a row goes right above the limit
    values: np.ndarray  # [trees, 2**DEPTH]


def fit_trees(x: np.ndarray, y: np.ndarray, count: int = 80, rate: float = 0.2, ridge: float = 2.0) -> Trees:
    """Boosting for the logistic loss; every tree has all its levels, and candidate limits are quantiles."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)], axis=1)
    columns = binned + np.arange(x.shape[1]) * BINS
    width = x.shape[1] * BINS
    odds = np.zeros(len(x))
    features, limits, values = np.zeros((count, 2**DEPTH - 1), int), np.full((count, 2**DEPTH - 1), np.inf), np.zeros((count, 2**DEPTH))
    for tree in range(count):
        p = 1 / (1 + np.exp(-odds))
        slope, bend = y - p, p * (1 - p)
        at = np.zeros(len(x), int)
        for level in range(DEPTH):
            cells = (at[:, None] * width + columns).ravel()
            size = 2**level * width
            g, h = (np.bincount(cells, np.repeat(v, x.shape[1]), size).reshape(2**level, -1, BINS).cumsum(axis=2) for v in (slope, bend))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            best = gain[:, :, :-1].reshape(2**level, -1).argmax(axis=1)
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            place = slice(2**level - 1, 2 ** (level + 1) - 1)
            features[tree, place] = feature
            limits[tree, place] = [edges[f][c] if c < len(edges[f]) else np.inf for f, c in zip(feature, cut)]
            at = 2 * at + (x[np.arange(len(x)), feature[at]] > limits[tree, place][at])
        values[tree] = rate * np.bincount(at, slope, 2**DEPTH) / (np.bincount(at, bend, 2**DEPTH) + ridge)
        odds += values[tree][at]
    return Trees(features, limits.astype(np.float32), values)


def log_odds(trees: Trees, x: np.ndarray) -> np.ndarray:
    total, rows = np.zeros(len(x)), np.arange(len(x))
    for features, limits, values in zip(*trees):
        at = np.zeros(len(x), int)
        for _ in range(DEPTH):
            at = 2 * at + 1 + (x[rows, features[at]] > limits[at])
        total += values[at - (2**DEPTH - 1)]
    return total


@lru_cache(maxsize=1)
def article_model(pages: int = 700, seed: int = 3) -> Trees:
    """Trained on so many annotated layouts."""
    rows, labels = [], []
    for html in annotated_pages(pages, seed):
        page = read_page(html)
        holds = np.zeros(len(page.parents), bool)
        for k, text in page.texts.items():
            holds[k] = MARK in text
        for k in range(len(holds) - 1, 0, -1):
            holds[page.parents[k]] |= holds[k]
        rows.append(node_features(page))
        labels.append(holds)
    return fit_trees(np.concatenate(rows), np.concatenate(labels).astype(float))


def consistent_choice(parents: list[int], odds: list[float]) -> list[bool]:
    """The most likely set of nodes in which every kept node's ancestors are kept too."""
    gain = list(odds)  # of keeping a node with the best choice below it, against dropping its whole subtree
    for k in range(len(parents) - 1, 0, -1):
        if gain[k] > 0:
            gain[parents[k]] += gain[k]
    kept = [g > 0 for g in gain]
    for k in range(1, len(parents)):
        kept[k] = kept[k] and kept[parents[k]]
    return kept


def article_texts(pages: list[Page], trees: Trees) -> list[str]:
    odds = log_odds(trees, np.concatenate([node_features(p) for p in pages])).tolist() if pages else []
    texts, at = [], 0
    for page in pages:
        kept = consistent_choice(page.parents, odds[at : at + len(page.parents)])
        at += len(page.parents)
        texts.append("\n".join(text for k, text in page.texts.items() if kept[k]))
    return texts


def extract_articles(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """`id_column`, the columns `keep`, and the article's `text` for every page."""
    trees = article_model()
    send_package(pages.sparkSession)
    rows = pages.select(F.col(id_column).alias("id"), *[F.col(c).alias(f"kept_{k}") for k, c in enumerate(keep)], F.col(html_column).cast("binary").alias("body"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str] = []
            for at in range(0, batch.num_rows, 128):
                html = [(h or b"").decode("utf-8", "replace") for h in batch.column("body").slice(at, 128).to_pylist()]
                texts += article_texts([read_page(h) for h in html], trees)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*batch.schema.names[:-1], "text"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(releasing(extract), f"{schema}, text string").toDF(id_column, *keep, "text")
