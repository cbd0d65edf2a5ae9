"""The Jaccard join against a comparison of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from outagekit.llm import jaccard_join
from outagekit.llm.components import connected_components


def shingles(text, words):
    found = (text or "").encode().lower().split()
    return {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


def groups(texts, words, percent):
    sets = [shingles(t, words) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return sets, group


def edited_texts(seed):
    """Random texts with copies that differ in more and more words, a passage that many share, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = [None, "", " \n", "one", "One", "one two", "one two three four", "one two three four"]
    passage = [word() for _ in range(60)]
    for size in (8, 20, 60, 150, 400):
        base = [word() for _ in range(size)]
        texts.append(" ".join(base))
        for copy in range(12):
            new = list(base)
            for _ in range(copy * size // 300 + copy % 2):
                new[rng.randrange(size)] = word()
            texts.append(" ".join(new))
    texts += [" ".join([*(word() for _ in range(30)), *passage]) for _ in range(20)]
    return texts + [texts[-1]] * 15


@pytest.mark.parametrize(("words", "percent", "block"), [(4, 85, None), (5, 80, 500)])
def test_equals_comparing_all_pairs(docs_of, monkeypatch, words, percent, block):
    if block:  # so small that regions are split into rings and blocks
        monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    texts = edited_texts(words)
    sets, expected = groups(texts, words, percent)
    rows = jaccard_join.near_duplicate_classes(docs_of(texts), words, percent).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(sets[k]), expected[k]) for k in range(len(texts))}


def test_no_texts(no_docs):
    assert jaccard_join.near_duplicate_classes(no_docs).count() == 0


def test_components_of_long_chains_and_hubs(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    hub = [(7, k) for k in range(200, 400)]
    links = spark.createDataFrame(chain + hub + hub[:3] + [(5, 5)], "a long, b long").select(F.col("b").alias("a"), F.col("a").alias("b"))
    found = {r.id: r.component_id for r in connected_components(links).collect()}
    assert found == {k: 100 for k in range(101, 161)} | {k: 7 for k in range(200, 400)}


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_linked_sets_share_a_region_key(percent):
    rng = np.random.default_rng(percent)
    for size in np.exp(rng.uniform(0, 7, 1000)).astype(int):
        one = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        lost = rng.integers(0, size * (100 - percent) // 100 + 1)
        added = rng.integers(0, 100 * (size - lost) // percent - size + 1)
        other = np.unique(np.concatenate([rng.permutation(one)[lost:], rng.integers(0, 2**64, added, dtype=np.uint64)]))
        assert len(np.intersect1d(jaccard_join.part_keys(one, percent), jaccard_join.part_keys(other, percent)))
