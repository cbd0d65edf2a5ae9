"""Shards on a ring: whole, balanced, stable, and settled like a plain walk around the ring."""

import random
import zlib
from collections import deque

import pytest
from pyspark.sql import functions as F

from outagekit.llm.sharding import assign_shards, settle_ring


def walked(nodes, shards):
    """Where each document goes when nodes are visited one after the other."""
    total = sum(last - first for _, _, first, last in nodes)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    waiting, found = deque(), {}
    for lap in range(2):
        for _, shard, first, last in nodes:
            here = deque([*(range(first, last) if not lap else ()), *waiting])
            while here and room[shard]:
                found[here.popleft()] = shard
                room[shard] -= 1
            waiting = here
    return found


@pytest.mark.parametrize("shards", [1, 3, 7])
def test_settles_like_a_walk(spark, shards):
    rng = random.Random(shards)
    bounds = [0, *sorted(rng.randrange(500) for _ in range(39)), 500]
    nodes = [(k, k % shards if k > 5 else 0, a, b) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
    spans = settle_ring(spark.createDataFrame(nodes, "node long, shard int, first long, last long"), shards).collect()
    assert {n: s.shard for s in spans for n in range(s.first, s.last)} == walked(nodes, shards)
    for shard in range(shards):
        own = sorted((s.slot, s.last - s.first) for s in spans if s.shard == shard)
        assert [slot for slot, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]


def test_every_document_once(docs_of):
    texts = [None, "", "é", *(f"text {k % 50}" for k in range(1000))]
    found = assign_shards(docs_of(texts), shards=7).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in found} == {k: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t in enumerate(texts)}
    slots = [sorted(r.slot for r in found if r.shard == shard) for shard in range(7)]
    assert sorted(map(len, slots)) == [143] * 5 + [144] * 2 and all(s == list(range(len(s))) for s in slots)


def test_one_shard_more_moves_few_documents(docs_of):
    docs = docs_of(["x"] * 5000)
    before, after = ({r.doc_id: r.shard for r in assign_shards(d, n).collect()} for d, n in ((docs, 16), (docs.repartition(5, "doc_id"), 17)))
    assert sum(before[k] != after[k] for k in before) < 0.2 * 5000  # at least 1 / 17 must move


def test_repeated_and_missing_ids(docs_of):
    docs = docs_of(["same"] * 90).withColumn("doc_id", F.when(F.col("doc_id") < 30, F.col("doc_id")).when(F.col("doc_id") < 60, 7))
    found = assign_shards(docs, shards=4)
    assert found.groupBy("shard").count().agg(F.min("count"), F.max("count")).first()[:] == (22, 23)
    assert found.where("doc_id IS NULL").count() == 30


def test_no_documents(no_docs):
    assert assign_shards(no_docs).count() == 0
