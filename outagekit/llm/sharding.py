"""Shards of equal numbers of documents, by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many virtual nodes on a ring, and a document belongs to the first node at or after the hash of its
id. No shard takes more than its share of all documents: those that reach a full shard continue clockwise to the next
node whose shard has room. Loads therefore differ by one document at most, and with one shard more, most documents
stay where they are.

Documents are numbered once in ring order. Which of them stay and which go on then follows from the number of documents
before each node, so the ring is settled over a table of nodes, however many documents there are, and each document
finds its shard by its number.

Documents with equal ids, null ones included, follow each other on the ring by checksum of their text and by row. A null
text counts as an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outagekit.llm.storage import stored

#: The ring has 2 ** RING_BITS places for nodes.
RING_BITS = 16

#: Visits all nodes in turn. `queue` holds the documents at the node, its own and those that passed full shards, as
#: spans (node, first, last) of document numbers; the shard takes as many as it has room for and the rest waits.
_SETTLE = """
    aggregate(visits, struct(room, slice(visits.span, 1, 0) AS waiting, slice(visits, 1, 0) AS placed), (ring, visit) ->
        aggregate(
            concat(array(visit.span), ring.waiting),
            struct(ring.room[visit.shard] AS free, slice(ring.waiting, 1, 0) AS waiting, ring.placed AS placed),
            (here, span) -> struct(
                greatest(0L, here.free - span.last + span.first) AS free,
                IF(span.last - span.first > here.free,
                    concat(here.waiting, array(struct(span.node, span.first + here.free AS first, span.last))), here.waiting) AS waiting,
                IF(here.free > 0 AND span.last > span.first,
                    concat(here.placed, array(struct(struct(span.node, span.first, least(span.last, span.first + here.free) AS last) AS span, visit.shard))), here.placed) AS placed),
            here -> struct(transform(ring.room, (free, shard) -> IF(shard = visit.shard, here.free, free)) AS room, here.waiting, here.placed)))
    .placed
"""


def ring_of_shards(spark: SparkSession, shards: int, virtual_nodes: int) -> DataFrame:
    """The `node` and its `shard` that each `place` of the ring belongs to; nodes are named by their own place."""
    last = (1 << RING_BITS) - 1
    place = F.shiftrightunsigned(F.xxhash64(F.lit("node"), "id"), 64 - RING_BITS)
    nodes = spark.range(shards * virtual_nodes).select(place.alias("node"), F.floor(F.col("id") / virtual_nodes).cast("int").alias("shard"))
    nodes = nodes.groupBy("node").agg(F.min("shard").alias("shard"))
    closing = nodes.agg(F.lit(last).cast("long").alias("node"), F.min_by("shard", "node").alias("shard"))  # behind the last node, the ring begins again
    nodes = nodes.where(F.col("node") < last).unionByName(closing)
    nodes = nodes.withColumn("before", F.lag("node", 1, -1).over(Window.orderBy("node")))
    return nodes.select("node", "shard", F.explode(F.sequence(F.col("before") + 1, "node")).alias("place"))


def settle_ring(nodes: DataFrame, shards: int) -> DataFrame:
    """Where documents go, given each node's `shard` and the numbers `first` to before `last` of its documents.

    Returns spans of documents: node, first, last, shard and the `slot` of the first of them. Each shard's room is an
    equal share of all documents.
    """
    visit = F.struct(F.struct("node", "first", "last").alias("span"), F.col("shard"))
    ring = nodes.agg(F.array_sort(F.collect_list(visit)).alias("lap"), F.coalesce(F.sum(F.col("last") - F.col("first")), F.lit(0)).alias("total"))
    ring = ring.select(
        F.expr(f"transform(sequence(0, {shards - 1}), k -> total DIV {shards} + IF(k < total % {shards}, 1L, 0L))").alias("room"),
        # In the second lap nodes have no documents of their own left, only those still waiting.
        F.expr("concat(lap, transform(lap, v -> struct(struct(v.span.node, 0L AS first, 0L AS last) AS span, v.shard)))").alias("visits"),
    )
    placed = ring.select(F.explode(F.expr(_SETTLE)).alias("x")).select("x.span.*", "x.shard")
    before = Window.partitionBy("shard").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("slot", F.coalesce(F.sum(F.col("last") - F.col("first")).over(before), F.lit(0)))


def assign_shards(docs: DataFrame, shards: int = 16, virtual_nodes: int = 128, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Puts every document into one of `shards` shards, whose numbers of documents differ by one at most.

    Returns `id_column`, `size` (bytes of the text and 1), `text_crc32`, `shard` (from 0) and `slot`, the document's
    place in its shard (from 0, without gaps).
    """
    body = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_column).alias("id"), (F.length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    rows = rows.withColumns({"point": F.xxhash64("id"), "row": F.monotonically_increasing_id()})
    rows = stored(rows.withColumn("place", F.shiftrightunsigned("point", 64 - RING_BITS)), "sized-documents")
    order = ["place", "point", "text_crc32", "row"]
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row", "point").withColumn("at", F.monotonically_increasing_id()), "ring-order")

    # The numbers of monotonically_increasing_id restart in each part, with the part in the upper bits.
    part = F.shiftright("at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    ring = ring_of_shards(docs.sparkSession, shards, virtual_nodes)
    rows = rows.withColumn("part", part).join(F.broadcast(parts), "part").join(F.broadcast(ring), "place")
    rows = rows.withColumn("number", F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1)).select("id", "size", "text_crc32", "node", F.col("shard").alias("home"), "number")

    nodes = rows.groupBy("node", F.col("home").alias("shard")).agg(F.min("number").alias("first"), (F.max("number") + 1).alias("last"))
    spans = settle_ring(nodes, shards)
    found = rows.join(F.broadcast(spans), (rows["node"] == spans["node"]) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last")))
    return found.select(F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("slot") + F.col("number") - F.col("first")).alias("slot"))
