"""A token store whose every token can be read without decoding its neighbours.

Documents are encoded in ascending id order and laid into shards. A shard holds its ids as directly
addressable codes: the low byte of every id in the first level, the next byte of those that need one in the
second, and so on. Each level has a bitmap that says which ids go on in the next level and a directory of the
set bits before every block of the bitmap, so that one step finds where an id goes on.

The store is a folder of Parquet files with one row a shard:
part, seq (order of shards), doc_ids, doc_tokens (tokens of each document), n_tokens, levels (chunks, more, ranks).

A null text counts as an empty one: it has the end id alone. Documents with equal ids follow each other by text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress
from operator import not_
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outagekit.llm.storage import id_and_bytes, releasing
from outagekit.llm.token_counts import load_tokenizer

BLOCK_BITS = 512
SHARD_TOKENS = 1 << 18
#: Words whose ids a worker remembers at most.
REMEMBERED = 1_000_000

#: Byte-level tokenizers write each byte as a printable character: itself, or else the next one from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
#: ASCII characters that are neither letters, digits nor white space.
_SIGNS = bytes(b for b in range(128) if not chr(b).isalnum() and b not in b" \t\n\r\v\f")
_SMALL = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
_SHARD = "part int, seq int, doc_ids array<long>, doc_tokens array<long>, n_tokens long, levels array<struct<chunks: binary, more: binary, ranks: binary>>"


def to_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    levels, rest = [], ids.astype(np.uint32)
    while True:
        chunks, rest = (rest & 0xFF).astype(np.uint8), rest >> 8
        more = rest > 0
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(more, np.arange(0, len(more), BLOCK_BITS), dtype=np.uint32) if len(more) else np.zeros(0, np.uint32)
        ranks = (np.cumsum(ones) - ones).astype("<u4")
        levels.append({"chunks": chunks.tobytes(), "more": bits.tobytes(), "ranks": ranks.tobytes()})
        if not more.any():
            return levels
        rest = rest[more]


def from_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a shard."""
    deeper = np.zeros(0, np.uint32)
    for level in reversed(levels):
        ids = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(ids), bitorder="little")
        ids[np.flatnonzero(more)] |= deeper << 8
        deeper = ids
    return deeper


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """One id of a shard, read with one look into each level."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][place] << (8 * depth)
        more = level["more"]
        if not more[place >> 3] >> (place & 7) & 1:
            break
        block = place // BLOCK_BITS
        before = int.from_bytes(more[block * BLOCK_BITS // 8 : (place >> 3) + 1], "little") & ((1 << (place - block * BLOCK_BITS)) - 1)
        place = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little") + before.bit_count()
    return value


class WordEncoder:
    """Encodes with a tokenizer that lower-cases, drops white space and never joins words across it, so that each
    distinct word needs encoding only once."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.tokenize = self.tokenizer.model.tokenize
        self.known: dict[bytes, bytes] = {}
        self.signs: dict[bytes, bytes] = {b"": b""}

    def _alone(self, words: list[bytes]) -> list[bytes]:
        texts = [w.decode("utf-8", "replace") for w in words]
        return [np.array(found.ids, "<u4").tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self, stem: bytes) -> bytes | None:
        """Codes of letters in a row. They are never split or changed further, so the tokenizer's model takes them at once."""
        if stem.isalpha():
            small = stem.lower().decode()
        else:
            text = stem.decode("utf-8", "replace")
            small = text.lower()
            # Only the Greek sigma has another small form at the end of a word.
            if not small.isalpha() or "\N{GREEK CAPITAL LETTER SIGMA}" in text or not is_normalized("NFC", text):
                return None
            small = small.encode().decode("latin-1").translate(_BYTE_LETTERS)
        ids = [t.id for t in self.tokenize(small)]
        return pack(f"<{len(ids)}I", *ids)

    def _codes(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        codes: dict[bytes, bytes] = {}
        others = []
        for word in words:
            stem = word.rstrip(_SIGNS)  # signs behind letters are a word of their own
            code = stem.isalpha() and (self.known.get(stem) or codes.get(stem)) or self._letters(stem)
            if code is None:
                others.append(word)
                continue
            if len(stem) < len(word):
                sign = word[len(stem) :]
                if sign not in self.signs:
                    self.signs[sign] = self._alone([sign])[0]
                code += self.signs[sign]
            codes[word] = code
        codes.update(zip(others, self._alone(others)))
        return codes

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Packed ids of each text."""
        # Capitals do not count, but for the tokenizer's special strings.
        words = [(t if b"<|" in t else t.translate(_SMALL)).split() for t in texts]
        found = [list(map(self.known.get, w)) for w in words]
        new = self._codes(set(chain.from_iterable(compress(w, map(not_, codes)) for w, codes in zip(words, found))))
        if len(self.known) < REMEMBERED:  # frequent words come early
            self.known.update(new)
        return [b"".join(codes if all(codes) else [code or new[word] for word, code in zip(w, codes)]) for w, codes in zip(words, found)]


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """Kept by the worker, with the words it knows, for its later tasks."""
    return WordEncoder(definition)


def write_token_store(docs: DataFrame, definition: str, path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encodes every text, appends `end_id` to each document and writes the store to the new folder `path`.

    `definition` is the content of the JSON file of a tokenizer that lower-cases and drops white space (one with word ends).
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seq = word_encoder(definition), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        ids: list[int | None] = []
        codes: list[bytes] = []
        size = 0

        def shard() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(codes), "<u4")
            row = {"part": part, "seq": seq, "doc_ids": ids, "doc_tokens": [len(c) // 4 for c in codes], "n_tokens": len(tokens), "levels": to_levels(tokens)}
            kinds = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(_LEVEL))
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                for doc, code in zip(rows.column("id").to_pylist(), encoder.encode([t or b"" for t in rows.column("body").to_pylist()])):
                    ids.append(doc)
                    codes.append(code + end)
                    size += len(code) // 4 + 1
                    if size >= SHARD_TOKENS:
                        yield shard()
                        ids, codes, size, seq = [], [], 0, seq + 1
        if ids:
            yield shard()

    ordered = id_and_bytes(docs, id_column, text_column).repartitionByRange("id").sortWithinPartitions("id", "body")
    ordered.mapInArrow(releasing(shards), _SHARD).write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: `doc_id`, `part`, `seq`, `place` (of its first token in the shard) and
    `ids` (packed little-endian unsigned 32-bit integers)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                codes = from_levels(row["levels"]).astype("<u4").tobytes()
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                n = len(ends)
                ids = pa.array([codes[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * n, pa.int32()), pa.array([row["seq"]] * n, pa.int32()), pa.array(starts, pa.int64()), ids],
                    ["doc_id", "part", "seq", "place", "ids"],
                )

    store = spark.read.schema(_SHARD).parquet(path)
    return store.select("part", "seq", "doc_ids", "doc_tokens", "levels").mapInArrow(releasing(documents), "doc_id long, part int, seq int, place long, ids binary")


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """`part`, `seq` and `shard_start`: the tokens of all shards before each. Reads no codes. The sums run
    within each part, then over one row a part."""
    counts = spark.read.schema(_SHARD).parquet(path).select("part", "seq", "n_tokens")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    within = counts.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    return within.join(parts, "part").select("part", "seq", (F.col("part_start") + F.col("inside")).alias("shard_start"))


def read_tokens(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """Single tokens of a store: adds `token` to the rows (doc_id, position) of `wanted`, null where the document has no
    such position. Only the codes of the tokens asked for are looked at.

    Where documents share an id, each of them gives a row.
    """
    store = spark.read.schema(_SHARD).parquet(path)
    docs = store.select("part", "seq", F.posexplode(F.arrays_zip("doc_ids", "doc_tokens")).alias("place", "x"))
    before = Window.partitionBy("part", "seq").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.select("part", "seq", F.col("x.doc_ids").alias("doc_id"), F.col("x.doc_tokens").alias("n"), F.coalesce(F.sum("x.doc_tokens").over(before), F.lit(0)).alias("start"))
    asked = wanted.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("position").cast("long").alias("position")).join(docs, "doc_id", "left")
    inside = F.coalesce(F.col("position").between(0, F.col("n") - 1), F.lit(False))

    def look_up(places: pa.Table, shards: pa.Table) -> pa.Table:
        if not places.num_rows:
            return places.select(["doc_id", "position"]).append_column("token", pa.array([], pa.int64()))
        levels = shards["levels"][0].as_py()
        tokens = [token_at(levels, at) for at in places["place"].to_pylist()]
        return places.select(["doc_id", "position"]).append_column("token", pa.array(tokens, pa.int64()))

    places = asked.where(inside).select("part", "seq", "doc_id", "position", (F.col("start") + F.col("position")).alias("place"))
    codes = spark.read.schema(_SHARD).parquet(path).select("part", "seq", "levels").groupBy("part", "seq")
    found = places.groupBy("part", "seq").cogroup(codes).applyInArrow(look_up, "doc_id long, position long, token long")
    return found.unionByName(asked.where(~inside).select("doc_id", "position", F.lit(None).cast("long").alias("token")))
