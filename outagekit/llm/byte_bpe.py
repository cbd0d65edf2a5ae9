"""Byte-level BPE: texts to token ids and back.

A text is cut by the split pattern. A minimal perfect hash over the vocabulary answers whole pieces that are
tokens; any other piece is merged from its bytes with a heap over linked neighbours, lowest rank first and
leftmost among equals. Ids travel as packed little-endian unsigned 32-bit integers.

A null text counts as an empty one and gives no ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outagekit.llm.storage import id_and_bytes, releasing

#: Contractions, then runs of letters, digits or other signs with a space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose ids a worker remembers at most.
REMEMBERED = 150_000


class PerfectHash:
    """Gives every key of a fixed set its own slot among as many slots as keys. Keys are spread over buckets;
    each bucket stores the displacement under which its keys met only free slots."""

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = max(1, self.size // 2)
        for self.seed in range(100):
            if self._place(keys):
                return
        raise ValueError("the keys hold duplicates")

    def _place(self, keys: list[bytes]) -> bool:
        groups: dict[int, list[int]] = {}
        for key in keys:
            h = xxhash.xxh3_64_intdigest(key, self.seed)
            groups.setdefault(h % self.buckets, []).append(h)
        self.displacement = [0] * self.buckets
        free = bytearray(b"\1") * self.size
        order = sorted(groups.items(), key=lambda g: -len(g[1]))
        single = [g for g in order if len(g[1]) == 1]
        for bucket, hashes in order[: len(order) - len(single)]:
            for d in range(100 * self.size):
                slots = {self._displaced(h, d) for h in hashes}
                if len(slots) == len(hashes) and all(free[s] for s in slots):
                    break
            else:
                return False
            self.displacement[bucket] = d
            for s in slots:
                free[s] = 0
        left = (s for s in range(self.size) if free[s])
        for bucket, _ in single:
            self.displacement[bucket] = -1 - next(left)  # a lone key names its slot
        return True

    def slot(self, key: bytes) -> int:
        """The slot of a key of the set; any slot for other keys."""
        h = xxhash.xxh3_64_intdigest(key, self.seed)
        d = self.displacement[h % self.buckets]
        return -1 - d if d < 0 else self._displaced(h, d)

    def _displaced(self, h: int, d: int) -> int:
        h = (h + d * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF
        return (((h ^ h >> 32) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF) >> 32) % self.size


class ByteBpe:
    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.hash = PerfectHash(list(ranks))
        self.slots: list[tuple[bytes, int]] = [(b"", 0)] * len(ranks)
        for token, rank in ranks.items():
            self.slots[self.hash.slot(token)] = (token, rank)
        # The `regex` module's \s also takes the four separators 0x1C to 0x1F, which are not white space.
        self.split = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        self.known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece that is no token itself."""
        n, rank = len(piece), self.ranks.get
        end = list(range(1, n + 1))  # of the part that starts here; 0 once merged away
        before = list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            j = end[i]
            if not j or j >= n or end[j] != stop:
                continue  # one of the two parts has grown or gone since
            end[i], end[j] = stop, 0
            before[stop] = i
            if stop < n and (r := rank(piece[i : end[stop]])) is not None:
                heappush(heap, (r, i, end[stop]))
            if i and (r := rank(piece[before[i] : stop])) is not None:
                heappush(heap, (r, before[i], stop))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return ids

    def piece_ids(self, piece: str) -> bytes:
        raw = piece.encode("utf-8", "replace")
        token, rank = self.slots[self.hash.slot(raw)]
        return np.array([rank] if token == raw else self.merge(raw), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Packed ids of a text."""
        pieces, known = self.split(text), self.known
        new = {piece: self.piece_ids(piece) for piece in set(pieces).difference(known)}
        if len(known) < REMEMBERED:  # frequent pieces come early
            known.update(new)
        elif new:
            return b"".join([known[p] if p in known else new[p] for p in pieces])
        return b"".join(map(known.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> bytes:
    """The rank file's content, for `encode_texts` and `decode_ids`."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def coder(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """Built once in each worker."""
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line.strip())}, pattern)


def encode_texts(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`id_column` and `ids` (packed) of every row."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(rank_file, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [bpe.encode((t.as_py() or b"").decode("utf-8", "replace")) for t in part.column("body")]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(ids, pa.binary())], ["id", "ids"])

    return id_and_bytes(docs, id_column, text_column).mapInArrow(releasing(encode), "id long, ids binary").withColumnRenamed("id", id_column)


def decode_ids(ids: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that a column of packed ids stands for; null stays null."""

    @F.pandas_udf("binary")
    def decode(values):
        bpe = coder(rank_file, pattern)
        return values.map(bpe.decode, na_action="ignore")

    return decode(ids)
