"""Token counts of texts under a tokenizer file, whatever the length of a text.

Texts of ordinary length are encoded whole. A huge one is encoded in overlapping pieces with offsets. Two
neighbouring pieces are joined at a place in their overlap where white space follows another character and
both encodings have a token boundary: byte-level splitting never carries a token from a character into
following white space, so the tokens on either side do not depend on what lies beyond. Where an overlap has no
such place, it is widened, up to the rest of the text.

Null and empty texts have no tokens and no bytes.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagekit.llm.storage import id_and_bytes, releasing

PIECE_CHARS = 50_000
OVERLAP_CHARS = 200
_BOUNDARY = regex.compile(r"(?<=\P{White_Space})[ \n\t]")


@lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """Built once in each worker; each task keeps to its own core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_in_pieces(text: str, tokenizer, piece: int = PIECE_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a text that is encoded in pieces."""
    start, total = 0, 0  # tokens before `start`, a proven boundary, are counted
    while True:
        stop = min(len(text), start + piece)
        offsets = tokenizer.encode(text[start:stop], add_special_tokens=False).offsets
        if stop == len(text):
            return total + len(offsets)
        width = overlap
        while True:
            begin = max(start, stop - width)
            joint = _joint(text, start, begin, stop, offsets, tokenizer)
            if joint:
                start, tokens = joint
                total += tokens
                break
            if begin == start:  # no boundary in the whole piece: take a longer one
                piece *= 2
                break
            width *= 2


def _joint(text: str, start: int, begin: int, stop: int, offsets: list[tuple[int, int]], tokenizer) -> tuple[int, int] | None:
    """The last boundary in text[begin:stop] on which the encoding of text[start:stop] and one that begins
    at `begin` agree, with the number of tokens of the former before it."""
    places = [m.start() for m in _BOUNDARY.finditer(text, begin + 1, stop)]
    if not places:
        return None
    firsts = [a for a, _ in offsets]
    others = {a + begin for a, _ in tokenizer.encode(text[begin:stop], add_special_tokens=False).offsets}
    for place in reversed(places):
        at = bisect_left(firsts, place - start)
        if place in others and at < len(firsts) and firsts[at] == place - start and offsets[at - 1][1] <= place - start:
            return place, at
    return None


def count_tokens(docs: DataFrame, definition: str, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts tokens with a tokenizer definition (the content of its JSON file), without added special tokens.

    Returns `id_column`, `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens) for every row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition)
        for batch in batches:
            counts = []
            for at in range(0, batch.num_rows, 256):
                texts = [(t or b"").decode("utf-8", "replace") for t in batch.column("body").slice(at, 256).to_pylist()]
                short = list(dict.fromkeys(t for t in texts if len(t) <= PIECE_CHARS))  # copies count once
                known = dict(zip(short, map(len, tokenizer.encode_batch_fast(short, add_special_tokens=False))))
                counts += [known[t] if t in known else count_in_pieces(t, tokenizer) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = id_and_bytes(docs, id_column, text_column).withColumn("n_bytes", F.coalesce(F.length("body"), F.lit(0)).cast("long"))
    found = rows.mapInArrow(releasing(count), "id long, n_bytes long, n_tokens long")
    return found.withColumn("over_limit", F.col("n_tokens") > limit).withColumnRenamed("id", id_column)
