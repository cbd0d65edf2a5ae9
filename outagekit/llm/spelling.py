"""Spelling variants: words of a corpus that one inserted, deleted or replaced letter turns into each other.

Words meet in blocks. Of two words one edit apart, the longer cut in half shares its front or its back with the other,
so a block holds the words of two adjacent lengths whose halves fall into the same bucket. In a block, words are rows of
letter counts, and products of these matrices (Gram matrices) give the squared distance between the counts of every two
words. One edit changes it by two at most; the few pairs within that distance are then compared letter by letter.
Buckets grow in number with the vocabulary, so the work does so too. A bucket that one common half fills is cut into
parts, and pairs of parts are blocks of their own.

Words are runs of the letters A to Z and of the characters from U+00C0 to U+00FF; only A to Z are lower-cased.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagekit.llm.storage import releasing, send_package, stored

#: Words for each bucket of halves, and words that one part of a crowded bucket holds, about.
BUCKET_WORDS = 4096
#: Distinct words that a task counts before it hands them over.
HELD_WORDS = 500_000

#: In UTF-8 the characters U+00C0 to U+00FF are the byte C3 and one more. Other characters outside ASCII end words.
_OTHER = re.compile(rb"(?:[\xc2\xc4-\xf4][\x80-\xbf]+)+")
_SMALL = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def runs_of_letters(text: bytes) -> list[bytes]:
    """The lower-cased words of a text in UTF-8."""
    return _OTHER.sub(b" ", text).translate(_SMALL).split()


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3, text_column: str = "text") -> DataFrame:
    """`word` and its count `n` over all texts (null: none), for words of so many letters and occurrences at least."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def counts() -> pa.RecordBatch:
            words = [w.decode(errors="ignore") for w in found]
            rows = [(w, n) for w, n in zip(words, found.values()) if len(w) >= least_letters]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("body"):
                found.update(runs_of_letters(text.as_py() or b""))
                if len(found) > HELD_WORDS:
                    yield counts()
                    found.clear()
        yield counts()

    send_package(docs.sparkSession)
    words = docs.select(F.col(text_column).cast("binary").alias("body")).mapInArrow(releasing(count), "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def one_edit_apart(one: str, other: str) -> bool:
    """Whether exactly one inserted, deleted or replaced character turns one word into the other."""
    if len(one) < len(other):
        one, other = other, one
    same = next((k for k, (a, b) in enumerate(zip(one, other)) if a != b), len(other))
    return one != other and len(one) - len(other) <= 1 and one[same + 1 :] == other[same + (len(one) == len(other)) :]


def _letter_counts(words: list[str]) -> np.ndarray:
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    row = np.repeat(np.arange(len(words)) * 256, [len(w) for w in words])
    found = np.bincount(row + letters, minlength=256 * len(words)).reshape(-1, 256)
    return found.astype(np.float32)


def near_pairs(long: list[str], other: list[str]) -> Iterator[tuple[int, int]]:
    """Places (in `long`, in `other`) of all words that are one edit apart; `other` words are as long or one shorter."""
    counts, others = _letter_counts(long), _letter_counts(other)
    used = counts.any(axis=0) | others.any(axis=0)
    counts, others = counts[:, used], others[:, used]
    squares = (others**2).sum(axis=1)
    for start in range(0, len(long), 512):
        own = counts[start : start + 512]
        distances = (own**2).sum(axis=1)[:, None] + squares - 2 * own @ others.T
        for a, b in zip(*(x.tolist() for x in np.nonzero(distances <= 2))):
            if one_edit_apart(long[start + a], other[b]):
                yield start + a, b


def _join_block(block: pa.Table) -> pa.Table:
    """Near words of a block, each pair both ways. A pair counts in the block of its common front, or else its back."""
    size, side, i, j = (block[c][0].as_py() for c in ("size", "side", "i", "j"))
    rows = list(zip(block["word"].to_pylist(), block["n"].to_pylist(), block["part"].to_pylist()))
    front, back = size // 2, size - size // 2
    long, short = [r for r in rows if len(r[0]) == size], [r for r in rows if len(r[0]) < size]
    found = []
    for others in (long, short):
        for a, b in near_pairs([r[0] for r in long], [r[0] for r in others]):
            (one, n, part), (other, m, its_part) = long[a], others[b]
            same_front = one[:front] == other[:front]
            meet_here = same_front if side == "front" else not same_front and one[-back:] == other[-back:]
            if meet_here and (i == j or part != its_part) and (others is short or a < b):
                found += [(one, other, m), (other, one, n)]
    return pa.table({name: pa.array([r[k] for r in found], kind) for k, (name, kind) in enumerate((("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())))})


def near_words(words: DataFrame) -> DataFrame:
    """`word`, `near` and `near_n` for every two words (columns word, n; no word twice) that are one edit apart."""
    send_package(words.sparkSession)
    buckets = -(-words.count() // BUCKET_WORDS) or 1
    halves = F.expr("""
        flatten(transform(array(length(word), length(word) + 1), size -> array(
            struct(size, 'front' AS side, left(word, size DIV 2) AS half),
            struct(size, 'back' AS side, right(word, size - size DIV 2) AS half))))
    """)
    rows = words.select("word", "n", F.explode(halves).alias("x")).select("word", "n", "x.size", "x.side", F.pmod(F.xxhash64("x.half"), F.lit(buckets)).alias("bucket"))
    block = ["size", "side", "bucket"]
    crowded = rows.groupBy(block).count().where(F.col("count") > 2 * BUCKET_WORDS).select(*block, F.ceil(F.col("count") / BUCKET_WORDS).alias("parts"))
    rows = rows.join(crowded, block, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")})
    return rows.drop("parts", "other").groupBy(*block, "i", "j").applyInArrow(_join_block, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word (columns word, form) leads to. Every step doubles how far it looks ahead."""
    found = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = stored(found.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if found.where("moved").isEmpty():
            return found.drop("moved")


def group_spellings(docs: DataFrame, least_letters: int = 5, least_count: int = 3, dominance: int = 2, text_column: str = "text") -> DataFrame:
    """The words of all texts with their usual spelling.

    A word's `form` is its most frequent near word (ties: the first in code-point order), if that occurs at least
    `dominance` times as often (2 or more, so that forms never lead back); `root` is the last word that forms lead to,
    the word itself if it has no form. Returns word, form, root, n, n_near (near words) and form_n.
    """
    words = stored(count_words(docs, least_letters, least_count, text_column), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best"))
    is_form = -F.col("best.n") >= dominance * F.col("n")
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n"))
    found = stored(found, "forms")
    return found.join(_roots(found.where("form IS NOT NULL")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
