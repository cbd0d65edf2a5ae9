"""Finds test questions and answers inside training documents.

One Aho-Corasick automaton holds every window of ten consecutive words of every benchmark item (an item of
fewer words is one window). Each document's normalised words are read through it once; hits are mapped back to
word numbers and, on request, to character offsets in the original text.

A word is a run of ASCII letters and digits and of characters beyond ASCII, with A-Z in lower case. Null and
empty texts have no words. Items without an id still count as hits but cannot be listed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagekit.llm.storage import id_and_bytes, releasing, stored

WINDOW_WORDS = 10
#: A run of hit words: its words [first, end) and its characters [from, to).
_RUN = ("first", "end", "from", "to")
_RUN_TYPE = "struct<" + ", ".join(f"`{name}`: bigint" for name in _RUN) + ">"
#: Sorted runs, with those that meet joined.
_UNITED = """
    aggregate(runs, slice(runs, 1, 0), (done, run) -> IF(
        size(done) > 0 AND done[size(done) - 1].end >= run.first,
        concat(slice(done, 1, size(done) - 1), array(named_struct(
            'first', done[size(done) - 1].first, 'end', greatest(done[size(done) - 1].end, run.end),
            'from', done[size(done) - 1].from, 'to', greatest(done[size(done) - 1].to, run.to)))),
        concat(done, array(run))))
"""
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")


def normalised_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def benchmark_windows(texts: list[bytes], size: int = WINDOW_WORDS) -> dict[str, list[int]]:
    """Every window, as it stands between spaces in normalised text, with the places of the texts that hold it."""
    found: dict[str, list[int]] = {}
    for item, text in enumerate(texts):
        words = normalised_words(text)
        for at in range(max(1, len(words) - size + 1) if words else 0):
            items = found.setdefault((b" " + b" ".join(words[at : at + size]) + b" ").decode("latin-1"), [])
            if not items or items[-1] != item:
                items.append(item)
    return found


@lru_cache(maxsize=1)
def _automaton(texts: tuple[bytes, ...], size: int) -> ahocorasick.Automaton:
    """Kept by the worker, so that its later tasks need not build it again."""
    automaton = ahocorasick.Automaton()
    for window, items in benchmark_windows(list(texts), size).items():
        automaton.add_word(window, (window.count(" ") - 1, items))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def find_windows(text: bytes, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple[int, int]], set[int]]:
    """Number of words, hit runs of words as [first, end), and the items whose windows occur."""
    words = normalised_words(text)
    runs: list[tuple[int, int]] = []
    items: set[int] = set()
    if not words or not len(automaton):
        return len(words), runs, items
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    read = at = 0  # words that end before character `read`
    for end, (length, holders) in automaton.iter(line):
        at += line.count(" ", read, end)
        read = end
        items.update(holders)
        first = at - length
        while runs and runs[-1][1] >= first:
            first = min(first, runs.pop()[0])
        runs.append((first, at))
    return len(words), runs, items


def original_spans(text: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets [start, end) in the original text of runs of words."""
    if not runs:
        return []
    places = [m.span() for m in _WORD.finditer(text.translate(_WORD_BYTES))]
    spans, chars, read = [], 0, 0
    for first, end in runs:
        both = []
        for byte in (places[first][0], places[end - 1][1]):
            chars += len(text[read:byte].decode("utf-8", "replace"))
            read = byte
            both.append(chars)
        spans.append((both[0], both[1]))
    return spans


def _scan(rows: DataFrame, items: DataFrame, window_words: int) -> DataFrame:
    """Reads every row (row, id, body) once against `items` (item, body), which become one automaton in each worker."""
    found = items.orderBy("item", "body").collect()
    names, texts = [r["item"] for r in found], tuple(bytes(r["body"]) for r in found)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(texts, window_words)
        for batch in batches:
            out: dict[str, list] = {"n_words": [], "items": [], "runs": []}
            for value in batch.column("body"):
                text = value.as_py() or b""
                n, runs, places = find_windows(text, automaton)
                out["n_words"].append(n)
                out["items"].append(sorted({names[i] for i in places if names[i] is not None}))
                out["runs"].append([dict(zip(_RUN, (*run, *span))) for run, span in zip(runs, original_spans(text, runs))])
            kinds = (pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct([(name, pa.int64()) for name in _RUN])))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), *(pa.array(v, k) for v, k in zip(out.values(), kinds))], ["row", "id", *out])

    return rows.mapInArrow(releasing(scan), f"row long, id long, n_words long, items array<string>, runs array<{_RUN_TYPE}>")


def scan_for_benchmark(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", window_words: int = WINDOW_WORDS, automaton_bytes: int = 1 << 20
) -> DataFrame:
    """Reads every document against all benchmark items.

    Returns `id_column`, `n_words`, `n_hit` (words inside any occurrence of a window), `longest_hit` (the most such words
    in a row), `items` (sorted ids, as text, of the items with occurring windows) and `spans` (character offsets of the
    hits in the original text).

    An automaton takes some 400 times the room of its texts, so each holds about `automaton_bytes` of them. A larger
    benchmark is dealt to several automata, and documents are read once with each; what they find is united.
    """
    rows = id_and_bytes(docs, id_column, text_column).withColumn("row", F.monotonically_increasing_id()).select("row", "id", "body")
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).cast("binary").alias("body")).where("body IS NOT NULL").distinct()
    parts = -(-(items.select(F.sum(F.length("body"))).first()[0] or 0) // automaton_bytes)
    if parts <= 1:
        found = _scan(rows, items, window_words)
    else:
        rows = stored(rows, "numbered-texts")
        items = stored(items.withColumn("part", F.pmod(F.xxhash64("item", "body"), F.lit(parts))), "benchmark-parts")
        first, *others = (stored(_scan(rows, items.where(F.col("part") == part), window_words).where(F.lit(part == 0) | (F.size("runs") > 0)), "hits") for part in range(parts))
        found = reduce(DataFrame.unionAll, others, first).groupBy("row").agg(
            F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.array_sort(F.flatten(F.collect_list("runs"))).alias("runs")
        ).withColumn("runs", F.expr(_UNITED))
    words = F.transform("runs", lambda r: r["end"] - r["first"])
    spans = F.transform("runs", lambda r: F.struct(r["from"].alias("start"), r["to"].alias("end")))
    n_hit = F.aggregate(words, F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select(F.col("id").alias(id_column), "n_words", n_hit.alias("n_hit"), F.coalesce(F.array_max(words), F.lit(0)).alias("longest_hit"), "items", spans.alias("spans"))
