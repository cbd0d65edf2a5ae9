"""Language identification with a small convolutional network over bytes.

Filters of two and four bytes slide over fixed-length windows of the lower-cased UTF-8 bytes; the strongest
response of each filter in a window feeds a softmax over the learned languages. The network is trained in
numpy on a bounded sample of labelled windows. A document's language is the one with the highest mean
probability over all windows of its whole text.

Null texts and texts without a letter give `und` with score 0; so does every text when no labelled row exists.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagekit.llm.storage import id_and_bytes, portions, releasing

WINDOW = 256
FILTERS = 16
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
# Letters and bytes of multi-byte characters stay, capitals become small, everything else is a gap.
_CODES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class Network(NamedTuple):
    languages: list[str]
    pairs: np.ndarray  # [2, 256, FILTERS]: two-byte filters by offset and byte
    quads: np.ndarray  # [4, 256, FILTERS]
    bias: np.ndarray  # [2 * FILTERS]
    weights: np.ndarray  # [2 * FILTERS, languages]
    offset: np.ndarray  # [languages]


def _window_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts as rows of byte codes, the last one of each text padded, and the number of
    windows of each text."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    joined = b"".join(t.translate(_CODES).ljust(n * WINDOW) for t, n in zip(texts, counts))
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), counts


def _responses(codes: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Filter responses at every position of every window: [windows, positions, FILTERS]."""
    width = len(filters)
    places = codes.shape[1] - width + 1
    out = filters[0][codes[:, :places]]
    for at in range(1, width):
        out += filters[at][codes[:, at : at + places]]
    return out


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(windows: list[bytes], labels: list[str], epochs: int = 4, batch: int = 64, rate: float = 0.01, seed: int = 7) -> Network | None:
    """Fits the network with Adam; languages weigh the same however often they occur. None without rows."""
    if not windows:
        return None
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    codes, _ = _window_codes([w[:WINDOW] for w in windows])
    wanted = np.searchsorted(languages, labels)
    share = 1 / np.bincount(wanted, minlength=len(languages))[wanted]
    p = {
        "pairs": rng.normal(0, 0.3, (2, 256, FILTERS)),
        "quads": rng.normal(0, 0.3, (4, 256, FILTERS)),
        "bias": np.zeros(2 * FILTERS),
        "weights": rng.normal(0, 0.2, (2 * FILTERS, len(languages))),
        "offset": np.zeros(len(languages)),
    }
    p = {k: v.astype(np.float32) for k, v in p.items()}
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    steps = max(1, -(-len(codes) // batch))
    for step in range(1, max(epochs * steps, 200) + 1):
        rows = rng.choice(len(codes), size=min(batch, len(codes)), replace=False, p=share / share.sum() if len(codes) > batch else None)
        x = codes[rows]
        pooled, best = [], {}
        for name in ("pairs", "quads"):
            r = _responses(x, p[name])
            best[name] = r.argmax(axis=1)
            pooled.append(np.take_along_axis(r, best[name][:, None], axis=1)[:, 0])
        z = np.concatenate(pooled, axis=1) + p["bias"]
        hidden = np.maximum(z, 0)
        error = _softmax(hidden @ p["weights"] + p["offset"])
        error[np.arange(len(rows)), wanted[rows]] -= 1
        error /= len(rows)
        g = {k: np.zeros_like(v) for k, v in p.items()}
        g["weights"] = hidden.T @ error
        g["offset"] = error.sum(axis=0)
        back = (error @ p["weights"].T) * (z > 0)
        g["bias"] = back.sum(axis=0)
        # Max pooling passes the gradient only to the bytes under each filter's best position.
        for k, name in enumerate(("pairs", "quads")):
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            for at in range(len(p[name])):
                hit = np.take_along_axis(x, best[name] + at, axis=1)
                np.add.at(g[name][at], (hit, np.arange(FILTERS)[None]), own)
        for k, v in p.items():
            first[k] = 0.9 * first[k] + 0.1 * g[k]
            second[k] = 0.999 * second[k] + 0.001 * g[k] ** 2
            v -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return Network(languages, **p)


class Predictor:
    """Applies a network to whole texts. Neighbouring bytes are looked up as pairs, so that a filter of four
    bytes costs two lookups a position."""

    def __init__(self, network: Network):
        self.network = network
        a, b, c, d = network.quads
        self.pair = (network.pairs[0][:, None] + network.pairs[1][None]).reshape(-1, FILTERS)
        self.left = (a[:, None] + b[None]).reshape(-1, FILTERS)
        self.right = (c[:, None] + d[None]).reshape(-1, FILTERS)

    def _probabilities(self, codes: np.ndarray) -> np.ndarray:
        out = []
        for at in range(0, len(codes), 128):
            x = codes[at : at + 128].astype(np.int32)
            both = x[:, :-1] * 256 + x[:, 1:]
            two = self.pair.take(both, axis=0).max(axis=1)
            four = self.left.take(both[:, :-2], axis=0)
            four += self.right.take(both[:, 2:], axis=0)
            hidden = np.maximum(np.concatenate([two, four.max(axis=1)], axis=1) + self.network.bias, 0)
            out.append(_softmax(hidden @ self.network.weights + self.network.offset))
        return np.concatenate(out)

    def predict(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        codes, counts = _window_codes(texts)
        filled = (codes != 32).sum(axis=1, keepdims=True) + 1e-6  # windows count by the letters they hold
        starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
        mean = np.add.reduceat(self._probabilities(codes) * filled, starts) / np.add.reduceat(filled, starts)
        best = mean.argmax(axis=1)
        names, scores = [], []
        for text, k, row in zip(texts, best, mean):
            known = _LETTER.search(text.decode("utf-8", "replace")) is not None
            names.append(self.network.languages[k] if known else UNKNOWN)
            scores.append(min(1.0, float(row[k])) if known else 0.0)
        return names, scores


def training_windows(labelled: DataFrame, id_column: str, text_column: str, label_column: str, per_language: int) -> tuple[list[bytes], list[str]]:
    """Windows from about `per_language` documents of each language, chosen by a hash of the id, each taken at
    a hashed place of the text."""
    rows = labelled.select(
        F.col(id_column).cast("string").alias("id"), F.col(text_column).cast("binary").alias("body"), F.col(label_column).cast("string").alias("label")
    ).where("label IS NOT NULL AND body IS NOT NULL")
    counts = {r["label"]: r["n"] for r in labelled.where(F.col(label_column).isNotNull()).groupBy(F.col(label_column).cast("string").alias("label")).agg(F.count("*").alias("n")).collect()}
    if not counts:
        return [], []
    shares = F.create_map(*[F.lit(v) for label, n in counts.items() for v in (label, min(1.0, per_language / n))])
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < shares[F.col("label")] * 1_000_000)
    room = F.greatest(F.length("body") - WINDOW, F.lit(0)) + 1
    windows = [F.expr("body").substr(F.pmod(F.xxhash64("id", F.lit(k)), room).cast("int") + 1, F.lit(WINDOW)) for k in range(2)]
    found = chosen.select("label", F.explode(F.array(*windows)).alias("window")).orderBy("label", "window").collect()
    return [bytes(r["window"]) for r in found], [r["label"] for r in found]


def identify_languages(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang", per_language: int = 1500) -> DataFrame:
    """Predicts the language of every text of `docs` with a network trained on `labelled`.

    Returns `id_column`, `lang_pred` and `score` (mean probability, 0 to 1), a row for each row of `docs`.
    `per_language` bounds the documents of each language that training reads.
    """
    network = train(*training_windows(labelled, id_column, text_column, label_column, per_language))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = Predictor(network) if network else None
        for batch in batches:
            names: list[str] = []
            scores: list[float] = []
            for texts in portions((t.as_py() for t in batch.column("body")), 1 << 20):
                found = predictor.predict(texts) if predictor else ([UNKNOWN] * len(texts), [0.0] * len(texts))
                names += found[0]
                scores += found[1]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    found = id_and_bytes(docs, id_column, text_column).mapInArrow(releasing(score), "id long, lang_pred string, score double")
    return found.withColumnRenamed("id", id_column)
