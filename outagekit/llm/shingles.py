"""Hashed word shingles of texts, computed for many texts at once with array arithmetic.

Words are runs of characters other than ASCII white space, with A-Z in lower case. A text's set holds a 64-bit
hash of each distinct run of so many words; a text with fewer words has its whole sequence as one shingle, and
a text without words an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from outagekit.llm.storage import portions

PORTION = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = bytes(b + 32 if 65 <= b <= 90 else 32 if b in b" \t\n\v\f\r" else b for b in range(256))
_OF_BYTE = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OF_PLACE = np.random.default_rng(6).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones((2, 1), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2**64, up to the exponent n."""
    global _powers
    if _powers.shape[1] <= n:
        size = 1 << int(n).bit_length()
        steps = np.empty((2, size), np.uint64)
        steps[0], steps[1] = _BASE, pow(_BASE, -1, 1 << 64)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def _hash_words(codes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first place of every word of lower-cased bytes."""
    b = np.frombuffer(b" " + codes + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(b != 32))
    first, end = edges[::2], edges[1::2]
    up, down = _powers_to(len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_OF_BYTE[b[1:-1]] * up[: len(codes)], out=sums[1:])
    return mixed((sums[end] - sums[first]) * down[first]), first


def _long_text_words(codes: bytes) -> np.ndarray:
    """Word hashes of one long text, a portion that ends at white space at a time."""
    found, at = [], 0
    while at < len(codes):
        stop = codes.find(b" ", at + PORTION)
        stop = len(codes) if stop < 0 else stop
        found.append(_hash_words(codes[at:stop])[0])
        at = stop
    return np.concatenate(found)


def shingle_sets(texts: list[bytes | None], words: int) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text, in order."""
    for run in portions(texts, PORTION):
        codes = [t.translate(_LOWER) for t in run]
        if len(codes) == 1 and len(codes[0]) > PORTION:
            hashes = _long_text_words(codes[0])
            counts = np.array([len(hashes)])
        else:
            hashes, places = _hash_words(b" ".join(codes))
            starts = np.cumsum([0] + [len(c) + 1 for c in codes])
            counts = np.diff(np.searchsorted(places, starts))
        ends = np.cumsum(counts)
        runs = np.zeros(len(hashes), np.uint64)
        for k in range(min(words, len(hashes))):
            runs[: len(hashes) - k] += hashes[k:] * _OF_PLACE[k]
        runs = mixed(runs)
        for end, n in zip(ends, counts):
            if n >= words:
                own = np.sort(runs[end - n : end - words + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif n:
                yield mixed((hashes[end - n : end] * _OF_PLACE[:n]).sum(dtype=np.uint64, keepdims=True) + np.uint64(n))
            else:
                yield np.zeros(0, np.uint64)
