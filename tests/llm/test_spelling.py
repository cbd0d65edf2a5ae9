"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

import pytest

from outagekit.llm import spelling


def edits(word, letters):
    """All words that one edit makes of `word`."""
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}
    return found - {word}


def grouped(texts):
    words = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    letters = set("".join(words))
    near = {w: [x for x in edits(w, letters) if x in words] for w in words}
    form = {w: min(near[w], key=lambda x: (-words[x], x)) for w in words if near[w]}
    form = {w: x for w, x in form.items() if words[x] >= 2 * words[w]}
    root = lambda w: root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items()}


def misspelt_texts(seed):
    """Texts of made-up words and their misspellings, many with the same front, and odd rows."""
    rng = random.Random(seed)
    base = ["".join(rng.choices("abcdé", k=rng.randrange(4, 11))) for _ in range(60)] + ["überall" + "".join(rng.choices("xyß", k=4)) for _ in range(60)]
    words = base + [rng.choice(sorted(edits(rng.choice(base), "abcxyé"))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=200)) for _ in range(40)]
    return [None, "", "12 ,;", "x" * 3000 + " " + "x" * 2999, *["Ä" * 6 + "—ÄÄÄÄÄä×÷łmiddle"] * 3, *["aabbcc abbcc Aabbc"] * 5, *texts]


@pytest.mark.parametrize("bucket", [4096, 20])
def test_equals_comparing_all_words(spark, docs_of, monkeypatch, bucket):
    monkeypatch.setattr(spelling, "BUCKET_WORDS", bucket)  # small buckets are cut into parts
    texts = misspelt_texts(bucket)
    found = spelling.group_spellings(docs_of(texts)).collect()
    assert len(found) == len({r.word for r in found}) and {tuple(r) for r in found} == grouped(texts)


def test_one_edit():
    for one, other, expected in [("abc", "abc", False), ("abc", "abd", True), ("abc", "ab", True), ("aab", "ab", True), ("abc", "cab", False), ("abcd", "ab", False), ("abc", "acb", False), ("", "a", True)]:
        assert spelling.one_edit_apart(one, other) is spelling.one_edit_apart(other, one) is expected


def test_no_words(no_docs, docs_of):
    assert spelling.group_spellings(no_docs).count() == 0
