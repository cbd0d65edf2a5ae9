"""Tokenising jobs against the tokenizer libraries."""

import base64
import os
import random
import zlib

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from outagekit.llm import byte_bpe, token_counts, token_store

# Made up for the tests: letters that change in lower case, odd white space, special strings, signs in a row.
ALPHABET = "ab İßé'st.,-12  \n\x1c\x85\xa0漢ΑΣ #가😀"


def odd_texts(count, seed):
    rng = random.Random(seed)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 40))) + rng.choice(["", "", "<|endoftext|>x"]) for _ in range(count)]
    return [None, "", " ", *texts, texts[0], "word " * 30_000, "x" * 3_000]


def read(folder, name):
    with open(os.path.join(folder, name), encoding="utf-8") as file:
        return file.read()


def unpack(ids):
    return np.frombuffer(ids, "<u4").tolist()


def test_bpe_equals_the_library_and_decodes_to_the_text(docs_of, no_docs, tokenizer_dir):
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    table = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    texts = odd_texts(300, 1)
    rows = byte_bpe.encode_texts(docs_of(texts), ranks).withColumn("back", byte_bpe.decode_ids(F.col("ids"), ranks)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert unpack(row.ids) == library.encode_ordinary(text)
        assert bytes(row.back) == text.encode()
    assert byte_bpe.encode_texts(no_docs, ranks).count() == 0


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = [str(k).encode() for k in range(5_000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(map(table.slot, keys)) == list(range(len(keys)))


def test_counts_equal_the_library_also_in_pieces(docs_of, no_docs, tokenizer_dir):
    definition = read(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    texts = odd_texts(200, 2)
    rows = token_counts.count_tokens(docs_of(texts), definition, limit=512).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), expected, expected > 512)
    long = " ".join(t or "" for t in texts[:200]) + "y" * 500 + "  \n\n  " * 50
    for piece, overlap in ((40, 5), (300, 20), (1000, 100)):
        assert token_counts.count_in_pieces(long, library, piece, overlap) == len(library.encode(long, add_special_tokens=False).ids)
    assert token_counts.count_tokens(no_docs, definition, limit=1).count() == 0


def test_store_gives_back_every_document_and_every_single_token(spark, docs_of, no_docs, tokenizer_dir, scratch_dir, monkeypatch):
    definition = read(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    texts = odd_texts(300, 3)
    path = os.path.join(scratch_dir, "store")
    token_store.write_token_store(docs_of(texts).repartition(5), definition, path, end_id=1)
    starts = token_store.shard_starts(spark, path)
    rows = token_store.read_token_store(spark, path).join(starts, ["part", "seq"]).orderBy("doc_id").collect()
    at, ids = 0, {}
    for row, text in zip(rows, texts, strict=True):
        expected = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert unpack(row.ids) == expected
        assert row.shard_start + row.place == at
        at += len(expected)
        ids[row.doc_id] = expected
    wanted = [(doc, place) for doc in (0, 3, 5, 9, 250, 9_999, None) for place in (-1, 0, 1, 7, 10_000_000, None)] + [(doc, len(own) - 1) for doc, own in ids.items()]
    single = token_store.read_tokens(spark, path, spark.createDataFrame(wanted, "doc_id long, position long")).collect()
    known = lambda doc, place: ids[doc][place] if place is not None and 0 <= place < len(ids.get(doc, [])) else None
    assert len(single) == len(wanted) and all(r.token == known(r.doc_id, r.position) for r in single)
    empty = os.path.join(scratch_dir, "empty")
    token_store.write_token_store(no_docs, definition, empty, end_id=1)
    assert token_store.read_token_store(spark, empty).count() == 0


def test_single_tokens_are_read_without_decoding_the_others():
    ids = np.random.default_rng(0).choice([3, 255, 256, 49_407, 70_000, 2**31], 5_000).astype(np.uint32)
    levels = token_store.to_levels(ids)
    assert len(levels) == 4
    assert (token_store.from_levels(levels) == ids).all()
    assert all(token_store.token_at(levels, k) == ids[k] for k in range(len(ids)))
    assert zlib.crc32(token_store.from_levels(levels).tobytes()) == zlib.crc32(ids.tobytes())
