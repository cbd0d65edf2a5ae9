"""Text jobs over the tables of a data folder, with the parameters used in production.

Each is a function `(spark, data_dir) -> DataFrame` over whole tables. Tokenizer files come from the folder
`tokenizer_dir`, by default the one that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outagekit.llm import byte_bpe, chat_format, decontamination, html_extract, jaccard_join, language_id, quality_rules, sharding, token_counts, token_store
from outagekit.llm.storage import shared_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _definition(name: str, tokenizer_dir: str | None) -> str:
    with open(_tokenizer(name, tokenizer_dir), encoding="utf-8") as file:
        return file.read()


def held_out(id_column: str = "doc_id"):
    """A fifth of the documents, by a checksum of the id, which no model learns from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = _table(spark, data_dir, "documents")
    found = language_id.identify_languages(docs, docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is worth keeping."""
    found = quality_rules.apply_quality_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item, and which items those are."""
    found = decontamination.scan_for_benchmark(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans"
    )


def addressable_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as a token store and reports every document's place in it, read back from the files."""
    path = f"{shared_folder(spark)}/token-store-{uuid.uuid4().hex}"
    token_store.write_token_store(_table(spark, data_dir, "documents"), _definition("word_bpe_49k.json", tokenizer_dir), path, end_id=1)
    found = token_store.read_token_store(spark, path).select("doc_id", "part", "seq", "place", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return found.join(token_store.shard_starts(spark, path), ["part", "seq"]).select("doc_id", (F.col("shard_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir))
    found = byte_bpe.encode_texts(_table(spark, data_dir, "documents"), ranks)
    found = found.withColumn("decoded", byte_bpe.decode_ids(F.col("ids"), ranks))
    return found.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 512 tokens."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), _definition("byte_bpe_50k.json", tokenizer_dir), limit=512)


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by four-word shingles that are at least 85 per cent the same."""
    return jaccard_join.near_duplicate_classes(_table(spark, data_dir, "documents"), words=4, percent=85)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = html_extract.extract_articles(_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training text for every conversation that no longer one begins with."""
    return chat_format.format_conversations(_table(spark, data_dir, "conversations"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place in one of 16 shards for every document; the shards' numbers of documents differ by one at most."""
    found = sharding.assign_shards(_table(spark, data_dir, "documents"), shards=16)
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
