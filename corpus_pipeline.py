"""From raw documents to token ids: languages, quality, near duplicates, test questions, tokens.

Each stage is a function `(spark, docs, data_dir) -> DataFrame` that removes what it rejects from `docs` and
keeps its columns; the last one gives the token ids. Decisions apply to rows, by a key that the first stage adds as
a column, so documents without an id or with a repeated one are judged like all others. The key's column is known by a
mark in the schema, so that columns of the documents are never taken for it, whatever their names. An empty table
stays empty. `run` applies all stages to the table `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outagekit.llm import byte_bpe
from outagekit.llm.decontamination import WINDOW_WORDS, scan_for_benchmark
from outagekit.llm.jaccard_join import near_duplicate_classes
from outagekit.llm.language_id import UNKNOWN, identify_languages
from outagekit.llm.quality_rules import apply_quality_rules
from outagekit.llm.storage import stored

#: A rejection list of so many ids may be sent to every executor; a longer one is joined by a shuffle.
BROADCAST_ROWS = 500_000

#: In the schema, marks the column that holds the key of each row.
_MARK = "key of the row"


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a key for each row, and the key's name. New keys are written, as they would differ when computed again."""
    for field in docs.schema:
        if field.metadata.get(_MARK):
            return docs, field.name
    key = "row_key"
    while key in docs.columns:
        key += "_"
    return stored(docs.select("*", F.monotonically_increasing_id().alias(key, metadata={_MARK: True})), "keyed-documents"), key


def _without(docs: DataFrame, key: str, rejected: DataFrame) -> DataFrame:
    rejected = stored(rejected.select(key).distinct(), "rejected")
    return docs.join(F.broadcast(rejected) if rejected.count() <= BROADCAST_ROWS else rejected, key, "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes documents without letters and those that resemble no labelled language."""
    docs, key = _keyed(docs)
    found = identify_languages(docs, docs.select(F.col("doc_id").alias(key), "text", "lang"), id_column=key)
    return _without(docs, key, found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < 0.4)))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes documents that the quality rules reject."""
    docs, key = _keyed(docs)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").join(docs.select("doc_id", F.col(key).alias("_key")), "doc_id").withColumnRenamed("_key", key)
    return _without(docs, key, apply_quality_rules(docs, labels, id_column=key).where("NOT kept"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates, and one row of it if it is repeated."""
    docs, key = _keyed(docs)
    groups = stored(near_duplicate_classes(docs, words=5, percent=80, id_column=key).select(key, "component_id"), "groups")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("row"))
    kept = groups.join(docs.select(key, "doc_id"), key).groupBy("component_id").agg(F.min(order).alias("kept")).select(F.col("kept.row").alias(key))
    return _without(docs, key, groups.join(kept, key, "left_anti"))


def without_test_questions(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes documents that hold passages of the benchmark.

    A passage has at least ten words in a row from benchmark items: ten of one item, or a short question right beside
    its answer. A short answer alone, such as the name of a city, is no evidence."""
    docs, key = _keyed(docs)
    found = scan_for_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_column=key)
    return _without(docs, key, found.where(F.col("longest_hit") >= WINDOW_WORDS))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """`doc_id`, `n_tokens` and `ids` (packed little-endian unsigned 32-bit integers) of every document."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode_texts(docs, ranks).select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", known_language),
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_test_questions),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole table `documents`; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
