"""The stages from raw documents to token ids."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_rows_without_or_with_repeated_ids_are_judged(spark):
    # Made up for the test: two texts, repeated under no id, one id and several ids. A column is named like the key.
    one, two = (" ".join(f"{word}{k}" for k in range(40)) for word in ("north", "south"))
    docs = spark.createDataFrame([(7, one, None), (7, one, "a"), (None, one, "a"), (9, one, "a"), (None, two, None), (None, two, "b")], "doc_id long, text string, row_key string")
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(one, 7), (two, None)]


def test_short_answers_alone_are_no_evidence(spark, scratch_dir):
    # A made-up question and its answer.
    question, answer = "which city lies on both banks of the Seine", "Paris"
    spark.createDataFrame([(1, question), (2, answer), (3, " ".join(f"w{k}" for k in range(12)))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    texts = ["We went to Paris.", f"Quiz: {question}? {answer}!", f"{answer} {answer}", " ".join(f"w{k}" for k in range(1, 11)), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.without_test_questions(spark, docs, scratch_dir).collect()) == [0, 2, 4]


@pytest.fixture(scope="module")
def odd_documents(spark, data_root):
    """The smallest documents with nulls in every column, an empty text and repeated rows."""
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (5000, None, "en", None, None), (5001, "", None, None, 0), (5002, "...", None, "x", 3)], docs.schema)
    return docs.unionByName(odd).unionByName(docs.limit(20)).withColumn("id", F.lit("x"))


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES[:-1]])
def test_stage_keeps_rows_whole(spark, data_root, odd_documents, stage):
    data_dir = os.path.join(data_root, "sf0.001")
    kept = stage(spark, odd_documents, data_dir)
    assert kept.columns[: len(odd_documents.columns)] == odd_documents.columns
    before, after = odd_documents.count(), kept.count()
    assert before / 2 < after <= before and kept.select(odd_documents.columns).exceptAll(odd_documents).count() == 0
    assert stage(spark, odd_documents.limit(0), data_dir).count() == 0


def test_run_gives_ids_of_what_is_left(spark, data_root, tokenizer_dir):
    found = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001")).collect()
    assert 50 < len(found) == len({r.doc_id for r in found}) and all(len(r.ids) == 4 * r.n_tokens for r in found)
