"""The corpus pipeline from documents to token ids."""

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_the_document_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept <= ids and len(kept) > 0.8 * len(ids), name
        ids = kept


def test_odd_and_empty_tables(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).where(F.col("token_ids").isNull()).count() == 0
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir)
    assert docs.count() == 0


def test_repeated_and_null_ids(spark):
    # The texts are made up for the test.
    one, two = (" ".join(f"{name}{n}" for n in range(80)) for name in ("north", "south"))
    rows = [(5, one), (5, one), (None, one), (7, one), (7, two), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, one), (7, two), (None, None)], key=str)


def test_two_texts_with_one_id_and_clashing_columns(spark):
    """A passage is cut from the text that repeats it, not from the other one with its id."""
    # The texts are made up for the test.
    words = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    shared = words("shared", 80)
    texts = [f"{words('a', 60)} {shared}", f"{words('b', 70)} {shared} {words('c', 30)}", words("clean", 120)]
    extra = "_row int, row int, key string, doc string, mix_pass int, _pass int, _passes int, _begins int, _block int"
    values = (1, 2, "k", "d", 3, 4, 5, 6, 7)
    rows = [(n, t, "s", *values) for n, t in zip([3, 4, 4], texts)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, source string, {extra}")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns
    kept = [r.text for r in cut.collect()]
    assert texts[2] in kept
    assert sum(text.count("shared79") for text in kept) == 1
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.mix_sources):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        assert {tuple(r) for r in found.collect()} == {tuple(r) for r in docs.collect()}
