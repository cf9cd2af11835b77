from __future__ import annotations

import os

import corpus_pipeline
from equitylens.llm.common import documents


def test_stages_keep_the_columns_and_shrink(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = documents(spark, folder)
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "test_stage")
        assert docs.columns == columns
        assert 0.3 * before < docs.count() <= before
        before = docs.count()
    assert docs.where("n_chars <> char_length(text)").isEmpty()
    packed = corpus_pipeline.best_fit_packing(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").isEmpty()


def test_an_empty_table_passes_through(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").collect() == []
