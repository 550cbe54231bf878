"""The corpus pipeline, stage by stage, on the smallest tables."""

from __future__ import annotations

from corpus_pipeline import STAGES

from cartwise.llm.storage import materialize


def test_stages_keep_columns_and_end_in_tokens(spark, small_panel):
    docs = spark.read.parquet(f"{small_panel}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in STAGES[:3]:
        docs = materialize(stage(spark, docs, small_panel), "stage")
        assert docs.columns == columns
        assert 0 < docs.count() <= left, name
        left = docs.count()
    mixed = materialize(STAGES[3][1](spark, docs, small_panel), "stage")
    assert mixed.columns == columns
    assert mixed.join(docs, "doc_id", "left_anti").isEmpty()
    tokens = STAGES[4][1](spark, mixed, small_panel)
    assert tokens.count() == mixed.count()
    assert tokens.where("n_tokens <> size(tokens)").isEmpty()
