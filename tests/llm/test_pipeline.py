"""The pipeline's steps on documents whose ids are missing or repeated."""

from __future__ import annotations

import corpus_pipeline

TEXT = "one made up text of ten words that came in twice"
OTHER = "another text which has nothing at all in common with it"


def test_one_of_each_group_stays_whatever_the_ids(spark, documents):
    docs = documents((None, TEXT), (None, TEXT), (7, TEXT), (7, TEXT), (7, OTHER), (8, ""), (8, ""), (9, ""), (None, None))
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(((r.doc_id or 0, r.text or "") for r in kept)) == [(0, ""), (7, OTHER), (7, TEXT), (8, ""), (9, "")]


def test_benchmark_passages_go_whatever_the_ids(spark, documents, tmp_path):
    spark.createDataFrame([(1, TEXT)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents((None, TEXT), (None, OTHER), (7, TEXT), (7, OTHER))
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, OTHER), (7, OTHER)]
