"""What a run of the corpus pipeline leaves in the shared folder."""

from __future__ import annotations

import os

from claimscope.sources.sinks import output_root


def test_only_the_last_stage_leaves_a_table(spark, tmp_path, monkeypatch):
    import corpus_pipeline

    keep = lambda least: lambda spark, docs, folder: docs.where(docs.doc_id >= least)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(str(n), keep(n)) for n in (1, 2, 3)])
    spark.range(6).selectExpr("id as doc_id", "'a' as text").write.parquet(str(tmp_path / "documents.parquet"))
    root = output_root(spark).removeprefix("file:")
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [3, 4, 5]
    assert len(set(os.listdir(root)) - before) == 1
