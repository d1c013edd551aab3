"""The pipeline's stages on a small corpus of made-up documents."""

from __future__ import annotations

import corpus_pipeline

from .conftest import documents, prose


def test_every_stage_takes_effect(spark, tmp_path):
    benchmark = prose(30, 77)
    rows = [(i, prose(60, i), "aa", ("s1", "s2")[i % 2]) for i in range(40)]
    rows += [(40, "12 34 !!", "aa", "s1"), (41, prose(60, 5), "aa", "s2"), (42, prose(20, 99) + " " + benchmark, "aa", "s1")]
    rows = [(i, f"{text}\nAll rights reserved by the owners of this page 2024" if i < 40 else text, lang, source) for i, text, lang, source in rows]
    data_dir = str(tmp_path)
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{data_dir}/benchmark.parquet")
    docs, ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, data_dir)
        docs.write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        ids[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert docs.columns == before.columns or name == "mixing"
        if name == "line_dedup":
            assert docs.where("text like '%rights reserved%'").count() == 1
    everything = set(range(43))
    assert ids["language_id"] == ids["line_dedup"] == everything - {40}
    assert ids["near_dedup"] == everything - {40, 41}
    assert ids["decontamination"] == everything - {40, 41, 42}
    assert ids["mixing"] <= ids["decontamination"] and "shard" in docs.columns


def test_pipeline_without_documents(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
