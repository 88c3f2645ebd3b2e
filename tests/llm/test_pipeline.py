"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.corpus import texts


def test_stages_keep_clean_documents_and_drop_what_they_should(spark, scratch_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts())]
    rows += [(1000 + i, " ".join(f"toxicword{i % 7} w{i * j % 97}" for j in range(30)), "en", "s", 0) for i in range(40)]
    docs = spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(r[0], 0, int(r[0] >= 1000)) for r in rows], "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, scratch_dir)
        out.write.parquet(f"{scratch_dir}/{name}")
        before, docs = docs, spark.read.parquet(f"{scratch_dir}/{name}")
        kept[name] = docs
        if name != "packing":
            assert docs.columns == before.columns
    assert {r.doc_id for r in kept["toxicity"].collect()} == set(range(len(texts())))
    ids = [r.doc_id for r in kept["near_duplicates"].collect()]
    whole = len(texts()) - 4
    assert len(ids) == len(set(ids)) and whole in ids and whole + 1 not in ids
    assert {r.doc_id for r in kept["packing"].collect()} == set(ids)


def test_ids_of_kept_documents_are_not_gathered_on_the_driver(spark, scratch_dir):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts())], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
