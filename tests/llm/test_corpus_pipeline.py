"""The corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from evfleet.sources.tables import fresh_dir
from tests.llm.test_text_operators import prose

#: Columns whose names the stages might use themselves.
SCHEMA = "doc_id long, text string, n_chars long, score double, _score string, _spans string"


def tables(spark, texts):
    root = fresh_dir(spark, "corpus-input")
    rows = [(i, text, len(text or ""), 0.5, "a", "b") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    labels = [(i, i % 2) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    return root


def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, monkeypatch):
    root, folder, calls = tables(spark, ["one", None]), fresh_dir(spark, "corpus-run"), []

    def stage(name, fails=False):
        def step(spark, docs, sf_dir):
            calls.append(name)
            if fails:
                raise RuntimeError("stopped")
            return docs.withColumn(name, docs.doc_id + 1)

        return name, step

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b", fails=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, root, folder)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b")])
    done = corpus_pipeline.run(spark, root, folder)
    assert calls == ["a", "b", "b"]
    assert {(r.doc_id, r.a, r.b) for r in done.collect()} == {(0, 1, 1), (1, 2, 2)}


def test_stages_keep_columns_whatever_their_names(spark):
    passage, junk = prose(80), "$$ ## buy now !!! " * 40
    texts = [junk + str(i) if i % 2 == 0 else prose(150) for i in range(40)]
    texts += [junk, texts[1], junk, f"{prose(60)} {passage} {prose(60)}", junk, f"{prose(70)} {passage} {prose(50)}", None, ""]
    root = tables(spark, texts)
    docs = corpus_pipeline.read_table(spark, root, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, root).collect(), SCHEMA)
        assert {(r.score, r._score, r._spans) for r in docs.collect()} == {(0.5, "a", "b")}
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(range(3, 40, 2)) | {43, 45} <= kept.keys() and len(kept.keys() & {1, 41}) == 1
    assert not kept.keys() & set(range(0, 40, 2))
    assert kept[43] == texts[43] and len(kept[45].split()) < 145
