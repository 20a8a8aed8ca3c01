"""The whole corpus pipeline over a small table with odd rows and clashing column names."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, table, prose, tmp_path):
    rows = [(i, prose(120, i), f"s{i % 3}") for i in range(60)]
    near = prose(120, 7).replace("river", "stream", 1)
    rows += [(100, prose(120, 5), "s0"), (101, near, "s1"), (102, None, None), (103, "12 34", "s1"), (None, prose(80, 900), "s2")]
    docs = table(rows).selectExpr("*", "0 AS removed_words", "0 AS removed")
    stages = corpus_pipeline.STAGES
    assert [name for name, _ in stages] == ["language", "lines", "near_duplicates", "mix", "tokens"]
    left = {}
    for name, stage in stages:
        result = stage(spark, docs, str(tmp_path))
        assert name == "tokens" or result.columns == docs.columns
        result.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    clean = {None, *range(60)}
    assert left["language"] == clean | {100, 101}
    assert left["lines"] - {101} == clean and left["near_duplicates"] - {101} == clean
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(texts[i] == text for i, text, _ in rows if i in texts and i != 101)


def test_near_copies_leave_one_document(spark, table, prose):
    rows = [(1, prose(100, 1), "s"), (2, prose(100, 1) + " more words", "s"), (3, prose(100, 2), "s"), (4, None, "s"), (5, None, "s")]
    kept = corpus_pipeline.remove_near_duplicates(spark, table(rows), "")
    assert {r.doc_id for r in kept.collect()} == {1, 3, 4, 5}


def test_empty_table_passes_all_stages(spark, table, tmp_path):
    docs = table([])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.count() == 0
