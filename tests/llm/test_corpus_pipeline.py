"""Stages of the corpus pipeline on rows with repeated and missing ids."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline
from corpus_pipeline import SMALL_BATCHES, drop_near_copies, drop_repeated_passages, few_texts_at_once


def test_one_copy_of_repeated_rows_outlasts_both_stages(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("a")), (1, text("a")), (None, text("a")), (2, text("b")), (2, text("c")), (3, text("c")), (None, text("d")), (None, text("d")), (4, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long").repartition(3)
    kept = drop_repeated_passages(spark, drop_near_copies(spark, docs, ""), "")
    found = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)
    assert found == sorted([(1, text("a")), (2, text("b")), (2, text("c")), (None, text("d")), (4, None)], key=str)


def _batch_bytes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})


def test_long_texts_reach_python_a_few_at_a_time(spark, tmp_path, monkeypatch):
    long_texts = "id AS doc_id", "repeat(concat('word', id, ' '), 150000) AS text"
    spark.range(12, numPartitions=1).selectExpr(*long_texts).write.parquet(f"{tmp_path}/documents.parquet")
    for name in SMALL_BATCHES:
        spark.conf.unset(name)
    measure = few_texts_at_once(lambda spark, docs, folder: docs.mapInArrow(_batch_bytes, "bytes long"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("measure", measure)])
    sizes = [row["bytes"] for row in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(sizes) > 10_000_000 and max(sizes) < 6_000_000
    assert all(spark.conf.get(name, None) is None for name in SMALL_BATCHES)  # the session is as before
