"""The whole chain from documents to training sequences, over small odd tables."""

from __future__ import annotations

import corpus_pipeline
from hirescope.llm.packing import SEQUENCE_TOKENS
from tests.llm.odd_texts import sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents():
    """Made up: clean texts, copies, a shared passage, a leaked benchmark item and junk."""
    passage, item = sentence(1, 55), sentence(2, 30)
    texts = [sentence(10 + i, 120) for i in range(6)]
    texts += [texts[0], None, "", "too short", "spam spam " * 90]
    texts += [f"{sentence(30 + i, 90)} {passage} {sentence(40 + i, 90)}" for i in range(2)]
    texts += [f"{sentence(50, 90)} {item} {sentence(51, 60)}"]
    rows = [(i, t, "en", f"host{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[1]], item, passage


def test_each_stage_takes_effect(spark, tmp_path):
    rows, item, passage = documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns
        docs = spark.createDataFrame(result.collect(), SCHEMA)
        left.append(sorted(r.doc_id for r in docs.collect()))
    clean = [*range(6)]
    assert left[0] == [0, 1, *range(1, 7), 11, 12, 13]
    assert len(left[1]) == 9 and {1, 2, 3, 4, 5, 11, 12, 13} < set(left[1])
    assert left[2] == left[1]
    assert left[3] == [i for i in left[2] if i != 13]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert not any(passage in t for t in texts.values())
    assert all(texts[i] == rows[i][1] for i in clean if i in texts)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(left[3])
    assert max(r.offset + r.length for r in packed) <= SEQUENCE_TOKENS


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_stages_hand_texts_to_python_in_small_batches(spark):
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(limit)
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    try:
        for given, used in (("10000", "1000"), ("0", "1000"), ("50", "50")):
            spark.conf.set(limit, given)
            corpus_pipeline.quality_rules(spark, docs, "")
            assert spark.conf.get(limit) == used
    finally:
        spark.conf.set(limit, before)
