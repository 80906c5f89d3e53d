"""The corpus pipeline on documents with planted cases, odd rows and none at all; the added rows are made up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from weekcast.llm.common import table


def _stages(spark, docs, folder, out):
    """Each stage's result, written and read back before the next one starts."""
    found = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
        found.append(docs)
    return found


def test_every_stage_drops_what_it_should(spark, scratch_dir):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    given = table(spark, source, "documents")
    item = table(spark, source, "benchmark").where(F.size(F.split("text", " ")) > 30).first().text
    clean = given.where("lang = 'en' and n_chars > 2000").orderBy("doc_id").first()
    added = [(10_001, None, None, None, None), (10_002, "12 34 !?", "en", "src1", 8), (10_003, clean.text, None, None, None),
             (10_003, clean.text, None, None, None), (10_004, f"{clean.text[:900]} {item}", "en", "src2", 0),
             (None, clean.text[:1500][::-1], "en", "src3", 1500)]
    docs = given.union(spark.createDataFrame(added, given.schema))
    language, distinct, unseen, mixed, report = _stages(spark, docs, source, scratch_dir)
    ids = [{r.doc_id for r in x.select("doc_id").collect()} for x in (language, distinct, unseen, mixed, report)]
    assert all(x.columns == docs.columns for x in (language, distinct, unseen, mixed))
    assert all(later <= earlier for earlier, later in zip(ids, ids[1:]))
    assert not ids[0] & {10_001, 10_002} and {clean.doc_id, 10_003, 10_004} <= ids[0]
    assert 10_003 in ids[0] - ids[1] and 10_004 in ids[1] - ids[2]
    assert report.count() == mixed.count() > 0


def test_no_documents(spark, scratch_dir):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert [x.count() for x in _stages(spark, table(spark, source, "documents").limit(0), source, scratch_dir)] == [0] * 5
