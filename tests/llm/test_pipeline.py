"""The stages in a row, over the whole of a small table."""

import corpus_pipeline
from schoolreach.llm.store import stored


def test_each_stage_keeps_the_columns_and_only_removes(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, folder), "test-stage")
        assert kept.schema == docs.schema
        after = {r["doc_id"]: r["text"] for r in kept.collect()}
        assert len(after) == kept.count() and after.keys() <= before.keys()
        assert name == "line dedup" or all(after[i] == before[i] for i in after)
        assert len(after) > 0.6 * len(before)
        docs, before = kept, after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r["doc_id"] for r in packed} == before.keys()
    assert all(len(r["ids"]) == 4 * r["length"] and r["offset"] + r["length"] <= 1024 for r in packed)


def test_run(spark, data_dir):
    assert corpus_pipeline.run(spark, str(data_dir / "sf0.001")).columns == [
        "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
