"""Stages of the corpus pipeline on rows whose ids repeat or are missing, made up for the tests."""

from pathlib import Path

import corpus_pipeline
from silverline.sources.locations import output_base
from tests.llm.test_operators import prose

SCHEMA = "doc_id long, text string, n_chars long"


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c = (prose(seed, 60) for seed in (21, 22, 23))
    rows = [(1, a, 0), (1, a, 0), (2, a, 0), (None, a, 0), (None, b, 0), (None, b, 0), (2, c, 0)]
    left = corpus_pipeline.one_of_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted((r.text, r.doc_id) for r in left.collect()) == sorted([(a, 1), (b, None), (c, 2)])


def test_documents_without_id_lose_known_passages(spark):
    shared, own = prose(24, 30), prose(25, 30)
    rows = [(5, shared, 0), (None, own + shared, 0)]
    left = corpus_pipeline.new_passages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {(r.doc_id, r.text) for r in left.collect()} == {(5, shared), (None, own)}


def test_documents_without_id_are_judged_against_the_benchmark(spark, tmp_path):
    item, clean = prose(26, 25), prose(27, 60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{clean} {item}", 0), (None, clean, 0), (3, item, 0), (3, clean + " more", 0)]
    left = corpus_pipeline.without_benchmark(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert {(r.doc_id, r.text) for r in left.collect()} == {(None, clean), (3, clean + " more")}


def test_a_run_leaves_only_its_result(spark, sf001):
    def tables():
        return {str(p.parent) for p in Path(output_base(spark)).rglob("_SUCCESS")}

    before = tables()
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.count() > 100 and len(tables() - before) == 1


def test_clashing_columns_come_back_and_empty_tables_pass(spark, tmp_path):
    item, texts = prose(28, 25), [prose(30 + i, 80) for i in range(12)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    names = ["row_number", "row", "given_id", "text_hash", "lang_pred", "left_text", "kept_text", "doc", "bucket", "score"]
    rows = [(i, t, "aa", "web", len(t), *(f"{n} {i}" for n in names)) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names)
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert sorted(map(tuple, stage(spark, docs, str(tmp_path)).collect())) == rows, stage
        assert stage(spark, docs.limit(0), str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    assert corpus_pipeline.packed_sequences(spark, docs, "").count() == len(rows)
