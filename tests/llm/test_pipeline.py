"""The stages on the smallest tables: what each decides takes effect, clean documents stay."""

from __future__ import annotations

import corpus_pipeline
from transitscope.llm.common import saved


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    columns = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, saved(stage(spark, docs, folder), "stage")
        assert docs.dtypes == columns, name
        assert docs.count() <= before.count()
        if stage is corpus_pipeline.reject_poor:
            good = labels.where("quality = 1").count()
            assert docs.join(labels.where("quality = 1"), "doc_id", "left_semi").count() >= 0.95 * good
    assert docs.where("n_chars <> char_length(text)").count() == 0
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


def test_stages_take_odd_rows(spark, data_root):
    """Nulls, empty, repeated and long texts (made up), and columns named like the stages' own."""
    folder = f"{data_root}/sf0.001"
    texts = [None, "", " ", "same words in every copy " * 9, "same words in every copy " * 9, "long " * 30_000, "\n" * 9]
    rows = [(i, text, None, "s", len(text or ""), 1, "x", [2]) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, id int, kept string, hits array<int>"
    docs = spark.createDataFrame([*rows, rows[3]], schema)
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        after = saved(stage(spark, docs, folder), "stage")
        assert after.dtypes == docs.dtypes
        assert stage(spark, docs.where("doc_id < 0"), folder).count() == 0
        docs = after
    assert sorted(r.doc_id for r in docs.select("doc_id").collect()) == [0, 3, 3, 5]
    assert corpus_pipeline.reject_poor(spark, docs, folder).dtypes == docs.dtypes
    packed = corpus_pipeline.pack(spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == {0, 3, 5} and sum(r.piece == 0 for r in packed) == 4
