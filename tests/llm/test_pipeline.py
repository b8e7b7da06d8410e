# The address in this file is made up for the test.
import os

import pytest

import corpus_pipeline


def test_stages_drop_and_mend_documents(spark, documents, odd_rows, tmp_path):
    passage = " ".join(f"question{i}" for i in range(20))
    spark.createDataFrame([(0, passage)],
                          "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = "the house and the garden were near the sea"
    rows = [(10, clean, "en"), (11, clean, "en"), (12, "das haus und der garten waren an der see", "de"),
            (13, "and then " + passage, "en"),
            (14, "write to someone@example.com about the house", None), (15, "12345", "en"), *odd_rows]
    docs = documents(rows)
    columns = docs.columns
    for (_, stage), gone in zip(corpus_pipeline.STAGES[:4], ({1, 2, 3, 15}, {11}, {13}, set())):
        before = {r.doc_id for r in docs.collect()}
        stage(spark, docs,
              str(tmp_path)).write.parquet(path := str(tmp_path / f"docs-{len(before)}-{len(gone)}"))
        docs = spark.read.parquet(path)
        assert docs.columns == columns and before - {r.doc_id for r in docs.collect()} == gone
    (mended,) = docs.where("doc_id = 14").collect()
    assert (mended.text, mended.n_chars, mended.lang) == ("write to [EMAIL] about the house", 32, "en")


def test_without_labels_every_text_with_a_letter_stays(spark, documents, odd_rows):
    stage = corpus_pipeline.STAGES[0][1]
    kept = stage(spark, documents([(10, "the house"), (11, "12345"), *odd_rows]), "")
    assert sorted((r.doc_id or 0, r.lang) for r in kept.select("doc_id", "lang").collect()) == [
        (i, None) for i in (0, 4, 4, 5, 6, 7, 10)]
    assert stage(spark, documents([(1, "a")]).limit(0), "").count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_whole_run(spark, small_dir):
    found = corpus_pipeline.run(spark, small_dir)
    assert 0 < found.count() <= spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert found.where("not decodes or ids is null").count() == 0
