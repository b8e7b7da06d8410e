import numpy as np
from pyspark.sql import functions as F

from ratingflow.llm.language_id import fit, gram_codes, identify

LINES = {"en": ["the quick dog and the lazy cat were here", "this is what they said about the house",
                "where there is a will there is a way"],
         "de": ["der schnelle hund und die faule katze waren hier", "das ist was sie über das haus sagten",
                "wo ein wille ist ist auch ein weg"]}


def test_accuracy_on_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    model = fit(docs.where("doc_id % 3 <> 1"))
    found = identify(docs.where("doc_id % 3 = 1 and lang is not null"), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    assert found.where("score < 0 or score > 1").count() == 0


def test_odd_rows(documents, odd_rows):
    model = fit(documents([(i, t, lang) for lang, texts in LINES.items()
                           for i, t in enumerate(texts)] + [(9, None, "en"), (9, "who knows", None)]))
    rows = [*odd_rows, (10, "1234 ... 5678"), (11, "und die katze"), (12, "and the dog")]
    got = {r.doc_id: r for r in identify(documents(rows).withColumn("score", F.lit("x")), model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 10, 11, 12)] == ["und"] * 4 + ["de", "en"]
    assert got[1].score == 0 and got[7].lang_pred in ("de", "en")


def test_all_ngrams_of_the_landmarks_are_kept(documents):
    # a made-up language of random signs, which has far more n-grams than a real one
    signs = list("abcdefghijklmnopqrstuvwxyz.,;:!?()[]{}<>@#$%&*+=/~^_|-")
    text = "".join(np.random.default_rng(1).choice(signs, 200_000))
    model = fit(documents([(1, text, "xx"), *[(2, line, "en") for line in LINES["en"]]]))
    codes = [gram_codes(np.frombuffer(t.encode(), np.uint8)) for t in (text, *LINES["en"])]
    assert len(model.grams) > 1 << 16 and np.array_equal(model.grams, np.unique(np.concatenate(codes)))
    assert model.predict([text, LINES["en"][0]])[0] == ["xx", "en"]


def test_without_labels_nothing_is_known(documents, odd_rows):
    model = fit(documents([(1, "text without a label")]))
    assert {r.lang_pred for r in identify(documents(odd_rows), model).collect()} == {"und"}
    assert identify(documents([]), model).count() == 0
