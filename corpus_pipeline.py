"""From raw documents to training data: keep texts in a known language, once each, free of benchmark passages and personal
data, and encode them.

``run`` applies the stages to a folder's documents. Each stage's result is a table in the shared folder, so a stage that
fails can be run again from the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm import decontamination, language_id, personal_data, pieces, queries, simhash
from ratingflow.session import fresh_state_path


def _keep(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` with (semi) or without (anti) their id in ``ids``; its columns stay as they are."""
    return docs.join(ids.select(F.col("doc_id").alias("_listed")), F.col("doc_id") == F.col("_listed"),
                     f"left_{how}")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or of no known language, and set ``lang`` to the language found.

    If no document has a ``lang`` to learn from, all those with a letter stay as they are.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs.withColumn("_text", F.col("text")), model)
    return (found.where(F.col("lang_pred") != language_id.UNKNOWN)
            .withColumns({"text": F.col("_text"), "lang": F.col("lang_pred")})
            .select(docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id. Documents without an id stay."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    return _keep(docs, groups.where("doc_id <> component_id"), "anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontamination.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _keep(docs, found.select("doc_id").distinct(), "anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind in brackets in place of each span of personal data, and count the characters anew."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text")
                                                 .cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document, in place of its text."""
    return pieces.encode_texts(docs, queries.vocabulary_file())


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("PII", without_personal_data),
    ("SentencePiece encoding and decoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    folder = fresh_state_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
