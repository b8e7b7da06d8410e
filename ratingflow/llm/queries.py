"""The corpus jobs over a folder of tables, each with the settings that it runs with in production."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_state_path
from . import (
    byte_pairs, centroids, decontamination, kneser_ney, language_id, license_scan, personal_data, pieces, simhash, top_k, url_rules,
)
from .tables import constant_table

#: Which hosts and paths are wanted: the most specific rule decides.
SITE_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
              "net/fr/": "block"}


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _fold(column: str, folds: int) -> Column:
    return F.crc32(F.col(column).cast("string")) % folds


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a bigram model finds every document. It learns from six sevenths of them."""
    docs = _read(spark, data_dir, "documents")
    held_out = F.coalesce(_fold("doc_id", 7) == 2, F.lit(False))
    model = kneser_ney.train(docs.where(~held_out), fresh_state_path(spark, "bigrams"))
    scored = kneser_ney.score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score", "perplexity")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document. A third of the labels is held out to measure accuracy."""
    docs = _read(spark, data_dir, "documents")
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document: where the common phrases stand, and all notices found."""
    found = license_scan.scan_licenses(_read(spark, data_dir, "documents"))
    starts = F.col("phrases.start")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
                        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",")
                        .alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is wanted, by the site rules and then by those for pages without text."""
    site = [url_rules.UrlRule(f"||{name}", verdict, level=1) for name, verdict in SITE_RULES.items()]
    judged = url_rules.judge_urls(_read(spark, data_dir, "pages"), [*site, *url_rules.PAGE_RULES])
    name = F.substring("pattern", 3, 10_000)
    return judged.select("page_id", "host", "path", F.when(name.isin(list(SITE_RULES)), name).alias("rule"),
                         "verdict", "pattern")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, and where."""
    return decontamination.contaminated(_read(spark, data_dir, "documents"),
                                        _read(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return top_k.nearest(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the certain kinds, and all spans as ``kind:start:end``."""
    found = personal_data.find_personal_data(_read(spark, data_dir, "documents"))
    names = [k.name for k in personal_data.KINDS if k.certain]
    base = F.filter("spans", lambda s: s.certain)
    count = lambda name: F.size(F.filter(base, lambda s: s.kind == name)).cast("long").alias(f"n_{name}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start,
                                                                                 s.end)), ",")
    return found.select(
        "doc_id", *map(count, names),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = simhash.near_duplicates(_read(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def encode_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they give its text again."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode_texts(docs, model_file or vocabulary_file())


def encode_byte_pairs(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Byte-pair ids of every document, and the bytes that they decode to, as checksums."""
    vocabulary = byte_pairs.Vocabulary(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = _read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ids = F.col("ids")
    return byte_pairs.encode_texts(docs, vocabulary, fresh_state_path(spark, "byte-pairs")).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decoded(ids, vocabulary), 256).alias("decoded_sha256"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector, with how far the vectors of each cluster lie from its centroid."""
    first = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    found, middles = centroids.cluster_vectors(_read(spark, data_dir, "embeddings"), first)
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # a row for each of the 16 clusters
    rows = [{"cluster": number, "cluster_inertia": inertia.get(number, 0), "inertia": sum(inertia.values()),
             "centroid_sha256": sha256(",".join(map(str, middle)).encode()).hexdigest()}
            for number, middle in enumerate(middles)]
    about = constant_table(spark, rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(about, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                                               "centroid_sha256")
