"""License notices in documents, by an exact set-similarity join of text blocks and templates.

Template words are ordered by how many documents hold them, rarest first. A block that holds at least a share t
of a template's n words must hold one of its first n - ceil(t n) + 1, so only documents with such a word
are cut into blocks, and only blocks with one are joined to the template. The number of a block's words (length
filter) and the places of the shared word in both orders (positional filter) then rule out most pairs before
the words themselves are compared.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_state_path
from .tables import constant_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    label: str
    words: str
    share: float = 0.8
    #: A phrase counts only where its words stand one after another; its places are reported.
    phrase: bool = False


PHRASES = (
    Template("cc-by", "cc by", 1.0, True),
    Template("gpl", "general public license", 1.0, True),
    Template("reserved", "all rights reserved", 1.0, True),
)
#: Opening words of common license notices.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", 0.9),
    Template("cc-by-nc", "licensed under cc by nc 4 0", 1.0),
    Template("cc-by-sa", "licensed under cc by sa 4 0", 1.0),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", 0.9),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, NO_WORD), "")


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES,
                  id_column: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """(id, n_words, phrases, labels, score) for every row of ``docs``.

    ``phrases`` has a (label, start) for each place where a phrase template stands, counted in words from 0; ``labels``
    has the sorted labels of all templates found; ``score`` is the largest share of a found template's words, 0 without one.
    A block is twice the longest template, and blocks overlap by half, so any stretch as long as a template
    lies in one. Words are ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+`` with A-Z lower-cased; a null text has none. Repeated
    rows and null ids are kept, and other columns play no part.
    """
    spark = docs.sparkSession
    folder = fresh_state_path(spark, "licenses")
    sets = {t: sorted(set(t.words.split())) for t in templates}
    vocabulary = sorted({w for words in sets.values() for w in words})
    # lower() differs from A-Z only in letters that no template has, and is much faster than translate()
    rough = words_of(F.lower(F.coalesce(F.col(text), F.lit(""))))
    held = docs.select(F.explode(F.array_intersect(rough, F.array(*map(F.lit, vocabulary)))).alias("word"))
    counts = {r.word: r["count"]
              for r in held.groupBy("word").count().collect()}  # a row for each template word
    order = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}

    need = {t: math.ceil(t.share * len(words) - 1e-9) for t, words in sets.items()}
    ranks = {t: sorted(order[w] for w in words) for t, words in sets.items()}
    leading = {t: r[:len(r) - need[t] + 1] for t, r in ranks.items()}
    rare = sorted({w for w, i in order.items() if any(i in x for x in leading.values())})
    half = max(len(t.words.split()) for t in templates)

    exact = words_of(F.translate(F.col(text), UPPER, LOWER))
    (docs.select(F.col(id_column).alias("id"), F.col(text), rough.alias("rough"),
                 F.monotonically_increasing_id().alias("row"))
     .select("row", "id", F.size("rough").cast("long").alias("n_words"),
             F.when(F.arrays_overlap("rough", F.array(*map(F.lit, rare))), exact).alias("words"))
     .write.parquet(folder))
    scanned = spark.read.parquet(folder)

    word_ranks = constant_table(spark, [{"word": w, "rank": i} for w, i in order.items()],
                                "word string, rank int")
    first = constant_table(
        spark, [{"template": number, "rank": i, "place": place, "size": len(ranks[t]), "need": need[t],
                 "ranks": ranks[t]}
                for number, t in enumerate(templates) for place, i in enumerate(leading[t])],
        "template int, rank int, place int, size int, need int, ranks array<int>")
    blocks = (scanned.where("words is not null").select("row", F.posexplode("words").alias("at", "word"))
              .join(word_ranks, "word")
              .select("row", "rank",
                      F.explode(F.array(F.floor(F.col("at") / half),
                                        F.floor(F.col("at") / half) - 1)).alias("block"))
              .where("block >= 0").groupBy("row", "block")
              .agg(F.array_sort(F.collect_set("rank")).alias("held")))
    pairs = (blocks.select("row", "held", F.posexplode("held").alias("held_place", "rank"))
             .join(first, "rank")
             .where("size(held) >= need")
             .where("1 + least(size - place - 1, size(held) - held_place - 1) + least(place, held_place) >= need")
             .select("row", "template", "size", "need",
                     F.size(F.array_intersect("held", "ranks")).alias("shared"))
             .where("shared >= need").groupBy("row", "template")
             .agg(F.max(F.col("shared") / F.col("size")).alias("share")))

    starts = F.lit(None).cast("array<int>")
    for number, t in enumerate(templates):
        if t.phrase:
            n, phrase = len(t.words.split()), ", ".join(f"'{w}'" for w in t.words.split())
            found = F.expr(f"transform(filter(sequence(1, greatest(size(words) - {n - 1}, 1)), i -> slice(words, i, {n}) = array({phrase})), i -> i - 1)")
            starts = F.when(F.col("template") == number, found).otherwise(starts)
    names = constant_table(spark, [{"template": i, "label": t.label, "phrase": t.phrase}
                                   for i, t in enumerate(templates)],
                           "template int, label string, phrase boolean")
    found = (pairs.join(names, "template").join(scanned.select("row", "words"), "row")
             .withColumn("starts", starts)
             .where("not phrase or size(starts) > 0").groupBy("row")
             .agg(F.flatten(F.collect_list(F.expr("transform(coalesce(starts, array()), s -> struct(label, cast(s as long) start))"))).alias("phrases"),
                  F.array_sort(F.collect_set("label")).alias("labels"), F.max("share").alias("score")))
    nothing = "array()"
    return (scanned.select("row", "id", "n_words").join(found, "row", "left")
            .select(F.col("id").alias(id_column), "n_words",
                    F.expr(f"coalesce(phrases, {nothing})").alias("phrases"),
                    F.expr(f"coalesce(labels, {nothing})").alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))
