"""Benchmark decontamination by spaced seeds: shared passages are found although words were substituted.

A spaced seed hashes the words of a span at fixed places and ignores the others, so a changed word at an
ignored place does not hide a passage. Benchmark seeds also fill a bit table of fixed size, by
which corpus tasks drop nearly all of their own before the join. Around every joined hit, the two
texts are then laid side by side and their words compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_state_path
from .word_arrays import PUNCTUATION, mix, word_blocks

#: Places of a span that count, seven in each mask. Wherever four fifths of at least 11 words agree, they leave a seed intact.
MASKS = ("11110111", "11011111", "111111001", "11101001011", "11010001111", "10100110111", "11001010111")
#: Benchmark texts of fewer words count only word for word: one other word makes a short question another question.
EXACT_BELOW = 11
#: Bits of the table of benchmark seeds: 16 MB, whatever the benchmark's size. Each seed sets two.
TABLE_BITS = 27


def seeds(text: np.ndarray, words: np.ndarray,
          masks: tuple[str, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place of the first word, hash) of every span within one text, mask by mask."""
    for number, mask in enumerate(masks):
        n = len(words) - len(mask) + 1
        if n > 0:
            value = np.full(n, number + 1, dtype=np.uint64)
            for i in (i for i, c in enumerate(mask) if c == "1"):
                value = value * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
            whole = np.flatnonzero(text[:n] == text[len(mask) - 1:])
            yield whole, mix(value[whole])


def best_overlap(doc: np.ndarray, item: np.ndarray, shift: int, similarity: float) -> tuple[int, int, int]:
    """(start in the document, words, equal words) of the longest stretch that is similar enough.

    ``shift`` is the document's place of the benchmark text's first word. A stretch begins and ends with an equal word.
    """
    low = max(0, -shift)
    high = max(low, min(len(item), len(doc) - shift))
    equal = np.flatnonzero(item[low:high] == doc[low + shift:high + shift])
    if not len(equal):
        return 0, 0, 0
    # from the i-th to the j-th equal word: j - i + 1 >= similarity * (words between, inclusive)
    gain = np.arange(len(equal)) - similarity * equal
    lowest = np.minimum.accumulate(gain)
    first = np.searchsorted(-lowest, -(gain + 1 - similarity + 1e-9))
    length = equal - equal[first] + 1
    last = int(length.argmax())
    return int(equal[first[last]]) + low + shift, int(length[last]), int(last - first[last] + 1)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text",
                 item_column: str = "item_id", item_text: str = "text", min_words: int = 13,
                 similarity: float = 0.8, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """(id, item, start_word, n_words, n_equal): the benchmark passages that documents hold.

    A passage counts if ``min_words`` words in a row, or a whole benchmark text of fewer, agree in at least
    ``similarity`` of their places; a benchmark text of 8 to 10 words must agree in all. Words are runs of letters and
    digits, A-Z lower-cased. A benchmark text shorter than every mask is too common to count. There is one row for each document and benchmark text,
    for their longest overlap, ties to the earliest. Rows with a null id or text, and other columns, play no part.
    """
    spark = docs.sparkSession
    folder = fresh_state_path(spark, "decontamination")

    def item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1), PUNCTUATION):
                first = np.searchsorted(block.text, np.arange(block.last - block.first))
                for at, value in seeds(block.text, block.hashes, masks):
                    of = block.text[at]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(value.view(np.int64)), batch.column(0).take(pa.array(of + block.first)),
                         pa.array((at - first[of]).astype(np.int32))], ["seed", "item", "item_at"])

    def item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1), PUNCTUATION):
                limits = np.searchsorted(block.text, np.arange(block.last - block.first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.first:block.last],
                     pa.ListArray.from_arrays(pa.array(limits), pa.array(block.hashes.view(np.int64)))],
                                                 ["item", "item_words"])

    items = benchmark.select(F.col(item_column).alias("item"),
                             F.col(item_text).alias("item_text")).where("item is not null")
    items.mapInArrow(item_seeds, "seed long, item long, item_at int").write.parquet(f"{folder}/seeds")
    item_table = spark.read.parquet(f"{folder}/seeds")

    # 64 bits to a row: the driver gets 2 ** (TABLE_BITS - 6) rows at most
    both = F.array(F.shiftrightunsigned("seed", 64 - TABLE_BITS),
                   F.col("seed").bitwiseAND((1 << TABLE_BITS) - 1))
    filled = (item_table.select(F.explode(both).alias("place"))
              .selectExpr("cast(place >> 6 as int) row", "shiftleft(1L, cast(place & 63 as int)) bits")
              .groupBy("row").agg(F.bit_or("bits").alias("bits"))).toPandas()
    table = np.zeros(1 << (TABLE_BITS - 6), dtype=np.uint64)
    table[filled["row"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64).view(np.uint64)
    shared = spark.sparkContext.broadcast(table)

    def doc_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for block in word_blocks(batch.column(1), PUNCTUATION):
                places, values = [], []
                for at, value in seeds(block.text, block.hashes, masks):
                    for place in (lambda v: v >> np.uint64(64 - TABLE_BITS),
                                  lambda v: v & np.uint64((1 << TABLE_BITS) - 1)):
                        bit = place(value)
                        hit = (table[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
                        at, value = at[hit], value[hit]
                    places.append(at)
                    values.append(value)
                if not places or not sum(map(len, places)):
                    continue
                places, values = np.concatenate(places), np.concatenate(values)
                order = np.argsort(places, kind="stable")
                places, values = places[order], values[order]
                of = block.text[places]
                held = np.unique(of)
                limits = np.searchsorted(block.text, np.arange(block.last - block.first + 1))
                cuts = np.searchsorted(of, held)
                yield pa.RecordBatch.from_pydict({
                    "doc": batch.column(0).take(pa.array(held + block.first)),
                    "seeds": pa.array(np.split(values.view(np.int64), cuts[1:]), pa.list_(pa.int64())),
                    "places": pa.array(np.split((places - limits[of]).astype(np.int32), cuts[1:]),
                                       pa.list_(pa.int32())),
                    "words": pa.array([block.hashes[limits[d]:limits[d + 1]].view(np.int64) for d in held],
                                      pa.list_(pa.int64()))})

    # nearly only documents that share a seed are left; their word hashes are kept for the comparison
    (docs.select(F.col(id_column).alias("doc"), F.col(text).alias("text"))
     .where("doc is not null and text is not null")
     .mapInArrow(doc_hits, "doc long, seeds array<long>, places array<int>, words array<long>")
     .write.parquet(f"{folder}/hits"))
    hits = spark.read.parquet(f"{folder}/hits").withColumn("row", F.xxhash64("doc", "words"))
    pairs = (hits.select("row", F.explode(F.arrays_zip("seeds", "places")).alias("hit"))
             .select("row", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place"))
             .join(item_table, "seed")
             .select("row", "item", (F.col("place") - F.col("item_at")).alias("shift"))
             # one row for all alignments of two texts, so the words of a long document go on once
             .groupBy("row", "item").agg(F.collect_set("shift").alias("shifts")))
    texts = items.mapInArrow(item_words, "item long, item_words array<long>").dropDuplicates()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for words, item, shifts in zip(batch["words"], batch["item_words"], batch["shifts"]):
                # of overlaps of one length, a whole short text comes first, then the earliest
                best = max((n, len(item) == equal < EXACT_BELOW, -start, equal) for start, n, equal in
                           (best_overlap(words, item, shift, similarity) for shift in shifts))
                found.append((-best[2], best[0], best[3]))
            start, words, equal = np.array(found, dtype=np.int64).reshape(-1, 3).T
            size = batch["item_words"].map(len)
            enough = (words >= np.minimum(min_words, size)) & ((size >= EXACT_BELOW) | (equal == size))
            yield pd.DataFrame({"doc": batch["doc"], "item": batch["item"], "start_word": start,
                                "n_words": words, "n_equal": equal})[enough]

    longest = F.struct(F.col("n_words"), (-F.col("start_word")).alias("start"), F.col("n_equal"))
    return (pairs.join(texts, "item").join(hits.select("row", "doc", "words").dropDuplicates(["row"]), "row")
            .select("doc", "item", "shifts", "words", "item_words")
            .mapInPandas(compare, "doc long, item long, start_word long, n_words long, n_equal long")
            .groupBy("doc", "item").agg(F.max(longest).alias("best"))
            .select(F.col("doc").alias(id_column), F.col("item").alias(item_column),
                    (-F.col("best.start")).alias("start_word"), "best.n_words", "best.n_equal"))
