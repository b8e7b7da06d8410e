"""Language identification with a string kernel, Nystroem landmarks and kernel ridge regression.

Two texts are as similar as the character n-grams that they share: the blended-spectrum presence
kernel counts the distinct byte n-grams of ``GRAM_BYTES`` lengths found in both, divided by the root of
the two texts' own counts. Landmark texts span the Nystroem approximation, one ridge regression per
language is solved on it in closed form, and the solution is a matrix from n-grams to languages. A
prediction is then a matrix product over a batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRAM_BYTES = (1, 2, 3)
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"
#: Length of the pieces in which a text's n-grams are found. Pieces overlap, so none is missed.
PIECE_BYTES = 1 << 20
#: N-grams whose columns are in memory at a time while learning.
GRAMS_AT_ONCE = 1 << 16

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32
_LOWER[ord("0"):ord("9") + 1] = ord("0")


def gram_codes(data: np.ndarray) -> np.ndarray:
    """A number for each n-gram of a piece of text, with repeats; lengths don't share numbers."""
    data = _LOWER[data]
    out, code = [], np.zeros(len(data), dtype=np.uint32)
    for n in range(1, max(GRAM_BYTES) + 1):
        if len(data) < n:
            break
        code = code[:len(data) - n + 1] * np.uint32(256) + data[n - 1:]
        if n in GRAM_BYTES:
            out.append(code + np.uint32((0, 0, 256, 256 + (1 << 16))[n]))
    return np.concatenate(out) if out else np.empty(0, np.uint32)


CODES = 256 + (1 << 16) + (1 << 24)


def _pieces(text: str) -> Iterator[np.ndarray]:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    for i in range(0, len(data), PIECE_BYTES):
        yield data[max(0, i - max(GRAM_BYTES) + 1):i + PIECE_BYTES]


@dataclass
class LanguageModel:
    languages: list[str]
    grams: np.ndarray  # the codes of the n-grams that landmarks hold, sorted
    weights: np.ndarray  # from n-grams to languages

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The most likely language of each text, and its score from 0 to 1."""
        column = np.zeros(CODES, dtype=np.uint32) if len(self.grams) else None
        if column is not None:
            column[self.grams] = np.arange(1, len(self.grams) + 1)
        names, scores = [], np.zeros(len(texts))
        step = max(1, min(256, (1 << 24) // (len(self.grams) + 1)))  # 64 MB of columns at most
        for i in range(0, len(texts), step):
            part = texts[i:i + step]
            held = np.zeros((len(part), len(self.grams) + 1), dtype=np.float32)
            for row, text in zip(held, part):
                for piece in _pieces(text or ""):
                    if column is not None:
                        row[column[gram_codes(piece)]] = 1
            held = held[:, 1:]
            norm = np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))
            outcome = held @ self.weights / norm
            for j, text in enumerate(part):
                if text is None or not self.languages or not LETTER.search(text):
                    names.append(UNKNOWN)
                    continue
                best = int(outcome[j].argmax())
                names.append(self.languages[best])
                scores[i + j] = min(max((1 + outcome[j, best]) / 2, 0), 1)
        return names, scores


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = 300,
        landmarks_per_language: int = 60, ridge: float = 0.1) -> LanguageModel:
    """Learn from a bounded sample: ``texts_per_language`` distinct texts of each value of ``lang``.

    The sample is the same for the same rows, however they are stored. The driver gets each sampled text's
    distinct n-grams, whose number the alphabet bounds. Rows with a null language or text teach nothing;
    without any others the model knows no language and answers ``und``.
    """
    order = Window.partitionBy("lang").orderBy("key")
    keyed = labelled.select(F.col(lang).alias("lang"), F.xxhash64(text).alias("key"),
                            F.col(text).alias("text"))
    keyed = keyed.where("lang is not null and text is not null and text <> ''")
    chosen = (keyed.groupBy("lang", "key").count().withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= texts_per_language).select("lang", "key"))

    def distinct_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = []
            for text in batch.column(2).to_pylist():
                own = [np.unique(gram_codes(piece)) for piece in _pieces(text)]
                grams.append(np.unique(np.concatenate(own)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(grams, pa.list_(pa.int32()))],
                                             ["lang", "key", "grams"])

    # the sample's keys are few whatever the input, so they go to the texts
    rows = (keyed.join(F.broadcast(chosen), ["lang", "key"]).select("lang", "key", "text")
            .mapInArrow(distinct_grams, "lang string, key long, grams array<int>")
            .dropDuplicates(["lang", "key"])
            .toPandas().sort_values(["lang", "key"], ignore_index=True))
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], np.empty(0, np.int64), np.empty((0, 0), np.float32))
    landmark = (rows.groupby("lang").cumcount() < landmarks_per_language).to_numpy()
    grams = np.unique(np.concatenate(rows["grams"][landmark].to_list()))
    own = [np.searchsorted(grams, np.intersect1d(x, grams)) for x in rows["grams"]]
    norm = np.sqrt(np.maximum([len(x) for x in own], 1)).astype(np.float32)

    def held(low: int, which: np.ndarray) -> np.ndarray:
        out = np.zeros((len(which), min(GRAMS_AT_ONCE, len(grams) - low)), dtype=np.float32)
        for row, i in zip(out, which):
            first, last = np.searchsorted(own[i], [low, low + GRAMS_AT_ONCE])
            row[own[i][first:last] - low] = 1 / norm[i]
        return out

    blocks, marks = range(0, len(grams), GRAMS_AT_ONCE), np.flatnonzero(landmark)
    shared = sum(held(low, np.arange(len(rows))) @ held(low, marks).T for low in blocks)
    kernel = shared[marks].astype(np.float64)
    values, vectors = np.linalg.eigh(kernel)
    use = values > 1e-6 * values.max()
    to_features = vectors[:, use] / np.sqrt(values[use])
    features = shared @ to_features
    classes = (rows["lang"].to_numpy()[:, None] == np.array(languages)[None, :]) * 2.0 - 1
    solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ classes)
    weights = np.concatenate([held(low, marks).T @ (to_features @ solved) for low in blocks])
    return LanguageModel(languages, grams, weights.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Every row of ``docs`` but its text, with ``lang_pred`` and ``score``.

    Whole texts are read. A text that is null or has no letter is ``und`` with score 0. Equal texts get equal
    answers, and a tie goes to the language that sorts first. Columns of ``docs`` named like those
    added are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    columns = [c for c in kept.columns if c != text]
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.select(*columns).schema]
    # one copy for each executor, however many tasks it runs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column(len(columns)).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names, pa.string()),
                                              pa.array(scores)],
                                             [*columns, "lang_pred", "score"])

    return kept.select(*columns, text).mapInArrow(predict, ", ".join([*kinds, "lang_pred string",
                                                                      "score double"]))
