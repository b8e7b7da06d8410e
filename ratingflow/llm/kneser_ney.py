"""Interpolated modified Kneser-Ney bigram model: counted in Spark, memory-mapped by the scoring tasks.

Training keeps each task's distinct word pairs as sorted arrays and shuffles only those, dealt into
buckets by the hash of the first word. A bucket becomes one file of sorted hash arrays in the shared
folder. Scoring tasks map the files and look up whole arrays of words by binary search, so a worker's
memory holds the pages that it touches and never the model.

A text is its words ``[^\\x20\\x09-\\x0D]+`` with A-Z lower-cased, then one end token. The first word
follows a start token, which is never predicted. A null text is an empty one: just the end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared_files import map_file, write_file
from .word_arrays import mix, word_blocks

START, END = np.uint64(1), np.uint64(2)
#: Tokens whose pairs a training task holds before it hands them on, about 100 bytes each.
CHUNK_TOKENS = 1_500_000

PART = "bucket int, data binary, pairs_1 long, pairs_2 long, pairs_3 long, pairs_4 long"
TOTALS = ("tokens long, words long, pairs long, followed_1 long, followed_2 long, followed_3 long, followed_4 long, "
          "pairs_1 long, pairs_2 long, pairs_3 long, pairs_4 long")


def discounts(n: list[int]) -> np.ndarray:
    """The discounts for counts 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4.

    Where a text collection is too small to have all four, half of each count's step is discounted.
    """
    if min(n) == 0:
        return np.array([0, 0.5, 1.0, 1.5])
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0] + [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.0), i) for i in (1, 2, 3)])


def token_pairs(text: np.ndarray, hashes: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray,
                                                                           np.ndarray]:
    """Of every token of a block, end tokens included: the token before, the token, the text's number."""
    sizes = np.bincount(text, minlength=texts) + 1
    ends = np.cumsum(sizes) - 1
    tokens = np.full(int(sizes.sum()), END, dtype=np.uint64)
    tokens[np.arange(len(hashes)) + text] = hashes
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[ends - sizes + 1] = START
    return before, tokens, np.repeat(np.arange(texts), sizes)


def pair_key(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0xD6E8FEB86659FD93) + token)


def _summed(keys: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct keys, sorted by the first, then the second; and the sum of their counts."""
    order = np.lexsort(keys[::-1])
    for i, key in enumerate(keys):
        keys[i] = key[order]  # in place: the unsorted arrays are large
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    heads = np.flatnonzero(new)
    return [k[heads] for k in keys], np.add.reduceat(counts[order], heads) if len(heads) else counts


def _bucket_limits(sorted_hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each of so many equal ranges of hashes begins; the last limit is the end."""
    limits = np.array([(i << 64) // buckets for i in range(1, buckets)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(sorted_hashes, limits), [len(sorted_hashes)]])


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    limits = np.array([(i << 64) // buckets for i in range(1, buckets)], dtype=np.uint64)
    return np.searchsorted(limits, hashes, "right")


def _pack(*arrays: np.ndarray) -> bytes:
    return np.uint64(len(arrays[0])).tobytes() + b"".join(a.tobytes() for a in arrays)


def _unpack(data, *kinds) -> list[np.ndarray]:
    n, at, out = int(np.frombuffer(data[:8], np.uint64)[0]), 8, []
    for kind in kinds:
        out.append(np.frombuffer(data, kind, n, at))
        at += n * np.dtype(kind).itemsize
    return out


def _joined(blobs: pa.ChunkedArray, *kinds) -> list[np.ndarray]:
    parts = [_unpack(x.as_buffer(), *kinds) for x in blobs]
    return [np.concatenate(x) for x in zip(*parts)]


def _part_batches(parts: list[tuple]) -> pa.RecordBatch:
    names = ["bucket", "data", "pairs_1", "pairs_2", "pairs_3", "pairs_4"]
    kinds = [pa.int32(), pa.binary(), *[pa.int64()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*parts), kinds)], names)


@dataclass
class BigramModel:
    """Where the model's files are, and the few totals that every probability needs."""

    folder: str
    buckets: int
    tokens: int  # in training
    words: int  # distinct tokens in training
    pairs: int  # distinct pairs in training
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_rest: float  # share of the word distribution that its discounts free
    _files: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_files": {}}

    def _file(self, kind: str, bucket: int) -> np.ndarray | None:
        if (kind, bucket) not in self._files:
            try:
                self._files[kind, bucket] = map_file(f"{self.folder}/{kind}-{bucket}")
            except FileNotFoundError:  # no training token has a hash in this range
                self._files[kind, bucket] = None
        return self._files[kind, bucket]

    def _look_up(self, out: list[np.ndarray], keys: np.ndarray, stored: np.ndarray, values: list[np.ndarray],
                 where: np.ndarray) -> None:
        order = np.argsort(keys)
        at = np.minimum(np.searchsorted(stored, keys[order]), len(stored) - 1)
        hit = stored[at] == keys[order]
        for target, column in zip(out, values):
            target[where[order[hit]]] = column[at[hit]]

    def _by_bucket(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        bucket = _bucket_of(hashes, self.buckets)
        order = np.argsort(bucket, kind="stable")
        limits = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        for b in np.flatnonzero(np.diff(limits)):
            yield int(b), order[limits[b]:limits[b + 1]]

    def probabilities(self, before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each token after the one before it: its probability, and its count in training."""
        distinct, back = np.unique(tokens, return_inverse=True)
        count, followed = np.zeros(len(distinct)), np.zeros(len(distinct), dtype=np.int64)
        for b, rows in self._by_bucket(distinct):
            if (data := self._file("words", b)) is not None:
                stored, *values = _unpack(data, np.uint64, np.uint64, np.uint32)
                self._look_up([count, followed], distinct[rows], stored, values, rows)
        shares = np.maximum(followed - self.word_discounts[np.minimum(followed, 3)], 0) / max(self.pairs, 1)
        p = (shares + self.word_rest / (self.words + 1))[back]
        pair = np.zeros(len(tokens), dtype=np.int64)
        total, ones, twos, more = (np.zeros(len(tokens)) for _ in range(4))
        for b, rows in self._by_bucket(before):
            if (data := self._file("pairs", b)) is None:
                continue
            width, data = int(np.frombuffer(data[:8], np.uint64)[0]), data[8:]
            stored, counts = _unpack(data, np.uint64, f"u{width}")
            self._look_up([pair], pair_key(before[rows], tokens[rows]), stored, [counts], rows)
            stored, *values = _unpack(data[8 + (8 + width) * len(stored):], np.uint64, np.uint64, *[np.uint32] * 3)
            self._look_up([total, ones, twos, more], before[rows], stored, values, rows)
        seen = total > 0
        d = self.pair_discounts
        rest = (d[1] * ones + d[2] * twos + d[3] * more)[seen] / total[seen]
        p[seen] = np.maximum(pair[seen] - d[np.minimum(pair[seen], 3)], 0) / total[seen] + rest * p[seen]
        return p, count[back]


def train(texts: DataFrame, folder: str, text: str = "text") -> BigramModel:
    """Count every text of ``texts`` and write the model under ``folder``, a new folder that all workers share.

    The session's number of shuffle partitions is the number of files, so a bucket shrinks where the
    cluster is set up for more data. A word that follows or leads a third of all tokens still adds no
    more rows to its bucket than it has distinct neighbours in each task.
    """
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def hand_on() -> pa.RecordBatch:
            keys = [np.concatenate(x) for x in zip(*held)]
            held.clear()
            (before, token), counts = _summed(keys, np.ones(len(keys[0]), dtype=np.uint32))
            limits = _bucket_limits(before, buckets)
            return _part_batches([(b, _pack(before[i:j], token[i:j], counts[i:j].astype(np.uint32)), 0, 0, 0,
                                   0)
                                  for b, (i, j) in enumerate(zip(limits, limits[1:])) if i < j])

        for batch in batches:
            for block in word_blocks(batch.column(0)):
                before, tokens, _ = token_pairs(block.text, block.hashes, block.last - block.first)
                held.append((before, tokens))
                if sum(len(x) for x, _ in held) >= CHUNK_TOKENS:
                    yield hand_on()
        if held:
            yield hand_on()

    def write_pairs(table: pa.Table) -> pa.Table:
        *keys, counts = _joined(table["data"], np.uint64, np.uint64, np.uint32)
        (before, token), counts = _summed(keys, counts.astype(np.uint64))
        heads = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        key = pair_key(before, token)
        order = np.argsort(key)
        kinds = [np.add.reduceat(test.astype(np.uint32), heads)
                 for test in (counts == 1, counts == 2, counts > 2)]
        width = np.dtype(np.uint32 if counts.max() < 2**32 else np.uint64)
        write_file(f"{folder}/pairs-{table['bucket'][0].as_py()}", [
            np.uint64(width.itemsize).tobytes(), _pack(key[order], counts[order].astype(width)),
            _pack(before[heads], np.add.reduceat(counts, heads), *[x.astype(np.uint32) for x in kinds])])
        order = np.argsort(token)
        token, counts = token[order], counts[order]
        heads = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
        sums, followed = np.add.reduceat(counts, heads), np.diff(np.append(heads, len(token)))
        token = token[heads]
        limits = _bucket_limits(token, buckets)
        first = [int((counts == i).sum()) for i in (1, 2, 3, 4)]
        parts = [(b, _pack(token[i:j], sums[i:j], followed[i:j].astype(np.uint32)), 0, 0, 0, 0)
                 for b, (i, j) in enumerate(zip(limits, limits[1:])) if i < j]
        return pa.Table.from_batches([_part_batches([(*parts[0][:2], *first), *parts[1:]])])

    def write_words(table: pa.Table) -> pa.Table:
        token, sums, followed = _joined(table["data"], np.uint64, np.uint64, np.uint32)
        order = np.argsort(token)
        token, sums, followed = token[order], sums[order], followed[order].astype(np.int64)
        heads = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
        sums, followed = np.add.reduceat(sums, heads), np.add.reduceat(followed, heads)
        write_file(f"{folder}/words-{table['bucket'][0].as_py()}",
                   [_pack(token[heads], sums, followed.astype(np.uint32))])
        row = {"tokens": int(sums.sum()), "words": len(heads), "pairs": int(followed.sum())}
        row |= {f"followed_{i}": int((followed == i).sum()) for i in (1, 2, 3, 4)}
        row |= {f"pairs_{i}": sum(table[f"pairs_{i}"].to_pylist()) for i in (1, 2, 3, 4)}
        return pa.Table.from_pylist([row])

    parts = texts.select(F.col(text)).mapInArrow(count_pairs, PART)
    parts = parts.groupBy("bucket").applyInArrow(write_pairs, PART)
    found = parts.groupBy("bucket").applyInArrow(write_words, TOTALS)
    totals = found.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in found.columns]).first().asDict()
    followed = [totals[f"followed_{i}"] for i in (1, 2, 3, 4)]
    d = discounts(followed)
    freed = d[1] * followed[0] + d[2] * followed[1] + d[3] * (totals["words"] - followed[0] - followed[1])
    return BigramModel(folder, buckets, totals["tokens"], totals["words"], totals["pairs"],
                       discounts([totals[f"pairs_{i}"] for i in (1, 2, 3, 4)]), d,
                       freed / totals["pairs"] if totals["pairs"] else 1.0)


def score_texts(texts: DataFrame, model: BigramModel, text: str = "text") -> DataFrame:
    """Every row of ``texts`` but its text, with the log10 probability of the whole text.

    Adds n_tokens (end token included), n_known (tokens seen in training), base_score (each token by its
    own count, plus one), score (the model) and perplexity. A row with a null or empty text scores its
    end token. Rows are scored one by one, so repeated rows and ids come back repeated. A column of
    ``texts`` under one of the added names is replaced.
    """
    added = ["n_tokens", "n_known", "base_score", "score", "perplexity"]
    kept = texts.drop(*added)
    columns = [c for c in kept.columns if c != text]
    kinds = ["long", "long", "double", "double", "double"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.select(*columns).schema]
                       + [f"{n} {k}" for n, k in zip(added, kinds)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = model.tokens + model.words + 1
        for batch in batches:
            out = []
            for block in word_blocks(batch.column(len(columns))):
                texts_here = block.last - block.first
                before, tokens, of = token_pairs(block.text, block.hashes, texts_here)
                p, count = model.probabilities(before, tokens)
                add = lambda x: np.bincount(of, x, minlength=texts_here)
                n, total = np.bincount(of, minlength=texts_here), add(np.log10(p))
                out.append(pd.DataFrame({
                    "n_tokens": n, "n_known": add(count > 0).astype(np.int64),
                    "base_score": add(np.log10((count + 1) / base)), "score": total,
                                         "perplexity": 10 ** (-total / n)}))
            if out:
                new = pa.RecordBatch.from_pandas(pd.concat(out), preserve_index=False)
                yield pa.RecordBatch.from_arrays(batch.columns[:-1] + new.columns, columns + added)

    return kept.select(*columns, text).mapInArrow(score, schema)
