"""Byte-level BPE encoding and decoding with a vocabulary of ranked byte strings.

A text is split into words by a pattern. In each word, the two neighbouring parts whose union has the lowest rank
are joined, again and again, beginning with single bytes. Spark does this once for every distinct word: a fold over
the word's array of parts, with the ranks as a literal table in the expression. The results become files of sorted
arrays in the shared folder. Tasks map them into memory and put the ids of whole texts together from them, so no text
is shuffled and no worker holds the words of the whole corpus.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Callable, Iterator
from hashlib import md5
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared_files import map_file, write_file
from .tables import map_column

#: Words, numbers, signs and white space, each with the space before it; English endings stand alone.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longer words, in bytes, are not folded: they are rare, and the fold's time grows with the square of their length.
FOLDED_BYTES = 64
#: Words whose ids a task keeps at hand.
KEPT_WORDS = 400_000
#: Characters of texts whose words are looked up together.
TOGETHER = 1 << 20
#: Lists that the literal table of ranks is dealt into; a prime.
SLOTS = 16_381


def join_parts(word: bytes, ranks: dict[bytes, int], below: float = float("inf")) -> list[bytes]:
    """The parts of ``word`` after all joins with a rank less than ``below``: the lowest first, then the leftmost."""
    size = len(word)
    ends, before, open_joins = [*range(1, size + 1)], [*range(-1, size)], []

    def offer(start: int) -> None:
        if start >= 0 and (middle := ends[start]) < size:
            rank = ranks.get(word[start:ends[middle]], below)
            if rank < below:
                heapq.heappush(open_joins, (rank, start, middle, ends[middle]))

    for start in range(size):
        offer(start)
    while open_joins:
        _, start, middle, end = heapq.heappop(open_joins)
        if ends[start] == middle and ends[middle] == end:  # both parts are still there
            ends[start], ends[middle] = end, -1
            if end < size:
                before[end] = start
            offer(start)
            offer(before[start])
    parts, start = [], 0
    while start < size:
        parts.append(word[start:ends[start]])
        start = ends[start]
    return parts


class Vocabulary:
    """The ranks of a ``.tiktoken`` file: lines of a byte string in base 64 and its rank, which is its id."""

    def __init__(self, file: str):
        with open(file, "rb") as lines:
            self.ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        if missing := [i for i in range(256) if bytes([i]) not in self.ranks]:
            raise ValueError(f"the vocabulary has no id for {len(missing)} of the 256 bytes")

    def joins(self) -> dict[tuple[int, int], int]:
        """The ids of each two parts that are joined, and the id of what they become."""
        found = {}
        for word, rank in self.ranks.items():
            if len(word) > 1:
                first, *rest = join_parts(word, self.ranks, rank)
                if len(rest) == 1:  # else no text leads to this id
                    found[self.ranks[first], self.ranks[rest[0]]] = rank
        return found


def _literal(value: list, kind: str) -> Column:
    """A constant of many values; the planner computes it once."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def folded_ids(word: Column, vocabulary: Vocabulary) -> Column:
    """The ids of a word that is not empty, as a fold of the ranked joins over its bytes."""
    slots: list[dict[int, int]] = [{} for _ in range(SLOTS)]
    for (a, b), rank in vocabulary.joins().items():
        key = (a << 32) + b
        slots[key % SLOTS][key] = rank
    ranks = _literal(slots, "array<map<string, int>>")
    single = _literal([vocabulary.ranks[bytes([i])] for i in range(256)], "array<int>")

    def join_lowest(parts: Column, _: Column) -> Column:
        def joined(found: Column) -> Column:
            lowest = F.array_min(found)
            at = F.array_position(found, lowest).cast("int")
            return F.when(lowest.isNull(), parts).otherwise(F.concat(
                F.slice(parts, 1, at - 1), F.array(lowest), F.slice(parts, at + 2, F.size(parts))))

        keys = F.zip_with(parts, F.slice(parts, 2, F.size(parts)), lambda a, b: F.shiftleft(a.cast("long"), 32) + b)
        return _with(F.transform(keys, lambda key: F.element_at(F.get(ranks, (key % SLOTS).cast("int")),
                                                                key.cast("string"))), joined)

    # in Latin-1 every byte is one character
    letters = F.split(F.decode(F.encode(word, "UTF-8"), "ISO-8859-1"), "")
    parts = F.transform(letters, lambda x: F.get(single, F.ascii(x)))
    return F.aggregate(F.array_repeat(F.lit(0), F.octet_length(word) - 1), parts, join_lowest)


def _bucket(key: bytes, buckets: int) -> int:
    return int.from_bytes(key[:4], "big") % buckets


def write_words(texts: DataFrame, vocabulary: Vocabulary, folder: str, pattern: str = SPLIT,
                text: str = "text") -> int:
    """Write the ids of every distinct word of ``texts`` under ``folder``; returns the number of buckets.

    A bucket is a file: its number of words, their sorted MD5 keys, where the ids of each end, and all ids. The
    session's number of shuffle partitions is the number of buckets.
    """
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # (?U): white space is that of Unicode
    words = texts.select(F.explode(F.regexp_extract_all(text, F.lit(f"(?U){pattern}"), F.lit(0))).alias("word"))
    words = words.where(F.octet_length("word").between(1, FOLDED_BYTES)).distinct()
    key = F.md5(F.encode("word", "UTF-8"))
    rows = words.select((F.conv(F.substring(key, 1, 8), 16, 10).cast("long") % buckets).cast("int").alias("bucket"),
                        F.unhex(key).alias("key"), folded_ids(F.col("word"), vocabulary).alias("ids"))

    def write(table: pa.Table) -> pa.Table:
        table = table.sort_by("key").combine_chunks()
        ids = table["ids"].combine_chunks()
        ends = np.cumsum(np.diff(ids.offsets.to_numpy()), dtype=np.uint64)
        write_file(f"{folder}/words-{table['bucket'][0].as_py()}", [
            np.uint64(len(table)).tobytes(), b"".join(table["key"].to_pylist()), ends,
            ids.flatten().to_numpy(zero_copy_only=False).astype(np.uint32)])
        return pa.table({"words": pa.array([len(table)], pa.int64())})

    rows.groupBy("bucket").applyInArrow(write, "words long").agg(F.sum("words")).collect()
    return buckets


class _KnownWords(dict):
    """The ids of words, as bytes of 32-bit numbers."""

    def __init__(self, folder: str, buckets: int, ranks: dict[bytes, int]):
        self.folder, self.buckets, self.ranks, self.files = folder, buckets, ranks, {}

    def _file(self, bucket: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if bucket not in self.files:
            data = map_file(f"{self.folder}/words-{bucket}")
            n = int(data[:8].view(np.uint64)[0])
            limits = 8 + 16 * n, 8 + 24 * n
            self.files[bucket] = (data[8:limits[0]].view("S16"), data[limits[0]:limits[1]].view(np.uint64),
                                  data[limits[1]:])
        return self.files[bucket]

    def add(self, words: set[str]) -> None:
        """Look up those words that are not known yet, file by file."""
        if len(self) > KEPT_WORDS:
            self.clear()
        wanted: dict[int, list[tuple[bytes, str]]] = {}
        for word in words:
            if word in self:
                continue
            data = word.encode()
            if len(data) > FOLDED_BYTES:
                self[word] = np.array([self.ranks[x] for x in join_parts(data, self.ranks)], np.uint32).tobytes()
            else:
                key = md5(data).digest()
                wanted.setdefault(_bucket(key, self.buckets), []).append((key, word))
        for bucket, pairs in wanted.items():
            keys, ends, ids = self._file(bucket)
            places = np.searchsorted(keys, np.array([key for key, _ in pairs], "S16"))
            for (_, word), at in zip(pairs, places.tolist()):
                self[word] = ids[4 * int(ends[at - 1]) if at else 0:4 * int(ends[at])].tobytes()


def _together(texts: list[str | None]) -> Iterator[list[str | None]]:
    """``texts`` in lists that each end with the text that brings it to ``TOGETHER`` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size >= TOGETHER:
            yield held
            held, size = [], 0
    yield held


def encode_texts(texts: DataFrame, vocabulary: Vocabulary, folder: str, pattern: str = SPLIT,
                 text: str = "text") -> DataFrame:
    """Every row of ``texts`` with its text replaced by its ``ids``, and those as ``packed_ids``.

    The latter are little-endian 32-bit numbers, one after the other, as training programs read them. ``folder`` is a
    new folder that all workers share. A null text has null ids, an empty one none. Repeated rows come back repeated.
    Other columns named like those added are replaced.
    """
    buckets, ranks = write_words(texts, vocabulary, folder, pattern, text), vocabulary.ranks
    known: list[_KnownWords] = []  # of the task that runs the code

    def encode(column: pa.Array) -> list[pa.Array]:
        if not known:
            known.append(_KnownWords(folder, buckets, ranks))
        find, ids = regex.compile(pattern).findall, []
        for texts in _together(column.to_pylist()):
            words = [find(value or "") for value in texts]
            known[0].add(set().union(*words))
            ids += [b"".join(map(known[0].__getitem__, x)) for x in words]
        limits = pa.array([*accumulate((len(x) // 4 for x in ids), initial=0)], pa.int32())
        values = pa.array(np.frombuffer(b"".join(ids), np.int32))
        packed = pa.array([x if known_text else None for x, known_text in zip(ids, column.is_valid().to_pylist())],
                          pa.binary())
        return [pa.ListArray.from_arrays(limits, values, mask=column.is_null()), packed]

    return map_column(texts, text, {"ids": "array<int>", "packed_ids": "binary"}, encode)


def decoded(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that ``ids`` stand for. Null ids give null; an id that the vocabulary lacks adds nothing."""
    pieces = [""] * (max(vocabulary.ranks.values()) + 1)
    for piece, rank in vocabulary.ranks.items():
        pieces[rank] = piece.hex()
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(_literal(pieces, "array<string>"), i)), ""))
