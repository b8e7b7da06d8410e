"""SimHash near-duplicates: 64-bit fingerprints, exact pairs by vantage-point trees, then groups.

A vantage-point tree splits fingerprints by their Hamming distance to a pivot. By the triangle
inequality, a fingerprint within ``max_bits`` of another lies on the same side of a split, or both lie
within ``max_bits`` of its boundary. The top of one tree deals the distinct fingerprints into shards;
those near a boundary also visit the shards beyond it. Each shard's task goes on splitting, compares what
is left, and returns one link for each fingerprint that it joins to a group, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_state_path
from .components import connected_components

SEED = 42
#: Fingerprints per shard that the tree aims at, and those of a shard that are compared without a further split.
SHARD_ROWS, LEAF_ROWS = 1 << 15, 1 << 10
#: Fingerprints that the tree's pivots and medians are taken from, at most. Any pivots give exact results.
SAMPLE_ROWS = 1 << 18


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority bits of the XXH64 hashes of all word shingles, repeats included; 0 without a word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED)
                       for i, j in zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())],
                      dtype=">u8")
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8),
                               axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str, text: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint) of every row; the fingerprint is the unsigned value's bits as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)],
                              dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             ["id", "fingerprint"])

    return docs.select(F.col(id_column).cast("long"),
                       F.col(text)).mapInArrow(hashed, "id long, fingerprint long")


def distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def grow_tree(sample: np.ndarray, leaves: int) -> list[tuple[np.uint64, int, int, int]]:
    """Nodes (pivot, radius, inner, outer); a child below 0 is the shard with the number ``-1 - child``."""
    nodes: list = []
    shards = 0

    def grow(own: np.ndarray, leaves: int) -> int:
        nonlocal shards
        if leaves > 1 and len(own) > 1:
            pivot = own[len(own) // 2]
            d = distance(own, pivot)
            radius = int(np.partition(d, (len(d) - 1) // 2)[(len(d) - 1) // 2])
            if (inner := d <= radius).all():
                radius -= 1
                inner = d <= radius
            nodes.append(None)
            at = len(nodes) - 1
            nodes[at] = (pivot, radius, grow(own[inner], leaves // 2),
                         grow(own[~inner], leaves - leaves // 2))
            return at
        shards += 1
        return -shards

    root = grow(sample, leaves)
    return nodes if root >= 0 else []


def route(tree: list, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, shard, at home) for each shard that a fingerprint belongs to or has to visit.

    A pair in two shards is found in the later one, so none is visited before a fingerprint's own.
    """
    found = []

    def down(node: int, rows: np.ndarray, home: np.ndarray) -> None:
        if not len(rows):
            return
        if node < 0:
            found.append((rows, np.full(len(rows), -1 - node), home))
            return
        pivot, radius, inner, outer = tree[node]
        d = distance(values[rows], pivot).astype(np.int64)
        into = np.where(home, d <= radius, d <= radius + max_bits)
        beyond = d > radius - max_bits
        down(inner, rows[into], home[into])
        down(outer, rows[beyond], (home & (d > radius))[beyond])

    down(0 if tree else -1, np.arange(len(values)), np.ones(len(values), dtype=bool))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int), np.empty(0, int),
                                                                        np.empty(0, bool))


class _Groups:
    """Union-find over array positions; each root is the smallest position of its group."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            a, b = np.maximum(a, b), np.minimum(a, b)
            a, b = a[a != b], b[a != b]
            np.minimum.at(self.root, a, b)
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def shard_links(values: np.ndarray, home: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the position of its group's first one; groups join all pairs of which one is at home."""
    groups = _Groups(len(values))

    def compare(own: np.ndarray, others: np.ndarray) -> None:
        for i in range(0, len(others), 1 << 12):
            part = others[i:i + (1 << 12)]
            roots = groups.root[own]
            if (roots == roots[0]).all():  # those in the group already need no second link to it
                part = part[groups.root[part] != roots[0]]
            a, b = np.nonzero(distance(values[own][:, None], values[part][None, :]) <= max_bits)
            groups.join(own[a], part[b])

    def split(own: np.ndarray, others: np.ndarray) -> None:
        if len(own) > LEAF_ROWS:
            pivot = values[own[len(own) // 2]]
            d, far = distance(values[own], pivot).astype(np.int64), distance(values[others],
                                                                             pivot).astype(np.int64)
            radius = int(np.median(d))
            radius -= int((d <= radius).all())
            split(own[d <= radius], others[far <= radius + max_bits])
            split(own[d > radius], others[far > radius - max_bits])
        elif len(own):
            compare(own, others)

    split(np.flatnonzero(home), np.arange(len(values)))
    return groups.root


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that links of at most ``max_bits`` differing bits lead to. Words are
    ``[^\\x20\\x09-\\x0D]+`` with A-Z lower-cased. A text with fewer words than a shingle is one shingle; a
    null text, or one without words, has the fingerprint 0, which links like any other. A row with a null id
    joins no groups by itself, but carries the group of its fingerprint. Rows that repeat an id each count.
    Other columns of ``docs`` play no part.
    """
    spark = docs.sparkSession
    folder = fresh_state_path(spark, "simhash")
    fingerprints(docs, id_column, text, shingle_words).write.parquet(f"{folder}/all")
    found = spark.read.parquet(f"{folder}/all")
    # exact copies share a fingerprint: the smallest id stands for them all
    (found.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id"))
     .write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    leaves = -(-distinct.count() // SHARD_ROWS)
    tree = []
    if leaves > 1:
        size = min(SAMPLE_ROWS, 64 * leaves)
        sample = distinct.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(size).toPandas()
        tree = grow_tree(sample["fingerprint"].to_numpy().view(np.uint64), leaves)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, shard, home = route(tree, batch.column(0).to_numpy().view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard, pa.int32()), pa.array(home),
                 *[c.take(pa.array(rows)) for c in batch.columns]],
                ["shard", "home", "fingerprint", "id"])

    def linked(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("id", ignore_index=True)
        ids = shard["id"].to_numpy()
        root = shard_links(shard["fingerprint"].to_numpy().view(np.uint64), shard["home"].to_numpy(),
                           max_bits)
        more = root != np.arange(len(root))
        return pd.DataFrame({"a": ids[more], "b": ids[root[more]]})

    links = (distinct.select("fingerprint", "id")
             .mapInArrow(routed, "shard int, home boolean, fingerprint long, id long")
             .groupBy("shard").applyInPandas(linked, "a long, b long"))
    groups = connected_components(links)
    of = distinct.join(groups, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return found.join(of, "fingerprint", "left").select(F.col("id").alias(id_column), "fingerprint",
                                                        "component_id")
