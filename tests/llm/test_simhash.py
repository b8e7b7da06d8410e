import random

import numpy as np
from pyspark.sql import functions as F

from ratingflow.llm import simhash
from ratingflow.llm.components import connected_components


def plain_groups(values, max_bits):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (int(a) ^ int(b)).bit_count() <= max_bits:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(values))]


def near_values(n, seed):
    """Random fingerprints, half of them a few bits away from another one."""
    r = random.Random(seed)
    values = [r.getrandbits(64) for _ in range(n // 2)]
    while len(values) < n:
        value = r.choice(values)
        for _ in range(r.randint(1, 6)):
            value ^= 1 << r.randrange(64)
        values.append(value)
    return np.unique(np.array(values, dtype=np.uint64))


def test_tree_and_shards_find_the_groups_of_all_pairs(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF_ROWS", 16)
    for seed, leaves in ((1, 1), (2, 4), (3, 13)):
        values = near_values(600, seed)
        rows, shard, home = simhash.route(simhash.grow_tree(values[::3], leaves), values, 4)
        assert np.bincount(rows[home], minlength=len(values)).tolist() == [1] * len(values)
        groups = simhash._Groups(len(values))
        for s in np.unique(shard):
            own = rows[shard == s]
            groups.join(own, own[simhash.shard_links(values[own], home[shard == s], 4)])
        assert groups.root.tolist() == plain_groups(values, 4)


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    words = "One two  three\tfour five ONE two three four".split()
    shingles = [" ".join(words[i:i + 4]).lower() for i in range(len(words) - 3)]
    hashes = [r[0] % 2**64
              for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s"))
              .collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(" ".join(words), 4) == want
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n", 4) == 0


def test_documents_get_the_smallest_id_of_their_group(documents):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(9, text), (3, text.upper()), (5, text + " end"), (7, "something else"), (8, None), (2, ""),
            (None, text), (7, "something else")]
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(documents(rows)).collect()}
    assert got == {(9, 3), (3, 3), (5, 3), (7, 7), (8, 2), (2, 2), (None, 3)}


def test_odd_rows_and_an_empty_table(documents, odd_rows):
    assert simhash.near_duplicates(documents([])).count() == 0
    assert simhash.near_duplicates(documents(odd_rows)
                                   .withColumn("fingerprint", F.lit(1))).count() == len(odd_rows)


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(50, i) for i in range(200, 230)] + [(7, 7), (300, 299),
                                                                                          (299, 300)]
    random.Random(4).shuffle(links)
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 100 for i in range(100, 141)} | {i: 50 for i in [50, *range(200, 230)]} | {299: 299, 300: 299}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
