import random
from hashlib import sha256

import pytest

from ratingflow.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain(conversations):
    """The same trie from whole sequences of turns."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children(node),
                     sum(children(n) == 0 for n in below), sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
                     sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def made_up_turns():
    """Invented turns from few texts, so that many conversations begin alike."""
    r = random.Random(5)
    texts = ["", "yes", "tell me more", "a  b\tc\n"]
    found = {c * 3: [(r.choice("ua"), r.choice(texts)) for _ in range(r.choice([1, 2, 3, 5]))] for c in range(60)}
    found |= {c: found[0] + [("a", "bye")] * 2 for c in range(5000, 5030)}
    found[9000] = found[0] + [("u", "and on")] * 40 + [("a", "end")]
    found[9001] = found[9000][:30]
    return found


@pytest.mark.parametrize("bits", [12, 2])
def test_equals_plain_trie(spark, monkeypatch, bits):
    monkeypatch.setattr(trie, "BLOCK_BITS", bits)
    conversations = made_up_turns()
    rows = [(c, i, *turn, "clash") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rows.append((None, 0, "u", "no conversation", ""))
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 7, None]], "conv_id long")
    found = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)
    assert sorted(map(tuple, found.collect())) == plain(conversations | {7: []})


def test_odd_turns(spark):
    rows = [(1, None, None, None, ""), (1, 5, "u", "x", ""), (1, 5, "u", "x", ""), (2, 0, "", "", ""), (2, 7, "u", "x", ""), (2, 7, "u", "x", "")]
    found = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert [(r.depth, r.n_convs) for r in found.orderBy("depth").collect()] == [(0, 2), (1, 2), (2, 2), (3, 2)]
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
