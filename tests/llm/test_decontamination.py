from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from ratingflow.llm.decontamination import MASKS, best_overlap, contaminated

PASSAGE = [f"p{i}" for i in range(30)]


def words(n, name):
    return [f"{name}{i}" for i in range(n)]


def items(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_passages_with_changed_words_are_found(spark, documents):
    changed = list(PASSAGE)
    for i in (6, 13, 21):
        changed[i] = "other"
    part = PASSAGE[10:25]
    rows = [(1, " ".join(words(50, "a") + PASSAGE + words(20, "b"))),
            (2, "! ".join(words(7, "c") + changed).upper()),
            (3, " ".join(part + words(100, "d"))), (4, " ".join(words(200, "e"))),
            (5, " ".join(PASSAGE[:9] + words(50, "f"))),
            (6, " ".join(x for pair in zip(PASSAGE, words(30, "g")) for x in pair))]
    got = {r.doc_id: tuple(r)[1:]
           for r in contaminated(documents(rows), items(spark, " ".join(PASSAGE), None, "")).collect()}
    assert got == {1: (0, 50, 30, 30), 2: (0, 7, 30, 27), 3: (0, 0, 15, 15)}


def test_masks_survive_any_changed_word_in_a_short_passage():
    for changed in range(13):
        assert any(not 0 <= changed - start < len(m) or m[changed - start] == "0" for m in MASKS
                   for start in range(14 - len(m)))


def test_masks_leave_a_seed_in_every_similar_passage():
    for length in range(11, 21):
        spans = [int(m, 2) << start for m in MASKS for start in range(length - len(m) + 1)]
        for changed in combinations(range(length), length // 5):
            places = sum(1 << i for i in changed)
            assert any(not span & places for span in spans), (length, changed)


def test_short_passages_with_two_changed_words_are_found(spark, documents):
    rows = []
    for changed in ((1, 2), (4, 6), (5, 7), (5, 10)):
        text = ["other" if i in changed else word for i, word in enumerate(PASSAGE[:13])]
        rows.append((len(rows), " ".join(words(9, "a") + text + words(9, "b"))))
    found = contaminated(documents(rows), items(spark, " ".join(PASSAGE[:13]))).collect()
    assert sorted(tuple(r) for r in found) == [(i, 0, 9, 13, 11) for i in range(4)]


def test_benchmark_texts_of_8_to_10_words_are_found_word_for_word(spark, documents):
    sizes = (7, 8, 9, 10)
    rows = [(n, " ".join(words(5, "a") + words(n, f"q{n}x") + words(5, "b"))) for n in sizes]
    rows += [(n + 10, " ".join(words(5, "a") + words(n - 2, f"q{n}x") + ["other", f"q{n}x{n - 1}"])) for n in sizes]
    found = contaminated(documents(rows), items(spark, *[" ".join(words(n, f"q{n}x")) for n in sizes])).collect()
    assert sorted(tuple(r) for r in found) == [(n, n - 7, 5, n, n) for n in (8, 9, 10)]


def test_longest_overlap_equals_a_search_of_all_stretches():
    r = np.random.default_rng(5)
    for _ in range(300):
        doc, item, shift = r.integers(0, 3, r.integers(1, 25)), r.integers(0, 3, r.integers(1, 15)), int(r.integers(-10, 20))
        equal = [j for j in range(len(item)) if 0 <= j + shift < len(doc) and item[j] == doc[j + shift]]
        lengths = [b - a + 1 for x, a in enumerate(equal)
                   for y, b in enumerate(equal[x:]) if y + 1 >= 0.8 * (b - a + 1) - 1e-9]
        assert best_overlap(doc, item, shift, 0.8)[1] == max(lengths, default=0)


def test_equals_a_comparison_of_all_texts(spark, documents):
    r = np.random.default_rng(8)
    passages = [[f"w{i}" for i in r.integers(0, 300, n)] for n in (14, 25, 40, 12)]
    docs = []
    for number in range(60):
        text = [f"w{i}" for i in r.integers(0, 300, 30)]
        for passage in r.permutation(4)[:2]:
            part = list(passages[passage][r.integers(0, 4):])
            for i in r.integers(0, len(part), r.integers(0, 5)):
                part[i] = "other"
            text += part + ["end"] * int(r.integers(0, 3))
        docs.append(text)
    expected = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(passages):
            found = [best_overlap(np.array(doc), np.array(item), s, 0.8) for s in range(-len(item), len(doc))]
            found = [(n, -start, equal) for start, n, equal in found if n >= min(13, len(item))]
            if found:
                n, start, equal = max(found)
                expected[d, i] = -start, n, equal
    got = contaminated(documents([(d, " ".join(doc)) for d, doc in enumerate(docs)]),
                       items(spark, *map(" ".join, passages))).collect()
    assert len(expected) > 60 and {(r.doc_id, r.item_id): tuple(r)[2:] for r in got} == expected


def test_odd_rows_and_empty_tables(spark, documents, odd_rows):
    benchmark = items(spark, "alpha beta", "word " * 20)
    got = contaminated(documents(odd_rows).withColumn("item_id", F.lit(0)), benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in got] == [(6, 1)]
    assert contaminated(documents([]), benchmark).count() == 0
    assert contaminated(documents(odd_rows), benchmark.limit(0)).count() == 0
