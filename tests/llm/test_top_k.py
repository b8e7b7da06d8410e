import math
import random

from pyspark.sql import functions as F

from ratingflow.llm import top_k


def plain(rows, k):
    out = []
    good = [(i, [math.floor(64 * x) for x in v])
            for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for place, (q, a) in enumerate(good):
        if q % 2 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i)
                            for other, (i, b) in enumerate(good) if other != place)
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_equals_brute_force_over_many_blocks(spark, monkeypatch):
    for name, size in (("CANDIDATE_BLOCK", 70), ("QUERY_BLOCK", 40), ("FIRST", 16), ("TOGETHER", 7)):
        monkeypatch.setattr(top_k, name, size)
    r = random.Random(3)
    rows = [(i, [r.gauss(i % 3, 0.3) for _ in range(5)]) for i in range(300)]
    rows += [(i, rows[4][1]) for i in range(300, 330)]  # ties
    rows += [(400, None), (401, []), (402, [1.0, None]), (404, [math.inf]), (406, [math.nan]), (None, [1.0]),
             (408, [2.0]), (4, rows[4][1]), (410, [1e9] * 5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("a"))
    got = sorted(map(tuple, top_k.nearest(table, F.col("vec_id") % 2 == 0, k=6).collect()))
    assert got == plain(rows, 6)


def test_fewer_candidates_than_asked_for(spark):
    table = spark.createDataFrame([(2, [1.0]), (3, [0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_k.nearest(table, F.col("vec_id") == 2).collect()] == [(2, 1, 3, 2048)]
    assert top_k.nearest(table.limit(0), F.col("vec_id") == 2).count() == 0
