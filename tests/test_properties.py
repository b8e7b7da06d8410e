"""Properties of the similarity operators on random matrices, checked with Hypothesis.

Each example is a small utility matrix with a hot business and a heavy user.
Both plan shapes (pairs expanded through their less popular side, and the
salted user self-join) must give the brute-force weights, whatever the salt
chunk or partitioning, and every weight must lie in its tier's range.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratingflow.operators import matrix as mx
from ratingflow.operators import similarity as sim

MATRIX_SCHEMA = "user_id STRING, business_id STRING, rating DOUBLE"

star = st.sampled_from([1.0, 2.0, 2.3, 3.5, 3.7, 4.1, 5.0])
cell = st.tuples(st.integers(0, 9), st.integers(0, 7), star)


def _frame(cells, hot_ratings, heavy_ratings) -> pd.DataFrame:
    rows = {}
    for u, b, r in cells:
        rows[(f"u{u}", f"b{b}")] = r
    for u, r in enumerate(hot_ratings):
        rows[(f"u{u}", "hot")] = r
    for b, r in enumerate(heavy_ratings):
        rows[("heavy", f"b{b}")] = r
    return pd.DataFrame([(u, b, r) for (u, b), r in sorted(rows.items())],
                        columns=["user_id", "business_id", "rating"])


def _brute_force(frame: pd.DataFrame, pairs) -> dict:
    means = frame.groupby("business_id")["rating"].mean()
    by_business = {b: dict(zip(g["user_id"], g["rating"])) for b, g in frame.groupby("business_id")}
    out = {}
    for a, b in pairs:
        common = sorted(set(by_business[a]) & set(by_business[b]))
        x = np.array([by_business[a][u] for u in common])
        y = np.array([by_business[b][u] for u in common])
        if len(common) <= 1:
            w = (5 - abs(means[a] - means[b])) / 5
        elif len(common) == 2:
            w = float(np.mean((5 - np.abs(x - y)) / 5))
        elif x.min() == x.max() or y.min() == y.max():
            w = 0.0
        else:
            w = float(np.corrcoef(x, y)[0, 1])
        out[(a, b)] = (len(common), w)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells=st.lists(cell, min_size=5, max_size=60),
       hot_ratings=st.lists(star, min_size=3, max_size=10),
       heavy_ratings=st.lists(star, min_size=3, max_size=8),
       chunk=st.integers(1, 6), partitions=st.integers(1, 5))
def test_both_plan_shapes_match_brute_force(spark, cells, hot_ratings, heavy_ratings, chunk,
                                            partitions):
    frame = _frame(cells, hot_ratings, heavy_ratings)
    matrix = spark.createDataFrame(frame, MATRIX_SCHEMA).repartition(partitions)
    means = mx.matrix_means(matrix, "business_id")
    businesses = sorted(frame["business_id"].unique())
    every_pair = [(a, b) for i, a in enumerate(businesses) for b in businesses[i + 1:]]
    want = _brute_force(frame, every_pair)

    wanted = spark.createDataFrame(every_pair, "business_a STRING, business_b STRING")
    driven = sim.similarity_for_pairs(wanted, matrix, means, mx.business_degrees(matrix))
    got = {(r["business_a"], r["business_b"]): (r["n_common"], r["weight"])
           for r in driven.collect()}
    assert set(got) == set(want)
    for key, (n, w) in want.items():
        assert got[key][0] == n
        assert got[key][1] == pytest.approx(w, abs=1e-9)
        low = -1.0 if n >= 3 else 0.2
        assert low - 1e-9 <= got[key][1] <= 1.0 + 1e-9

    salted = sim.all_pairs_similarity(matrix, means, chunk=chunk).collect()
    co_rated = {k: v for k, v in want.items() if v[0] >= 1}
    got_all = {(r["business_a"], r["business_b"]): (r["n_common"], r["weight"]) for r in salted}
    assert set(got_all) == set(co_rated)
    for key, (n, w) in co_rated.items():
        assert got_all[key][0] == n
        assert got_all[key][1] == pytest.approx(w, abs=1e-9)
