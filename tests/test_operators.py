"""Operators on small tables built here, against hand-worked or brute-force results."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratingflow.functions.parse import parse_count, parse_stars
from ratingflow.operators import matrix as mx
from ratingflow.operators import similarity as sim
from ratingflow.operators.ranges import quantile_cuts, with_range_index

MATRIX_SCHEMA = "user_id STRING, business_id STRING, rating DOUBLE"


def _weights(df):
    return {(r["business_a"], r["business_b"]): (r["n_common"], r["weight"]) for r in df.collect()}


def test_three_tier_weights_golden(spark):
    cells = [
        ("u1", "b1", 5.0), ("u2", "b1", 3.0), ("u3", "b1", 4.0),
        ("u1", "b2", 4.0), ("u2", "b2", 2.0), ("u3", "b2", 5.0),
        ("u1", "b3", 2.0), ("u2", "b3", 4.0),
        ("u4", "b4", 5.0),
        ("u1", "b5", 3.0), ("u2", "b5", 3.0), ("u3", "b5", 3.0),
    ]
    matrix = spark.createDataFrame(cells, MATRIX_SCHEMA)
    means = mx.matrix_means(matrix, "business_id")
    pairs = spark.createDataFrame([("b1", "b2"), ("b1", "b3"), ("b1", "b4"), ("b1", "b5")],
                                  "business_a STRING, business_b STRING")
    got = _weights(sim.similarity_for_pairs(pairs, matrix, means, mx.business_degrees(matrix)))
    pearson = float(np.corrcoef([5, 3, 4], [4, 2, 5])[0, 1])
    assert got[("b1", "b2")][0] == 3 and got[("b1", "b2")][1] == pytest.approx(pearson, abs=1e-12)
    # two co-raters: mean of (5 - |x - y|) / 5 over (5, 2) and (3, 4)
    assert got[("b1", "b3")] == (2, pytest.approx(0.6, abs=1e-12))
    # no co-rater: the gap between the business means 4 and 5
    assert got[("b1", "b4")] == (0, pytest.approx(0.8, abs=1e-12))
    # a constant side makes Pearson degenerate: weight 0
    assert got[("b1", "b5")] == (3, pytest.approx(0.0, abs=1e-12))


def test_constant_sides_weigh_nothing_whatever_the_rating(spark):
    cells = [(f"u{u}", f"b{b}", r) for b, r in enumerate((4.1, 3.7, 2.3)) for u in range(7)]
    cells += [(f"u{u}", "mixed", 1.0 + u % 3) for u in range(7)]
    matrix = spark.createDataFrame(cells, MATRIX_SCHEMA)
    means = mx.matrix_means(matrix, "business_id")
    every = _weights(sim.all_pairs_similarity(matrix, means))
    pairs = spark.createDataFrame(list(every), "business_a STRING, business_b STRING")
    driven = _weights(sim.similarity_for_pairs(pairs, matrix, means, mx.business_degrees(matrix)))
    assert every == driven and len(every) == 6 and set(every.values()) == {(7, 0.0)}


def test_only_decimal_numbers_are_ratings_and_counts(spark):
    texts = ["4d", "5F", "0x1p1", "NaN", "Infinity", "", "n/a", "4 4", " 4 ", "3.0", "2.", "+1", "1e0",
             "\t4", "4\r\n", "\n 4\u00a0"]
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = rows.select(parse_stars("t"), parse_count("t")).collect()
    assert [tuple(r) for r in got] == [(None, None)] * 8 + [(4, 4), (3, 3), (2, 2), (1, 1), (1, 1)] + [(4, 4)] * 3


def _brute_force_pairs(cells: pd.DataFrame) -> dict:
    means = cells.groupby("business_id")["rating"].mean()
    joined = cells.merge(cells, on="user_id", suffixes=("_a", "_b"))
    joined = joined[joined["business_id_a"] < joined["business_id_b"]]
    out = {}
    for (a, b), grp in joined.groupby(["business_id_a", "business_id_b"]):
        x, y = grp["rating_a"].to_numpy(), grp["rating_b"].to_numpy()
        n = len(grp)
        if n <= 1:
            w = (5 - abs(means[a] - means[b])) / 5
        elif n == 2:
            w = float(np.mean((5 - np.abs(x - y)) / 5))
        elif x.std() == 0 or y.std() == 0:
            w = 0.0
        else:
            w = float(np.corrcoef(x, y)[0, 1])
        out[(a, b)] = (n, w)
    return out


def test_all_pairs_similarity_with_hot_keys_matches_brute_force(spark):
    rng = random.Random(7)
    cells = set()
    # one hot business rated by most users, one hot user who rated most businesses
    for u in range(40):
        cells.add((f"u{u:02d}", "hot", float(rng.randint(1, 5))))
    for b in range(25):
        cells.add(("power", f"b{b:02d}", float(rng.randint(1, 5))))
    for _ in range(200):
        cells.add((f"u{rng.randrange(40):02d}", f"b{rng.randrange(25):02d}", float(rng.randint(1, 5))))
    frame = pd.DataFrame(sorted(cells), columns=["user_id", "business_id", "rating"])
    frame = frame.drop_duplicates(["user_id", "business_id"])
    matrix = spark.createDataFrame(frame, MATRIX_SCHEMA)
    means = mx.matrix_means(matrix, "business_id")
    # a chunk of 4 cells forces the salted path for every busy user
    got = _weights(sim.all_pairs_similarity(matrix, means, chunk=4))
    want = _brute_force_pairs(frame)
    assert set(got) == set(want)
    for key, (n, w) in want.items():
        assert got[key][0] == n
        assert got[key][1] == pytest.approx(w, abs=1e-9)


def test_salted_self_join_yields_each_pair_once(spark):
    cells = [("u", f"b{i}", 1.0) for i in range(11)] + [("v", "b0", 2.0), ("v", "b1", 3.0)]
    matrix = spark.createDataFrame(cells, MATRIX_SCHEMA)
    rows = sim.salted_user_self_join(matrix, chunk=3).collect()
    keys = [(r["user_id"], r["business_a"], r["business_b"]) for r in rows]
    assert len(keys) == len(set(keys)) == 11 * 10 // 2 + 1
    ordered = sim.salted_user_self_join(matrix, chunk=3, ordered=True).count()
    assert ordered == 11 * 11 + 2 * 2


def _brute_force_watermark(arrivals: pd.DataFrame, delay: dt.timedelta) -> dict:
    flags = {}
    order = arrivals.sort_values("ingest_time", kind="stable")
    for event_id, grp in order.groupby("event_id"):
        first = grp.iloc[0]
        earlier = arrivals[arrivals["ingest_time"] < first["ingest_time"]]
        if earlier.empty:
            accepted = True
        else:
            accepted = first["event_time"] >= earlier["event_time"].max() - delay
        flags[event_id] = (first["event_time"].to_pydatetime(), bool(accepted))
    return flags


def test_range_index_keeps_equal_keys_together(spark):
    df = spark.createDataFrame([(i // 3,) for i in range(90)], "k BIGINT")
    cuts = quantile_cuts(df, "k", 4)
    assert len(cuts) == 3
    indexed = with_range_index(df, "k", cuts, "part")
    per_key = indexed.groupBy("k").agg(F.countDistinct("part").alias("n")).where("n > 1").count()
    assert per_key == 0
    sizes = [r["count"] for r in indexed.groupBy("part").count().collect()]
    assert sum(sizes) == 90 and len(sizes) == 4
    assert with_range_index(df, "k", [], "part").where("part != 0").count() == 0
