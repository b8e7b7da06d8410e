"""Jobs without reference SQL, against brute-force results, exact round trips or exact counts."""

from __future__ import annotations

import math
import os
import random
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from ratingflow.plans import cf_queries
from ratingflow.sources import tables

from conftest import data_root

TOP_N, K = 10, 15


def _valid(frame: pd.DataFrame) -> pd.DataFrame:
    header = ((frame["user_id"] == "user_id") & (frame["business_id"] == "business_id")
              & (frame["stars"] == "stars"))
    rating = pd.to_numeric(frame["stars"].str.strip(), errors="coerce")
    out = frame.assign(rating=rating)[~header & rating.between(1, 5)]
    return out[["line_no", "user_id", "business_id", "rating"]]


def _brute_force_top_n(frame: pd.DataFrame) -> dict:
    """Per user, the ranked (business, score) list by the CF rule, pair by pair."""
    valid = _valid(frame)
    means = valid.groupby("business_id")["rating"].mean()
    matrix = valid.sort_values("line_no").groupby(["user_id", "business_id"]).last()["rating"]
    raters: dict[str, dict[str, float]] = {}
    for (u, b), r in matrix.items():
        raters.setdefault(b, {})[u] = r
    rated: dict[str, dict[str, float]] = {}
    for (u, b), r in matrix.items():
        rated.setdefault(u, {})[b] = r

    def weight(a: str, b: str) -> float:
        common = sorted(set(raters[a]) & set(raters[b]))
        if len(common) <= 1:
            return (5 - abs(means[a] - means[b])) / 5
        x = np.array([raters[a][u] for u in common])
        y = np.array([raters[b][u] for u in common])
        if len(common) == 2:
            return float(np.mean((5 - np.abs(x - y)) / 5))
        if x.min() == x.max() or y.min() == y.max():
            return 0.0
        return float(np.corrcoef(x, y)[0, 1])

    out = {}
    for u, mine in rated.items():
        candidates = {c for b in mine for v in raters[b] for c in rated[v]} - set(mine)
        scored = []
        for c in candidates:
            neighbours = sorted(((weight(c, j), j, r) for j, r in mine.items()),
                                key=lambda t: (-t[0], t[1]))[:K]
            den = sum(abs(w) for w, _, _ in neighbours)
            score = 3.0 if den == 0 else sum(w * r for w, _, r in neighbours) / den
            scored.append((c, score))
        scored.sort(key=lambda t: (-t[1], t[0]))
        if scored:
            out[u] = scored[:TOP_N]
    return out


def _made_up_ratings(seed: int) -> pd.DataFrame:
    """Invented ratings: a hot business, a heavy user, repeats, re-ratings and bad lines."""
    rng = random.Random(seed)
    users = [f"u{i:02d}" for i in range(14)]
    businesses = [f"b{i:02d}" for i in range(18)]
    rows = []
    for u in users:
        rows.append((u, "hot", str(float(rng.randint(1, 5)))))
    for b in businesses:
        rows.append(("heavy", b, str(float(rng.randint(1, 5)))))
    for _ in range(60):
        rows.append((rng.choice(users), rng.choice(businesses), str(rng.choice([1, 2, 3, 4, 5, 4.5]))))
    rows += rows[5:8]                                   # exact repeats
    rows.append((rows[9][0], rows[9][1], "1"))          # a re-rating of a cell
    rows.append(("user_id", "business_id", "stars"))    # a header copy
    rows.append(("u01", "b03", "n/a"))                  # unparseable stars
    rows.append(("u02", "b04", " 4 "))                  # padded stars
    rows.append(("u03 ", "b05", "2.0"))                 # trailing space: another user
    rows.append(("loner", "island", "5.0"))             # shares no rater with anyone
    return pd.DataFrame([(i + 1, *r) for i, r in enumerate(rows)],
                        columns=["line_no", "user_id", "business_id", "stars"])


@pytest.mark.parametrize("seed", [3, 11])
def test_top_n_recommendations_matches_brute_force(spark, seed):
    frame = _made_up_ratings(seed)
    folder = tempfile.mkdtemp(prefix="ratingflow-topn-")
    spark.createDataFrame(frame, tables.RATING_SCHEMA).write.parquet(
        tables.table_path(folder, "ratings"))
    got: dict[str, list] = {}
    for row in cf_queries.top_n_recommendations(spark, folder).collect():
        got.setdefault(row["user_id"], []).append((row["rank"], row["business_id"], row["cf_score"]))
    want = _brute_force_top_n(frame)
    assert set(got) == set(want)
    for user, ranked in want.items():
        mine = sorted(got[user])
        assert [r for r, _, _ in mine] == list(range(1, len(ranked) + 1))
        assert [b for _, b, _ in mine] == [b for b, _ in ranked], user
        assert [s for _, _, s in mine] == pytest.approx([s for _, s in ranked], abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_business_raters_close_to_exact(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    exact = dict(duckdb.sql(f"""
        SELECT business_id, count(DISTINCT user_id)
        FROM read_parquet('{tables.table_path(data_dir, 'ratings')}')
        WHERE NOT (user_id = 'user_id' AND business_id = 'business_id' AND stars = 'stars')
          AND TRY_CAST(trim(stars) AS DOUBLE) BETWEEN 1 AND 5
        GROUP BY business_id""").fetchall())
    got = {r["business_id"]: r["approx_raters"]
           for r in cf_queries.approx_business_raters(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for business, n in exact.items():
        assert abs(got[business] - n) <= max(1, 0.1 * n), (business, got[business], n)
