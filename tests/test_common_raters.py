"""Pairs of businesses are weighed without sending every common rater of every pair through a shuffle."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingflow import session
from ratingflow.operators import cf, common_raters
from ratingflow.operators import matrix as mx
from ratingflow.plans import  maintenance_queries
from ratingflow.plans.inputs import cf_model

# The requested pairs of these tables have 340,804 raters to look up, counting the side with fewer raters.
MOST_ROWS = 250_000
FEWER_ROWS = {"similar_businesses_top_k": 90_000, "all_pairs_business_similarity": 170_000}  # for all co-rated pairs


def shuffled_rows(df) -> int:
    """Rows that the exchanges of ``df`` wrote when it ran, reused ones once."""
    df.collect()
    found, todo = 0, [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            todo.append(node.plan())
        elif name != "ReusedExchangeExec":
            written = node.metrics().get("shuffleRecordsWritten")
            found += written.get().value() if written.isDefined() else 0
            children = node.children()
            todo += [children.apply(i) for i in range(children.size())]
    return found


@pytest.fixture
def no_broadcast(spark):
    """As with large tables, where no side of a join is small enough to be sent to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_shuffle_files_of_stored_steps_are_deleted(spark):
    kept = spark.sparkContext._jsc.sc().env().mapOutputTracker().shuffleStatuses
    session.release_shuffle_files(spark)
    time.sleep(2)  # for the shuffles of earlier jobs
    before = kept().size()
    steps = [session.store(spark.range(100).repartition(n), "numbers") for n in (3, 4, 5, 6)]
    time.sleep(2)
    assert kept().size() - before <= 1  # Spark may still be reporting on the last step
    assert [step.count() for step in steps] == [100] * 4


@pytest.mark.parametrize("cells_in_a_step", [7, 2_000_000])
def test_sums_equal_brute_force(spark, monkeypatch, cells_in_a_step):
    rng = np.random.default_rng(5)
    rating = {(f"u{u}", f"b{b:02}"): float(rng.integers(2, 11)) / 2
              for u in range(40) for b in range(25) if rng.random() < 0.9 / (1 + b / 4)}
    matrix = spark.createDataFrame([(*k, v) for k, v in rating.items()], "user_id string, business_id string, rating double")
    monkeypatch.setattr(common_raters, "BLOCK_CELLS", 60)
    monkeypatch.setattr(common_raters, "STEP_CELLS", cells_in_a_step)
    cells = common_raters.number_businesses(matrix, mx.matrix_means(matrix, "business_id"), mx.business_degrees(matrix))
    assert cells.n_blocks > 2
    numbers = cells.businesses.select("number")
    pairs = numbers.toDF("business_a").join(numbers.toDF("business_b"), F.col("business_a") < F.col("business_b"))
    got = cells.name(common_raters.sums_of_pairs(pairs, cells), "business_a", "business_b").collect()
    businesses = sorted({b for _, b in rating})
    assert len(got) == len(businesses) * (len(businesses) - 1) // 2
    for row in got:
        common = [(rating[u, row.business_a], rating[u, row.business_b]) for u in {u for u, _ in rating}
                  if (u, row.business_a) in rating and (u, row.business_b) in rating]
        x, y = np.array(common).reshape(-1, 2).T
        assert (row.n_common, row.sxy, row.sad) == (len(common), (x * y).sum(), abs(x - y).sum())
        assert sorted([(row.sx, row.sxx), (row.sy, row.syy)]) == sorted([(x.sum(), (x * x).sum()), (y.sum(), (y * y).sum())])
        assert row.constant == (len(set(x)) < 2 or len(set(y)) < 2)


@pytest.mark.parametrize("exclude_self", [False, True])
def test_cells_of_popular_businesses_get_the_same_scores(spark, medium_dir, exclude_self):
    model = cf_model(spark, medium_dir)
    every, split = (cf.training_scores(model, exclude_self=exclude_self, most_raters=n).collect() for n in (10_000, 60))
    want = {(r.user_id, r.business_id): r.cf_score for r in every}
    assert len(every) == len(split) == len(want)
    assert {(r.user_id, r.business_id): r.cf_score for r in split} == pytest.approx(want)


def test_chunks_share_the_stored_ratings(spark, small_dir, tmp_path, monkeypatch):
    stored = []
    monkeypatch.setattr(cf, "number_businesses", lambda *tables: stored.append(common_raters.number_businesses(*tables)) or stored[-1])
    assert maintenance_queries.resumable_cf_scoring(spark, small_dir, str(tmp_path)).count() > 0
    assert len(stored) == 1
