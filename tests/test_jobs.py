"""Whole jobs: the predictions file, the hybrid model and its quality laws, resumable
fits, and plan shapes."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest

from ratingflow.operators import cf
from ratingflow.plans import cf_queries, hybrid_queries
from ratingflow.plans.inputs import valid_ratings
from ratingflow.plans.maintenance_sql import WRITE_PREDICTIONS_CSV_SQL
from ratingflow.session import is_single_machine, local_fs_path
from ratingflow.sources import tables

from conftest import assert_same_rows


def _first_line(folder: str) -> str:
    parts = sorted(glob.glob(os.path.join(local_fs_path(folder), "part-*")))
    with open(parts[0], encoding="utf-8") as fh:
        return fh.readline().rstrip("\n")


def test_scan_prunes_columns(spark, small_dir):
    df = cf_queries.business_rating_means(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {c.split(":")[0] for c in read.split(",")} == {"user_id", "business_id", "stars"}


def test_ratings_are_scanned_once(spark, small_dir):
    def scans(query):
        return query(spark, small_dir)._jdf.queryExecution().executedPlan().toString().count("ratings.parquet")

    # the scores come from the written cells; training scores are joined to the rating lines
    assert scans(cf_queries.predict_item_cf) == 0
    assert scans(cf_queries.training_cf_scores) == 1


def test_shared_folder_is_asked_for_beyond_one_machine():
    assert all(map(is_single_machine, ["local", "local[4]", "local[*]"]))
    assert not any(map(is_single_machine, ["local-cluster[2,1,1024]", "yarn", "spark://host:7077"]))


def test_held_out_ratings_reach_no_input_of_their_prediction(spark):
    def inputs(own):
        rows = [(i, f"u{i % 5}", f"b{i % 7}", 1.0 + i % 4) for i in range(29)] + [(29, "u1", "b6", own)]
        valid = spark.createDataFrame(rows, "line_no BIGINT, user_id STRING, business_id STRING, rating DOUBLE")
        training, _ = hybrid_queries.holdout_split(valid)
        model = cf.CfModel.from_valid(training)
        users = spark.createDataFrame([("u1", own, 9)],
                                      "user_id STRING, user_average_stars DOUBLE, user_review_count BIGINT")
        businesses = spark.createDataFrame([("b6", own, 9)],
                                           "business_id STRING, business_stars DOUBLE, business_review_count BIGINT")
        found = [training, model.matrix, *hybrid_queries.without_profile_ratings(users, businesses, model)]
        return [sorted(map(str, table.collect())) for table in found]

    assert inputs(1.0) == inputs(5.0)


def test_holdout_split_keeps_users_warm_and_labels_out(spark, medium_dir):
    training, truth = hybrid_queries.holdout_split(valid_ratings(spark, medium_dir))
    ratings = tables.table_path(medium_dir, "ratings")
    want = duckdb.sql(f"""
        WITH v AS (
          SELECT line_no, user_id, business_id, TRY_CAST(trim(stars) AS DOUBLE) AS rating
          FROM read_parquet('{ratings}')
          WHERE NOT (user_id = 'user_id' AND business_id = 'business_id' AND stars = 'stars')
            AND TRY_CAST(trim(stars) AS DOUBLE) BETWEEN 1 AND 5),
        u AS (SELECT user_id, arg_max(business_id, line_no) AS business_id,
                     count(DISTINCT business_id) AS nb FROM v GROUP BY user_id)
        SELECT u.user_id, u.business_id, arg_max(v.rating, v.line_no) AS truth
        FROM u JOIN v USING (user_id, business_id) WHERE u.nb >= 2
        GROUP BY u.user_id, u.business_id""").df()
    assert_same_rows(truth.select("user_id", "business_id", "truth"), want)
    held = {(r.user_id, r.business_id) for r in want.itertuples()}
    train_rows = training.select("user_id", "business_id").collect()
    assert not any((r["user_id"], r["business_id"]) in held for r in train_rows)
    assert {u for u, _ in held} <= {r["user_id"] for r in train_rows}
