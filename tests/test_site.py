"""Site reports, features as of a moment and latent factors."""

import time

import pytest

from ratingflow.plans import site_queries, site_sql
from ratingflow.plans.inputs import request_lines

from conftest import assert_same_rows, duck_query


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query, sql", [
    (site_queries.ratings_by_place_and_category, site_sql.RATINGS_BY_PLACE_AND_CATEGORY_SQL),
    (site_queries.features_as_of_rating, site_sql.FEATURES_AS_OF_RATING_SQL),
    (site_queries.audience_overlap, site_sql.COMMON_RATERS_SQL),  # exact for so few raters
])
def test_equals_its_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), duck_query(data_dir, sql))


def test_the_factor_learner_deletes_old_shuffles(spark, small_dir, monkeypatch):
    kept = spark.sparkContext._jsc.sc().env().mapOutputTracker().shuffleStatuses
    fit, left = site_queries.ALS.fit, []

    def counted(learner, rows):
        rows = spark.createDataFrame(rows.collect(), rows.schema)  # so that only the learner shuffles
        spark.sparkContext._jvm.System.gc()
        time.sleep(2)  # for the shuffles of earlier jobs
        before = kept().size()
        model = fit(learner, rows)
        left.append(kept().size() - before)
        return model

    monkeypatch.setattr(site_queries.ALS, "fit", counted)
    site_queries.predict_latent_factors(spark, small_dir)
    assert left[0] < 10, left  # there are ten rounds with two shuffles each


def test_latent_factors_predict_better_than_neighbours(spark, medium_dir, tmp_path):
    out = str(tmp_path / "latent")
    scored = site_queries.predict_latent_factors(spark, medium_dir, out)
    assert scored.count() == request_lines(spark, medium_dir).count()
    assert scored.where("score is null or isnan(score)").count() == 0
    assert scored.groupBy("user_id", "business_id").agg({"score": "max", "*": "count"}).count() == scored.select(
        "user_id", "business_id", "score").distinct().count()
    report = spark.read.parquet(f"{out}/report").first()
    assert report.n >= 300 and report.latent_rmse < min(report.cf_rmse, report.mean_rmse)
    assert spark.read.parquet(f"{out}/user_vectors").where("size(user_vector) = 8").count() > 0
