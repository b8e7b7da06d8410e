"""Collaborative-filtering jobs over one data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; nothing is
collected. The building blocks live in ``ratingflow.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingflow.operators import cf
from ratingflow.operators import matrix as mx
from ratingflow.operators import neighbors as nb
from ratingflow.operators import similarity as sim
from ratingflow.operators.common_raters import requested_co_ratings, sums_of_requested
from ratingflow.operators.recommendations import best_unrated
from ratingflow.plans.inputs import cf_model, request_lines, valid_ratings


def predict_item_cf(spark: SparkSession, data_dir: str, k: int = nb.DEFAULT_K) -> DataFrame:
    """Item-neighbour CF score for every request line, with cold-start fallbacks."""
    model = cf_model(spark, data_dir)
    lines = request_lines(spark, data_dir).select("line_no", "user_id", "business_id")
    return cf.score_lines(model, lines, k).select("line_no", "user_id", "business_id", "cf_score")


def cold_start_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request line's route (warm, cold user, cold business) and fallback score."""
    model = cf_model(spark, data_dir)
    lines = request_lines(spark, data_dir).select("line_no", "user_id", "business_id")
    return nb.cold_start_routes(lines, model.user_means, model.business_means).select(
        "line_no", "user_id", "business_id", "route", "fallback")


def _warm_candidates(spark: SparkSession, data_dir: str):
    model = cf_model(spark, data_dir)
    lines = request_lines(spark, data_dir)
    return model, cf.warm_candidates(model, cf.routed_pairs(model, lines))


def _numbered_requests(spark: SparkSession, data_dir: str):
    """The CF model, its matrix with businesses as numbers, and the warm request pairs."""
    model = cf_model(spark, data_dir)
    cells = cf.numbered(model)
    return model, cells, cf.warm_requests(cells, cf.routed_pairs(model, request_lines(spark, data_dir)))


def neighbor_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct warm request pair, every business its user rated."""
    _, candidates = _warm_candidates(spark, data_dir)
    return candidates.select("user_id", "business_id", "neighbor_id", "rating")


def requested_business_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unordered business pairs whose weight the warm requests need."""
    _, candidates = _warm_candidates(spark, data_dir)
    return nb.requested_pairs(candidates)


def co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common raters of every requested business pair, with both cell ratings."""
    _, cells, requests = _numbered_requests(spark, data_dir)
    return requested_co_ratings(cells, requests)


def business_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-tier weight of every requested business pair, pairs without co-raters included."""
    model, cells, requests = _numbered_requests(spark, data_dir)
    return sim.weigh_named_sums(sums_of_requested(cells, requests), model.scale)


def top_neighbors(spark: SparkSession, data_dir: str, k: int = nb.DEFAULT_K) -> DataFrame:
    """The k highest-weighted neighbours of each distinct warm request pair."""
    model, cells, requests = _numbered_requests(spark, data_dir)
    kept = cf.ranked_neighbors(model, cells, requests, k).select(
        "user_id", "business_id", "neighbor_id", "rank", "weight", "rating")
    return cells.name(kept, "business_id", "neighbor_id")


def co_rater_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour candidates (target excluded) by the co-rater tier of their pair."""
    weighted = cf.ranked_neighbors(*_numbered_requests(spark, data_dir), k=None).where(
        F.col("neighbor_id") != F.col("business_id"))
    n = F.col("n_common")
    counts = weighted.agg(
        F.count_if(n == 0).alias("0"), F.count_if(n == 1).alias("1"),
        F.count_if(n == 2).alias("2"), F.count_if(n >= 3).alias("3+"))
    return counts.unpivot([], ["0", "1", "2", "3+"], "tier", "n_candidates").select(
        "tier", F.col("n_candidates").cast("bigint"))


NEIGHBOR_TIERS = ("self", "0", "1", "2", "3+")


def kept_neighbor_tiers(spark: SparkSession, data_dir: str, k: int = nb.DEFAULT_K) -> DataFrame:
    """Neighbours kept in the top k of the warm request pairs, by similarity tier.

    Tiers: 'self' (the target itself), then the number of common raters of the
    pair: '0', '1' (both weighed by the gap of the business means), '2' and
    '3+' (Pearson). With a sparse matrix most kept neighbours share no rater
    with the target, so the score leans on business means rather than on
    co-ratings; this shows by how much. Five rows always: n_kept, its share of
    all kept neighbours and the mean kept weight (NULL when none).
    """
    kept = cf.ranked_neighbors(*_numbered_requests(spark, data_dir), k)
    n = F.col("n_common")
    tier = (F.when(F.col("neighbor_id") == F.col("business_id"), F.lit("self"))
            .when(n >= 3, F.lit("3+")).otherwise(n.cast("string")))
    per_tier = kept.groupBy(tier.alias("tier")).agg(
        F.count(F.lit(1)).alias("n_kept"), F.avg("weight").alias("mean_weight"))
    total = F.sum("n_kept").over(Window.partitionBy())  # over the five rows of the result
    names = spark.range(1).select(
        F.explode(F.array(*[F.lit(t) for t in NEIGHBOR_TIERS])).alias("tier"))
    n_kept = F.coalesce(F.col("n_kept"), F.lit(0)).cast("bigint")
    return names.join(per_tier, "tier", "left").select(
        "tier", n_kept.alias("n_kept"),
        F.try_divide(n_kept.cast("double"), F.coalesce(total, F.lit(0)).cast("double")).alias("share"),
        "mean_weight")


def all_pairs_business_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every pair of distinct businesses sharing at least one rater."""
    model = cf_model(spark, data_dir)
    return sim.all_pairs_similarity(model.matrix, model.business_means)


def training_cf_scores(spark: SparkSession, data_dir: str, k: int = nb.DEFAULT_K) -> DataFrame:
    """CF score of every valid ratings row, its own cell among the neighbours."""
    valid = valid_ratings(spark, data_dir)
    model = cf.CfModel.from_valid(valid)
    scores = cf.training_scores(model, k)
    return valid.select("line_no", "user_id", "business_id").join(
        scores, ["user_id", "business_id"]).select("line_no", "user_id", "business_id", "cf_score")


def cf_without_self_neighbor(spark: SparkSession, data_dir: str, k: int = nb.DEFAULT_K) -> DataFrame:
    """Leave-self-out CF score of every valid cell: the target is not its own neighbour."""
    model = cf_model(spark, data_dir)
    return cf.training_scores(model, k, exclude_self=True)


def similar_businesses_top_k(spark: SparkSession, data_dir: str, k: int = 10,
                             min_common: int = 3) -> DataFrame:
    """For each business, the k most similar others among pairs with enough co-raters."""
    model = cf_model(spark, data_dir)
    pairs = sim.all_pairs_similarity(model.matrix, model.business_means).where(
        F.col("n_common") >= min_common)
    both = pairs.select(F.col("business_a").alias("business_id"),
                        F.col("business_b").alias("other_id"), "weight", "n_common").unionByName(
        pairs.select(F.col("business_b").alias("business_id"),
                     F.col("business_a").alias("other_id"), "weight", "n_common"))
    order = Window.partitionBy("business_id").orderBy(
        F.col("weight").desc(), F.col("n_common").desc(), F.col("other_id").asc())
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "business_id", F.col("rank").cast("int").alias("rank"), "other_id", "weight", "n_common")


def top_n_recommendations(spark: SparkSession, data_dir: str, n: int = 10,
                          k: int = nb.DEFAULT_K) -> DataFrame:
    """For every user, the n unrated businesses with the highest CF score.

    Candidates are businesses the user has not rated that share a rater with a
    business the user rated. They are scored with the same top-k rule as requests,
    but are never written out: see ``operators.recommendations``.
    """
    model = cf_model(spark, data_dir)
    return best_unrated(cf.numbered(model), n, k, model.scale, model.default).select(
        "user_id", "rank", "business_id", "cf_score")


def user_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid rating per user, every row counted."""
    return mx.user_means(valid_ratings(spark, data_dir))


def business_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid rating per business, every row counted."""
    return mx.business_means(valid_ratings(spark, data_dir))


def utility_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per (user, business) cell, latest valid line wins."""
    return mx.utility_matrix(valid_ratings(spark, data_dir))


def business_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct raters of each business."""
    return mx.business_raters(mx.utility_matrix(valid_ratings(spark, data_dir)))


def user_rated_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct businesses each user rated."""
    return mx.user_rated_businesses(mx.utility_matrix(valid_ratings(spark, data_dir)))


def duplicate_rating_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells rated more than once, with whether the values disagree."""
    return mx.duplicate_rating_cells(valid_ratings(spark, data_dir))


def business_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct raters and share of all valid rows per business."""
    return mx.business_rating_volume(valid_ratings(spark, data_dir))


def approx_business_raters(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per business (relative error ``rsd``).

    The sketch per business is fixed-size, so the hot business costs no more state than
    any other. The rows are dealt out by ranges first: a task then holds the sketches of
    its own few businesses, not of all.
    """
    rows = valid_ratings(spark, data_dir).select("business_id", "user_id")
    return rows.repartitionByRange("business_id", "user_id").groupBy("business_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_raters"))


def distinct_request_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, business) among request lines, with line count and first line."""
    return request_lines(spark, data_dir).groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line"))
