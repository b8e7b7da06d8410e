"""The 27-feature vector of the rating model, by name and in a fixed order.

Side tables are keyed lookups: the three user-keyed tables (review votes,
profile, last tip) are combined first into one row per user, so each scored
row is shuffled once by user and once by business; a miss leaves NULLs and
keeps the row. Adaptive execution broadcasts the business table when its
runtime size is small and splits the hot business's partition otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.sources.tables import COMPLIMENT_COLUMNS

VOTE_FEATURES = ["review_useful", "review_funny", "review_cool"]
USER_FEATURES = ["user_review_count", "user_fans", "user_average_stars", "user_elite_years",
                 "user_useful", "user_funny", "user_cool", *COMPLIMENT_COLUMNS]
BUSINESS_FEATURES = ["business_stars", "business_review_count", "business_latitude",
                     "business_longitude"]
TIP_FEATURES = ["tip_likes"]
CF_FEATURE = "cf_score"

# The feature vector, in order.
FEATURE_COLUMNS = [*VOTE_FEATURES, *USER_FEATURES, *BUSINESS_FEATURES, *TIP_FEATURES, CF_FEATURE]
SIDE_FEATURES = FEATURE_COLUMNS[:-1]


def user_side_table(votes: DataFrame, users: DataFrame, tips: DataFrame) -> DataFrame:
    """One row per user known to any user-keyed table, with the 22 user features.

    ``votes`` is ``review_vote_totals``, ``users`` is ``current_users`` and
    ``tips`` is ``last_tip_likes``; each already has one row per user.
    """
    profile = users.select(
        "user_id",
        F.col("review_count").alias("user_review_count"),
        F.col("fans").alias("user_fans"),
        F.col("average_stars").alias("user_average_stars"),
        F.col("elite_years").alias("user_elite_years"),
        F.col("useful").alias("user_useful"),
        F.col("funny").alias("user_funny"),
        F.col("cool").alias("user_cool"),
        *COMPLIMENT_COLUMNS,
    )
    return (
        votes.select("user_id", *VOTE_FEATURES)
        .join(profile, "user_id", "full_outer")
        .join(tips.select("user_id", "tip_likes"), "user_id", "full_outer")
    )


def business_side_table(businesses: DataFrame) -> DataFrame:
    """The four business features from ``current_businesses``."""
    return businesses.select(
        "business_id",
        F.col("stars").alias("business_stars"),
        F.col("review_count").alias("business_review_count"),
        F.col("latitude").alias("business_latitude"),
        F.col("longitude").alias("business_longitude"),
    )


def assemble_features(rows: DataFrame, user_side: DataFrame, business_side: DataFrame,
                      cf_scores: DataFrame, keep: list[str]) -> DataFrame:
    """``rows`` (with user_id, business_id and the ``keep`` columns) plus the 27 features.

    ``cf_scores`` holds (user_id, business_id, cf_score) for every pair of
    ``rows``. Row count is preserved; missing side-table values are NULL. The many user
    features come last, so no wide row is shuffled.
    """
    out = (
        rows.join(cf_scores.select("user_id", "business_id", "cf_score"),
                  ["user_id", "business_id"], "left")
        .join(business_side, "business_id", "left")
        .join(user_side, "user_id", "left")
    )
    return out.select(*keep, *FEATURE_COLUMNS)


def null_profile(features: DataFrame, columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """How many rows lack each feature: (feature, n_null, n_rows), one aggregate pass."""
    counts = features.agg(F.count(F.lit(1)).alias("_rows"),
                          *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("bigint").alias("n_null"),
                 F.col("_rows").cast("bigint").alias("n_rows"))
        for c in columns])).alias("r")).select("r.*")
