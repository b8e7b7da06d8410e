"""Loading and data-quality jobs over one data folder.

The loaders parse the raw text-typed exports, keep the clean rows and write
the rows they reject to a quarantine table next to them, so nothing bad is
dropped silently. ``out_dir`` names where the tables go; by default a new
folder under the session's shared checkpoint folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.parse import is_header_copy, parse_count, parse_stars
from ratingflow.operators import loading
from ratingflow.operators import matrix as mx
from ratingflow.session import fresh_state_path
from ratingflow.sources import tables


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else fresh_state_path(spark, name)


def load_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse ratings; write the clean table and the quarantine; return every
    non-header line with its rating and status, read back from what was written."""
    out = _out(spark, out_dir, "load_ratings")
    raw = tables.read_ratings(spark, data_dir)
    loading.valid_ratings(raw).write.mode("overwrite").parquet(f"{out}/ratings_clean")
    loading.rejected_ratings(raw).write.mode("overwrite").parquet(f"{out}/ratings_quarantine")
    clean = spark.read.parquet(f"{out}/ratings_clean").select(
        "line_no", "user_id", "business_id", "rating", F.lit(loading.OK).alias("status"))
    rejected = spark.read.parquet(f"{out}/ratings_quarantine").select(
        "line_no", "user_id", "business_id", F.lit(None).cast("double").alias("rating"),
        F.lit(loading.REJECTED).alias("status"))
    return clean.unionByName(rejected)


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request lines other than header copies, with the optional truth parsed."""
    return loading.parse_requests(tables.read_requests(spark, data_dir))


def load_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reviews with parsed vote counts; rows with an unparseable vote are also
    written to a quarantine table."""
    out = _out(spark, out_dir, "load_reviews")
    parsed = loading.parse_reviews(tables.read_reviews(spark, data_dir))
    parsed.write.mode("overwrite").parquet(f"{out}/reviews_parsed")
    result = spark.read.parquet(f"{out}/reviews_parsed")
    result.where(F.col("status") == loading.REJECTED).write.mode("overwrite").parquet(
        f"{out}/reviews_quarantine")
    return result


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profile per user (latest line wins), with elite years counted."""
    return loading.current_users(tables.read_users(spark, data_dir))


def load_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profile per business (latest line wins)."""
    return loading.current_businesses(tables.read_businesses(spark, data_dir))


def load_tips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Likes of each user's last tip; users whose last likes cannot be parsed are
    written to a quarantine table (their value stays NULL)."""
    out = _out(spark, out_dir, "load_tips")
    tips = tables.read_tips(spark, data_dir)
    loading.rejected_tips(tips).write.mode("overwrite").parquet(f"{out}/tips_quarantine")
    return loading.last_tip_likes(tips)


def review_vote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of useful, funny and cool votes over each user's reviews."""
    return loading.review_vote_totals(tables.read_reviews(spark, data_dir))


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header copies, unparseable values and repeated records per raw table.

    One aggregate per table (a single scan each), then unpivoted to
    (table_name, issue, n); distinct-id counts are exact, with partial
    aggregation before the shuffle.
    """
    def header_and_stars(name: str, null_is_bad: bool) -> DataFrame:
        raw = tables.read_table(spark, data_dir, name, ["user_id", "business_id", "stars"])
        header = is_header_copy()
        bad = ~header & parse_stars("stars").isNull()
        if not null_is_bad:
            bad = bad & F.col("stars").isNotNull()
        return raw.agg(F.count_if(header).alias("header_copy"),
                       F.count_if(bad).alias("bad_stars")) \
            .unpivot([], ["header_copy", "bad_stars"], "issue", "n") \
            .select(F.lit(name).alias("table_name"), "issue", "n")

    reviews = tables.read_table(spark, data_dir, "reviews", ["review_id", "useful", "funny", "cool"])
    bad_votes = (parse_count("useful").isNull() | parse_count("funny").isNull()
                 | parse_count("cool").isNull())
    review_issues = reviews.agg(
        F.count_if(bad_votes).alias("bad_votes"),
        (F.count(F.lit(1)) - F.count_distinct("review_id")).alias("repeated_review"),
    ).unpivot([], ["bad_votes", "repeated_review"], "issue", "n").select(
        F.lit("reviews").alias("table_name"), "issue", "n")

    def repeated_id(name: str, key: str) -> DataFrame:
        df = tables.read_table(spark, data_dir, name, [key])
        return df.agg((F.count(F.lit(1)) - F.count_distinct(key)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit("repeated_id").alias("issue"), "n")

    tips = tables.read_table(spark, data_dir, "tips", ["likes"])
    tip_issues = tips.agg(F.count_if(parse_count("likes").isNull()).alias("n")).select(
        F.lit("tips").alias("table_name"), F.lit("bad_likes").alias("issue"), "n")

    parts = [
        header_and_stars("ratings", null_is_bad=True),
        header_and_stars("requests", null_is_bad=True),
        review_issues,
        repeated_id("users", "user_id"),
        repeated_id("businesses", "business_id"),
        tip_issues,
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", "issue", F.col("n").cast("bigint"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings rows and request lines whose user or business has no profile."""
    valid = loading.valid_ratings(tables.read_ratings(spark, data_dir)).select(
        F.lit("ratings").alias("source"), "user_id", "business_id")
    requests = loading.parse_requests(tables.read_requests(spark, data_dir)).select(
        F.lit("requests").alias("source"), "user_id", "business_id")
    refs = valid.unionByName(requests)
    users = tables.read_table(spark, data_dir, "users", ["user_id"])
    businesses = tables.read_table(spark, data_dir, "businesses", ["business_id"])
    user_orphans = refs.join(users, "user_id", "left_anti").groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_ids")) \
        .withColumn("kind", F.lit("user"))
    business_orphans = refs.join(businesses, "business_id", "left_anti").groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("business_id").alias("n_ids")) \
        .withColumn("kind", F.lit("business"))
    found = user_orphans.unionByName(business_orphans)
    # All four (source, kind) rows, zero when nothing is orphaned.
    grid = (
        spark.range(1)
        .select(F.explode(F.array(
            *[F.struct(F.lit(s).alias("source"), F.lit(k).alias("kind"))
              for s in ("ratings", "requests") for k in ("user", "business")])).alias("g"))
        .select("g.source", "g.kind")
    )
    return grid.join(found, ["source", "kind"], "left").select(
        "source", "kind",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_ids", F.lit(0)).cast("bigint").alias("n_ids"))


def user_mean_vs_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rater's mean valid rating next to the average stars of their current profile."""
    means = mx.user_means(loading.valid_ratings(tables.read_ratings(spark, data_dir)))
    profiles = loading.current_users(tables.read_users(spark, data_dir)).select(
        "user_id", "average_stars")
    return means.join(profiles, "user_id").select(
        "user_id", "mean_rating", "average_stars",
        (F.col("mean_rating") - F.col("average_stars")).alias("gap"))
