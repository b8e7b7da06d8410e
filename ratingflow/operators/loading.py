"""Parsing, validation and last-line-wins reduction of the raw tables.

Each loader returns plain DataFrames; callers decide what to persist. The
``*_quarantine`` helpers give the rows a loader rejects, so a job can write
them next to its clean output instead of silently dropping them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.parse import (
    elite_years,
    is_header_copy,
    parse_count,
    parse_stars,
)
from ratingflow.sources.tables import COMPLIMENT_COLUMNS

OK = "ok"
REJECTED = "rejected"


def parse_ratings(raw: DataFrame) -> DataFrame:
    """Every ratings line except header copies, with its parsed rating and a status.

    Columns: line_no, user_id, business_id, rating (NULL when rejected), status.
    Ids are kept exactly as given. Repeated rows and re-rated cells all stay.
    """
    rating = parse_stars("stars")
    return raw.where(~is_header_copy()).select(
        "line_no", "user_id", "business_id",
        rating.alias("rating"),
        F.when(rating.isNotNull(), F.lit(OK)).otherwise(F.lit(REJECTED)).alias("status"),
    )


def valid_ratings(raw: DataFrame) -> DataFrame:
    """The clean ratings: (line_no, user_id, business_id, rating) for every valid line."""
    rating = parse_stars("stars")
    return (
        raw.where(~is_header_copy())
        .select("line_no", "user_id", "business_id", rating.alias("rating"))
        .where(F.col("rating").isNotNull())
    )


def rejected_ratings(raw: DataFrame) -> DataFrame:
    """Ratings lines whose stars cannot be parsed as 1 to 5, with the raw text."""
    return (
        raw.where(~is_header_copy())
        .where(parse_stars("stars").isNull())
        .select("line_no", "user_id", "business_id", "stars")
    )


def parse_requests(raw: DataFrame) -> DataFrame:
    """Request lines other than header copies, in any order, duplicates kept.

    Columns: line_no, user_id, business_id, truth (NULL when absent or not a
    valid rating), labelled.
    """
    truth = parse_stars("stars")
    return raw.where(~is_header_copy()).select(
        "line_no", "user_id", "business_id",
        truth.alias("truth"),
        truth.isNotNull().alias("labelled"),
    )


def rejected_requests(raw: DataFrame) -> DataFrame:
    """Request lines whose truth is present but not a valid rating."""
    return (
        raw.where(~is_header_copy())
        .where(F.col("stars").isNotNull() & parse_stars("stars").isNull())
        .select("line_no", "user_id", "business_id", "stars")
    )


def parse_reviews(raw: DataFrame) -> DataFrame:
    """Review rows with vote counts parsed to integers and a status.

    Exact repeats are kept; each counts. ``status`` is 'rejected' when any of
    the three votes is missing or not a number.
    """
    useful, funny, cool = parse_count("useful"), parse_count("funny"), parse_count("cool")
    ok = useful.isNotNull() & funny.isNotNull() & cool.isNotNull()
    return raw.select(
        "review_id", "user_id", "business_id", F.col("stars").cast("double").alias("stars"),
        useful.alias("useful"), funny.alias("funny"), cool.alias("cool"),
        F.when(ok, F.lit(OK)).otherwise(F.lit(REJECTED)).alias("status"),
    )


def review_vote_totals(reviews: DataFrame) -> DataFrame:
    """Sum of parsed useful, funny and cool votes per user over all review rows.

    Unparseable votes add nothing; a total is NULL only when none of the user's
    values parse. Partial aggregation happens before the shuffle.
    """
    return reviews.groupBy("user_id").agg(
        F.sum(parse_count("useful")).alias("review_useful"),
        F.sum(parse_count("funny")).alias("review_funny"),
        F.sum(parse_count("cool")).alias("review_cool"),
    )


def _latest(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """Last line wins: per key, the values of the row with the greatest ``order``.

    ``max_by`` over a struct is a plain partial/final aggregate: it combines
    map-side, so a key with many lines never gathers them in one task.
    """
    packed = F.struct(*[F.col(c) for c in columns])
    return df.groupBy(key).agg(F.max_by(packed, F.col(order)).alias("_v")).select(
        key, *[F.col(f"_v.{c}").alias(c) for c in columns])


USER_PROFILE_COLUMNS = ["review_count", "fans", "average_stars", "elite_years", "useful",
                        "funny", "cool", *COMPLIMENT_COLUMNS]


def current_users(users: DataFrame, keep_line_no: bool = False) -> DataFrame:
    """One profile per user from the user's line with the highest line_no.

    ``elite`` becomes ``elite_years``; ``friends`` and ``name`` are not kept.
    """
    cols = (["line_no"] if keep_line_no else []) + USER_PROFILE_COLUMNS
    prepared = users.select("user_id", "line_no", "review_count", "fans", "average_stars",
                            elite_years("elite").alias("elite_years"), "useful", "funny",
                            "cool", *COMPLIMENT_COLUMNS)
    return _latest(prepared, "user_id", "line_no", cols)


BUSINESS_PROFILE_COLUMNS = ["stars", "review_count", "latitude", "longitude", "is_open"]


def current_businesses(businesses: DataFrame, keep_line_no: bool = False) -> DataFrame:
    """One profile per business from its line with the highest line_no."""
    cols = (["line_no"] if keep_line_no else []) + BUSINESS_PROFILE_COLUMNS
    return _latest(businesses, "business_id", "line_no", cols)


def last_tip_likes(tips: DataFrame) -> DataFrame:
    """Likes of each user's last tip in file order (earlier tips are overwritten).

    If the last tip's likes cannot be parsed, the user's value is NULL; an
    earlier tip never stands in.
    """
    last = _latest(tips, "user_id", "line_no", ["likes", "line_no"])
    return last.select("user_id", parse_count("likes").alias("tip_likes"))


def rejected_tips(tips: DataFrame) -> DataFrame:
    """Users whose last tip has likes that cannot be parsed."""
    last = _latest(tips, "user_id", "line_no", ["likes", "line_no"])
    return last.where(parse_count("likes").isNull()).select("user_id", "line_no", "likes")
