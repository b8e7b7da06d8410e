"""Readers for the review-site tables.

The tables arrive as Parquet exports of line-oriented text and JSON files.
Each reader selects only the columns its callers use, so Parquet column
pruning applies, and keeps the text types of the export: parsing happens in
``ratingflow.operators.loading`` where bad values can be quarantined.

The raw-file readers at the bottom read the original formats (a positional CSV
for ratings and requests, JSON Lines for the side tables) into the same shape,
numbering lines in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("ratings", "requests", "reviews", "users", "businesses", "tips", "rating_changes")

COMPLIMENTS = ("hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny",
               "writer", "photos")
COMPLIMENT_COLUMNS = tuple(f"compliment_{c}" for c in COMPLIMENTS)

RATING_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.StringType()),
])

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.StringType()),
    T.StructField("funny", T.StringType()),
    T.StructField("cool", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.TimestampType()),
])

USER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("member_since", T.TimestampType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("fans", T.LongType()),
        T.StructField("elite", T.StringType()),
        T.StructField("average_stars", T.DoubleType()),
        T.StructField("friends", T.StringType()),
    ]
    + [T.StructField(c, T.LongType()) for c in COMPLIMENT_COLUMNS]
    + [T.StructField("line_no", T.LongType())]
)

BUSINESS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.LongType()),
    T.StructField("categories", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

TIP_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("likes", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

CHANGE_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("op", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingest_time", T.TimestampType()),
])

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "requests": RATING_SCHEMA,
    "reviews": REVIEW_SCHEMA,
    "users": USER_SCHEMA,
    "businesses": BUSINESS_SCHEMA,
    "tips": TIP_SCHEMA,
    "rating_changes": CHANGE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read one exported table from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings", ["line_no", "user_id", "business_id", "stars"])


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests", ["line_no", "user_id", "business_id", "stars"])


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews",
                      ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool"])


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "users",
        ["user_id", "line_no", "review_count", "fans", "average_stars", "elite", "useful",
         "funny", "cool", *COMPLIMENT_COLUMNS])


def read_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "businesses",
        ["business_id", "line_no", "stars", "review_count", "latitude", "longitude", "is_open"])


def read_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tips", ["user_id", "line_no", "likes"])


# ---------------------------------------------------------------------------
# Original file formats


def with_line_numbers(df: DataFrame, start: int = 1) -> DataFrame:
    """Number the rows of a freshly scanned text source in file order.

    Rows of one file split are contiguous and in order, and splits of a file are
    ordered by their start offset. A small per-split count (one row per split)
    gives each split its first line number; no row leaves its partition.
    """
    meta = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
    )
    splits = meta.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first_rid"))
    # One row per file split: a global running sum over this table is cheap.
    from pyspark.sql import Window

    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_file", "_block", "_first_rid",
        F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_offset"))
    out = meta.join(splits, ["_file", "_block"]).withColumn(
        "line_no", (F.col("_offset") + F.col("_rid") - F.col("_first_rid") + F.lit(start)).cast("long"))
    return out.drop("_file", "_block", "_rid", "_first_rid", "_offset")
