"""Item-to-item similarity with the three-tier weight.

For businesses ``a`` and ``b`` let ``n`` be the number of users with a cell in
both, ``x``/``y`` their cell ratings and ``mu`` a business's mean rating:

* ``n <= 1``: mean gap, ``(5 - |mu_a - mu_b|) / 5``;
* ``n == 2``: rating gap, the mean over both users of ``(5 - |x - y|) / 5``;
* ``n >= 3``: Pearson correlation centred on the co-raters' means, 0 when
  either side is constant.

Seven sums serve every tier: ``n, sum x, sum y, sum x^2, sum y^2, sum xy`` and
``sum |x - y|``. For whole or half stars they are exact in doubles, so weights
do not depend on partitioning or summation order. For other ratings they are
rounded, so whether a side is constant is told by its least and greatest rating.

Pairs are weighed from sums that ``common_raters`` adds up block by block; it finds the
co-ratings of requested pairs too. ``all_co_rated_pairs`` gives the co-ratings of every pair:
the self-join of the matrix on the user. Each user's cells are split into salt buckets of at
most ``chunk`` cells on one side, with the other side replicated once per bucket, so a very
active user is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.common_raters import (BLOCK_CELLS, SUMS, NumberedMatrix, number_businesses, sums_of_all_pairs,
                                                sums_of_pairs)
from ratingflow.operators.matrix import business_degrees

SCALE = 5.0
DEFAULT_SALT_CHUNK = 512


def gap_weight(mean_a: Column, mean_b: Column, scale: float = SCALE) -> Column:
    return (F.lit(scale) - F.abs(mean_a - mean_b)) / F.lit(scale)


def tier_weight(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column,
                sad: Column, constant: Column, mean_a: Column, mean_b: Column,
                scale: float = SCALE) -> Column:
    """The three-tier weight from the co-rating sums, whether either side is constant,
    and the two means."""
    var_a = n * sxx - sx * sx
    var_b = n * syy - sy * sy
    cov = n * sxy - sx * sy
    pearson = F.when(constant | (var_a <= 0) | (var_b <= 0), F.lit(0.0)).otherwise(
        cov / F.sqrt(var_a * var_b))
    return (
        F.when(n <= 1, gap_weight(mean_a, mean_b, scale))
        .when(n == 2, (F.lit(2 * scale) - sad) / F.lit(2 * scale))
        .otherwise(pearson)
    )


def pair_sums(co: DataFrame, times: str | None = None) -> DataFrame:
    """The seven sums per (business_a, business_b) from co-rating rows, and whether
    all ratings of either side are equal (``constant``).

    A plain grouped aggregate: partial sums are formed before the shuffle, so a
    pair with many co-raters is reduced map-side. ``times`` names a column that tells
    how many users a row stands for.
    """
    x, y = F.col("rating_a"), F.col("rating_b")

    def total(value: Column) -> Column:
        return F.sum(value * F.col(times) if times else value)

    return co.groupBy("business_a", "business_b").agg(
        (F.sum(times) if times else F.count(F.lit(1))).alias("n_common"),
        total(x).alias("sx"), total(y).alias("sy"),
        total(x * x).alias("sxx"), total(y * y).alias("syy"),
        total(x * y).alias("sxy"), total(F.abs(x - y)).alias("sad"),
        ((F.min(x) == F.max(x)) | (F.min(y) == F.max(y))).alias("constant"),
    )


def ordered_pair(a: Column, b: Column) -> tuple[Column, Column]:
    """(smaller id, larger id) in binary string order."""
    return F.least(a, b), F.greatest(a, b)


def salted_user_self_join(matrix: DataFrame, chunk: int = DEFAULT_SALT_CHUNK,
                          ordered: bool = False) -> DataFrame:
    """Pairs of cells of the same user: (user_id, business_a, rating_a, business_b, rating_b).

    With ``ordered=False`` only a < b is produced (each unordered pair once);
    with ``ordered=True`` every ordered pair, including a == b.

    Users with more than ``chunk`` cells are split: the left side is bucketed by
    a hash of the business into ``ceil(degree / chunk)`` salts and the right
    side is replicated once per salt, so no task joins more than ``chunk`` left
    cells of one user. Users below the chunk size are not replicated.
    """
    degree = matrix.groupBy("user_id").agg(F.count(F.lit(1)).alias("_deg"))
    cells = matrix.join(degree, "user_id").withColumn(
        "_n_salts", F.greatest(F.lit(1), F.ceil(F.col("_deg") / F.lit(chunk))).cast("int"))
    left = cells.select(
        "user_id",
        F.col("business_id").alias("business_a"),
        F.col("rating").alias("rating_a"),
        F.pmod(F.xxhash64("business_id"), F.col("_n_salts")).cast("int").alias("_salt"),
    )
    right = cells.select(
        "user_id",
        F.col("business_id").alias("business_b"),
        F.col("rating").alias("rating_b"),
        F.explode(F.sequence(F.lit(0), F.col("_n_salts") - 1)).alias("_salt"),
    )
    joined = left.join(right, ["user_id", "_salt"])
    if not ordered:
        joined = joined.where(F.col("business_a") < F.col("business_b"))
    return joined.drop("_salt")


def all_co_rated_pairs(matrix: DataFrame, chunk: int = DEFAULT_SALT_CHUNK) -> DataFrame:
    """Co-rating rows (business_a, business_b, user_id, rating_a, rating_b) for
    every unordered pair of distinct businesses sharing a rater."""
    return salted_user_self_join(matrix, chunk).select(
        "business_a", "business_b", "user_id", "rating_a", "rating_b")


def similarity_for_pairs(pairs: DataFrame, matrix: DataFrame, means: DataFrame,
                         degrees: DataFrame, scale: float = SCALE) -> DataFrame:
    """Three-tier weight for each wanted (business_a, business_b), a < b.

    A pair with an unrated business has no common rater and no weight.
    """
    numbered = number_businesses(matrix, means, degrees)
    key = ["business_a", "business_b"]
    known = weigh_numbered_pairs(numbered.number(numbered.number(pairs.select(*key), "business_a"), "business_b"),
                                 numbered, scale)
    return pairs.join(numbered.name(known, *key), key, "left").select(
        *key, F.coalesce("n_common", F.lit(0)).cast("bigint").alias("n_common"), "weight")


def weigh_numbered_pairs(pairs: DataFrame, numbered: NumberedMatrix, scale: float = SCALE) -> DataFrame:
    """``similarity_for_pairs`` for pairs of numbers, which come back as numbers."""
    return weigh_named_sums(sums_of_pairs(pairs, numbered), scale)


def fill_gap_weights(pairs: DataFrame, known: DataFrame, means: DataFrame,
                     scale: float = SCALE) -> DataFrame:
    """Weight of each wanted pair: from ``known`` (all co-rated pairs), else the mean gap."""
    mean = {s: means.select(F.col("business_id").alias(f"business_{s}"),
                            F.col("mean_rating").alias(f"_mu_{s}")) for s in "ab"}
    joined = (pairs.join(known, ["business_a", "business_b"], "left")
              .join(mean["a"], "business_a", "left").join(mean["b"], "business_b", "left"))
    return joined.select(
        "business_a", "business_b", F.coalesce("n_common", F.lit(0)).alias("n_common"),
        F.coalesce("weight", gap_weight(F.col("_mu_a"), F.col("_mu_b"), scale)).alias("weight"))


def all_pairs_similarity(matrix: DataFrame, means: DataFrame, scale: float = SCALE,
                         chunk: int = BLOCK_CELLS) -> DataFrame:
    """Weight of every unordered pair of distinct businesses with a common rater.

    One task weighs the pairs of businesses that have about ``chunk`` ratings.
    """
    return weigh_named_sums(sums_of_all_pairs(number_businesses(matrix, means, business_degrees(matrix), chunk)), scale)


def weigh_named_sums(sums: DataFrame, scale: float = SCALE) -> DataFrame:
    """(business_a, business_b, n_common, weight) from sums that come with ids and mean ratings."""
    weight = tier_weight(*map(F.col, SUMS), F.col("mean_a"), F.col("mean_b"), scale)
    return sums.select("business_a", "business_b", "n_common", weight.alias("weight"))


def weigh_sums(sums: DataFrame, means: DataFrame, scale: float = SCALE) -> DataFrame:
    """(business_a, business_b, n_common, weight) from the seven sums of co-rated pairs."""
    mean_a = means.select(F.col("business_id").alias("business_a"),
                          F.col("mean_rating").alias("_mu_a"))
    mean_b = means.select(F.col("business_id").alias("business_b"),
                          F.col("mean_rating").alias("_mu_b"))
    joined = sums.join(mean_a, "business_a", "left").join(mean_b, "business_b", "left")
    weight = tier_weight(F.col("n_common"), F.col("sx"), F.col("sy"), F.col("sxx"),
                         F.col("syy"), F.col("sxy"), F.col("sad"), F.col("constant"),
                         F.col("_mu_a"), F.col("_mu_b"), scale)
    return joined.select("business_a", "business_b", "n_common", weight.alias("weight"))


def self_weights(degrees: DataFrame) -> DataFrame:
    """Weight of each business against itself, as a (b, b) pair row.

    All its raters are co-raters with x == y: 1, except 0 when it has three or
    more raters and they all gave the same rating (degenerate Pearson).
    """
    weight = F.when((F.col("n_raters") >= 3) & F.col("constant"), F.lit(0.0)).otherwise(F.lit(1.0))
    return degrees.select(
        F.col("business_id").alias("business_a"), F.col("business_id").alias("business_b"),
        F.col("n_raters").alias("n_common"), weight.alias("weight"))
