"""The utility matrix and per-user / per-business rating statistics.

All inputs are valid ratings ``(line_no, user_id, business_id, rating)``.
Every operator is a single ``groupBy`` whose aggregates combine map-side, so a
hot business (or user) is reduced before the shuffle rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rating_cells(valid: DataFrame) -> DataFrame:
    """The utility matrix with each cell's ``rating_sum`` over all its valid lines.

    Means and degrees follow from it, so the lines themselves are read once.
    """
    return valid.groupBy("user_id", "business_id").agg(
        F.max_by("rating", "line_no").alias("rating"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("rating").alias("rating_sum"),
    )


def cell_means(cells: DataFrame, key: str) -> DataFrame:
    """Mean rating by ``key`` over all valid rows, from ``rating_cells``."""
    return cells.groupBy(key).agg(
        (F.sum("rating_sum") / F.sum("n_rows")).alias("mean_rating"), F.sum("n_rows").alias("n_rows"))


def business_facts(cells: DataFrame) -> DataFrame:
    """``cell_means`` and ``business_degrees`` of all businesses in one pass over ``rating_cells``."""
    return cells.groupBy("business_id").agg(
        (F.sum("rating_sum") / F.sum("n_rows")).alias("mean_rating"), F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_raters"), (F.min("rating") == F.max("rating")).alias("constant"))


def utility_matrix(valid: DataFrame) -> DataFrame:
    """One rating per (user, business) cell: the cell's valid line with the highest
    line_no wins. ``n_rows`` counts the cell's valid lines."""
    return valid.groupBy("user_id", "business_id").agg(
        F.max_by("rating", "line_no").alias("rating"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def user_means(valid: DataFrame) -> DataFrame:
    """Mean rating per user over all valid rows, repeats and re-ratings counted."""
    return valid.groupBy("user_id").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_rows"))


def business_means(valid: DataFrame) -> DataFrame:
    """Mean rating per business over all valid rows, repeats counted."""
    return valid.groupBy("business_id").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_rows"))


def matrix_means(matrix: DataFrame, key: str) -> DataFrame:
    """Mean over the cells of a matrix (one value per cell) by ``key``."""
    return matrix.groupBy(key).agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_cells"))


def business_raters(matrix: DataFrame) -> DataFrame:
    """Distinct raters of each business, sorted by binary string order.

    The array is the requested output itself, so its size is the business's
    degree; use ``business_degrees`` when only the count is needed.
    """
    return matrix.groupBy("business_id").agg(
        F.array_sort(F.collect_list("user_id")).alias("raters"),
        F.count(F.lit(1)).alias("n_raters"),
    )


def user_rated_businesses(matrix: DataFrame) -> DataFrame:
    """Distinct businesses each user rated, sorted by binary string order."""
    return matrix.groupBy("user_id").agg(
        F.array_sort(F.collect_list("business_id")).alias("businesses"),
        F.count(F.lit(1)).alias("n_businesses"),
    )


def business_degrees(matrix: DataFrame) -> DataFrame:
    """Number of distinct raters per business, plus what the self-weight needs:
    whether all of the business's cell ratings are equal."""
    return matrix.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_raters"),
        (F.min("rating") == F.max("rating")).alias("constant"),
    )


def user_degrees(matrix: DataFrame) -> DataFrame:
    return matrix.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))


def duplicate_rating_cells(valid: DataFrame) -> DataFrame:
    """Cells rated more than once: row count, distinct numeric values, first and kept rating."""
    return (
        valid.groupBy("user_id", "business_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("rating").alias("n_distinct_stars"),
            F.min_by("rating", "line_no").alias("first_rating"),
            F.max_by("rating", "line_no").alias("kept_rating"),
        )
        .where(F.col("n_rows") >= 2)
    )


def business_rating_volume(valid: DataFrame) -> DataFrame:
    """Valid rows, distinct raters and share of all valid rows per business.

    Distinct raters are counted from the per-cell reduction (one shuffle on the
    cell key), then rolled up per business. The grand total is a scalar
    subquery over the same per-business rows, so no row is joined to it.
    """
    cells = valid.groupBy("business_id", "user_id").agg(F.count(F.lit(1)).alias("c"))
    per_business = cells.groupBy("business_id").agg(
        F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_raters"))
    total = per_business.agg(F.sum("n_rows")).scalar()
    return per_business.select(
        "business_id", "n_rows", "n_raters", (F.col("n_rows") / total).alias("share"))
