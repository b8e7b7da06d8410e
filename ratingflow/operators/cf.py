"""End-to-end item-neighbour CF over a ratings source.

``CfModel`` bundles what scoring needs: the utility matrix, the business and
user means and the per-business degrees. Build it from valid rating rows
(means over all rows, as the batch job does) or from a matrix alone (means
over cells, as after merging a change stream).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators import matrix as mx
from ratingflow.operators import neighbors as nb
from ratingflow.operators import similarity as sim
from ratingflow.operators.common_raters import (NumberedMatrix, cell_scores, number_businesses, rank_requests,
                                                requested_candidates)
from ratingflow.session import store

MOST_RATERS = 10_000  # of a business whose cells and requests one task scores


@dataclass(frozen=True)
class CfModel:
    matrix: DataFrame          # user_id, business_id, rating
    business_means: DataFrame  # business_id, mean_rating
    user_means: DataFrame      # user_id, mean_rating
    degrees: DataFrame         # business_id, n_raters, constant
    scale: float = sim.SCALE
    default: float = nb.DEFAULT_SCORE

    @staticmethod
    def from_valid(valid: DataFrame) -> "CfModel":
        """Reduce the rating rows to one table of cells, and derive the rest from it.

        The table is written to the shared folder, so jobs that need the matrix, the
        means and the degrees scan and shuffle the ratings once.
        """
        # With all of a user's cells in one file, what is summed by user is nearly done before the next shuffle.
        cells = mx.rating_cells(valid.repartition("user_id")).sortWithinPartitions("user_id")
        return CfModel.from_cells(store(cells, "rating_cells"))

    @staticmethod
    def from_cells(cells: DataFrame) -> "CfModel":
        """From a stored table of ``matrix.rating_cells``."""
        matrix = cells.select("user_id", "business_id", "rating", "n_rows")
        facts = store(mx.business_facts(cells), "business_facts")
        return CfModel(matrix=matrix, business_means=facts.select("business_id", "mean_rating", "n_rows"),
                       user_means=mx.cell_means(cells, "user_id"), degrees=facts.select("business_id", "n_raters", "constant"))

    @staticmethod
    def from_matrix(matrix: DataFrame) -> "CfModel":
        return CfModel(matrix=matrix, business_means=mx.matrix_means(matrix, "business_id"),
                       user_means=mx.matrix_means(matrix, "user_id"),
                       degrees=mx.business_degrees(matrix))


def routed_pairs(model: CfModel, lines: DataFrame) -> DataFrame:
    """Distinct (user, business) pairs of ``lines`` with their cold-start route."""
    return nb.cold_start_routes(nb.distinct_pairs(lines), model.user_means,
                                model.business_means, model.default)


def warm_candidates(model: CfModel, routed: DataFrame) -> DataFrame:
    warm = routed.where(F.col("route") == nb.WARM).select("user_id", "business_id")
    return nb.neighbor_candidates(warm, model.matrix)


def requested_similarity(model: CfModel, candidates: DataFrame) -> DataFrame:
    """Weights of the business pairs that the candidates need."""
    pairs = nb.requested_pairs(candidates)
    return sim.similarity_for_pairs(pairs, model.matrix, model.business_means, model.degrees,
                                    model.scale)


def numbered(model: CfModel) -> NumberedMatrix:
    return number_businesses(model.matrix, model.business_means, model.degrees)


def warm_requests(cells: NumberedMatrix, routed: DataFrame) -> DataFrame:
    """The warm pairs of ``routed`` (any extra columns are kept), with businesses as numbers."""
    return cells.requests(routed.where(F.col("route") == nb.WARM).drop("route", "fallback"))


def ranked_neighbors(model: CfModel, cells: NumberedMatrix, requests: DataFrame, k: int | None = nb.DEFAULT_K,
                     exclude_self: bool = False, most_raters: int = MOST_RATERS) -> DataFrame:
    """The ``k`` (or all) best neighbours of each of ``requests`` (from ``warm_requests``), with ``rank_requests``'s columns.

    A task ranks all requests for a block of businesses. For businesses with more than ``most_raters`` raters that would
    be too much; their candidates are written out, weighed and ranked by all tasks.
    """
    few = F.col("n_raters") <= most_raters
    ranked = rank_requests(cells, requests.where(few), most_raters, k, exclude_self, model.scale)
    if cells.businesses.where(~few).isEmpty():
        return ranked
    popular = requests.where(~few)
    found = weigh_candidates(model, cells, requested_candidates(cells, popular), exclude_self)
    if k is None:
        found = found.withColumn("rank", F.lit(0))
    else:
        found = nb.with_running_sums(nb.rank_neighbors(found, k))
    back = popular.select("list", *(c for c in ranked.columns if c in popular.columns))
    return ranked.unionByName(found.withColumnRenamed("user_id", "list").join(back, ["list", "business_id"]).select(*ranked.columns))


def weigh_candidates(model: CfModel, cells: NumberedMatrix, candidates: DataFrame,
                     exclude_self: bool = False) -> DataFrame:
    """Candidates of ``requested_candidates`` with their weights; the places of the lists stand for the users."""
    if exclude_self:
        candidates = candidates.where(F.col("neighbor_id") != F.col("business_id"))
    weights = sim.weigh_numbered_pairs(nb.requested_pairs(candidates), cells, model.scale)
    degrees = cells.businesses.select(F.col("number").alias("business_id"), "n_raters", "constant")
    return nb.attach_weights(candidates.withColumnRenamed("list", "user_id"), weights, degrees)


def final_scores(ranked: DataFrame, default: float = nb.DEFAULT_SCORE) -> DataFrame:
    """(user_id, business_id, cf_score) from ``ranked_neighbors``."""
    score = F.when(F.col("weight_sum") == 0, F.lit(default)).otherwise(F.col("weighted_sum") / F.col("weight_sum"))
    return ranked.where("last").select("user_id", "business_id", score.alias("cf_score"))


def pair_scores(model: CfModel, lines: DataFrame, k: int = nb.DEFAULT_K,
                exclude_self: bool = False, known: DataFrame | None = None,
                cells: NumberedMatrix | None = None) -> DataFrame:
    """CF score and route for each distinct (user, business) of ``lines``.

    With ``exclude_self`` a business that the user has rated is no neighbour of
    itself. ``known`` may hold the weights of all co-rated pairs; then only the
    gap of the means is left to compute, for pairs without a common rater. ``cells`` may
    hold ``numbered(model)``, for callers that score several tables.
    """
    routed = routed_pairs(model, lines)
    if known is None:
        routed = store(routed, "routed_pairs")  # read to rank neighbours, and again to add the fallbacks
        cells = cells or numbered(model)
        ranked = ranked_neighbors(model, cells, warm_requests(cells, routed), k, exclude_self)
        warm_scores = cells.name(final_scores(ranked, model.default), "business_id")
    else:
        candidates = warm_candidates(model, routed)
        if exclude_self:
            candidates = candidates.where(F.col("neighbor_id") != F.col("business_id"))
        weights = sim.fill_gap_weights(nb.requested_pairs(candidates), known, model.business_means, model.scale)
        weighted = nb.attach_weights(candidates, weights, model.degrees)
        warm_scores = nb.score_ranked(nb.rank_neighbors(weighted, k), model.default)
    return routed.join(warm_scores, ["user_id", "business_id"], "left").select(
        "user_id", "business_id", "route",
        F.coalesce(F.col("fallback"), F.col("cf_score"), F.lit(model.default)).alias("cf_score"))


def score_lines(model: CfModel, lines: DataFrame, k: int = nb.DEFAULT_K, cells: NumberedMatrix | None = None) -> DataFrame:
    """Every line of ``lines`` (any columns, including user_id and business_id) with
    its ``route`` and ``cf_score``. Repeated pairs are scored once and share it."""
    return lines.join(pair_scores(model, lines, k, cells=cells), ["user_id", "business_id"], "left")


def training_scores(model: CfModel, k: int = nb.DEFAULT_K, exclude_self: bool = False,
                    most_raters: int = MOST_RATERS) -> DataFrame:
    """CF score of every matrix cell (user, business) against the user's other cells.

    The candidates of a cell are all cells of the same user, so they are never
    written out: a block of businesses gets the rating lists of its raters, weighs
    its businesses against all others in them and scores its cells in place. Businesses
    with more than ``most_raters`` raters would be too much for one task; their
    cells are scored like requests. The target's own cell counts with its
    self-weight unless ``exclude_self`` (leave-self-out).
    """
    stored = numbered(model)
    scores = cell_scores(stored, most_raters, k, exclude_self, model.scale, model.default)
    cells = model.matrix.select("user_id", "business_id")
    popular = stored.businesses.where(F.col("n_raters") > most_raters)
    if not popular.isEmpty():
        asked = cells.join(popular.select("business_id"), "business_id")
        ranked = ranked_neighbors(model, stored, stored.requests(asked), k, exclude_self, most_raters)
        found = stored.name(final_scores(ranked, model.default), "business_id")
        # A user whose only cell is the target has no candidate when it is excluded.
        scores = scores.unionByName(asked.where("user_id is not null").join(found, ["user_id", "business_id"], "left").select(
            "user_id", "business_id", F.coalesce("cf_score", F.lit(model.default)).alias("cf_score")))
    unknown = cells.where("user_id is null or business_id is null")
    return scores.unionByName(unknown.withColumn("cf_score", F.lit(model.default)))
