"""Item-neighbour collaborative filtering: routes, candidates, top-k and scores.

The score of user ``u`` for business ``i``, first rule that applies:

1. ``u`` has no rating: the default 3.0;
2. ``i`` has no rating: ``u``'s mean rating;
3. weigh every business ``u`` rated (``i`` included) against ``i``, keep the
   ``k`` largest signed weights (ties: smaller business id), and return
   ``sum(r * w) / sum(|w|)``, or 3.0 when that denominator is 0.

Nothing is clipped: negative weights can push scores outside 1..5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.operators.similarity import ordered_pair, self_weights

DEFAULT_SCORE = 3.0
DEFAULT_K = 15

WARM = "warm"
COLD_USER = "cold_user"
COLD_BUSINESS = "cold_business"
ROUTES = (WARM, COLD_USER, COLD_BUSINESS)


def distinct_pairs(lines: DataFrame) -> DataFrame:
    """Distinct (user_id, business_id) among request lines."""
    return lines.select("user_id", "business_id").distinct()


def cold_start_routes(pairs: DataFrame, user_means: DataFrame, business_means: DataFrame,
                      default: float = DEFAULT_SCORE) -> DataFrame:
    """Route and fallback for each row of ``pairs`` (any extra columns are kept).

    'cold_user' (fallback ``default``) when the user has no rating, else
    'cold_business' (fallback: the user's mean) when the business has none,
    else 'warm' (fallback NULL). Two left joins to the small mean tables.
    """
    um = user_means.select("user_id", F.col("mean_rating").alias("_user_mean"))
    bm = business_means.select("business_id", F.lit(True).alias("_known_business"))
    joined = pairs.join(um, "user_id", "left").join(bm, "business_id", "left")
    route = (
        F.when(F.col("_user_mean").isNull(), F.lit(COLD_USER))
        .when(F.col("_known_business").isNull(), F.lit(COLD_BUSINESS))
        .otherwise(F.lit(WARM))
    )
    fallback = (
        F.when(F.col("_user_mean").isNull(), F.lit(default))
        .when(F.col("_known_business").isNull(), F.col("_user_mean"))
    )
    return joined.withColumn("route", route).withColumn("fallback", fallback.cast("double")) \
        .drop("_user_mean", "_known_business")


def neighbor_candidates(warm_pairs: DataFrame, matrix: DataFrame, chunk: int = 512) -> DataFrame:
    """Every business the user rated, with the user's cell rating, for each warm pair.

    Output: user_id, business_id (the target), neighbor_id, rating. The cells of a user
    with a long history are dealt out to parts of about ``chunk``, and the user's pairs go
    to each part, so no task makes all candidates of a very active user.
    """
    n_parts = matrix.groupBy("user_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(chunk)).cast("int").alias("_n_parts"))
    cells = matrix.join(n_parts, "user_id").select(
        "user_id", F.pmod(F.xxhash64("business_id"), F.col("_n_parts")).cast("int").alias("_part"),
        F.col("business_id").alias("neighbor_id"), "rating")
    pairs = warm_pairs.join(n_parts, "user_id").select(
        "user_id", "business_id", F.explode(F.sequence(F.lit(0), F.col("_n_parts") - 1)).alias("_part"))
    return pairs.join(cells, ["user_id", "_part"]).drop("_part")


def requested_pairs(candidates: DataFrame) -> DataFrame:
    """Unordered (business_a, business_b) pairs, a < b, that the candidates need.

    They are dealt out before repeats are dropped. Few pairs repeat within a task that makes
    candidates, so it would only gather them all in memory.
    """
    a, b = ordered_pair(F.col("business_id"), F.col("neighbor_id"))
    return (
        candidates.where(F.col("business_id") != F.col("neighbor_id"))
        .select(a.alias("business_a"), b.alias("business_b"))
        .repartition("business_a", "business_b")
        .distinct()
    )


def attach_weights(candidates: DataFrame, pair_weights: DataFrame, degrees: DataFrame) -> DataFrame:
    """Weight of each candidate neighbour against its target.

    ``pair_weights`` holds (business_a, business_b, n_common, weight) with a < b;
    the target's weight against itself comes from ``degrees``.
    """
    table = pair_weights.select("business_a", "business_b", "n_common", "weight").unionByName(
        self_weights(degrees))
    a, b = ordered_pair(F.col("business_id"), F.col("neighbor_id"))
    keyed = candidates.withColumn("business_a", a).withColumn("business_b", b)
    return keyed.join(table, ["business_a", "business_b"]).drop("business_a", "business_b")


def rank_neighbors(weighted: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Keep the ``k`` largest weights per (user_id, business_id); ties by neighbor_id.

    A ``row_number`` filter over a window: Spark plans it as a window group
    limit, which also trims each group to ``k`` rows before the shuffle.
    """
    order = Window.partitionBy("user_id", "business_id").orderBy(
        F.col("weight").desc(), F.col("neighbor_id").asc())
    return weighted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def with_running_sums(ranked: DataFrame) -> DataFrame:
    """``rank_neighbors`` with sum(r * w) and sum(|w|) up to each rank, and whether it is the last one."""
    group = Window.partitionBy("user_id", "business_id").orderBy("rank")
    running = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.select(
        "*", F.sum(F.col("rating") * F.col("weight")).over(running).alias("weighted_sum"),
        F.sum(F.abs(F.col("weight"))).over(running).alias("weight_sum"),
        F.lead("rank").over(group).isNull().alias("last"))


def score_ranked(ranked: DataFrame, default: float = DEFAULT_SCORE) -> DataFrame:
    """sum(r * w) / sum(|w|) per (user_id, business_id); ``default`` when the sum is 0."""
    agg = ranked.groupBy("user_id", "business_id").agg(
        F.sum(F.col("rating") * F.col("weight")).alias("_num"),
        F.sum(F.abs(F.col("weight"))).alias("_den"),
    )
    score = F.when(F.col("_den") == 0, F.lit(default)).otherwise(F.col("_num") / F.col("_den"))
    return agg.select("user_id", "business_id", score.alias("cf_score"))
