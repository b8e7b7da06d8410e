"""Reports on the whole site and inputs for models that must not see the future.

``ratings_by_place_and_category`` rolls ratings up, ``audience_overlap`` estimates common raters from summaries,
``features_as_of_rating`` tells what was known at each moment, and ``predict_latent_factors`` scores pairs for which
neighbours have little to say.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingflow.operators import cf
from ratingflow.plans.inputs import request_lines, valid_ratings
from ratingflow.session import checkpoint_dir, fresh_state_path
from ratingflow.sources import tables
from ratingflow.streaming.changes import distinct_events, first_arrivals

#: Raters that a summary holds one by one, as a power of two; up to so many its counts are exact.
SUMMARY_BITS = 16
#: Share of all ratings from which a business is much rated. So there are at most 1,000 of them.
MUCH_RATED = 0.001
#: Seconds of one block of a history, about a month: longer histories are spread over tasks.
BLOCK_MICROS = 30 * 86_400 * 1_000_000
UNKNOWN = "?"


def ratings_by_place_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, distinct raters and mean rating by state, city and category, with all subtotals.

    A rating counts once under each label of its business, but only once where categories play no part.
    """
    profiles = tables.read_table(spark, data_dir, "businesses").groupBy("business_id").agg(
        F.max_by(F.struct("state", "city", "categories"), "line_no").alias("p"))
    labels = F.array_distinct(F.filter(F.transform(F.split("p.categories", ","), lambda x: F.trim(x)), lambda x: x != ""))
    profiles = profiles.select("business_id", "p.state", "p.city", labels.alias("labels"))
    # one row for each user and business before the subtotals multiply them
    cells = valid_ratings(spark, data_dir).groupBy("business_id", "user_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total"))
    rows = cells.join(profiles, "business_id", "left").select(
        F.coalesce("state", F.lit(UNKNOWN)).alias("state"), F.coalesce("city", F.lit(UNKNOWN)).alias("city"),
        F.when(F.size("labels") > 0, F.col("labels")).otherwise(F.array(F.lit(UNKNOWN))).alias("labels"), "user_id", "n", "total")

    def rolled_up(rows: DataFrame, levels: dict[str, list[str]], columns: list[str]) -> DataFrame:
        used = [F.grouping(c).alias(f"_{c}") for c in columns]
        found = rows.groupingSets([[F.col(c) for c in x] for x in levels.values()], *columns).agg(
            F.sum("n").cast("long").alias("n_ratings"), F.count_distinct("user_id").alias("n_users"), F.sum("total").alias("total"), *used)
        level = F.coalesce(*[F.when(F.concat(*[F.col(f"_{c}") for c in columns]) == "".join("01"[c not in x] for c in columns), name)
                             for name, x in levels.items()])
        return found.select(level.alias("level"), *[
            (F.when(F.col(f"_{c}") == 0, F.col(c)).otherwise(F.lit("*")) if c in columns else F.lit("*")).alias(c)
            for c in ("state", "city", "category")], "n_ratings", "n_users", (F.col("total") / F.col("n_ratings")).alias("mean_rating"))

    places = rolled_up(rows, {"all": [], "state": ["state"], "city": ["state", "city"]}, ["state", "city"])
    labelled = rows.select("*", F.explode("labels").alias("category"))
    categories = rolled_up(labelled, {"category": ["category"], "state+category": ["state", "category"],
                                      "city+category": ["state", "city", "category"]}, ["state", "city", "category"])
    return places.union(categories).where("n_ratings > 0")


def audience_overlap(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimated raters of each two much-rated businesses, and of both.

    Writes a summary of each business under ``out_dir``. A later one is added with ``theta_union``.
    """
    out = out_dir or fresh_state_path(spark, "audiences")
    valid = valid_ratings(spark, data_dir)
    counts = valid.groupBy("business_id").agg(F.count("*").alias("n"))
    much = counts.where(F.col("n") >= MUCH_RATED * counts.agg(F.sum("n")).scalar()).select("business_id")
    raters = valid.join(much, "business_id").select("business_id", "user_id").distinct()
    raters.groupBy("business_id").agg(F.theta_sketch_agg("user_id", SUMMARY_BITS).alias("summary")).write.mode(
        "overwrite").parquet(f"{out}/summaries")
    a, b = (spark.read.parquet(f"{out}/summaries").select(
        F.col("business_id").alias(f"business_{x}"), F.col("summary").alias(f"summary_{x}"),
        F.theta_sketch_estimate("summary").alias(f"raters_{x}")) for x in "ab")
    return a.join(b, F.col("business_a") < F.col("business_b")).select(  # at most 1,000 on either side
        "business_a", "business_b", "raters_a", "raters_b",
        F.theta_sketch_estimate(F.theta_intersection("summary_a", "summary_b")).alias("common_raters"))


def _micros(column: str) -> Column:
    return F.unix_micros(F.col(column).cast("timestamp"))


def _known_before(rows: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """Add the sums of ``values`` over all rows of the same key at an earlier ``at``.

    A key's history is added up by blocks of time first, so that of a very popular business is spread over tasks.
    """
    rows = rows.withColumn("_block", F.floor(F.col("at") / BLOCK_MICROS))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(key, "_block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(key, "_block").agg(*[F.sum(v).alias(f"_{n}") for n, v in values.items()]).select(
        key, "_block", *[F.sum(f"_{n}").over(earlier).alias(f"_{n}") for n in values])
    return rows.join(blocks, [key, "_block"]).withColumns({
        n: F.coalesce(F.col(f"_{n}"), F.lit(0)) + F.coalesce(F.sum(v).over(within), F.lit(0)) for n, v in values.items()
    }).drop("_block", *[f"_{n}" for n in values])


def features_as_of_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about user and business just before every review and every rating change."""
    reviews = tables.read_table(spark, data_dir, "reviews").dropDuplicates(["review_id"]).select(
        F.lit("review").alias("kind"), F.col("review_id").alias("id"), "user_id", "business_id",
        _micros("date").alias("at"), F.col("stars").cast("double").alias("stars"), F.lit(0).alias("tip"))
    events = distinct_events(first_arrivals(tables.read_table(spark, data_dir, "rating_changes")))
    changes = events.select(
        F.lit("change").alias("kind"), F.col("event_id").cast("string").alias("id"), "user_id", "business_id",
        _micros("event_time").alias("at"), F.when(F.col("op") == "upsert", F.col("stars")).alias("given"),
        F.greatest(_micros("event_time"), _micros("ingest_time")).alias("known"), "event_id")
    tips = tables.read_table(spark, data_dir, "tips").select(
        F.lit("tip").alias("kind"), F.lit(None).cast("string").alias("id"), "user_id", "business_id",
        _micros("date").alias("at"), F.lit(None).cast("double").alias("stars"), F.lit(1).alias("tip"))
    moments = changes.select("kind", "id", "user_id", "business_id", "at", F.lit(None).cast("double").alias("stars"), F.lit(0).alias("tip"))
    counted = (F.col("kind") == "review").cast("long")
    rows = _known_before(reviews.union(moments).union(tips), "user_id", {
        "user_reviews": counted, "_user_stars": F.col("stars"), "user_tips": F.col("tip")}).where("tip = 0")
    rows = _known_before(rows, "business_id", {"business_reviews": counted, "_business_stars": F.col("stars")})

    # what the user last gave: a change is known once it has happened and arrived
    order = lambda at, change, number, text: F.struct(at.alias("at"), F.lit(change).alias("change"), number.alias("n"), text.alias("id"))
    none = F.lit(None).cast("struct<at: bigint, change: int, n: bigint, id: string>")
    asked = rows.select("user_id", "business_id", F.col("at").alias("known"), none.alias("given_at"),
                        F.lit(None).cast("double").alias("given"), F.struct(*rows.columns).alias("row"))
    nothing = F.lit(None).cast(asked.schema["row"].dataType)
    given = reviews.select("user_id", "business_id", F.col("at").alias("known"),
                           order(F.col("at"), 0, F.lit(0).cast("long"), F.col("id")).alias("given_at"), F.col("stars").alias("given"), nothing.alias("row"))
    given = given.union(changes.select("user_id", "business_id", "known", order(F.col("at"), 1, F.col("event_id"), F.lit("")).alias("given_at"),
                                       "given", nothing.alias("row")))
    before = Window.partitionBy("user_id", "business_id").orderBy("known").rangeBetween(Window.unboundedPreceding, -1)
    found = asked.union(given).withColumn("last", F.max(F.when(F.col("given_at").isNotNull(), F.struct("given_at", "given"))).over(before))
    mean = lambda side: F.try_divide(F.col(f"row._{side}_stars"), F.col(f"row.{side}_reviews")).alias(f"{side}_mean_stars")
    return found.where("row is not null").select(
        "row.kind", "row.id", "row.user_reviews", mean("user"), F.col("row.user_tips").cast("long").alias("user_tips"),
        "row.business_reviews", mean("business"), F.col("last.given").alias("previous_stars"))


def _numbered(ids: DataFrame, key: str, buckets: int = 1 << 10) -> DataFrame:
    """(key, number): a number of its own for each id, dealt out bucket by bucket."""
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets))
    return ids.withColumn("_bucket", bucket).select(key, (
        (F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) * buckets + F.col("_bucket")).cast("int")).alias(f"{key}_number"))


def predict_latent_factors(spark: SparkSession, data_dir: str, out_dir: str | None = None, rank: int = 8,
                           penalty: float = 0.3, rounds: int = 10, held: float = 10.0) -> DataFrame:
    """The rating of every request line by latent factors, learned by alternating least squares.

    A rating is the mean of all, what its user and its business usually differ from it, and the product of their
    vectors. Differences are drawn to 0 as if ``held`` more ratings had none. An unknown user gets 3.0, an unknown
    business the user's mean. Writes under ``out_dir`` the vectors, and the RMSE of these scores and of CF over the
    labelled lines whose user and business, but not whose pair, are known.
    """
    out = out_dir or fresh_state_path(spark, "latent_factors")
    checkpoint_dir(spark)  # the learner cuts its lineage there
    valid_ratings(spark, data_dir).groupBy("user_id", "business_id").agg(
        F.avg("rating").alias("rating"), F.sum("rating").alias("total"), F.count("*").alias("n")).write.mode("overwrite").parquet(f"{out}/cells")
    cells = spark.read.parquet(f"{out}/cells")
    middle = cells.agg(F.avg("rating")).first()[0] or 0.0
    drawn = lambda x: F.sum(x) / (F.count("*") + held)
    businesses = cells.groupBy("business_id").agg(drawn(F.col("rating") - middle).alias("business_bias"))
    users = cells.join(businesses, "business_id").groupBy("user_id").agg(
        drawn(F.col("rating") - middle - F.col("business_bias")).alias("user_bias"), (F.sum("total") / F.sum("n")).alias("user_mean"))
    for name, side in (("user", users), ("business", businesses)):
        side.join(_numbered(side.select(f"{name}_id"), f"{name}_id"), f"{name}_id").write.mode("overwrite").parquet(f"{out}/{name}_biases")
    users, businesses = (spark.read.parquet(f"{out}/{name}_biases") for name in ("user", "business"))
    rest = cells.join(users, "user_id").join(businesses, "business_id").select(
        "user_id_number", "business_id_number", (F.col("rating") - middle - F.col("user_bias") - F.col("business_bias")).alias("rest"))
    vectors = {"user": users.limit(0).select("user_id_number", F.array().cast("array<float>").alias("features")),
               "business": businesses.limit(0).select("business_id_number", F.array().cast("array<float>").alias("features"))}
    if not cells.isEmpty():
        # A round's shuffle files are deleted at the next checkpoint. Otherwise those of all rounds would stay to the end.
        model = ALS(rank=rank, regParam=penalty, maxIter=rounds, seed=7, userCol="user_id_number",
                    itemCol="business_id_number", ratingCol="rest", checkpointInterval=1).fit(rest)
        vectors = {name: f.select(F.col("id").alias(f"{name}_id_number"), "features")
                   for name, f in (("user", model.userFactors), ("business", model.itemFactors))}
    for name, side in (("user", users), ("business", businesses)):
        side.join(vectors[name].withColumnRenamed("features", f"{name}_vector"), f"{name}_id_number").drop(
            f"{name}_id_number").write.mode("overwrite").parquet(f"{out}/{name}_vectors")
    users, businesses = (spark.read.parquet(f"{out}/{name}_vectors") for name in ("user", "business"))

    lines = request_lines(spark, data_dir)
    product = F.aggregate(F.zip_with("user_vector", "business_vector", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda a, b: a + b)
    score = F.when(F.col("user_bias").isNull(), 3.0).when(F.col("business_bias").isNull(), F.col("user_mean")).otherwise(
        middle + F.col("user_bias") + F.col("business_bias") + product)
    scored = lines.join(users, "user_id", "left").join(businesses, "business_id", "left").select(
        "line_no", "user_id", "business_id", score.alias("score"), "truth", (F.col("user_bias") + F.col("business_bias")).isNotNull().alias("warm"))
    scored.write.mode("overwrite").parquet(f"{out}/scores")
    scored = spark.read.parquet(f"{out}/scores")
    fresh = scored.where("warm and truth is not null").join(cells, ["user_id", "business_id"], "left_anti")
    neighbours = cf.score_lines(cf.CfModel.from_valid(valid_ratings(spark, data_dir)), lines.select("line_no", "user_id", "business_id"))
    off = lambda c: F.sqrt(F.avg((F.col(c) - F.col("truth")) ** 2))
    fresh.join(neighbours.select("line_no", "cf_score"), "line_no").agg(
        F.count("*").alias("n"), off("score").alias("latent_rmse"), off("cf_score").alias("cf_rmse"),
        F.sqrt(F.avg((F.col("truth") - middle) ** 2)).alias("mean_rmse")).write.mode("overwrite").parquet(f"{out}/report")
    return scored.select("line_no", "user_id", "business_id", "score")
