"""The hybrid job: features, the boosted-tree rating model, blending and reporting.

Training rows are every valid ratings row (label: its rating) with the 27
features, the CF score included; request lines get the same features and are
scored by the fitted model, then blended with CF: ``0.06 * cf + 0.94 * model``.

Fitted models are saved under the session's shared checkpoint folder, keyed by
a fingerprint of the input files, the settings and the feature list, so every
job that needs the model for the same inputs trains it once and loads it
afterwards.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators import boosting
from ratingflow.operators import cf
from ratingflow.operators import features as feat
from ratingflow.operators import loading
from ratingflow.operators import metrics
from ratingflow.operators import model as mdl
from ratingflow.plans.inputs import request_lines, valid_ratings
from ratingflow.session import fresh_state_path, read_marker, release_shuffle_files, state_path, write_marker
from ratingflow.sources import tables
from ratingflow.sources.predictions import write_predictions_csv

ALPHA = 0.06
TRAINING_TABLES = ("ratings", "reviews", "users", "businesses", "tips")


def side_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    votes = loading.review_vote_totals(tables.read_reviews(spark, data_dir))
    users = loading.current_users(tables.read_users(spark, data_dir))
    tips = loading.last_tip_likes(tables.read_tips(spark, data_dir))
    businesses = loading.current_businesses(tables.read_businesses(spark, data_dir))
    return feat.user_side_table(votes, users, tips), feat.business_side_table(businesses)


def request_features(spark: SparkSession, data_dir: str, leave_self_out: bool = False) -> DataFrame:
    """The 27 features of every request line (line_no, user_id, business_id first).

    With ``leave_self_out`` a user's own rating of the requested business is no neighbour.
    """
    model = cf.CfModel.from_valid(valid_ratings(spark, data_dir))
    lines = request_lines(spark, data_dir).select("line_no", "user_id", "business_id")
    scores = cf.pair_scores(model, lines, exclude_self=leave_self_out)
    user_side, business_side = side_tables(spark, data_dir)
    return feat.assemble_features(lines, user_side, business_side, scores,
                                  ["line_no", "user_id", "business_id"])


def training_features(spark: SparkSession, data_dir: str, leave_self_out: bool = False) -> DataFrame:
    """The 27 features and the label of every valid ratings row, repeats included.

    With ``leave_self_out`` a row's CF score is computed without its own cell
    among the neighbours, so the feature does not contain the label.
    """
    valid = valid_ratings(spark, data_dir)
    model = cf.CfModel.from_valid(valid)
    scores = cf.training_scores(model, exclude_self=leave_self_out)
    rows = valid.select("line_no", "user_id", "business_id", F.col("rating").alias("label"))
    user_side, business_side = side_tables(spark, data_dir)
    return feat.assemble_features(rows, user_side, business_side, scores,
                                  ["line_no", "user_id", "business_id", "label"])


def fingerprint(spark: SparkSession, data_dir: str, payload: dict) -> str:
    """Hash of the training inputs (paths, sizes, modification times) and the payload."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files = []
    for name in TRAINING_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(tables.table_path(data_dir, name))
        fs = path.getFileSystem(conf)
        qualified = fs.makeQualified(path)
        if not fs.exists(qualified):
            raise FileNotFoundError(str(qualified))
        found = fs.listFiles(qualified, True)  # tables may have partition folders
        while found.hasNext():
            status = found.next()
            files.append([str(status.getPath()), int(status.getLen()),
                          int(status.getModificationTime())])
    blob = json.dumps({"files": sorted(files), **payload}, sort_keys=True)
    return hashlib.sha256(blob.encode("utf-8")).hexdigest()[:24]


def build_training_features(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None, leave_self_out: bool = False) -> DataFrame:
    """Write the training feature table and return it as read back from storage.

    The learner passes over this table many times; reading it from storage
    means none of them recomputes the CF scores or the side-table joins.
    """
    out = out_dir or fresh_state_path(spark, "training_features")
    training_features(spark, data_dir, leave_self_out).write.mode("overwrite").parquet(out)
    release_shuffle_files(spark)
    return spark.read.parquet(out)


def fitted_model(spark: SparkSession, data_dir: str, settings: mdl.BoostSettings | None = None,
                 columns: list[str] | None = None, leave_self_out: bool = False) -> PipelineModel:
    """Train the rating model for ``data_dir`` or load the one saved for the same inputs."""
    settings = settings or mdl.BoostSettings()
    columns = list(columns or feat.FEATURE_COLUMNS)
    payload = {"settings": settings.as_dict(), "columns": columns}
    if leave_self_out:
        payload["leave_self_out"] = True
    key = fingerprint(spark, data_dir, payload)
    model_path = state_path(spark, "models", key)
    done = f"{model_path}/_COMPLETE"
    if read_marker(spark, done) is not None:
        return PipelineModel.load(f"{model_path}/model")
    features_path = state_path(spark, "features", key)
    training = build_training_features(spark, data_dir, features_path, leave_self_out)
    model = mdl.fit_rating_model(training, columns, settings)
    model.write().overwrite().save(f"{model_path}/model")
    write_marker(spark, done, key)
    return model


def train_rating_model(spark: SparkSession, data_dir: str,
                       settings: mdl.BoostSettings | None = None) -> DataFrame:
    """Fit (or load) the rating model and report its 27 feature importances."""
    model = fitted_model(spark, data_dir, settings)
    return mdl.feature_importances(spark, model, feat.FEATURE_COLUMNS)


def score_rating_model(spark: SparkSession, data_dir: str,
                       settings: mdl.BoostSettings | None = None) -> DataFrame:
    """Model score of every request line, cold pairs included."""
    model = fitted_model(spark, data_dir, settings)
    return mdl.score(model, request_features(spark, data_dir),
                     ["line_no", "user_id", "business_id"])


def in_sample_model_scores(spark: SparkSession, data_dir: str,
                           settings: mdl.BoostSettings | None = None) -> DataFrame:
    """Model score of every training row next to its label."""
    model = fitted_model(spark, data_dir, settings)
    key = fingerprint(spark, data_dir, {"settings": (settings or mdl.BoostSettings()).as_dict(),
                                         "columns": feat.FEATURE_COLUMNS})
    training = spark.read.parquet(state_path(spark, "features", key))
    return mdl.score(model, training, ["line_no", "label"])


def hybrid_predictions(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
                       settings: mdl.BoostSettings | None = None,
                       alpha: float = ALPHA, leave_self_out: bool = False) -> DataFrame:
    """line_no, user_id, business_id, cf_score, model_score and the blended prediction."""
    model = fitted_model(spark, data_dir, settings, columns, leave_self_out)
    scored = model.transform(request_features(spark, data_dir, leave_self_out))
    return scored.select(
        "line_no", "user_id", "business_id", "cf_score", mdl.PREDICTION_COL,
        metrics.blend(F.col("cf_score"), F.col(mdl.PREDICTION_COL), alpha).alias("prediction"))


def predict_hybrid_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           settings: mdl.BoostSettings | None = None) -> DataFrame:
    """The whole job, from the raw tables to the predictions CSV and its report.

    Writes under ``out_dir``: the clean ratings and the rejected ratings and
    request lines (quarantine), the predictions table, the CSV
    (``user_id, business_id, prediction`` in line_no order) and, when some
    request lines carry the truth, the RMSE and error-bucket report.
    Returns the predictions table as written.
    """
    out = out_dir.rstrip("/") if out_dir else fresh_state_path(spark, "predict_hybrid_ratings")
    raw_ratings = tables.read_ratings(spark, data_dir)
    raw_requests = tables.read_requests(spark, data_dir)
    loading.rejected_ratings(raw_ratings).write.mode("overwrite").parquet(
        f"{out}/quarantine/ratings")
    loading.rejected_requests(raw_requests).write.mode("overwrite").parquet(
        f"{out}/quarantine/requests")
    predictions = hybrid_predictions(spark, data_dir, settings=settings)
    predictions.write.mode("overwrite").parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    write_predictions_csv(written, f"{out}/predictions_csv")
    truth = request_lines(spark, data_dir).where(F.col("labelled")).select("line_no", "truth")
    errors = metrics.prediction_errors(written, truth, "prediction")
    error_report(errors).write.mode("overwrite").parquet(f"{out}/report")
    return written.select("line_no", "user_id", "business_id", "prediction")


def error_report(errors: DataFrame) -> DataFrame:
    """The five error buckets (n, value NULL) followed by 'rmse' (n, value)."""
    buckets = metrics.bucket_counts(errors).select(
        "bucket", "n", F.lit(None).cast("double").alias("value"))
    summary = errors.agg(F.count(F.lit(1)).alias("n"),
                         F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("value")).select(
        F.lit("rmse").alias("bucket"), "n", "value")
    return buckets.unionByName(summary)


def hybrid_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed hybrid error against the truth for every labelled request line."""
    predictions = hybrid_predictions(spark, data_dir)
    truth = request_lines(spark, data_dir).where(F.col("labelled")).select("line_no", "truth")
    return metrics.prediction_errors(predictions, truth, "prediction")


def hybrid_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and the five error buckets of the hybrid predictions."""
    return error_report(hybrid_prediction_errors(spark, data_dir))


def hybrid_without_cf_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hybrid with a model trained on the 26 side-table features only.

    The CF score of a training row includes the row's own rating, so as a
    feature it leaks the label; this variant keeps CF only in the blend.
    """
    predictions = hybrid_predictions(spark, data_dir, columns=feat.SIDE_FEATURES)
    return predictions.select("line_no", "user_id", "business_id", "prediction")


def leave_self_out_hybrid(spark: SparkSession, data_dir: str,
                          settings: mdl.BoostSettings | None = None) -> DataFrame:
    """The hybrid with a model trained on leave-self-out CF scores.

    Training rows get the CF score of their cell computed without the cell
    itself among its neighbours, and so do requests for a business that the user
    has already rated. The model therefore learns how far to trust CF from scores
    like the ones it is applied to. All 27 features are kept and the blend is
    unchanged. Means and similarities are taken over all ratings and still hold
    each row's own; ``holdout_hybrid_rmse`` leaves it out of those as well.
    """
    predictions = hybrid_predictions(spark, data_dir, settings=settings, leave_self_out=True)
    return predictions.select("line_no", "user_id", "business_id", "prediction")


def holdout_split(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out cells) of the valid ratings.

    Every user who rated at least two businesses gives up the business of
    their latest valid line: all of that cell's lines leave the training rows,
    and the cell's current rating (its latest line) becomes the truth. Users
    stay warm, so the split measures neighbours and the model rather than the
    cold-start fallbacks. One aggregate per user and one anti join.
    """
    per_user = valid.groupBy("user_id").agg(
        F.max_by("business_id", "line_no").alias("business_id"),
        F.count_distinct("business_id").alias("_n_businesses"))
    held = per_user.where(F.col("_n_businesses") >= 2).select("user_id", "business_id")
    truth = (valid.join(held, ["user_id", "business_id"])
             .groupBy("user_id", "business_id")
             .agg(F.max_by("rating", "line_no").alias("truth")))
    training = valid.join(held, ["user_id", "business_id"], "left_anti")
    return training, truth


def without_profile_ratings(user_side: DataFrame, business_side: DataFrame,
                            model: cf.CfModel) -> tuple[DataFrame, DataFrame]:
    """The side tables with average stars and review counts taken from the model's own rows.

    A site computes those of a profile from all ratings, held-out ones included.
    """
    def own(means: DataFrame, key: str, mean: str, count: str) -> DataFrame:
        return means.select(key, F.col("mean_rating").alias(mean), F.col("n_rows").cast("long").alias(count))

    users = user_side.drop("user_average_stars", "user_review_count").join(
        own(model.user_means, "user_id", "user_average_stars", "user_review_count"), "user_id", "full_outer")
    businesses = business_side.drop("business_stars", "business_review_count").join(
        own(model.business_means, "business_id", "business_stars", "business_review_count"), "business_id",
                                                                                    "full_outer")
    return users, businesses


def holdout_hybrid_rmse(spark: SparkSession, data_dir: str,
                        settings: mdl.BoostSettings | None = None, alpha: float = ALPHA,
                        out_dir: str | None = None) -> DataFrame:
    """RMSE of each predictor on held-out latest ratings, trained without them.

    The request file's truth is scored by a model that has seen the same users'
    other lines, and the CF feature of every training row contains its own
    label. Here CF, the model and the blend are all built from the training
    rows of ``holdout_split`` alone and scored on the held-out cells, so no
    label reaches its own prediction. Rows: 'global_mean' (mean training
    rating), 'cf', 'model' and 'hybrid' (``alpha * cf + (1 - alpha) * model``),
    each with the number of held-out cells and the RMSE. The average stars and
    review counts of the profiles are replaced by those of the training rows.
    """
    settings = settings or mdl.BoostSettings()
    out = out_dir.rstrip("/") if out_dir else fresh_state_path(spark, "holdout_hybrid_rmse")
    training, truth = holdout_split(valid_ratings(spark, data_dir))
    training.write.mode("overwrite").parquet(f"{out}/training_rows")
    training = spark.read.parquet(f"{out}/training_rows")
    model_cf = cf.CfModel.from_valid(training)
    user_side, business_side = without_profile_ratings(*side_tables(spark, data_dir), model_cf)
    rows = training.select("line_no", "user_id", "business_id", F.col("rating").alias("label"))
    train_features = feat.assemble_features(rows, user_side, business_side,
                                            cf.training_scores(model_cf),
                                            ["line_no", "user_id", "business_id", "label"])
    train_features.write.mode("overwrite").parquet(f"{out}/training_features")
    booster = mdl.fit_rating_model(spark.read.parquet(f"{out}/training_features"),
                                   feat.FEATURE_COLUMNS, settings)
    pairs = truth.select("user_id", "business_id")
    test_features = feat.assemble_features(truth, user_side, business_side,
                                           cf.pair_scores(model_cf, pairs),
                                           ["user_id", "business_id", "truth"])
    scored = booster.transform(test_features).select(
        "truth", "cf_score", F.col(mdl.PREDICTION_COL).alias("model_score"))
    global_mean = training.agg(F.avg("rating")).scalar()
    scored = scored.select(
        "truth",
        global_mean.alias("global_mean"),
        F.col("cf_score").alias("cf"),
        F.col("model_score").alias("model"),
        metrics.blend(F.col("cf_score"), F.col("model_score"), alpha).alias("hybrid"))
    predictors = ["global_mean", "cf", "model", "hybrid"]
    sums = scored.agg(F.count(F.lit(1)).alias("n"), *[
        F.avg((F.col(p) - F.col("truth")) * (F.col(p) - F.col("truth"))).alias(p)
        for p in predictors])
    return sums.select(F.explode(F.array(*[
        F.struct(F.lit(p).alias("predictor"), F.col("n").cast("bigint").alias("n"),
                 F.sqrt(F.col(p)).alias("rmse"))
        for p in predictors])).alias("r")).select("r.*")


def fitted_trees(spark: SparkSession, data_dir: str, settings: boosting.TreeSettings,
                 trees_per_round: int = 25, max_rounds: int | None = None) -> tuple[str, DataFrame]:
    """Fit the trees that choose a side for missing values, or go on with a fit of the same inputs and settings.

    Returns the folder of the fit and its log.
    """
    key = fingerprint(spark, data_dir, {"trees": asdict(settings), "columns": feat.FEATURE_COLUMNS})
    state, features = state_path(spark, "trees", key), state_path(spark, "trees", key, "features")
    if read_marker(spark, f"{state}/_FEATURES") is None:
        build_training_features(spark, data_dir, features)
        write_marker(spark, f"{state}/_FEATURES")
    return state, boosting.fit_in_rounds(spark, spark.read.parquet(features), feat.FEATURE_COLUMNS, settings, state,
                                         trees_per_round, max_rounds)


def train_rating_model_checkpointed(spark: SparkSession, data_dir: str, settings: boosting.TreeSettings | None = None,
                                    trees_per_round: int = 25) -> DataFrame:
    """Fit the boosted trees in resumable rounds: a planned stop after two rounds, then a restart that finishes.

    Returns the training log: round, trees so far, training RMSE. ``explain_predictions`` scores with these trees.
    """
    settings = settings or boosting.TreeSettings()
    fitted_trees(spark, data_dir, settings, trees_per_round, max_rounds=2)
    return fitted_trees(spark, data_dir, settings, trees_per_round)[1]


def explain_predictions(spark: SparkSession, data_dir: str, settings: boosting.TreeSettings | None = None) -> DataFrame:
    """How much each of the 27 features raised or lowered the model score of every request line.

    A row for each line and feature, and one for 'base', the part that no feature decides. A line's contributions
    sum to its model_score.
    """
    settings = settings or boosting.TreeSettings()
    state, _ = fitted_trees(spark, data_dir, settings)
    model = boosting.load_trees(spark, feat.FEATURE_COLUMNS, settings, state)
    names = F.array(*map(F.lit, [*feat.FEATURE_COLUMNS, "base"]))
    return boosting.score(model, request_features(spark, data_dir), ["line_no"]).select(
        "line_no", "model_score", F.posexplode("parts").alias("place", "contribution")).select(
        "line_no", F.get(names, "place").alias("feature"), "contribution", "model_score")


def build_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27 named features of every request line."""
    return request_features(spark, data_dir)


def request_feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of each feature over the request lines."""
    return feat.null_profile(request_features(spark, data_dir))
