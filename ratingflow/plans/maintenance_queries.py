"""Jobs that write durable output and can be stopped, resumed or fed in batches.

* ``write_predictions_csv`` writes the predictions file and reads it back.
* ``resumable_cf_scoring`` scores request lines in line_no-range chunks and
  commits each chunk atomically (its folder, then a marker), so a restarted
  run skips committed chunks and redoes at most the one in flight.
* ``score_request_batch`` scores one arriving batch of request lines and
  upserts the scores into a predictions table keyed by line_no.
* ``upsert_dimension`` merges profile lines into a keyed dimension table where
  the line with the greatest line_no wins, whatever order batches come in.

Tables that change are versioned folders (``v=<n>``) with a ``_CURRENT``
marker naming the live version; a new version is written completely before
the marker moves, so readers never see a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators import cf
from ratingflow.operators import loading
from ratingflow.operators.ranges import quantile_cuts, with_range_index
from ratingflow.plans.inputs import request_lines, valid_ratings
from ratingflow.session import fresh_state_path, path_exists, read_marker, write_marker
from ratingflow.sources import tables
from ratingflow.sources.predictions import read_predictions_csv, write_predictions_csv as write_csv

STAND_IN_SCORE = 3.0


def write_predictions_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a predictions CSV for every request line (stand-in score 3.0) and read it back."""
    out = out_dir.rstrip("/") if out_dir else fresh_state_path(spark, "write_predictions_csv")
    lines = request_lines(spark, data_dir).select(
        "line_no", "user_id", "business_id", F.lit(STAND_IN_SCORE).alias("prediction"))
    write_csv(lines, f"{out}/predictions_csv")
    return read_predictions_csv(spark, f"{out}/predictions_csv")


# ---------------------------------------------------------------------------
# Versioned tables


def current_version(spark: SparkSession, table_path: str) -> int | None:
    text = read_marker(spark, f"{table_path}/_CURRENT")
    return int(text) if text else None


def read_versioned(spark: SparkSession, table_path: str) -> DataFrame | None:
    version = current_version(spark, table_path)
    if version is None:
        return None
    return spark.read.parquet(f"{table_path}/v={version}")


def publish_version(spark: SparkSession, table_path: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the next version, then point the marker at it."""
    version = (current_version(spark, table_path) or 0) + 1
    df.write.mode("overwrite").parquet(f"{table_path}/v={version}")
    write_marker(spark, f"{table_path}/_CURRENT", str(version))
    return spark.read.parquet(f"{table_path}/v={version}")


# ---------------------------------------------------------------------------
# Resumable scoring


def _chunk_plan(spark: SparkSession, lines: DataFrame, out: str, n_chunks: int) -> DataFrame:
    """Line_no boundaries of the chunks, fixed on the first run and reused after."""
    plan_path = f"{out}/plan"
    if not path_exists(spark, f"{plan_path}/_SUCCESS"):
        probs = [i / n_chunks for i in range(1, n_chunks)]
        cuts = lines.agg(F.percentile_approx("line_no", probs, 10000).alias("cuts"))
        cuts.write.mode("overwrite").parquet(plan_path)
    return spark.read.parquet(plan_path)


def resumable_cf_scoring(spark: SparkSession, data_dir: str, out_dir: str, n_chunks: int = 4,
                         max_chunks: int | None = None) -> DataFrame:
    """Score all request lines with CF, chunk by chunk, resuming after a stop.

    Chunks already committed (marker present) are skipped. ``max_chunks`` ends
    the run after that many newly committed chunks, as a planned stop.
    Returns the committed output read back.
    """
    out = out_dir.rstrip("/")
    lines = request_lines(spark, data_dir).select("line_no", "user_id", "business_id")
    plan = _chunk_plan(spark, lines, out, n_chunks).first()
    cuts = list(plan["cuts"]) if plan is not None and plan["cuts"] is not None else []
    chunked = with_range_index(lines, "line_no", cuts, "chunk")
    model = cf.CfModel.from_valid(valid_ratings(spark, data_dir))
    cells = None  # the stored ratings, which all chunks share
    done_now = 0
    for chunk in range(n_chunks):
        marker = f"{out}/committed/chunk={chunk}"
        if read_marker(spark, marker) is not None:
            continue
        if max_chunks is not None and done_now >= max_chunks:
            break
        part = chunked.where(F.col("chunk") == chunk).drop("chunk")
        cells = cells or cf.numbered(model)
        scored = cf.score_lines(model, part, cells=cells).select("line_no", "user_id", "business_id", "cf_score")
        scored.write.mode("overwrite").parquet(f"{out}/chunks/chunk={chunk}")
        write_marker(spark, marker, str(chunk))
        done_now += 1
    if not path_exists(spark, f"{out}/chunks"):
        return spark.createDataFrame([], "line_no BIGINT, user_id STRING, business_id STRING, "
                                         "cf_score DOUBLE")
    committed = [c for c in range(n_chunks)
                 if read_marker(spark, f"{out}/committed/chunk={c}") is not None]
    return spark.read.parquet(f"{out}/chunks").where(F.col("chunk").isin(committed)).select(
        "line_no", "user_id", "business_id", "cf_score")


def rerun_after_stop(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the resumable CF scoring, stop it after one chunk, then run it again to the end."""
    out = out_dir.rstrip("/") if out_dir else fresh_state_path(spark, "rerun_after_stop")
    resumable_cf_scoring(spark, data_dir, out, max_chunks=1)
    return resumable_cf_scoring(spark, data_dir, out)


# ---------------------------------------------------------------------------
# Incremental scoring


def score_request_batch(spark: SparkSession, data_dir: str, batch: DataFrame,
                        predictions_path: str) -> DataFrame:
    """Score a batch of request lines against all valid ratings and upsert by line_no.

    A re-sent line replaces its earlier row, so re-delivering a batch leaves the
    table unchanged. Returns the new version of the predictions table.
    """
    model = cf.CfModel.from_valid(valid_ratings(spark, data_dir))
    lines = batch.select("line_no", "user_id", "business_id").dropDuplicates(["line_no"])
    scored = cf.score_lines(model, lines).select("line_no", "user_id", "business_id", "cf_score")
    current = read_versioned(spark, predictions_path)
    if current is None:
        merged = scored
    else:
        merged = current.join(scored.select("line_no"), "line_no", "left_anti").unionByName(scored)
    return publish_version(spark, predictions_path, merged)


def line_ranges(lines: DataFrame, n_batches: int) -> DataFrame:
    """``lines`` with a ``batch`` number: contiguous line_no ranges at approximate quantiles."""
    return with_range_index(lines, "line_no", quantile_cuts(lines, "line_no", n_batches), "batch")


def incremental_request_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                n_batches: int = 3, resend: tuple[int, ...] = (0,)) -> DataFrame:
    """Score the request lines as batches of line_no ranges arriving one after another.

    The batches in ``resend`` arrive a second time after the others, as a
    re-delivery would; the upsert by line_no leaves the table unchanged.
    """
    out = out_dir.rstrip("/") if out_dir else fresh_state_path(spark, "incremental_request_scoring")
    lines = line_ranges(request_lines(spark, data_dir), n_batches)
    result = None
    for b in [*range(n_batches), *[r for r in resend if 0 <= r < n_batches]]:
        result = score_request_batch(spark, data_dir, lines.where(F.col("batch") == b),
                                     f"{out}/predictions")
    return result


# ---------------------------------------------------------------------------
# Keyed dimensions


def upsert_dimension(spark: SparkSession, dim_path: str, batch: DataFrame, key: str,
                     order_col: str = "line_no") -> DataFrame:
    """Merge ``batch`` into the dimension at ``dim_path``: per key, the row with the
    greatest ``order_col`` wins, so batches can come in any order and repeats
    change nothing. Returns the new version."""
    current = read_versioned(spark, dim_path)
    rows = batch if current is None else current.unionByName(batch.select(*current.columns))
    cols = [c for c in rows.columns if c != key]
    latest = rows.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("_v")).select(
        key, *[F.col(f"_v.{c}").alias(c) for c in cols])
    return publish_version(spark, dim_path, latest)


def _merge_in_batches(spark: SparkSession, rows: DataFrame, dim_path: str, key: str,
                      n_batches: int) -> DataFrame:
    """Merge line_no-range batches newest first, the order a late backfill would take."""
    batched = line_ranges(rows, n_batches)
    result = None
    for b in reversed(range(n_batches)):
        result = upsert_dimension(spark, dim_path, batched.where(F.col("batch") == b).drop("batch"),
                                  key)
    return result


def upsert_user_dimension(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          n_batches: int = 3) -> DataFrame:
    """Keyed user dimension (latest line per user) built by merging batches of lines."""
    out = out_dir.rstrip("/") if out_dir else fresh_state_path(spark, "upsert_user_dimension")
    users = tables.read_users(spark, data_dir)
    rows = users.select("user_id", "line_no", "review_count", "average_stars",
                        loading.elite_years("elite").alias("elite_years"))
    return _merge_in_batches(spark, rows, f"{out}/users", "user_id", n_batches).select(
        "user_id", "line_no", "review_count", "average_stars", "elite_years")


def upsert_business_dimension(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              n_batches: int = 3) -> DataFrame:
    """Keyed business dimension (latest line per business) built by merging batches of lines."""
    out = out_dir.rstrip("/") if out_dir else fresh_state_path(spark, "upsert_business_dimension")
    rows = tables.read_businesses(spark, data_dir).select(
        "business_id", "line_no", "stars", "review_count", "latitude", "longitude", "is_open")
    return _merge_in_batches(spark, rows, f"{out}/businesses", "business_id", n_batches).select(
        "business_id", "line_no", "stars", "review_count", "latitude", "longitude", "is_open")
