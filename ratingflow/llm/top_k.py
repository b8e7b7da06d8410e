"""Exact top-k search by inner product with a pivot table.

Every vector's distances to a few pivots are computed once. For a query q and a candidate x, the largest
difference between their distances to any one pivot is a lower bound of |q - x|, and so
(|q|^2 + |x|^2 - bound^2) / 2 is an upper bound of their inner product. The candidates with the highest bounds are
evaluated first. Of the others, only those whose bound reaches the k-th best score found so far can matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_state_path

PIVOTS = 16
#: Queries and candidates of one task: each pair of blocks is a task of its own.
QUERY_BLOCK, CANDIDATE_BLOCK = 1 << 12, 1 << 14
#: Candidates evaluated first for each query, and queries that share a matrix product.
FIRST, TOGETHER = 1 << 8, 1 << 6


def _matrix(rows: pd.Series, size: int) -> np.ndarray:
    out = np.zeros((len(rows), size))
    for target, row in zip(out, rows):
        target[:len(row)] = row
    return out


def best_of_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query in one pair of blocks; ties go to the smaller id, then row."""
    empty = pd.DataFrame({c: np.empty(0, np.int64) for c in ("query", "query_row", "id", "row", "score")})
    if not len(queries) or not len(candidates):
        return empty
    candidates = candidates.sort_values(["id", "row"], ignore_index=True)
    size = max(queries["vector"].map(len).max(), candidates["vector"].map(len).max())
    q, x = _matrix(queries["vector"], size), _matrix(candidates["vector"], size)
    largest = size * np.abs(q).max(initial=0) * np.abs(x).max(initial=0)
    exact = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64  # sums without rounding
    square = [(v ** 2).sum(axis=1) for v in (q, x)]
    q, x = q.astype(exact), x.astype(exact)
    q_far, x_far = (np.stack(t["far"]).astype(np.float32).reshape(len(t), -1).T
                    for t in (queries, candidates))
    ids, rows = candidates["id"].to_numpy(), candidates["row"].to_numpy()
    out = [empty]
    for i in range(0, len(q), TOGETHER):
        now = slice(i, i + TOGETHER)
        apart = np.zeros((len(q[now]), len(x)), dtype=np.float32)
        for own, theirs in zip(q_far[:, now], x_far):
            np.maximum(apart, np.abs(theirs - own[:, None]), out=apart)
        apart = np.maximum(apart * (1 - 1e-5) - 1e-3, 0)  # distances are rounded
        highest = (square[0][now, None] + square[1] - apart ** 2) / 2
        itself = queries["row"].to_numpy()[now, None] == rows
        highest[itself] = -np.inf
        enough = np.full(len(apart), -np.inf)
        if len(x) > FIRST > k:
            for j, bounds in enumerate(highest):
                first = np.argpartition(-bounds, FIRST)[:FIRST]
                scores = np.where(itself[j, first], -np.inf, x[first] @ q[i + j])
                enough[j] = np.partition(scores, -k)[-k]
        open_ones = (highest >= enough[:, None]) & ~itself
        left = np.flatnonzero(open_ones.any(axis=0))
        product = q[now] @ x[left].T
        for j, scores in enumerate(product):
            mine = np.flatnonzero(open_ones[j, left])
            if len(mine) > k:
                mine = mine[scores[mine] >= np.partition(scores[mine], -k)[-k]]
            mine = mine[np.lexsort((mine, -scores[mine]))[:k]]
            best = left[mine]
            out.append(pd.DataFrame({"query": queries["id"].iat[i + j],
                                     "query_row": queries["row"].iat[i + j], "id": ids[best],
                                     "row": rows[best],
                                     "score": scores[mine].astype(np.int64)}))
    return pd.concat(out)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
            vector: str = "embedding",
            scale: int = 64) -> DataFrame:
    """(query_id, rank, id, score): for each row where ``is_query`` holds, the ``k`` highest inner products.

    Components are taken as floor(scale * x), and a query is compared with every row but itself. A vector that is
    null, or has a null, infinite or NaN component, takes no part, nor does a row with a null id. A shorter vector
    counts as filled up with zeros. Ties go to the smaller id. A repeated row is a candidate, and a query, each time.
    """
    spark = vectors.sparkSession
    folder = fresh_state_path(spark, "top-k")
    usable = vectors.select(F.col(id_column).cast("long").alias("id"),
                            F.col(vector).cast("array<double>").alias("x"),
                            F.coalesce(is_query, F.lit(False)).alias("asks"))
    usable = usable.where("id is not null and x is not null and forall(x, v -> v is not null and abs(v) < double('inf') and not isnan(v))")
    usable = usable.select("id", "asks",
                           F.expr(f"transform(x, v -> cast(floor({scale} * v) as long))").alias("vector"))
    pivots = [r.vector for r in usable.orderBy(F.xxhash64("id"), "vector").limit(PIVOTS).select("vector")
              .collect()]

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                size = max(batch["vector"].map(len).max(), *map(len, pivots), 0)
                x, p = _matrix(batch["vector"], size), _matrix(pivots, size)
                yield batch.assign(far=list(np.sqrt(((x[:, None, :] - p[None]) ** 2).sum(axis=2))))

    (usable.withColumn("row", F.monotonically_increasing_id()).select("id", "asks", "row", "vector")
     .mapInPandas(measured, "id long, asks boolean, row long, vector array<long>, far array<double>")
     .write.parquet(folder))
    points = spark.read.parquet(folder)
    n, asking = points.agg(F.count("*"), F.count_if("asks")).first()
    candidate_blocks, query_blocks = max(1, -(-n // CANDIDATE_BLOCK)), max(1, -(-asking // QUERY_BLOCK))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .select("query_block", "candidate_block", "id", "row", "vector", "far"))

    queries = dealt(points.where("asks"), "query_block", query_blocks, "candidate_block", candidate_blocks)
    candidates = dealt(points, "candidate_block", candidate_blocks, "query_block", query_blocks)
    found = (queries.groupBy("query_block", "candidate_block")
             .cogroup(candidates.groupBy("query_block", "candidate_block"))
             .applyInPandas(lambda a, b: best_of_block(a, b, k),
                            "query long, query_row long, id long, row long, score long"))
    order = Window.partitionBy("query", "query_row").orderBy(F.desc("score"), "id", "row")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_column), "score"))
