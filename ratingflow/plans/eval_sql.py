"""Reference SQL for the evaluation jobs (DuckDB, raw tables as views)."""

from __future__ import annotations

from ratingflow.plans.cf_sql import CF_CTES

CF_PREDICTION_ERRORS_SQL = "WITH " + CF_CTES + """
SELECT line_no, cf_score, truth, cf_score - truth AS error
FROM line_scores WHERE truth IS NOT NULL
"""

CF_RMSE_SQL = "WITH " + CF_CTES + """
SELECT sqrt(avg((cf_score - truth) * (cf_score - truth))) AS rmse, count(*) AS n
FROM line_scores WHERE truth IS NOT NULL
"""

CF_ERROR_DISTRIBUTION_SQL = "WITH " + CF_CTES + """,
e AS (SELECT abs(cf_score - truth) AS a FROM line_scores WHERE truth IS NOT NULL),
b AS (
  SELECT CASE WHEN a < 1 THEN '>=0 and <1' WHEN a < 2 THEN '>=1 and <2'
              WHEN a < 3 THEN '>=2 and <3' WHEN a < 4 THEN '>=3 and <4' ELSE '>=4' END AS bucket
  FROM e
),
names AS (SELECT unnest(['>=0 and <1', '>=1 and <2', '>=2 and <3', '>=3 and <4', '>=4']) AS bucket)
SELECT n.bucket, CAST(count(b.bucket) AS BIGINT) AS n
FROM names n LEFT JOIN b ON b.bucket = n.bucket GROUP BY n.bucket
"""

GLOBAL_MEAN_BASELINE_RMSE_SQL = "WITH " + CF_CTES + """,
g AS (SELECT avg(rating) AS mu FROM valid)
SELECT (SELECT mu FROM g) AS mu,
       sqrt(avg(((SELECT mu FROM g) - truth) * ((SELECT mu FROM g) - truth))) AS rmse,
       count(*) AS n
FROM req WHERE truth IS NOT NULL
"""

BLEND_CTES = CF_CTES + """,
blend AS (
  SELECT l.line_no, l.truth, l.cf_score, coalesce(b.mu, 3.0) AS model_score
  FROM line_scores l LEFT JOIN bmeans b ON b.business_id = l.business_id
)
"""

BLEND_WITH_BUSINESS_MEAN_SQL = "WITH " + BLEND_CTES + """
SELECT line_no, cf_score, model_score, 0.06 * cf_score + 0.94 * model_score AS prediction
FROM blend
"""

TUNE_BLEND_WEIGHT_SQL = "WITH " + BLEND_CTES + """,
alphas AS (SELECT CAST(i AS DOUBLE) / 100 AS alpha FROM range(0, 101) t(i)),
grid AS (
  SELECT a.alpha,
         sqrt(avg(power(a.alpha * b.cf_score + (1 - a.alpha) * b.model_score - b.truth, 2))) AS rmse
  FROM alphas a, blend b WHERE b.truth IS NOT NULL GROUP BY a.alpha
)
SELECT alpha, rmse, alpha = (SELECT arg_min(alpha, (rmse, alpha)) FROM grid) AS best FROM grid
"""

CF_RMSE_BY_ROUTE_SQL = "WITH " + CF_CTES + """,
names AS (SELECT unnest(['warm', 'cold_user', 'cold_business']) AS route),
agg AS (
  SELECT route, count(*) AS n, sqrt(avg((cf_score - truth) * (cf_score - truth))) AS rmse
  FROM line_scores WHERE truth IS NOT NULL GROUP BY route
)
SELECT n.route, CAST(coalesce(a.n, 0) AS BIGINT) AS n, a.rmse
FROM names n LEFT JOIN agg a ON a.route = n.route
"""

TUNE_NEIGHBOR_COUNT_SQL = "WITH " + CF_CTES + """,
ks AS (SELECT CAST(i AS INTEGER) AS k FROM range(1, 51) t(i)),
warm_k AS (
  SELECT r.user_id, r.business_id, ks.k,
         CASE WHEN sum(abs(r.weight)) = 0 THEN 3.0
              ELSE sum(r.rating * r.weight) / sum(abs(r.weight)) END AS score
  FROM ranked r JOIN ks ON r.rank <= ks.k GROUP BY r.user_id, r.business_id, ks.k
),
lab AS (SELECT * FROM line_scores WHERE truth IS NOT NULL),
errs AS (
  SELECT ks.k, CASE WHEN l.route = 'warm' THEN w.score ELSE l.cf_score END - l.truth AS e
  FROM lab l CROSS JOIN ks
  LEFT JOIN warm_k w ON w.user_id = l.user_id AND w.business_id = l.business_id AND w.k = ks.k
),
grid AS (SELECT k, sqrt(avg(e * e)) AS rmse FROM errs GROUP BY k)
SELECT k, rmse, k = (SELECT arg_min(k, (rmse, k)) FROM grid) AS best FROM grid
"""

CF_RMSE_BY_USER_ACTIVITY_SQL = "WITH " + CF_CTES + """,
udeg AS (SELECT user_id, count(*) AS cells FROM matrix GROUP BY user_id),
names AS (
  SELECT * FROM (VALUES ('0', 0), ('1-4', 1), ('5-15', 5), ('16-50', 16), ('51+', 51))
    t(activity, min_cells)
),
bucketed AS (
  SELECT CASE WHEN coalesce(d.cells, 0) >= 51 THEN '51+'
              WHEN coalesce(d.cells, 0) >= 16 THEN '16-50'
              WHEN coalesce(d.cells, 0) >= 5 THEN '5-15'
              WHEN coalesce(d.cells, 0) >= 1 THEN '1-4'
              ELSE '0' END AS activity,
         l.cf_score - l.truth AS err
  FROM line_scores l LEFT JOIN udeg d ON d.user_id = l.user_id
  WHERE l.truth IS NOT NULL
),
agg AS (SELECT activity, count(*) AS n, sqrt(avg(err * err)) AS rmse FROM bucketed GROUP BY activity)
SELECT n.activity, CAST(n.min_cells AS BIGINT) AS min_cells, CAST(coalesce(a.n, 0) AS BIGINT) AS n,
       a.rmse
FROM names n LEFT JOIN agg a ON a.activity = n.activity
"""
