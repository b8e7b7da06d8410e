"""Reference SQL for the CF jobs, written for DuckDB over the raw tables.

Each constant is one self-contained query over views named after the tables
(``ratings``, ``requests``, ...). The SQL restates what each job returns in
the most direct relational form (plain joins, no salting or pair-driven
expansion), so tests can compare the distributed plans against it.
"""

from __future__ import annotations

# Header copies, valid ratings, the utility matrix and the means.
BASE_CTES = """
valid AS (
  SELECT line_no, user_id, business_id, rating FROM (
    SELECT line_no, user_id, business_id, TRY_CAST(trim(stars) AS DOUBLE) AS rating
    FROM ratings
    WHERE NOT (user_id IS NOT DISTINCT FROM 'user_id'
               AND business_id IS NOT DISTINCT FROM 'business_id'
               AND stars IS NOT DISTINCT FROM 'stars'))
  WHERE rating BETWEEN 1 AND 5
),
matrix AS (
  SELECT user_id, business_id, arg_max(rating, line_no) AS rating, count(*) AS n_rows
  FROM valid GROUP BY user_id, business_id
),
bmeans AS (SELECT business_id, avg(rating) AS mu, count(*) AS n_rows FROM valid GROUP BY business_id),
umeans AS (SELECT user_id, avg(rating) AS mu, count(*) AS n_rows FROM valid GROUP BY user_id),
deg AS (
  SELECT business_id, count(*) AS n_raters, min(rating) = max(rating) AS constant
  FROM matrix GROUP BY business_id
),
req AS (
  SELECT line_no, user_id, business_id, stars,
         CASE WHEN TRY_CAST(trim(stars) AS DOUBLE) BETWEEN 1 AND 5
              THEN TRY_CAST(trim(stars) AS DOUBLE) END AS truth
  FROM requests
  WHERE NOT (user_id IS NOT DISTINCT FROM 'user_id'
             AND business_id IS NOT DISTINCT FROM 'business_id'
             AND stars IS NOT DISTINCT FROM 'stars')
)
"""

# Routes, candidates, requested pairs, their weights and the ranked neighbours.
CF_CTES = BASE_CTES + """,
rpairs AS (SELECT DISTINCT user_id, business_id FROM req),
routed AS (
  SELECT p.user_id, p.business_id,
         CASE WHEN u.user_id IS NULL THEN 'cold_user'
              WHEN b.business_id IS NULL THEN 'cold_business' ELSE 'warm' END AS route,
         CASE WHEN u.user_id IS NULL THEN 3.0
              WHEN b.business_id IS NULL THEN u.mu END AS fallback
  FROM rpairs p LEFT JOIN umeans u ON u.user_id = p.user_id
  LEFT JOIN bmeans b ON b.business_id = p.business_id
),
cand AS (
  SELECT r.user_id, r.business_id, m.business_id AS neighbor_id, m.rating
  FROM routed r JOIN matrix m ON m.user_id = r.user_id WHERE r.route = 'warm'
),
wpairs AS (
  SELECT DISTINCT least(business_id, neighbor_id) AS business_a,
                  greatest(business_id, neighbor_id) AS business_b
  FROM cand WHERE business_id <> neighbor_id
),
co AS (
  SELECT p.business_a, p.business_b, ma.user_id, ma.rating AS rating_a, mb.rating AS rating_b
  FROM wpairs p
  JOIN matrix ma ON ma.business_id = p.business_a
  JOIN matrix mb ON mb.business_id = p.business_b AND mb.user_id = ma.user_id
),
sums AS (
  SELECT business_a, business_b, count(*) AS n, sum(rating_a) AS sx, sum(rating_b) AS sy,
         sum(rating_a * rating_a) AS sxx, sum(rating_b * rating_b) AS syy,
         min(rating_a) = max(rating_a) OR min(rating_b) = max(rating_b) AS constant,
         sum(rating_a * rating_b) AS sxy, sum(abs(rating_a - rating_b)) AS sad
  FROM co GROUP BY business_a, business_b
),
sim AS (
  SELECT p.business_a, p.business_b, CAST(coalesce(s.n, 0) AS BIGINT) AS n_common,
         CASE WHEN coalesce(s.n, 0) <= 1 THEN (5.0 - abs(ma.mu - mb.mu)) / 5.0
              WHEN s.n = 2 THEN (10.0 - s.sad) / 10.0
              WHEN s.constant THEN 0.0
              ELSE (s.n * s.sxy - s.sx * s.sy)
                   / sqrt((s.n * s.sxx - s.sx * s.sx) * (s.n * s.syy - s.sy * s.sy)) END AS weight
  FROM wpairs p LEFT JOIN sums s ON s.business_a = p.business_a AND s.business_b = p.business_b
  LEFT JOIN bmeans ma ON ma.business_id = p.business_a
  LEFT JOIN bmeans mb ON mb.business_id = p.business_b
),
selfw AS (
  SELECT business_id AS business_a, business_id AS business_b, n_raters AS n_common,
         CASE WHEN n_raters >= 3 AND constant THEN 0.0 ELSE 1.0 END AS weight
  FROM deg
),
allw AS (SELECT * FROM sim UNION ALL SELECT * FROM selfw),
wcand AS (
  SELECT c.user_id, c.business_id, c.neighbor_id, c.rating, w.n_common, w.weight
  FROM cand c JOIN allw w ON w.business_a = least(c.business_id, c.neighbor_id)
                         AND w.business_b = greatest(c.business_id, c.neighbor_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, business_id
                               ORDER BY weight DESC, neighbor_id ASC) AS rank
  FROM wcand
),
warm_scores AS (
  SELECT user_id, business_id,
         CASE WHEN sum(abs(weight)) = 0 THEN 3.0
              ELSE sum(rating * weight) / sum(abs(weight)) END AS cf_score
  FROM ranked WHERE rank <= 15 GROUP BY user_id, business_id
),
pair_scores AS (
  SELECT r.user_id, r.business_id, r.route, coalesce(r.fallback, w.cf_score, 3.0) AS cf_score
  FROM routed r LEFT JOIN warm_scores w
    ON w.user_id = r.user_id AND w.business_id = r.business_id
),
line_scores AS (
  SELECT q.line_no, q.user_id, q.business_id, q.truth, p.route, p.cf_score
  FROM req q JOIN pair_scores p ON p.user_id = q.user_id AND p.business_id = q.business_id
)
"""

PREDICT_ITEM_CF_SQL = "WITH " + CF_CTES + """
SELECT line_no, user_id, business_id, cf_score FROM line_scores
"""

COLD_START_ROUTES_SQL = "WITH " + CF_CTES + """
SELECT q.line_no, q.user_id, q.business_id, r.route, r.fallback
FROM req q JOIN routed r ON r.user_id = q.user_id AND r.business_id = q.business_id
"""

NEIGHBOR_CANDIDATES_SQL = "WITH " + CF_CTES + """
SELECT user_id, business_id, neighbor_id, rating FROM cand
"""

REQUESTED_BUSINESS_PAIRS_SQL = "WITH " + CF_CTES + """
SELECT business_a, business_b FROM wpairs
"""

CO_RATINGS_SQL = "WITH " + CF_CTES + """
SELECT business_a, business_b, user_id, rating_a, rating_b FROM co
"""

BUSINESS_SIMILARITY_SQL = "WITH " + CF_CTES + """
SELECT business_a, business_b, n_common, weight FROM sim
"""

TOP_NEIGHBORS_SQL = "WITH " + CF_CTES + """
SELECT user_id, business_id, neighbor_id, CAST(rank AS INTEGER) AS rank, weight, rating
FROM ranked WHERE rank <= 15
"""

CO_RATER_TIER_COUNTS_SQL = "WITH " + CF_CTES + """,
tiers AS (
  SELECT CASE WHEN n_common >= 3 THEN '3+' ELSE CAST(n_common AS VARCHAR) END AS tier
  FROM wcand WHERE neighbor_id <> business_id
),
names AS (SELECT unnest(['0', '1', '2', '3+']) AS tier)
SELECT n.tier, CAST(count(t.tier) AS BIGINT) AS n_candidates
FROM names n LEFT JOIN tiers t ON t.tier = n.tier GROUP BY n.tier
"""

KEPT_NEIGHBOR_TIERS_SQL = "WITH " + CF_CTES + """,
kept AS (
  SELECT CASE WHEN neighbor_id = business_id THEN 'self'
              WHEN n_common >= 3 THEN '3+'
              ELSE CAST(n_common AS VARCHAR) END AS tier,
         weight
  FROM ranked WHERE rank <= 15
),
names AS (SELECT unnest(['self', '0', '1', '2', '3+']) AS tier),
agg AS (SELECT tier, count(*) AS n, avg(weight) AS mean_weight FROM kept GROUP BY tier),
total AS (SELECT count(*) AS t FROM kept)
SELECT n.tier, CAST(coalesce(a.n, 0) AS BIGINT) AS n_kept,
       CASE WHEN total.t = 0 THEN NULL
            ELSE CAST(coalesce(a.n, 0) AS DOUBLE) / total.t END AS share,
       a.mean_weight
FROM names n CROSS JOIN total LEFT JOIN agg a ON a.tier = n.tier
"""

# Every co-rated pair over the whole matrix, and per-cell training scores.
ALL_PAIRS_CTES = BASE_CTES + """,
all_co AS (
  SELECT ma.business_id AS business_a, mb.business_id AS business_b, ma.user_id,
         ma.rating AS rating_a, mb.rating AS rating_b
  FROM matrix ma JOIN matrix mb ON ma.user_id = mb.user_id AND ma.business_id < mb.business_id
),
all_sums AS (
  SELECT business_a, business_b, count(*) AS n, sum(rating_a) AS sx, sum(rating_b) AS sy,
         sum(rating_a * rating_a) AS sxx, sum(rating_b * rating_b) AS syy,
         min(rating_a) = max(rating_a) OR min(rating_b) = max(rating_b) AS constant,
         sum(rating_a * rating_b) AS sxy, sum(abs(rating_a - rating_b)) AS sad
  FROM all_co GROUP BY business_a, business_b
),
all_sim AS (
  SELECT s.business_a, s.business_b, CAST(s.n AS BIGINT) AS n_common,
         CASE WHEN s.n <= 1 THEN (5.0 - abs(ma.mu - mb.mu)) / 5.0
              WHEN s.n = 2 THEN (10.0 - s.sad) / 10.0
              WHEN s.constant THEN 0.0
              ELSE (s.n * s.sxy - s.sx * s.sy)
                   / sqrt((s.n * s.sxx - s.sx * s.sx) * (s.n * s.syy - s.sy * s.sy)) END AS weight
  FROM all_sums s JOIN bmeans ma ON ma.business_id = s.business_a
  JOIN bmeans mb ON mb.business_id = s.business_b
),
all_w AS (
  SELECT business_a, business_b, n_common, weight FROM all_sim
  UNION ALL
  SELECT business_id, business_id, n_raters,
         CASE WHEN n_raters >= 3 AND constant THEN 0.0 ELSE 1.0 END FROM deg
),
cell_cand AS (
  SELECT t.user_id, t.business_id, n.business_id AS neighbor_id, n.rating, w.weight
  FROM matrix t JOIN matrix n ON n.user_id = t.user_id
  JOIN all_w w ON w.business_a = least(t.business_id, n.business_id)
              AND w.business_b = greatest(t.business_id, n.business_id)
),
cell_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, business_id
                               ORDER BY weight DESC, neighbor_id ASC) AS rank
  FROM cell_cand
),
cell_scores AS (
  SELECT user_id, business_id,
         CASE WHEN sum(abs(weight)) = 0 THEN 3.0
              ELSE sum(rating * weight) / sum(abs(weight)) END AS cf_score
  FROM cell_ranked WHERE rank <= 15 GROUP BY user_id, business_id
),
loo_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, business_id
                               ORDER BY weight DESC, neighbor_id ASC) AS rank
  FROM cell_cand WHERE neighbor_id <> business_id
),
loo_scores AS (
  SELECT user_id, business_id,
         CASE WHEN sum(abs(weight)) = 0 THEN 3.0
              ELSE sum(rating * weight) / sum(abs(weight)) END AS cf_score
  FROM loo_ranked WHERE rank <= 15 GROUP BY user_id, business_id
)
"""

ALL_PAIRS_BUSINESS_SIMILARITY_SQL = "WITH " + ALL_PAIRS_CTES + """
SELECT business_a, business_b, n_common, weight FROM all_sim
"""

TRAINING_CF_SCORES_SQL = "WITH " + ALL_PAIRS_CTES + """
SELECT v.line_no, v.user_id, v.business_id, s.cf_score
FROM valid v JOIN cell_scores s ON s.user_id = v.user_id AND s.business_id = v.business_id
"""

CF_WITHOUT_SELF_NEIGHBOR_SQL = "WITH " + ALL_PAIRS_CTES + """
SELECT m.user_id, m.business_id, coalesce(s.cf_score, 3.0) AS cf_score
FROM matrix m LEFT JOIN loo_scores s ON s.user_id = m.user_id AND s.business_id = m.business_id
"""

SIMILAR_BUSINESSES_TOP_K_SQL = "WITH " + ALL_PAIRS_CTES + """,
both_ways AS (
  SELECT business_a AS business_id, business_b AS other_id, weight, n_common
  FROM all_sim WHERE n_common >= 3
  UNION ALL
  SELECT business_b, business_a, weight, n_common FROM all_sim WHERE n_common >= 3
),
ranked_sim AS (
  SELECT *, row_number() OVER (PARTITION BY business_id
                               ORDER BY weight DESC, n_common DESC, other_id ASC) AS rank
  FROM both_ways
)
SELECT business_id, CAST(rank AS INTEGER) AS rank, other_id, weight, n_common
FROM ranked_sim WHERE rank <= 10
"""

UTILITY_MATRIX_SQL = "WITH " + BASE_CTES + """
SELECT user_id, business_id, rating, n_rows FROM matrix
"""

USER_RATING_MEANS_SQL = "WITH " + BASE_CTES + """
SELECT user_id, mu AS mean_rating, n_rows FROM umeans
"""

BUSINESS_RATING_MEANS_SQL = "WITH " + BASE_CTES + """
SELECT business_id, mu AS mean_rating, n_rows FROM bmeans
"""

BUSINESS_RATERS_SQL = "WITH " + BASE_CTES + """
SELECT business_id, list_sort(list(user_id)) AS raters, count(*) AS n_raters
FROM matrix GROUP BY business_id
"""

USER_RATED_BUSINESSES_SQL = "WITH " + BASE_CTES + """
SELECT user_id, list_sort(list(business_id)) AS businesses, count(*) AS n_businesses
FROM matrix GROUP BY user_id
"""

DUPLICATE_RATING_CELLS_SQL = "WITH " + BASE_CTES + """
SELECT user_id, business_id, count(*) AS n_rows, count(DISTINCT rating) AS n_distinct_stars,
       arg_min(rating, line_no) AS first_rating, arg_max(rating, line_no) AS kept_rating
FROM valid GROUP BY user_id, business_id HAVING count(*) >= 2
"""

BUSINESS_RATING_VOLUME_SQL = "WITH " + BASE_CTES + """
SELECT business_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_raters,
       count(*) / (SELECT count(*) FROM valid) AS share
FROM valid GROUP BY business_id
"""

DISTINCT_REQUEST_PAIRS_SQL = "WITH " + BASE_CTES + """
SELECT user_id, business_id, count(*) AS n_lines, min(line_no) AS first_line
FROM req GROUP BY user_id, business_id
"""
