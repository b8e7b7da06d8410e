"""Reference SQL for the change-stream and dimension jobs (DuckDB, raw tables as views).

The SQL states each final result directly over the whole change table: the
first arrival of every event, the last change of every cell in event order,
and the merged matrix. The streaming jobs must reach the same state however
arrivals are cut into micro-batches.
"""

from __future__ import annotations

from ratingflow.plans.cf_sql import BASE_CTES

CHANGE_CTES = BASE_CTES + """,
firsts AS (
  SELECT event_id, user_id, business_id, stars, op, event_time, ingest_time, n_copies
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) AS rn,
               count(*) OVER (PARTITION BY event_id) AS n_copies
        FROM rating_changes)
  WHERE rn = 1
),
last_change AS (
  SELECT user_id, business_id, op, stars, event_id
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id, business_id
                                     ORDER BY event_time DESC, event_id DESC) AS rn FROM firsts)
  WHERE rn = 1
),
merged AS (
  SELECT coalesce(m.user_id, c.user_id) AS user_id,
         coalesce(m.business_id, c.business_id) AS business_id,
         CASE WHEN c.op = 'upsert' THEN c.stars ELSE m.rating END AS rating,
         c.event_id AS last_event_id
  FROM matrix m FULL OUTER JOIN last_change c
    ON c.user_id = m.user_id AND c.business_id = m.business_id
  WHERE c.op IS NULL OR c.op = 'upsert'
)
"""

STREAM_DEDUPE_CHANGES_SQL = "WITH " + CHANGE_CTES + """
SELECT event_id, user_id, business_id, stars, op, event_time, ingest_time,
       CAST(n_copies AS BIGINT) AS n_copies
FROM firsts
"""

STREAM_MERGE_RATING_CHANGES_SQL = "WITH " + CHANGE_CTES + """
SELECT user_id, business_id, rating, CAST(last_event_id AS BIGINT) AS last_event_id FROM merged
"""

STREAM_RATING_HISTORY_SQL = "WITH " + CHANGE_CTES + """,
steps AS (
  SELECT user_id, business_id, CAST(NULL AS TIMESTAMP) AS since, rating FROM matrix
  UNION ALL
  SELECT user_id, business_id, event_time, CASE WHEN op = 'upsert' THEN stars END
  FROM (SELECT * FROM firsts
        QUALIFY row_number() OVER (PARTITION BY user_id, business_id, event_time ORDER BY event_id DESC) = 1)
),
begun AS (
  SELECT * FROM steps
  QUALIFY rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY user_id, business_id ORDER BY since NULLS FIRST)
),
periods AS (
  SELECT user_id, business_id, rating, since AS valid_from,
         lead(since) OVER (PARTITION BY user_id, business_id ORDER BY since NULLS FIRST) AS valid_to
  FROM begun
)
SELECT * FROM periods WHERE rating IS NOT NULL
"""

STREAM_RATING_BURSTS_SQL = "WITH " + CHANGE_CTES + """,
counted AS (
  SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id)
                      <= INTERVAL 24 HOUR THEN 0 ELSE 1 END AS begins
  FROM firsts WHERE ingest_time - event_time <= INTERVAL 21 DAY AND user_id IS NOT NULL
),
runs AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS run FROM counted)
SELECT user_id, min(event_time) AS started, max(event_time) AS ended, count(*) AS n_events,
       count(DISTINCT business_id) AS n_businesses
FROM runs GROUP BY user_id, run HAVING count(*) >= 5
"""

STREAM_BUSINESS_MEANS_SQL = "WITH " + CHANGE_CTES + """
SELECT business_id, avg(rating) AS mean_rating, count(*) AS n_cells FROM merged GROUP BY business_id
"""

STREAM_DAILY_CHANGE_COUNTS_SQL = "WITH " + CHANGE_CTES + """
SELECT business_id, CAST(date_trunc('day', event_time) AS DATE) AS day,
       count(*) FILTER (WHERE op = 'upsert') AS n_upserts,
       count(*) FILTER (WHERE op = 'delete') AS n_deletes
FROM firsts GROUP BY business_id, CAST(date_trunc('day', event_time) AS DATE)
"""

STREAM_HOT_BUSINESS_SHARE_SQL = "WITH " + CHANGE_CTES + """,
per_business AS (SELECT business_id, count(*) AS n_events FROM firsts GROUP BY business_id)
SELECT business_id, n_events, n_events / (SELECT sum(n_events) FROM per_business) AS share,
       n_events / (SELECT sum(n_events) FROM per_business) >= 0.05 AS hot
FROM per_business
"""

STREAM_WATERMARKED_DAILY_COUNTS_SQL = """
WITH arrivals AS (SELECT event_id, event_time, ingest_time FROM rating_changes),
marks AS (
  SELECT a.*,
         max(event_time) OVER (ORDER BY ingest_time
                               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
           - INTERVAL 1 DAY AS watermark
  FROM arrivals a
),
firsts AS (
  SELECT event_id, arg_min(event_time, ingest_time) AS event_time,
         arg_min(coalesce(event_time >= watermark, true), ingest_time) AS accepted
  FROM marks GROUP BY event_id
)
SELECT CAST(date_trunc('day', event_time) AS DATE) AS day,
       count(*) FILTER (WHERE accepted) AS n_accepted,
       count(*) FILTER (WHERE NOT accepted) AS n_dropped
FROM firsts GROUP BY CAST(date_trunc('day', event_time) AS DATE)
"""

# CF over the merged matrix: means, routes, pairs and weights all from cells. One whose rating was set to NULL is none.
MERGED_CF_CTES = CHANGE_CTES + """,
mm AS (SELECT user_id, business_id, rating FROM merged WHERE rating IS NOT NULL),
m_bmeans AS (SELECT business_id, avg(rating) AS mu FROM mm GROUP BY business_id),
m_umeans AS (SELECT user_id, avg(rating) AS mu FROM mm GROUP BY user_id),
m_deg AS (
  SELECT business_id, count(*) AS n_raters, min(rating) = max(rating) AS constant
  FROM mm GROUP BY business_id
),
m_routed AS (
  SELECT p.user_id, p.business_id,
         CASE WHEN u.user_id IS NULL THEN 'cold_user'
              WHEN b.business_id IS NULL THEN 'cold_business' ELSE 'warm' END AS route,
         CASE WHEN u.user_id IS NULL THEN 3.0
              WHEN b.business_id IS NULL THEN u.mu END AS fallback
  FROM (SELECT DISTINCT user_id, business_id FROM req) p
  LEFT JOIN m_umeans u ON u.user_id = p.user_id
  LEFT JOIN m_bmeans b ON b.business_id = p.business_id
),
m_cand AS (
  SELECT r.user_id, r.business_id, m.business_id AS neighbor_id, m.rating
  FROM m_routed r JOIN mm m ON m.user_id = r.user_id WHERE r.route = 'warm'
),
m_pairs AS (
  SELECT DISTINCT least(business_id, neighbor_id) AS business_a,
                  greatest(business_id, neighbor_id) AS business_b
  FROM m_cand WHERE business_id <> neighbor_id
),
m_sums AS (
  SELECT p.business_a, p.business_b, count(*) AS n, sum(ma.rating) AS sx, sum(mb.rating) AS sy,
         sum(ma.rating * ma.rating) AS sxx, sum(mb.rating * mb.rating) AS syy,
         min(ma.rating) = max(ma.rating) OR min(mb.rating) = max(mb.rating) AS constant,
         sum(ma.rating * mb.rating) AS sxy, sum(abs(ma.rating - mb.rating)) AS sad
  FROM m_pairs p JOIN mm ma ON ma.business_id = p.business_a
  JOIN mm mb ON mb.business_id = p.business_b AND mb.user_id = ma.user_id
  GROUP BY p.business_a, p.business_b
),
m_sim AS (
  SELECT p.business_a, p.business_b, CAST(coalesce(s.n, 0) AS BIGINT) AS n_common,
         CASE WHEN coalesce(s.n, 0) <= 1 THEN (5.0 - abs(ma.mu - mb.mu)) / 5.0
              WHEN s.n = 2 THEN (10.0 - s.sad) / 10.0
              WHEN s.constant THEN 0.0
              ELSE (s.n * s.sxy - s.sx * s.sy)
                   / sqrt((s.n * s.sxx - s.sx * s.sx) * (s.n * s.syy - s.sy * s.sy)) END AS weight
  FROM m_pairs p LEFT JOIN m_sums s ON s.business_a = p.business_a AND s.business_b = p.business_b
  LEFT JOIN m_bmeans ma ON ma.business_id = p.business_a
  LEFT JOIN m_bmeans mb ON mb.business_id = p.business_b
),
m_allw AS (
  SELECT business_a, business_b, weight FROM m_sim
  UNION ALL
  SELECT business_id, business_id, CASE WHEN n_raters >= 3 AND constant THEN 0.0 ELSE 1.0 END
  FROM m_deg
),
m_ranked AS (
  SELECT c.*, w.weight,
         row_number() OVER (PARTITION BY c.user_id, c.business_id
                            ORDER BY w.weight DESC, c.neighbor_id ASC) AS rank
  FROM m_cand c JOIN m_allw w ON w.business_a = least(c.business_id, c.neighbor_id)
                             AND w.business_b = greatest(c.business_id, c.neighbor_id)
),
m_scores AS (
  SELECT user_id, business_id,
         CASE WHEN sum(abs(weight)) = 0 THEN 3.0
              ELSE sum(rating * weight) / sum(abs(weight)) END AS cf_score
  FROM m_ranked WHERE rank <= 15 GROUP BY user_id, business_id
)
"""

STREAM_REFRESH_SIMILARITY_SQL = "WITH " + MERGED_CF_CTES + """
SELECT business_a, business_b, n_common, weight FROM m_sim
"""

STREAM_RESCORE_REQUESTS_SQL = "WITH " + MERGED_CF_CTES + """
SELECT q.line_no, q.user_id, q.business_id, coalesce(r.fallback, s.cf_score, 3.0) AS cf_score
FROM req q JOIN m_routed r ON r.user_id = q.user_id AND r.business_id = q.business_id
LEFT JOIN m_scores s ON s.user_id = q.user_id AND s.business_id = q.business_id
"""

UPSERT_USER_DIMENSION_SQL = """
SELECT user_id, line_no, review_count, average_stars,
       CAST(CASE WHEN string_split(elite, ',')[1] = 'None' THEN 0
                 ELSE len(string_split(elite, ',')) END AS INTEGER) AS elite_years
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) AS rn FROM users)
WHERE rn = 1
"""

UPSERT_BUSINESS_DIMENSION_SQL = """
SELECT business_id, line_no, stars, review_count, latitude, longitude, is_open
FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) AS rn
      FROM businesses)
WHERE rn = 1
"""
