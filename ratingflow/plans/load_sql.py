"""Reference SQL for the loading and data-quality jobs (DuckDB, raw tables as views)."""

from __future__ import annotations

from ratingflow.plans.cf_sql import BASE_CTES

# Truncation toward zero of a trimmed numeric text; NULL when not a number.
_COUNT = "CAST(trunc(TRY_CAST(trim({c}) AS DOUBLE)) AS BIGINT)"

LOAD_RATINGS_SQL = """
SELECT line_no, user_id, business_id,
       CASE WHEN TRY_CAST(trim(stars) AS DOUBLE) BETWEEN 1 AND 5
            THEN TRY_CAST(trim(stars) AS DOUBLE) END AS rating,
       CASE WHEN TRY_CAST(trim(stars) AS DOUBLE) BETWEEN 1 AND 5
            THEN 'ok' ELSE 'rejected' END AS status
FROM ratings
WHERE NOT (user_id IS NOT DISTINCT FROM 'user_id' AND business_id IS NOT DISTINCT FROM 'business_id'
           AND stars IS NOT DISTINCT FROM 'stars')
"""

LOAD_REQUESTS_SQL = "WITH " + BASE_CTES + """
SELECT line_no, user_id, business_id, truth, truth IS NOT NULL AS labelled FROM req
"""

LOAD_REVIEWS_SQL = f"""
SELECT review_id, user_id, business_id, stars,
       {_COUNT.format(c='useful')} AS useful, {_COUNT.format(c='funny')} AS funny,
       {_COUNT.format(c='cool')} AS cool,
       CASE WHEN {_COUNT.format(c='useful')} IS NULL OR {_COUNT.format(c='funny')} IS NULL
                 OR {_COUNT.format(c='cool')} IS NULL THEN 'rejected' ELSE 'ok' END AS status
FROM reviews
"""

LOAD_USERS_SQL = """
SELECT user_id, review_count, fans, average_stars,
       CAST(CASE WHEN string_split(elite, ',')[1] = 'None' THEN 0
                 ELSE len(string_split(elite, ',')) END AS INTEGER) AS elite_years,
       useful, funny, cool, compliment_hot, compliment_more, compliment_profile,
       compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool,
       compliment_funny, compliment_writer, compliment_photos
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) AS rn FROM users)
WHERE rn = 1
"""

LOAD_BUSINESSES_SQL = """
SELECT business_id, stars, review_count, latitude, longitude, is_open
FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) AS rn
      FROM businesses)
WHERE rn = 1
"""

LOAD_TIPS_SQL = f"""
SELECT user_id, {_COUNT.format(c='likes')} AS tip_likes
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) AS rn FROM tips)
WHERE rn = 1
"""

REVIEW_VOTE_TOTALS_SQL = f"""
SELECT user_id, CAST(sum({_COUNT.format(c='useful')}) AS BIGINT) AS review_useful,
       CAST(sum({_COUNT.format(c='funny')}) AS BIGINT) AS review_funny,
       CAST(sum({_COUNT.format(c='cool')}) AS BIGINT) AS review_cool
FROM reviews GROUP BY user_id
"""

INPUT_QUALITY_REPORT_SQL = f"""
WITH hdr AS (
  SELECT 'ratings' AS t, user_id, business_id, stars FROM ratings
  UNION ALL SELECT 'requests', user_id, business_id, stars FROM requests
),
flags AS (
  SELECT t, (user_id IS NOT DISTINCT FROM 'user_id' AND business_id IS NOT DISTINCT FROM 'business_id'
             AND stars IS NOT DISTINCT FROM 'stars') AS is_header,
         coalesce(TRY_CAST(trim(stars) AS DOUBLE) BETWEEN 1 AND 5, false) AS good
  FROM hdr
)
SELECT t AS table_name, 'header_copy' AS issue, CAST(count(*) FILTER (WHERE is_header) AS BIGINT) AS n
FROM flags GROUP BY t
UNION ALL
SELECT t, 'bad_stars', CAST(count(*) FILTER (WHERE NOT is_header AND NOT good) AS BIGINT)
FROM flags GROUP BY t
UNION ALL
SELECT 'reviews', 'bad_votes', CAST(count(*) FILTER (WHERE {_COUNT.format(c='useful')} IS NULL
       OR {_COUNT.format(c='funny')} IS NULL OR {_COUNT.format(c='cool')} IS NULL) AS BIGINT)
FROM reviews
UNION ALL
SELECT 'reviews', 'repeated_review', CAST(count(*) - count(DISTINCT review_id) AS BIGINT) FROM reviews
UNION ALL
SELECT 'users', 'repeated_id', CAST(count(*) - count(DISTINCT user_id) AS BIGINT) FROM users
UNION ALL
SELECT 'businesses', 'repeated_id', CAST(count(*) - count(DISTINCT business_id) AS BIGINT) FROM businesses
UNION ALL
SELECT 'tips', 'bad_likes', CAST(count(*) FILTER (WHERE {_COUNT.format(c='likes')} IS NULL) AS BIGINT)
FROM tips
"""

ORPHAN_REFERENCES_SQL = "WITH " + BASE_CTES + """,
refs AS (
  SELECT 'ratings' AS source, user_id, business_id FROM valid
  UNION ALL SELECT 'requests', user_id, business_id FROM req
),
grid AS (
  SELECT * FROM (VALUES ('ratings', 'user'), ('ratings', 'business'),
                        ('requests', 'user'), ('requests', 'business')) g(source, kind)
),
found AS (
  SELECT source, 'user' AS kind, count(*) AS n_rows, count(DISTINCT user_id) AS n_ids
  FROM refs WHERE user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
  GROUP BY source
  UNION ALL
  SELECT source, 'business', count(*), count(DISTINCT business_id)
  FROM refs WHERE business_id NOT IN (SELECT business_id FROM businesses WHERE business_id IS NOT NULL)
  GROUP BY source
)
SELECT g.source, g.kind, CAST(coalesce(f.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(f.n_ids, 0) AS BIGINT) AS n_ids
FROM grid g LEFT JOIN found f ON f.source = g.source AND f.kind = g.kind
"""

USER_MEAN_VS_PROFILE_SQL = "WITH " + BASE_CTES + """,
profile AS (
  SELECT user_id, average_stars
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) AS rn FROM users)
  WHERE rn = 1
)
SELECT u.user_id, u.mu AS mean_rating, p.average_stars, u.mu - p.average_stars AS gap
FROM umeans u JOIN profile p ON p.user_id = u.user_id
"""
