"""Reference SQL (DuckDB, raw tables as views) for the site reports and the features as of a moment."""

from __future__ import annotations

from ratingflow.plans.stream_sql import CHANGE_CTES

RATINGS_BY_PLACE_AND_CATEGORY_SQL = "WITH " + CHANGE_CTES + """,
profile AS (
  SELECT business_id, state, city, list_distinct(list_filter(list_transform(string_split(coalesce(categories, ''), ','),
                                                                          lambda x: trim(x)), lambda x: x <> '')) AS labels
  FROM businesses QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1
),
rated AS (
  SELECT v.user_id, v.rating, coalesce(p.state, '?') AS state, coalesce(p.city, '?') AS city,
         CASE WHEN coalesce(len(p.labels), 0) = 0 THEN ['?'] ELSE p.labels END AS labels
  FROM valid v LEFT JOIN profile p ON p.business_id = v.business_id
),
labelled AS (SELECT *, unnest(labels) AS category FROM rated),
levels AS (
  SELECT 'all' AS level, '*' AS state, '*' AS city, '*' AS category, user_id, rating FROM rated
  UNION ALL SELECT 'state', state, '*', '*', user_id, rating FROM rated
  UNION ALL SELECT 'city', state, city, '*', user_id, rating FROM rated
  UNION ALL SELECT 'category', '*', '*', category, user_id, rating FROM labelled
  UNION ALL SELECT 'state+category', state, '*', category, user_id, rating FROM labelled
  UNION ALL SELECT 'city+category', state, city, category, user_id, rating FROM labelled
)
SELECT level, state, city, category, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM levels GROUP BY ALL
"""

FEATURES_AS_OF_RATING_SQL = "WITH " + CHANGE_CTES + """,
written AS (SELECT DISTINCT review_id, user_id, business_id, stars, date FROM reviews),
moments AS (
  SELECT 'review' AS kind, review_id AS id, user_id, business_id, date AS at FROM written
  UNION ALL SELECT 'change', CAST(event_id AS VARCHAR), user_id, business_id, event_time FROM firsts
),
by_user AS (
  SELECT kind, id, count(r.stars) AS n, avg(r.stars) AS mean
  FROM moments m LEFT JOIN written r ON r.user_id = m.user_id AND r.date < m.at GROUP BY ALL
),
by_business AS (
  SELECT kind, id, count(r.stars) AS n, avg(r.stars) AS mean
  FROM moments m LEFT JOIN written r ON r.business_id = m.business_id AND r.date < m.at GROUP BY ALL
),
by_tips AS (
  SELECT kind, id, count(t.user_id) AS n FROM moments m LEFT JOIN tips t ON t.user_id = m.user_id AND t.date < m.at GROUP BY ALL
),
given AS (
  SELECT user_id, business_id, date AS known, date AS at, 0 AS change, 0 AS number, review_id AS name, stars FROM written
  UNION ALL SELECT user_id, business_id, greatest(event_time, ingest_time), event_time, 1, event_id, '',
                   CASE WHEN op = 'upsert' THEN stars END FROM firsts
),
last_given AS (
  SELECT m.kind, m.id, g.stars FROM moments m
  JOIN given g ON g.user_id = m.user_id AND g.business_id = m.business_id AND g.known < m.at
  QUALIFY row_number() OVER (PARTITION BY m.kind, m.id ORDER BY g.at DESC, change DESC, number DESC, name DESC) = 1
)
SELECT m.kind, m.id, u.n AS user_reviews, u.mean AS user_mean_stars, t.n AS user_tips, b.n AS business_reviews,
       b.mean AS business_mean_stars, l.stars AS previous_stars
FROM moments m JOIN by_user u USING (kind, id) JOIN by_business b USING (kind, id) JOIN by_tips t USING (kind, id)
LEFT JOIN last_given l USING (kind, id)
"""

COMMON_RATERS_SQL = "WITH " + CHANGE_CTES + """,
much AS (SELECT business_id FROM valid GROUP BY business_id HAVING count(*) >= 0.001 * (SELECT count(*) FROM valid)),
raters AS (SELECT DISTINCT business_id, user_id FROM valid JOIN much USING (business_id)),
sizes AS (SELECT business_id, count(*) AS n FROM raters GROUP BY business_id)
SELECT a.business_id AS business_a, b.business_id AS business_b, a.n AS raters_a, b.n AS raters_b,
       coalesce(c.n, 0) AS common_raters
FROM sizes a JOIN sizes b ON a.business_id < b.business_id
LEFT JOIN (SELECT x.business_id AS a, y.business_id AS b, count(*) AS n FROM raters x JOIN raters y USING (user_id)
           GROUP BY ALL) c ON c.a = a.business_id AND c.b = b.business_id
"""
