"""Reference SQL for the feature tables of the rating model (DuckDB, raw tables as views)."""

from __future__ import annotations

from ratingflow.plans.cf_sql import ALL_PAIRS_CTES, CF_CTES

_COUNT = "CAST(trunc(TRY_CAST(trim({c}) AS DOUBLE)) AS BIGINT)"

SIDE_CTES = f"""
votes AS (
  SELECT user_id, CAST(sum({_COUNT.format(c='useful')}) AS BIGINT) AS review_useful,
         CAST(sum({_COUNT.format(c='funny')}) AS BIGINT) AS review_funny,
         CAST(sum({_COUNT.format(c='cool')}) AS BIGINT) AS review_cool
  FROM reviews GROUP BY user_id
),
uprof AS (
  SELECT user_id, review_count AS user_review_count, fans AS user_fans,
         average_stars AS user_average_stars,
         CAST(CASE WHEN string_split(elite, ',')[1] = 'None' THEN 0
                   ELSE len(string_split(elite, ',')) END AS INTEGER) AS user_elite_years,
         useful AS user_useful, funny AS user_funny, cool AS user_cool,
         compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list,
         compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer,
         compliment_photos
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) AS rn FROM users)
  WHERE rn = 1
),
bprof AS (
  SELECT business_id, stars AS business_stars, review_count AS business_review_count,
         latitude AS business_latitude, longitude AS business_longitude
  FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) AS rn
        FROM businesses)
  WHERE rn = 1
),
tlikes AS (
  SELECT user_id, {_COUNT.format(c='likes')} AS tip_likes
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) AS rn FROM tips)
  WHERE rn = 1
)
"""

FEATURE_LIST = """
  v.review_useful, v.review_funny, v.review_cool,
  u.user_review_count, u.user_fans, u.user_average_stars, u.user_elite_years,
  u.user_useful, u.user_funny, u.user_cool,
  u.compliment_hot, u.compliment_more, u.compliment_profile, u.compliment_cute,
  u.compliment_list, u.compliment_note, u.compliment_plain, u.compliment_cool,
  u.compliment_funny, u.compliment_writer, u.compliment_photos,
  b.business_stars, b.business_review_count, b.business_latitude, b.business_longitude,
  t.tip_likes
"""

BUILD_REQUEST_FEATURES_SQL = "WITH " + CF_CTES + "," + SIDE_CTES + f"""
SELECT l.line_no, l.user_id, l.business_id, {FEATURE_LIST}, l.cf_score
FROM line_scores l
LEFT JOIN votes v ON v.user_id = l.user_id
LEFT JOIN uprof u ON u.user_id = l.user_id
LEFT JOIN bprof b ON b.business_id = l.business_id
LEFT JOIN tlikes t ON t.user_id = l.user_id
"""

BUILD_TRAINING_FEATURES_SQL = "WITH " + ALL_PAIRS_CTES + "," + SIDE_CTES + f"""
SELECT r.line_no, r.user_id, r.business_id, r.rating AS label, {FEATURE_LIST}, s.cf_score
FROM valid r
JOIN cell_scores s ON s.user_id = r.user_id AND s.business_id = r.business_id
LEFT JOIN votes v ON v.user_id = r.user_id
LEFT JOIN uprof u ON u.user_id = r.user_id
LEFT JOIN bprof b ON b.business_id = r.business_id
LEFT JOIN tlikes t ON t.user_id = r.user_id
"""

_FEATURE_NAMES = [
    "review_useful", "review_funny", "review_cool", "user_review_count", "user_fans",
    "user_average_stars", "user_elite_years", "user_useful", "user_funny", "user_cool",
    "compliment_hot", "compliment_more", "compliment_profile", "compliment_cute",
    "compliment_list", "compliment_note", "compliment_plain", "compliment_cool",
    "compliment_funny", "compliment_writer", "compliment_photos", "business_stars",
    "business_review_count", "business_latitude", "business_longitude", "tip_likes", "cf_score",
]

REQUEST_FEATURE_NULL_PROFILE_SQL = (
    "WITH f AS (" + BUILD_REQUEST_FEATURES_SQL + ")\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, CAST(count(*) - count({c}) AS BIGINT) AS n_null, "
        f"CAST(count(*) AS BIGINT) AS n_rows FROM f" for c in _FEATURE_NAMES)
)
