"""Reference SQL for the output jobs (DuckDB, raw tables as views)."""

from __future__ import annotations

from ratingflow.plans.cf_sql import BASE_CTES

# The predictions file read back: stand-in score 3.0 per request line, in
# line_no order, numbered from 1 after the header.
WRITE_PREDICTIONS_CSV_SQL = "WITH " + BASE_CTES + """
SELECT CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS ordinal,
       user_id, business_id, 3.0 AS prediction
FROM req
"""
