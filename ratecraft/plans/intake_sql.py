"""Expected-result SQL for the line-feed jobs in :mod:`ratecraft.plans.intake`, for DuckDB.

Written over a view named ``application_csv``. A redelivery is judged by
comparing each delivery's whole content (its lines joined in line order).
"""

# Files delivered more than once, and whether every delivery carried the same lines.
REDELIVERED_FILES = """
WITH delivery AS (
  SELECT file_name, arrived_at,
         md5(string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no)) AS content
  FROM application_csv GROUP BY file_name, arrived_at
)
SELECT file_name, count(*) AS deliveries, min(arrived_at) AS first_arrived_at,
       max(arrived_at) AS last_arrived_at, count(DISTINCT content) = 1 AS identical
FROM delivery GROUP BY file_name HAVING count(*) >= 2
"""

EXPECTED_SQL = {"redelivered": REDELIVERED_FILES}
