"""DuckDB statements that state what the counter and cell queries return."""

from clickflow.plans.access_sql import DAILY_COURSE_CLICKS_SQL

# Totals of the live deltas: only the highest attempt of each (run, batch, counter) counts.
INCREMENT_COUNTERS_SQL = """
WITH top AS (SELECT run_id, batch_id, counter, max(attempt) AS attempt FROM counter_deltas GROUP BY 1, 2, 3)
SELECT d.counter, d.day, d.host, d.course_id, CAST(sum(d.click_count) AS BIGINT) AS click_count
FROM counter_deltas d JOIN top t USING (run_id, batch_id, counter, attempt)
GROUP BY 1, 2, 3, 4
"""

LOOKUP_COUNTERS_SQL = f"""
WITH totals AS ({INCREMENT_COUNTERS_SQL})
SELECT l.lookup_id, coalesce(t.click_count, 0) AS click_count
FROM lookup_keys l LEFT JOIN totals t
  ON l.counter = t.counter AND l.day = t.day AND l.course_id = t.course_id AND l.host IS NOT DISTINCT FROM t.host
"""

COUNTER_ROW_KEYS_SQL = f"""
WITH totals AS ({INCREMENT_COUNTERS_SQL})
SELECT CASE counter WHEN 'course' THEN 'course_clickcount' WHEN 'referrer' THEN 'course_search_clickcount' END AS table_name,
       concat_ws('_', day, host, CAST(course_id AS VARCHAR)) AS row_key,
       'log_info' AS family, 'click_count' AS qualifier, CAST(click_count AS VARCHAR) AS value
FROM totals
"""

COUNTER_REPLAY_AUDIT_SQL = """
WITH per_attempt AS (
  SELECT run_id, batch_id, counter, attempt, count(*) AS n,
         string_agg(concat_ws('|', day, coalesce(host, '<null>'), course_id, click_count), ';'
                    ORDER BY day, host NULLS FIRST, course_id, click_count) AS sig
  FROM counter_deltas GROUP BY 1, 2, 3, 4
)
SELECT run_id, batch_id, counter, CAST(count(*) AS INTEGER) AS attempts,
       count(DISTINCT sig) = 1 AS identical, CAST(arg_max(n, attempt) AS BIGINT) AS live_rows
FROM per_attempt GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

UPSERT_CELLS_SQL = """
SELECT row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS rn
  FROM cell_puts) WHERE rn = 1
"""

CELL_VERSION_CONFLICTS_SQL = """
WITH top AS (SELECT row_key, family, qualifier, max(version) AS version FROM cell_puts GROUP BY 1, 2, 3)
SELECT p.row_key, p.family, p.qualifier, p.version, list_sort(list(DISTINCT p.value)) AS "values",
       CAST(count(*) AS BIGINT) AS writes
FROM cell_puts p JOIN top t USING (row_key, family, qualifier, version)
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT p.value) >= 2
"""

# Needs the statement for daily course clicks from the access log as ``recount``.
COUNTER_RECONCILE_TEMPLATE = """
WITH stored AS (SELECT day, course_id, click_count FROM ({totals}) WHERE counter = 'course'),
recount AS ({recount})
SELECT coalesce(s.day, r.day) AS day, coalesce(s.course_id, r.course_id) AS course_id,
       coalesce(s.click_count, 0) AS stored_count, coalesce(r.click_count, 0) AS recounted_count,
       coalesce(s.click_count, 0) - coalesce(r.click_count, 0) AS diff
FROM stored s FULL OUTER JOIN recount r ON s.day = r.day AND s.course_id = r.course_id
"""

COUNTER_RECONCILE_SQL = COUNTER_RECONCILE_TEMPLATE.format(totals=INCREMENT_COUNTERS_SQL, recount=DAILY_COURSE_CLICKS_SQL)
