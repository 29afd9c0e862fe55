"""DuckDB statements that state what the access-log queries return.

They re-derive each result from the raw ``access_messages`` table with DuckDB's
own string and time functions, sharing no code with the Spark operators, and
serve as independent checks of them. DuckDB cannot repair invalid UTF-8, so
such payloads fall back to its escaped text form with TABs restored: their
fields and counts agree, while the repaired characters themselves differ.
"""

# Every message decoded, split and parsed, with the first rule it breaks.
CLASSIFIED_MESSAGES_SQL = r"""
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN value IS NULL THEN NULL
              ELSE coalesce(TRY(decode(value)), replace(CAST(value AS VARCHAR), '\x09', chr(9))) END AS line
  FROM access_messages
), f AS (
  SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS fs FROM m
), p AS (
  SELECT *, fs[1] AS ip, fs[2] AS t, fs[3] AS request, fs[4] AS st, fs[5] AS referer,
         string_split(rtrim(fs[3], ' '), ' ') AS rq
  FROM f
), q AS (
  SELECT *, CASE WHEN len(rq) >= 2 THEN rq[2] END AS path FROM p
), r AS (
  SELECT *,
    CASE WHEN starts_with(path, '/class')
         THEN TRY_CAST(NULLIF(regexp_extract(path, '^/class[^/]*/([+-]?[0-9]+)[.][^./]*(/|$)', 1), '') AS INTEGER)
         WHEN path IS NOT NULL THEN 0 END AS course_id,
    CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS ts,
    CASE WHEN regexp_full_match(st, '[+-]?[0-9]+') THEN TRY_CAST(st AS INTEGER) END AS status_code
  FROM q
)
SELECT topic, "partition", "offset", "timestamp", line, ip, ts, course_id, status_code, referer, path,
  CASE WHEN line IS NULL OR len(fs) < 5 THEN 'fields'
       WHEN path IS NULL THEN 'request'
       WHEN course_id IS NULL THEN 'course_id'
       WHEN ts IS NULL THEN 'time'
       WHEN status_code IS NULL THEN 'status' END AS reason
FROM r
"""

DAILY_COURSE_CLICKS_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL})
SELECT strftime(ts, '%Y%m%d') AS day, course_id, CAST(count(*) AS BIGINT) AS click_count
FROM c WHERE reason IS NULL AND course_id <> 0
GROUP BY 1, 2
"""

COURSE_STATUS_MIX_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL})
SELECT strftime(ts, '%Y%m%d') AS day, course_id,
  CAST(count(*) AS BIGINT) AS clicks,
  CAST(count(*) FILTER (WHERE status_code BETWEEN 200 AND 299) AS BIGINT) AS status_2xx,
  CAST(count(*) FILTER (WHERE status_code BETWEEN 300 AND 399) AS BIGINT) AS status_3xx,
  CAST(count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS BIGINT) AS status_4xx,
  CAST(count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS BIGINT) AS status_5xx,
  CAST(count(*) FILTER (WHERE status_code NOT BETWEEN 200 AND 599) AS BIGINT) AS status_other
FROM c WHERE reason IS NULL AND course_id <> 0
GROUP BY 1, 2
"""

DISTINCT_VISITORS_PER_COURSE_DAY_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL})
SELECT strftime(ts, '%Y%m%d') AS day, course_id, CAST(count(DISTINCT ip) AS BIGINT) AS visitors
FROM c WHERE reason IS NULL AND course_id <> 0
GROUP BY 1, 2
"""

HOURLY_COURSE_CLICKS_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL})
SELECT date_trunc('hour', ts) AS window_start, course_id, CAST(count(*) AS BIGINT) AS click_count
FROM c WHERE reason IS NULL AND course_id <> 0
GROUP BY 1, 2
"""

TOP_COURSES_PER_DAY_SQL = f"""
WITH d AS ({DAILY_COURSE_CLICKS_SQL}),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY click_count DESC, course_id) AS INTEGER) AS rank,
             course_id, click_count FROM d)
SELECT * FROM r WHERE rank <= 10
"""

CLICK_TIME_KEYS_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL})
SELECT topic, "partition", "offset", epoch_ms(ts) AS epoch_ms,
       strftime(ts, '%Y%m%d%H%M%S') AS compact_time, strftime(ts, '%Y%m%d') AS day
FROM c WHERE reason IS NULL
"""

REDELIVERY_REPORT_SQL = """
SELECT topic, "partition", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT "offset") AS BIGINT) AS distinct_offsets,
       CAST(count(*) - count(DISTINCT "offset") AS BIGINT) AS repeated_rows,
       min("offset") AS min_offset, max("offset") AS max_offset,
       CAST(max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS BIGINT) AS missing_offsets
FROM access_messages GROUP BY 1, 2
"""

PARSE_ACCESS_LOG_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL})
SELECT topic, "partition", "offset", ip, ts, course_id, status_code, referer FROM c WHERE reason IS NULL
"""

ACCESS_LOG_REJECTS_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL})
SELECT topic, "partition", "offset", line, reason FROM c WHERE reason IS NOT NULL
"""

# Referrer host: collapse '//' to '/', take the second '/'-piece when a non-empty piece follows.
_HOST_SQL = "nullif(regexp_extract(replace(referer, '//', '/'), '^[^/]*/([^/]*)/+[^/]', 1), '')"

DAILY_REFERRER_CLICKS_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL}),
h AS (SELECT ts, course_id, {_HOST_SQL} AS host FROM c WHERE reason IS NULL AND course_id <> 0)
SELECT strftime(ts, '%Y%m%d') AS day, host, course_id, CAST(count(*) AS BIGINT) AS click_count
FROM h WHERE host IS NOT NULL GROUP BY 1, 2, 3
"""

REFERRED_SHARE_PER_COURSE_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL}),
h AS (SELECT ts, course_id, {_HOST_SQL} AS host FROM c WHERE reason IS NULL AND course_id <> 0)
SELECT strftime(ts, '%Y%m%d') AS day, course_id, CAST(count(*) AS BIGINT) AS clicks,
       CAST(count(host) AS BIGINT) AS referred, count(host) / count(*) AS share
FROM h GROUP BY 1, 2
"""

DAY_OVER_DAY_COURSE_CLICKS_SQL = f"""
WITH d AS ({DAILY_COURSE_CLICKS_SQL})
SELECT d.day, d.course_id, d.click_count AS clicks, coalesce(p.click_count, 0) AS prev_clicks,
       d.click_count - coalesce(p.click_count, 0) AS change
FROM d LEFT JOIN d AS p
  ON p.course_id = d.course_id
 AND strptime(p.day, '%Y%m%d') = strptime(d.day, '%Y%m%d') - INTERVAL 1 DAY
"""

TOP_CLIENT_ADDRESSES_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL}),
d AS (SELECT strftime(ts, '%Y%m%d') AS day, ip, CAST(count(*) AS BIGINT) AS requests
      FROM c WHERE reason IS NULL GROUP BY 1, 2),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, ip) AS INTEGER) AS rank, ip, requests
      FROM d)
SELECT * FROM r WHERE rank <= 20
"""

LATE_CLICK_REPORT_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL}),
l AS (SELECT ts, (epoch_us(timezone('UTC', "timestamp")) - epoch_us(ts)) / 1e6 AS s FROM c WHERE reason IS NULL)
SELECT strftime(ts, '%Y%m%d') AS day,
       CASE WHEN s < 0 THEN 'early' WHEN s < 60 THEN 'lt_1m' WHEN s < 3600 THEN 'lt_1h'
            WHEN s < 86400 THEN 'lt_1d' WHEN s < 604800 THEN 'lt_7d' ELSE 'ge_7d' END AS bucket,
       CAST(count(*) AS BIGINT) AS lines
FROM l GROUP BY 1, 2
"""

REJECTS_BY_REASON_DAY_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL})
SELECT strftime(timezone('UTC', "timestamp"), '%Y%m%d') AS day, reason, CAST(count(*) AS BIGINT) AS lines
FROM c WHERE reason IS NOT NULL GROUP BY 1, 2
"""

SLIDING_COURSE_CLICKS_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL}),
k AS (SELECT ts, course_id FROM c WHERE reason IS NULL AND course_id <> 0),
w AS (SELECT course_id,
             to_timestamp((floor(epoch(ts) / 600) * 600 - 600 * o)::DOUBLE)::TIMESTAMP AS window_start
      FROM k, range(0, 6) AS t(o))
SELECT window_start, course_id, CAST(count(*) AS BIGINT) AS click_count FROM w GROUP BY 1, 2
"""

DEDUPLICATED_DAILY_COURSE_CLICKS_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL.replace('FROM access_messages', 'FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM access_messages)')})
SELECT strftime(ts, '%Y%m%d') AS day, course_id, CAST(count(*) AS BIGINT) AS click_count
FROM c WHERE reason IS NULL AND course_id <> 0
GROUP BY 1, 2
"""

CLICK_COUNT_BATCHES_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL})
SELECT to_timestamp(floor(epoch(timezone('UTC', "timestamp")) / 60) * 60)::TIMESTAMP AS batch_start,
       strftime(ts, '%Y%m%d') AS day, course_id, CAST(count(*) AS BIGINT) AS click_count
FROM c WHERE reason IS NULL AND course_id <> 0
GROUP BY 1, 2, 3
"""

BLOCKED_IP_COURSE_CLICKS_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL})
SELECT strftime(ts, '%Y%m%d') AS day, course_id, CAST(count(*) AS BIGINT) AS click_count
FROM c WHERE reason IS NULL AND course_id <> 0
  AND ip NOT IN (SELECT key FROM blocked_keys WHERE key IS NOT NULL)
GROUP BY 1, 2
"""

DEDUP_ACCESS_MESSAGES_SQL = """
SELECT DISTINCT topic, "partition", "offset", "key", "value", timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM access_messages
"""

TOP_REFERRER_HOSTS_PER_DAY_SQL = f"""
WITH d AS ({DAILY_REFERRER_CLICKS_SQL}),
h AS (SELECT day, host, CAST(sum(click_count) AS BIGINT) AS click_count FROM d GROUP BY 1, 2),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY click_count DESC, host) AS INTEGER) AS rank,
             host, click_count FROM h)
SELECT * FROM r WHERE rank <= 5
"""

REFERRER_HOST_FAMILIES_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL}),
h AS (SELECT ts, course_id, {_HOST_SQL} AS host FROM c WHERE reason IS NULL AND course_id <> 0)
SELECT strftime(ts, '%Y%m%d') AS day,
       regexp_replace(regexp_replace(lower(host), '^[^@]*@', ''), ':[0-9]*$', '') AS host_family,
       course_id, CAST(count(*) AS BIGINT) AS click_count
FROM h WHERE host IS NOT NULL GROUP BY 1, 2, 3
"""

HOURLY_ERROR_RATES_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL})
SELECT date_trunc('hour', ts) AS hour_start, course_id, CAST(count(*) AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS errors,
       count(*) FILTER (WHERE status_code >= 400) / count(*) AS error_rate
FROM c WHERE reason IS NULL AND course_id <> 0 GROUP BY 1, 2
"""

RELATED_COURSES_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL}),
v AS (SELECT DISTINCT ip, course_id FROM c WHERE reason IS NULL AND course_id <> 0),
n AS (SELECT course_id, count(*) AS visitors FROM v GROUP BY 1),
s AS (
  SELECT a.course_id, b.course_id AS related_id, count(*) AS shared_visitors
  FROM v a JOIN v b ON a.ip = b.ip AND a.course_id <> b.course_id GROUP BY 1, 2
), r AS (
  SELECT s.*, shared_visitors / (x.visitors + y.visitors - shared_visitors) AS similarity
  FROM s JOIN n x ON x.course_id = s.course_id JOIN n y ON y.course_id = s.related_id
)
SELECT course_id, CAST(row_number() OVER (PARTITION BY course_id ORDER BY similarity DESC, related_id) AS INTEGER) AS rank,
  related_id, CAST(shared_visitors AS BIGINT) AS shared_visitors, similarity
FROM r QUALIFY rank <= 10
"""

VISITOR_RETENTION_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL}),
a AS (SELECT DISTINCT ip, CAST(ts AS DATE) AS day FROM c WHERE reason IS NULL),
f AS (SELECT *, min(day) OVER (PARTITION BY ip) AS first FROM a),
n AS (SELECT first, CAST(day - first AS INTEGER) AS days_later, count(*) AS visitors FROM f GROUP BY 1, 2)
SELECT strftime(first, '%Y%m%d') AS cohort_day, days_later,
  CAST(max(visitors) FILTER (WHERE days_later = 0) OVER (PARTITION BY first) AS BIGINT) AS cohort_visitors,
  CAST(visitors AS BIGINT) AS visitors
FROM n
"""

COURSE_FUNNEL_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL}),
o AS (
  SELECT strftime(ts, '%Y%m%d') AS day, ip, path, course_id,
    row_number() OVER (PARTITION BY ip, CAST(ts AS DATE) ORDER BY ts, topic, "partition", "offset") AS n
  FROM c WHERE reason IS NULL
),
l AS (SELECT day, ip, min(n) AS n FROM o WHERE string_split(path, '?')[1] = '/course/list' GROUP BY 1, 2),
k AS (SELECT o.day, o.ip, min(o.n) AS n FROM o JOIN l USING (day, ip) WHERE course_id <> 0 AND o.n > l.n GROUP BY 1, 2),
e AS (SELECT DISTINCT o.day, o.ip FROM o JOIN k USING (day, ip) WHERE starts_with(path, '/learn/') AND o.n > k.n)
SELECT day, count(*) AS visitors, count(l.n) AS saw_list, count(k.n) AS then_course, count(e.ip) AS then_learning
FROM (SELECT DISTINCT day, ip FROM o) v LEFT JOIN l USING (day, ip) LEFT JOIN k USING (day, ip) LEFT JOIN e USING (day, ip)
GROUP BY day
"""

# One row per visit: its day, the host of its first row, and its course clicks.
VISITS_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL}),
o AS (
  SELECT *, ts - lag(ts) OVER w > INTERVAL 30 MINUTE OR lag(ts) OVER w IS NULL AS opens, row_number() OVER w AS n
  FROM c WHERE reason IS NULL WINDOW w AS (PARTITION BY ip ORDER BY ts, topic, "partition", "offset")
),
v AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY ip ORDER BY n) AS visit FROM o)
SELECT strftime(min(ts), '%Y%m%d') AS day,
  NULLIF(regexp_extract(replace(arg_min(referer, n), '//', '/'), '^[^/]*/([^/]*)/+[^/]', 1), '') AS host,
  count(*) FILTER (WHERE course_id <> 0) AS clicks
FROM v GROUP BY ip, visit
"""

VISIT_SOURCES_SQL = f"""
SELECT day, host, CAST(count(*) AS BIGINT) AS visits, CAST(sum(clicks) AS BIGINT) AS course_clicks
FROM ({VISITS_SQL}) GROUP BY 1, 2
"""

BROKEN_LINKS_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL}),
g AS (
  SELECT path FROM c WHERE reason IS NULL GROUP BY path
  HAVING arg_max(status_code, (ts, topic, "partition", "offset")) = 404
)
SELECT path, referer, CAST(count(*) AS BIGINT) AS hits, min(ts) AS first_hit, max(ts) AS last_hit
FROM c JOIN g USING (path)
WHERE reason IS NULL AND status_code = 404 AND referer NOT IN ('-', '') GROUP BY 1, 2
"""

COURSE_OWNER_CLICKS_SQL = f"""
WITH c AS ({CLASSIFIED_MESSAGES_SQL}),
w AS (
  SELECT row_key, version, max(value) AS owner FROM cell_puts
  WHERE family = 'meta' AND qualifier = 'owner' GROUP BY 1, 2
)
SELECT strftime(ts, '%Y%m%d') AS day, course_id, owner, CAST(count(*) AS BIGINT) AS clicks
FROM (SELECT ts, course_id, 'course_' || course_id AS row_key, epoch_us(ts) AS version FROM c WHERE reason IS NULL AND course_id <> 0) k
ASOF LEFT JOIN w ON k.row_key = w.row_key AND k.version >= w.version
GROUP BY 1, 2, 3
"""
