"""DuckDB statements that state what the text, word-count and blocklist queries return."""

# Tokens: a non-empty line of spaces has none; otherwise trailing spaces go and the rest splits on ' '.
_TOKENS = "CASE WHEN {c} <> '' AND rtrim({c}, ' ') = '' THEN [] ELSE string_split(rtrim({c}, ' '), ' ') END"

TOKENIZE_LINES_SQL = f"""
WITH t AS (SELECT line_id, {_TOKENS.format(c="line")} AS toks FROM text_lines)
SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS token FROM t
"""

DOCUMENT_WORD_COUNT_SQL = f"""
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
w AS (SELECT unnest({_TOKENS.format(c="line")}) AS word FROM l)
SELECT word, CAST(count(*) AS BIGINT) AS count FROM w GROUP BY 1
"""

FILE_WORD_COUNT_JOB_SQL = f"""
WITH l AS (SELECT time_bucket(INTERVAL 5 SECOND, timezone('UTC', landed_at)) AS batch_start,
                  {_TOKENS.format(c="line")} AS toks FROM text_lines),
w AS (SELECT batch_start, unnest(toks) AS word FROM l)
SELECT batch_start, word, CAST(count(*) AS BIGINT) AS count FROM w GROUP BY 1, 2
"""

RUNNING_WORD_COUNT_JOB_SQL = f"""
WITH w AS (SELECT unnest({_TOKENS.format(c="line")}) AS word FROM text_lines)
SELECT word, CAST(count(*) AS BIGINT) AS count FROM w GROUP BY 1
"""

KAFKA_RECORD_COUNT_JOB_SQL = """
SELECT time_bucket(INTERVAL 5 SECOND, timezone('UTC', "timestamp")) AS batch_start, CAST(count(*) AS BIGINT) AS records
FROM access_messages GROUP BY 1
"""

LANDED_FILE_INVENTORY_SQL = """
SELECT source, CAST(count(*) AS BIGINT) AS lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       timezone('UTC', min(landed_at)) AS landed_at, ends_with(source, '-retry.txt') AS retry
FROM text_lines GROUP BY 1
"""

KEY_BY_FIELD_SQL = """
SELECT line_id, CASE WHEN len(p) >= 2 THEN p[2] END AS key, line
FROM (SELECT *, string_split(rtrim(line, ','), ',') AS p FROM keyed_lines)
"""

FLAG_BLOCKED_SQL = f"""
WITH k AS ({KEY_BY_FIELD_SQL}),
b AS (SELECT DISTINCT key FROM blocked_keys WHERE key IS NOT NULL)
SELECT k.line_id, k.key, k.line, CASE WHEN b.key IS NOT NULL THEN true END AS blocked
FROM k LEFT JOIN b ON k.key = b.key WHERE k.key IS NOT NULL
"""

BLOCKED_LINE_COUNTS_SQL = f"""
WITH k AS ({KEY_BY_FIELD_SQL.replace("SELECT line_id,", "SELECT line_id, arrived_at,")}),
b AS (SELECT DISTINCT key FROM blocked_keys WHERE key IS NOT NULL)
SELECT strftime(timezone('UTC', k.arrived_at), '%Y%m%d') AS day, k.key, CAST(count(*) AS BIGINT) AS dropped
FROM k JOIN b ON k.key = b.key GROUP BY 1, 2
"""

BLOCKLIST_FILTER_JOB_SQL = f"""
WITH k AS ({KEY_BY_FIELD_SQL})
SELECT line_id, line FROM k
WHERE key IS NOT NULL AND key NOT IN (SELECT key FROM blocked_keys WHERE key IS NOT NULL)
"""

AGENT_LOG_PATTERNS_SQL = r"""
WITH t AS (
  SELECT event_id, agent, landed_at,
    regexp_replace(coalesce(TRY(decode(body)), CAST(body AS VARCHAR)), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text
  FROM agent_events
)
SELECT regexp_replace(text, '[0-9]+', '#', 'g') AS pattern, count(DISTINCT event_id) AS events,
  count(DISTINCT agent) AS agents, min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM t GROUP BY 1
"""
