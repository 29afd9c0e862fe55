"""Access-log queries against independent DuckDB statements over the raw table."""

import pytest

from clickflow.plans import access, access_sql, counters, counters_sql, jobs
from oracle import assert_same, duck

CASES = [
    (access.daily_course_clicks, access_sql.DAILY_COURSE_CLICKS_SQL),
    (access.parse_access_log, access_sql.PARSE_ACCESS_LOG_SQL.replace(", referer FROM c", " FROM c"), "referer"),
    (access.access_log_rejects, access_sql.ACCESS_LOG_REJECTS_SQL.replace(", line, reason", ", reason"), "line"),
    (access.course_status_mix, access_sql.COURSE_STATUS_MIX_SQL),
    (access.distinct_visitors_per_course_day, access_sql.DISTINCT_VISITORS_PER_COURSE_DAY_SQL),
    (access.hourly_course_clicks, access_sql.HOURLY_COURSE_CLICKS_SQL),
    (access.sliding_course_clicks, access_sql.SLIDING_COURSE_CLICKS_SQL),
    (access.top_courses_per_day, access_sql.TOP_COURSES_PER_DAY_SQL),
    (access.click_time_keys, access_sql.CLICK_TIME_KEYS_SQL),
    (access.redelivery_report, access_sql.REDELIVERY_REPORT_SQL),
    (access.daily_referrer_clicks, access_sql.DAILY_REFERRER_CLICKS_SQL),
    (access.referred_share_per_course, access_sql.REFERRED_SHARE_PER_COURSE_SQL),
    (access.day_over_day_course_clicks, access_sql.DAY_OVER_DAY_COURSE_CLICKS_SQL),
    (access.top_client_addresses, access_sql.TOP_CLIENT_ADDRESSES_SQL),
    (access.late_click_report, access_sql.LATE_CLICK_REPORT_SQL),
    (access.rejects_by_reason_day, access_sql.REJECTS_BY_REASON_DAY_SQL),
    (access.click_count_batches, access_sql.CLICK_COUNT_BATCHES_SQL),
    (jobs.deduplicated_daily_course_clicks, access_sql.DEDUPLICATED_DAILY_COURSE_CLICKS_SQL),
    (access.blocked_ip_course_clicks, access_sql.BLOCKED_IP_COURSE_CLICKS_SQL),
    (access.dedup_access_messages, access_sql.DEDUP_ACCESS_MESSAGES_SQL),
    (access.top_referrer_hosts_per_day, access_sql.TOP_REFERRER_HOSTS_PER_DAY_SQL),
    (counters.counter_reconcile, counters_sql.COUNTER_RECONCILE_SQL),
    (jobs.click_backfill, None),
    (access.referrer_host_families, access_sql.REFERRER_HOST_FAMILIES_SQL),
    (access.hourly_error_rates, access_sql.HOURLY_ERROR_RATES_SQL),
    (access.related_courses, access_sql.RELATED_COURSES_SQL),
    (access.visitor_retention, access_sql.VISITOR_RETENTION_SQL),
    (access.course_funnel, access_sql.COURSE_FUNNEL_SQL),
    (access.visit_sources, access_sql.VISIT_SOURCES_SQL),
    (access.broken_links, access_sql.BROKEN_LINKS_SQL),
    (access.course_owner_clicks, access_sql.COURSE_OWNER_CLICKS_SQL),
]


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duck(folder)


CLICK_COUNTERS_SQL = f"""
SELECT 'course' AS counter, day, NULL AS host, course_id, click_count FROM ({access_sql.DAILY_COURSE_CLICKS_SQL})
UNION ALL
SELECT 'referrer', day, host, course_id, click_count FROM ({access_sql.DAILY_REFERRER_CLICKS_SQL})
"""
CASES.append((jobs.click_stats_job, CLICK_COUNTERS_SQL))
CASES.append((jobs.running_daily_course_clicks, access_sql.DAILY_COURSE_CLICKS_SQL))
CASES.append((jobs.running_daily_referrer_clicks, access_sql.DAILY_REFERRER_CLICKS_SQL))

# DuckDB cannot repair invalid UTF-8, so text columns that carry such bytes are
# compared everywhere else (the repair itself is covered in test_functions).
CASES = [c if len(c) == 3 else (*c, None) for c in CASES]


@pytest.mark.parametrize("query,sql,text_col", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, tables, query, sql, text_col):
    folder, con = tables
    if sql is None:
        sql = CLICK_COUNTERS_SQL
    df = query(spark, folder)
    assert_same(df.drop(text_col) if text_col else df, con, sql)


def test_rejects_and_parsed_cover_input(spark, sf):
    total = spark.read.parquet(f"{sf}/access_messages.parquet").count()
    assert access.parse_access_log(spark, sf).count() + access.access_log_rejects(spark, sf).count() == total


def test_referred_never_exceeds_course_clicks(spark, sf):
    daily = {(r.day, r.course_id): r.click_count for r in access.daily_course_clicks(spark, sf).collect()}
    per = {}
    for r in access.daily_referrer_clicks(spark, sf).collect():
        per[(r.day, r.course_id)] = per.get((r.day, r.course_id), 0) + r.click_count
    assert all(v <= daily[k] for k, v in per.items())


def test_approx_distinct_within_bound(spark, sf):
    exact = {(r.day, r.course_id): r.visitors for r in access.distinct_visitors_per_course_day(spark, sf).collect()}
    est = {(r.day, r.course_id): r.visitors_estimate for r in access.approx_distinct_visitors(spark, sf).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_lateness_quantiles_rank_bound(spark, sf):
    import math

    from pyspark.sql import functions as F

    from clickflow.operators.clicks import lateness_seconds
    from clickflow.plans.access import _WITH_ARRIVAL, _parsed
    from clickflow.functions import day_key

    rows = _parsed(spark, sf, _WITH_ARRIVAL).select(day_key(F.col("ts")).alias("day"), lateness_seconds().alias("s"))
    by_day = {}
    for r in rows.collect():
        by_day.setdefault(r.day, []).append(r.s)
    for q in access.approx_lateness_quantiles(spark, sf).collect():
        values = sorted(by_day[q.day])
        n = len(values)
        for p, v in ((0.5, q.p50_s), (0.9, q.p90_s), (0.99, q.p99_s)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_request_course_ids_cover_lines(spark, sf, con):
    got = access.request_course_ids(spark, sf)
    total = sum(r.lines for r in got.collect())
    exp = con.execute(
        "SELECT count(*) FROM (SELECT string_split(regexp_replace(coalesce(TRY(decode(value)), "
        "replace(CAST(value AS VARCHAR), '\\x09', chr(9))), '\\t+$', ''), chr(9)) AS fs "
        "FROM access_messages WHERE value IS NOT NULL) WHERE len(fs) >= 5"
    ).fetchall()[0][0]
    assert total == exp
