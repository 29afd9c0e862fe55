"""Sessions, transitions, rank and forecasts against brute-force versions."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.operators.forecast import course_click_forecast
from clickflow.operators.paths import course_transitions, visitor_sessions
from clickflow.operators.rank import course_rank
from clickflow.plans import access


@pytest.fixture(scope="module")
def parsed(spark, sf):
    return access.parse_access_log(spark, sf).collect()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_rows(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, access.parse_access_log(spark, folder).collect()


def brute_sessions(rows, gap=timedelta(minutes=30)):
    by_ip = {}
    for r in rows:
        by_ip.setdefault(r.ip, []).append(r)
    out = set()
    for ip, rs in by_ip.items():
        rs.sort(key=lambda r: r.ts)
        cur = [rs[0]]
        for prev, r in zip(rs, rs[1:]):
            if r.ts - prev.ts > gap:
                out.add(_summary(ip, cur))
                cur = []
            cur.append(r)
        out.add(_summary(ip, cur))
    return out


def _summary(ip, rs):
    return (ip, rs[0].ts, rs[-1].ts, len(rs), len({r.course_id for r in rs if r.course_id != 0}))


def test_sessions_match_brute_force(spark, folder_rows):
    folder, rows = folder_rows
    got = {tuple(r) for r in access.visitor_sessions(spark, folder).collect()}
    assert got == brute_sessions(rows)


def test_sessions_do_not_depend_on_bucket_size(spark, sf):
    df = access.parse_access_log(spark, sf)
    a = {tuple(r) for r in visitor_sessions(df, bucket_seconds=600).collect()}
    b = {tuple(r) for r in visitor_sessions(df, bucket_seconds=86400 * 40).collect()}
    assert a == b


def test_sessions_across_bucket_edges(spark):
    # Made-up clicks of one client, 20 minutes apart across several hour buckets, then a long pause.
    t0 = datetime(2026, 3, 2, 0, 50)
    times = [t0 + timedelta(minutes=20 * i) for i in range(8)] + [t0 + timedelta(hours=9), t0 + timedelta(hours=9)]
    df = spark.createDataFrame([("1.1.1.1", t, 101 + i % 2) for i, t in enumerate(times)], "ip string, ts timestamp, course_id int")
    got = sorted(tuple(r) for r in visitor_sessions(df).collect())
    assert got == [("1.1.1.1", times[0], times[7], 8, 2), ("1.1.1.1", times[8], times[9], 2, 2)]


def brute_transitions(rows):
    by_key = {}
    for r in rows:
        if r.course_id != 0:
            by_key.setdefault((r.ip, r.ts.strftime("%Y%m%d")), []).append(r)
    pairs = Counter()
    for rs in by_key.values():
        rs.sort(key=lambda r: (r.ts, r.topic, r.partition, r.offset))
        for a, b in zip(rs, rs[1:]):
            pairs[(a.course_id, b.course_id)] += 1
    return pairs


def test_transitions_match_brute_force(spark, folder_rows):
    folder, rows = folder_rows
    got = {(r.from_course, r.to_course): r.transitions for r in access.course_transition_counts(spark, folder).collect()}
    assert got == dict(brute_transitions(rows))


def brute_rank(pairs, d=0.85):
    edges = {k: v for k, v in pairs.items() if k[0] != k[1]}
    nodes = sorted({u for u, _ in edges} | {v for _, v in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (u, v), w in edges.items():
        m[idx[v], idx[u]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = (1 - d) / n + d * (m @ r + r[dangling].sum() / n)
        if np.abs(new - r).sum() < 1e-15:
            break
        r = new
    return dict(zip(nodes, new))


def test_rank_matches_power_iteration(spark, sf, parsed):
    got = {r.course_id: r.rank for r in access.course_rank(spark, sf).collect()}
    exp = brute_rank(brute_transitions(parsed))
    assert got.keys() == exp.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - exp[k]) for k in exp) < 1e-10


def test_rank_with_dangling_node(spark):
    t = spark.createDataFrame([(1, 2, 3), (2, 3, 1), (2, 1, 1), (3, 3, 9)], "from_course int, to_course int, transitions bigint")
    got = {r.course_id: r.rank for r in course_rank(t).collect()}
    exp = brute_rank({(1, 2): 3, (2, 3): 1, (2, 1): 1, (3, 3): 9})
    assert max(abs(got[k] - exp[k]) for k in exp) < 1e-10


def test_forecast_matches_least_squares(spark):
    # Made-up daily history: one course with a trend and a missing day, one course with a single day.
    hist = [("20260301", 1, 10), ("20260302", 1, 12), ("20260304", 1, 15), ("20260305", 1, 18), ("20260305", 2, 4)]
    daily = spark.createDataFrame(hist, "day string, course_id int, click_count bigint")
    got = {(r.course_id, r.horizon): r.forecast_clicks for r in course_click_forecast(daily, history_days=5, horizon_days=3).collect()}
    y1 = np.array([10, 12, 0, 15, 18], dtype=float)
    y2 = np.array([0, 0, 0, 0, 4], dtype=float)
    for course, y in ((1, y1), (2, y2)):
        b, a = np.polyfit(np.arange(5), y, 1)
        for h in (1, 2, 3):
            assert got[(course, h)] == pytest.approx(max(0.0, a + b * (4 + h)), abs=1e-9)


def test_copies_collapse_without_changing_results(spark):
    # Made-up clicks: one line delivered three times, then two more lines of the same client.
    t = datetime(2026, 3, 2, 10, 0, 0)
    rows = [("9.9.9.9", t, "t", 0, 5, 101)] * 3 + [("9.9.9.9", t + timedelta(seconds=5), "t", 0, 6, 102),
                                                 ("9.9.9.9", t + timedelta(minutes=50), "t", 0, 7, 101)]
    df = spark.createDataFrame(rows, "ip string, ts timestamp, topic string, partition int, offset bigint, course_id int")
    pairs = {(r.from_course, r.to_course): r.transitions for r in course_transitions(df).collect()}
    assert pairs == {(101, 101): 2, (101, 102): 1, (102, 101): 1}
    sessions = sorted(tuple(r) for r in visitor_sessions(df).collect())
    assert sessions == [("9.9.9.9", t, t + timedelta(seconds=5), 4, 2), ("9.9.9.9", t + timedelta(minutes=50), t + timedelta(minutes=50), 1, 1)]


def test_forecast_held_out_days(spark, sf):
    daily = access.daily_course_clicks(spark, sf)
    days = sorted({r.day for r in daily.select("day").distinct().collect()})
    cutoff = days[-8]
    history = daily.where(F.col("day") <= cutoff)
    actual = {(r.course_id, r.day): r.click_count for r in daily.where(F.col("day") > cutoff).collect()}
    fc = {(r.course_id, r.day): r.forecast_clicks for r in course_click_forecast(history, 21, 7).collect()}
    keys = {k for k in fc if k[1] in set(days[-7:])}
    err = sum(abs(fc[k] - actual.get(k, 0)) for k in keys)
    zero = sum(actual.get(k, 0) for k in keys)
    assert keys and err < 0.5 * zero


def test_heaviest_client_is_flagged(spark, sf):
    out = access.client_traffic_clusters(spark, sf)
    top = out.orderBy(F.desc("requests"), "ip").first()
    assert top.crawler is True
    assert out.where("crawler").count() < 0.5 * out.count()


def test_log_is_scanned_and_parsed_once(spark, sf):
    """Neither filters nor the pairs across buckets make Spark read or take apart a line again."""
    plan = access.course_transition_counts(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    for step in ("Relation [", "split(regexp_replace(", "split(rtrim(", "regexp_extract(", "gettimestamp("):
        assert plan.count(step) == 1, step


def test_a_long_log_is_ordered_by_more_tasks(spark, sf, monkeypatch):
    few = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(access, "ORDERED_AT_ONCE", 1000)
    tasks = -(-spark.read.parquet(f"{sf}/access_messages.parquet").count() // 1000)
    assert tasks > few
    for query in (access.course_transition_counts, access.visitor_sessions, access.visit_sources):
        plan = query(spark, sf)._jdf.queryExecution().executedPlan().toString()
        assert f", {tasks}), REPARTITION_BY_NUM" in plan
