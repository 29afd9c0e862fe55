"""Reports on visitors: results don't depend on how their work is cut up, and follow their laws."""

import os
import time
from datetime import datetime, timedelta
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from clickflow.functions import search_phrase
from clickflow.operators import access_log as al
from clickflow.operators import audience, paths
from clickflow.plans import access, jobs, text, text_sql
from clickflow.streaming import jobs as streams
from clickflow.streaming.batches import run_to_end
from oracle import assert_same, duck


def rows_of(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


@pytest.fixture(scope="module")
def views(spark, data_root):
    return al.page_views(spark.read.parquet(f"{data_root}/odd/access_messages.parquet")).cache()


def test_related_courses_for_any_size_of_groups(spark, views):
    # Made-up crawler that clicks every course.
    clicks = al.course_clicks(views).select("ip", "course_id")
    clicks = clicks.union(clicks.select(F.lit("203.0.113.9"), "course_id").distinct())
    whole = rows_of(audience.related_courses(clicks))
    assert rows_of(audience.related_courses(clicks, courses_at_once=3)) == whole
    alike = {(r[0], r[2]): r[4] for r in rows_of(audience.related_courses(clicks, k=10**6))}
    assert all(0 < s <= 1 and alike[b, a] == s for (a, b), s in alike.items())
    assert rows_of(audience.related_courses(clicks.union(clicks))) == whole


def stage_of(pages):
    """A plain state machine over one visitor's pages of a day."""
    stage = 0
    for page in pages:
        stage += page == ("list", "course", "learning", None)[stage]
    return stage


def test_course_funnel_equals_a_state_machine_for_any_bucket(views):
    days = {}
    for r in views.collect():
        page = "list" if r.path.split("?")[0] == "/course/list" else "course" if r.course_id else "learning" if r.path.startswith("/learn/") else ""
        days.setdefault((r.ts.strftime("%Y%m%d"), r.ip), []).append(((r.ts, r.topic, r.partition, r.offset), page))
    expected = {}
    for (day, _), pages in days.items():
        counts = expected.setdefault(day, [0, 0, 0, 0])
        for stage in range(stage_of([page for _, page in sorted(pages)]) + 1):
            counts[stage] += 1
    assert sum(counts[3] for counts in expected.values()) > 0
    for seconds in (60, 3600, 86400):
        found = audience.course_funnel(views.union(views), bucket_seconds=seconds)
        assert rows_of(found) == sorted((day, *counts) for day, counts in expected.items())


def test_retention_and_sources_add_up(spark, data_root, views):
    folder = f"{data_root}/odd"
    retention = access.visitor_retention(spark, folder).collect()
    assert all(r.visitors == r.cohort_visitors for r in retention if r.days_later == 0)
    assert all(0 < r.visitors <= r.cohort_visitors for r in retention)
    assert sum(r.visitors for r in retention if r.days_later == 0) == views.select("ip").distinct().count()

    sources = access.visit_sources(spark, folder).collect()
    assert sum(r.visits for r in sources) == access.visitor_sessions(spark, folder).count()
    assert sum(r.course_clicks for r in sources) == access.course_clicks(spark, folder).count()
    for seconds in (600, 10**7):
        assert rows_of(paths.visit_sources(views, bucket_seconds=seconds)) == sorted(map(tuple, sources), key=repr)


def test_links_of_a_mended_page_go(spark):
    start = datetime(2026, 3, 2)
    # Made-up page views: /a fails and is mended, /b works and then fails.
    views = [("t", 0, i, "1.1.1.1", start + timedelta(hours=i), 0, status, referer, path) for i, (path, status, referer) in enumerate(
        [("/a", 404, "x"), ("/b", 200, "x"), ("/b", 404, "x"), ("/b", 404, "-"), ("/a", 200, ""), ("/b", 404, "x")]
    )]
    schema = "topic string, partition int, offset long, ip string, ts timestamp, course_id int, status_code int, referer string, path string"
    found = audience.broken_links(spark.createDataFrame(views, schema)).collect()
    assert [tuple(r) for r in found] == [("/b", "x", 2, start + timedelta(hours=2), start + timedelta(hours=5))]


PHRASES = {
    "http://a.example/s?q=data+science&q=x": "data science",
    "http://a.example/s?x=1&wd=%E6%95%B0%E6%8D%AE%20a%2Bb#q=no": "数据 a+b",
    "a?q=&query=%zz+1": "%zz+1",
    "a?p=100%": "100%",
    "a?p=%+1": "%+1",
    "a?Q=x&aq=y&q": None,
    "a?b?q=1": None,
    "a?b&q=c=d?e": "c=d?e",
    "a?q=%E9t%C3%A9": "�té",
    "a?q=%F0%9F%98%E4%B8": "��",
    "a?q=+": " ",
    "a#?q=hash": "hash",
    "-": None,
    None: None,
}


def test_search_phrases(spark):
    rows = spark.createDataFrame([(r,) for r in PHRASES], "referer string")
    assert {r[0]: r[1] for r in rows.select("referer", search_phrase(F.col("referer"))).collect()} == PHRASES


def test_phrase_clicks_are_exact_after_a_restart(spark, tmp_dir):
    # Made-up log lines in three files; the first run ends before the third lands.
    schema = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, timestampType int"
    folder, root = f"{tmp_dir}/in", f"{tmp_dir}/job"
    os.makedirs(folder)

    def land(number, day, phrase, course):
        line = f'10.0.0.1\t2026-03-{day:02d} 10:00:00\t"GET /class/{course}.html HTTP/1.1"\t200\thttp://s.example/?q={quote(phrase)}'
        row = ("t", 0, number, None, bytearray(line.encode()), datetime(2026, 3, 20), 0)
        spark.createDataFrame([row, row], schema).coalesce(1).write.parquet(f"{tmp_dir}/{number}")
        part = next(f for f in os.listdir(f"{tmp_dir}/{number}") if f.endswith(".parquet"))
        os.rename(f"{tmp_dir}/{number}/{part}", f"{folder}/{number}.parquet")
        os.utime(f"{folder}/{number}.parquet", (time.time() - 100 + number,) * 2)

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
        run_to_end(streams.start_search_phrase_clicks(stream, root, trigger={"availableNow": True}))

    land(1, 2, "big data", 7)
    land(2, 3, "big data", 7)
    run()
    land(3, 2, "big data", 7)
    run()
    run()
    assert rows_of(streams.search_phrase_totals(spark, root)) == [("20260302", "big data", 7, 4), ("20260303", "big data", 7, 2)]


def test_phrase_clicks_never_exceed_course_clicks(spark, sf):
    found = jobs.search_phrase_clicks_job(spark, sf)
    assert found.columns == ["day", "phrase", "course_id", "click_count"]
    assert 0 < found.agg(F.sum("click_count")).first()[0] < access.course_clicks(spark, sf).count()
    assert found.where("phrase is null or phrase = ''").count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_agent_log_patterns(spark, data_root, name):
    # DuckDB can't repair invalid UTF-8, so such events are compared by their counts only.
    folder = f"{data_root}/{name}"
    found = text.agent_log_patterns(spark, folder)
    broken = F.col("pattern").contains("�")
    con = duck(folder)
    assert_same(found.where(~broken), con, f"SELECT * FROM ({text_sql.AGENT_LOG_PATTERNS_SQL}) WHERE pattern NOT LIKE '%\\x%'")
    events = spark.read.parquet(f"{folder}/agent_events.parquet")
    assert found.agg(F.sum("events")).first()[0] == events.select("event_id").distinct().count()


def test_owners_are_credited_without_pairing_clicks_and_writes(spark):
    # Made-up clicks and owners: days without a write, a write at the moment of a click, a null and an empty owner.
    start = datetime(2026, 3, 2, 12)
    us = lambda hours: int(start.timestamp() * 10**6) + int(hours * 3600 * 10**6)
    clicks = [(7, start + timedelta(hours=h)) for h in (-30, 0, 0, 1, 50, 51, 80, 100)] + [(8, start)]
    writes = [("course_7", us(-1), "ann"), ("course_7", us(1), "bob"), ("course_7", us(1), "abe"), ("course_7", us(50.5), ""),
              ("course_7", us(60), None), ("course_7", us(99), "eve"), ("course_07", us(-9), "no one")]
    cells = spark.createDataFrame(writes, "row_key string, version bigint, value string")
    cells = cells.select("*", F.lit("meta").alias("family"), F.lit("owner").alias("qualifier"))
    found = audience.course_owner_clicks(spark.createDataFrame(clicks, "course_id int, ts timestamp"), cells.union(cells))
    assert rows_of(found) == sorted([
        ("20260301", 7, None, 1), ("20260302", 7, "ann", 2), ("20260302", 7, "bob", 1), ("20260302", 8, None, 1),
        ("20260304", 7, "bob", 1), ("20260304", 7, "", 1), ("20260305", 7, None, 1), ("20260306", 7, "eve", 1),
    ], key=repr)
    # A join would compare each click of a course with each of its writes.
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
