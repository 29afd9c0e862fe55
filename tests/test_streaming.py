"""Streaming jobs: stream equals batch, restarts resume, replays do not double count."""

import os
import time
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from clickflow.operators import access_log as al
from clickflow.operators import clicks, words
from clickflow.streaming import jobs
from clickflow.streaming.batches import run_to_end

ONCE = {"availableNow": True}
MESSAGE_SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, timestampType int"


def _land(spark, df, folder, name, mtime):
    """Write one Parquet file into ``folder`` and stamp its landing time (files are read in that order)."""
    path = os.path.join(folder, name)
    df.coalesce(1).write.mode("overwrite").parquet(path + ".dir")
    part = [f for f in os.listdir(path + ".dir") if f.endswith(".parquet")][0]
    os.rename(os.path.join(path + ".dir", part), path + ".parquet")
    os.utime(path + ".parquet", (mtime, mtime))


def _messages(spark, sf):
    return spark.read.parquet(f"{sf}/access_messages.parquet").select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType"
    )


@pytest.fixture(scope="module")
def landed(spark, sf, tmp_path_factory):
    """The message table landed as three files by offset parity and partition, oldest first."""
    folder = str(tmp_path_factory.mktemp("landed"))
    msgs = _messages(spark, sf)
    base = time.time() - 3600
    for i in range(3):
        _land(spark, msgs.where(F.pmod(F.col("offset"), F.lit(3)) == i), folder, f"part{i}", base + i)
    return folder


def _stream(spark, folder, max_files=1):
    return spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", str(max_files)).parquet(folder)


def _totals(df, key):
    return {tuple(r[k] for k in key): r.click_count for r in df.collect()}


def test_click_stats_stream_equals_batch_across_restart(spark, sf, landed, tmp_dir):
    root = os.path.join(tmp_dir, "stats")
    # First run stops after one file; the restart resumes from the checkpoint.
    q = jobs.start_click_stats(_stream(spark, landed), root, trigger={"processingTime": "0 seconds"})
    while not q.recentProgress or q.lastProgress["numInputRows"] == 0:
        time.sleep(0.5)
    q.stop()
    run_to_end(jobs.start_click_stats(_stream(spark, landed), root, trigger=ONCE))
    got = _totals(jobs.click_stats_totals(spark, root), ["counter", "day", "host", "course_id"])
    course_rows = al.course_clicks(al.parse_access_log(_messages(spark, sf)))
    exp = _totals(
        clicks.counter_rows(clicks.daily_course_clicks(course_rows), clicks.daily_referrer_clicks(al.referred_clicks(course_rows))),
        ["counter", "day", "host", "course_id"],
    )
    assert got == exp
    rejects = jobs.read_rejects(spark, root)
    assert rejects.count() == al.access_log_rejects(_messages(spark, sf)).count()


def test_late_rows_count_toward_their_own_day(spark, tmp_dir):
    # Made-up log lines: a line for 2 March arrives in a later batch than lines for 20 March.
    def msg(offset, day, arrival):
        line = f"10.0.0.1\t2026-03-{day:02d} 10:00:00\t\"GET /class/101.html HTTP/1.1\"\t200\t-"
        return ("t", 0, offset, None, bytearray(line.encode()), arrival, 0)

    folder = os.path.join(tmp_dir, "late")
    os.makedirs(folder)
    now = datetime(2026, 3, 20, 12)
    early = spark.createDataFrame([msg(1, 20, now), msg(2, 20, now)], MESSAGE_SCHEMA)
    late = spark.createDataFrame([msg(3, 2, now + timedelta(days=1))], MESSAGE_SCHEMA)
    _land(spark, early, folder, "a", time.time() - 100)
    _land(spark, late, folder, "b", time.time() - 50)
    root = os.path.join(tmp_dir, "running")
    run_to_end(jobs.start_running_daily_clicks(_stream(spark, folder), root, trigger=ONCE))
    got = _totals(jobs.running_daily_totals(spark, root), ["day", "course_id"])
    assert got == {("20260320", 101): 2, ("20260302", 101): 1}


def test_dedup_stream_keeps_seen_ids_across_restart(spark, sf, tmp_dir):
    folder = os.path.join(tmp_dir, "msgs")
    os.makedirs(folder)
    msgs = _messages(spark, sf)
    _land(spark, msgs.where("offset % 2 = 0"), folder, "a", time.time() - 100)
    _land(spark, msgs.where("offset % 2 = 1"), folder, "b", time.time() - 90)
    root = os.path.join(tmp_dir, "dedup")
    run_to_end(jobs.start_running_daily_clicks(_stream(spark, folder), root, trigger=ONCE, deduplicate=True))
    # The same messages land again later: after the restart none of them may count twice.
    _land(spark, msgs.where("offset % 3 = 0"), folder, "c", time.time() - 10)
    run_to_end(jobs.start_running_daily_clicks(_stream(spark, folder), root, trigger=ONCE, deduplicate=True))
    got = _totals(jobs.running_daily_totals(spark, root), ["day", "course_id"])
    deduped = msgs.dropDuplicates(["topic", "partition", "offset"])
    exp = _totals(clicks.daily_course_clicks(al.course_clicks(al.parse_access_log(deduped))), ["day", "course_id"])
    assert got == exp


def test_word_count_jobs_equal_batch(spark, sf, tmp_dir):
    lines = spark.read.parquet(f"{sf}/text_lines.parquet")
    folder = os.path.join(tmp_dir, "lines")
    os.makedirs(folder)
    _land(spark, lines.where("line_id % 2 = 0"), folder, "a", time.time() - 10)
    _land(spark, lines.where("line_id % 2 = 1"), folder, "b", time.time() - 5)
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", "1").parquet(folder)
    exp = {(r.batch_start, r.word): r["count"] for r in words.word_count_per_batch(lines, "landed_at").collect()}

    root = os.path.join(tmp_dir, "wc")
    run_to_end(jobs.start_word_count(stream, root, "landed_at", trigger=ONCE))
    assert {(r.batch_start, r.word): r["count"] for r in jobs.word_counts_by_batch(spark, root).collect()} == exp

    root = os.path.join(tmp_dir, "sql")
    run_to_end(jobs.start_sql_word_count(stream, root, "landed_at", trigger=ONCE))
    assert {(r.batch_start, r.word): r.total for r in jobs.word_counts_by_batch(spark, root, "total").collect()} == exp

    running = {r.word: r["count"] for r in words.word_count(lines).collect()}
    for mode in ("complete", "update"):
        root = os.path.join(tmp_dir, "running-" + mode)
        run_to_end(jobs.start_running_word_count(stream, root, mode=mode, trigger=ONCE))
        assert {r.word: r["count"] for r in jobs.running_word_totals(spark, root, mode).collect()} == running


def test_append_job_appends_per_batch(spark, tmp_dir):
    # Made-up lines with quotes and semicolons, landed in two batches 10 seconds apart.
    t0 = datetime(2026, 3, 2, 10, 0, 0)
    rows = [(1, "s", 1, t0, "it's a \"test\"; drop"), (2, "s", 2, t0, "a a"), (3, "r", 1, t0 + timedelta(seconds=10), "a")]
    lines = spark.createDataFrame(rows, "line_id bigint, source string, line_no int, landed_at timestamp, line string")
    folder = os.path.join(tmp_dir, "jl")
    os.makedirs(folder)
    _land(spark, lines, folder, "a", time.time())
    stream = spark.readStream.schema(lines.schema).parquet(folder)
    table = os.path.join(tmp_dir, "wc")
    run_to_end(jobs.start_append_word_count(stream, os.path.join(tmp_dir, "ck"), jobs.append_parquet(table), trigger=ONCE))
    got = sorted((r.batch_start, r.word, r.wordcount) for r in spark.read.parquet(table).collect())
    assert got == [(t0, "\"test\";", 1), (t0, "a", 3), (t0, "drop", 1), (t0, "it's", 1),
                   (t0 + timedelta(seconds=10), "a", 1)]


def test_jdbc_sink_options(spark, monkeypatch):
    from clickflow.sinks import outputs

    seen = {}

    class Writer:
        def mode(self, m):
            seen["mode"] = m
            return self

        def jdbc(self, url, table, properties):
            seen.update(url=url, table=table, properties=properties)

    # Made-up connection string and user name; nothing connects to them.
    df = spark.createDataFrame([("a", 1)], "word string, wordcount bigint")
    monkeypatch.setattr(type(df), "write", property(lambda self: Writer()))
    outputs.append_jdbc(df, "jdbc:postgresql://db/x", "wordcount", {"user": "u"})
    assert seen == {"mode": "append", "url": "jdbc:postgresql://db/x", "table": "wordcount",
                    "properties": {"batchsize": "1000", "user": "u"}}


def test_blocklist_job(spark, sf, tmp_dir):
    lines = spark.read.parquet(f"{sf}/keyed_lines.parquet")
    folder = os.path.join(tmp_dir, "kl")
    os.makedirs(folder)
    _land(spark, lines, folder, "a", time.time())
    blocked = spark.read.parquet(f"{sf}/blocked_keys.parquet")
    root = os.path.join(tmp_dir, "bl")
    stream = spark.readStream.schema(lines.schema).parquet(folder)
    run_to_end(jobs.start_blocklist_filter(stream, blocked, root, trigger=ONCE))
    keys = {r.key for r in blocked.collect() if r.key is not None}
    exp = set()
    for r in lines.collect():
        parts = r.line.rstrip(",").split(",")
        if len(parts) >= 2 and parts[1] not in keys:
            exp.add((r.line_id, r.line))
    assert {tuple(r) for r in jobs.blocklist_kept(spark, root).collect()} == exp


def test_watermark_drops_rows_later_than_delay(spark, tmp_dir):
    # Made-up lines: day 10 and day 20 land first; a day-10 line landing two batches later is too late for
    # a 1-day watermark (Spark filters late rows with the watermark of the batch before).
    def msg(offset, day):
        line = f"10.0.0.1\t2026-03-{day:02d} 10:00:00\t\"GET /class/101.html HTTP/1.1\"\t200\t-"
        return ("t", 0, offset, None, bytearray(line.encode()), datetime(2026, 3, 25), 0)

    folder = os.path.join(tmp_dir, "wm")
    os.makedirs(folder)
    _land(spark, spark.createDataFrame([msg(1, 10), msg(2, 20)], MESSAGE_SCHEMA), folder, "a", time.time() - 100)
    _land(spark, spark.createDataFrame([msg(3, 20)], MESSAGE_SCHEMA), folder, "b", time.time() - 50)
    _land(spark, spark.createDataFrame([msg(4, 10), msg(5, 20)], MESSAGE_SCHEMA), folder, "c", time.time() - 20)
    root = os.path.join(tmp_dir, "wmout")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    run_to_end(jobs.start_watermarked_daily_clicks(_stream(spark, folder), root, delay="1 day", trigger=ONCE, state_partitions=3))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    got = _totals(jobs.watermarked_totals(spark, root), ["day", "course_id"])
    assert got == {("20260310", 101): 1, ("20260320", 101): 3}


def test_hourly_stream_equals_batch(spark, sf, landed, tmp_dir):
    root = os.path.join(tmp_dir, "hourly")
    run_to_end(jobs.start_hourly_clicks(_stream(spark, landed), root, trigger=ONCE))
    got = _totals(jobs.hourly_totals(spark, root), ["window_start", "course_id"])
    exp = _totals(clicks.hourly_course_clicks(al.course_clicks(al.parse_access_log(_messages(spark, sf)))), ["window_start", "course_id"])
    assert got == exp


def test_read_lines_from_landed_text_files(spark, tmp_dir):
    from clickflow.sources.streams import read_agent_events, read_lines

    # Made-up text files; the first one is present before the stream starts.
    folder = os.path.join(tmp_dir, "txt")
    os.makedirs(folder)
    for name, body, age in (("a.txt", "a b a\n", 100), ("b.txt", "b\nit's\n", 50)):
        path = os.path.join(folder, name)
        with open(path, "w") as fh:
            fh.write(body)
        os.utime(path, (time.time() - age, time.time() - age))
    root = os.path.join(tmp_dir, "txtout")
    run_to_end(jobs.start_word_count(read_lines(spark, folder, max_files_per_trigger=1), root, "landed_at", trigger=ONCE))
    got = Counter()
    for r in jobs.word_counts_by_batch(spark, root).collect():
        got[r.word] += r["count"]
    assert got == {"a": 2, "b": 2, "it's": 1}

    events = os.path.join(tmp_dir, "agent")
    os.makedirs(events)
    rows = [(1, "ag", datetime(2026, 3, 2, 10), bytearray(b"  value: 1 \r\n")), (2, "ag", datetime(2026, 3, 2, 10), bytearray(b"value: 2"))]
    _land(spark, spark.createDataFrame(rows, "event_id bigint, agent string, landed_at timestamp, body binary"), events, "e", time.time())
    root = os.path.join(tmp_dir, "agentout")
    bodies = words.decode_agent_bodies(read_agent_events(spark, events))
    run_to_end(jobs.start_word_count(bodies, root, "landed_at", line_col="text", trigger=ONCE))
    got = {r.word: r["count"] for r in jobs.word_counts_by_batch(spark, root).collect()}
    assert got == {"value:": 2, "1": 1, "2": 1}


def test_running_word_count_resumes_after_restart(spark, tmp_dir):
    # Made-up text lines landed in two files; the second lands after the first run has stopped.
    schema = "line_id bigint, source string, line_no int, landed_at timestamp, line string"
    t0 = datetime(2026, 3, 2, 10)
    for mode in ("complete", "update"):
        folder = os.path.join(tmp_dir, "rw-in-" + mode)
        os.makedirs(folder)
        root = os.path.join(tmp_dir, "rw-" + mode)
        _land(spark, spark.createDataFrame([(1, "a", 1, t0, "a b a")], schema), folder, "a", time.time() - 100)
        run_to_end(jobs.start_running_word_count(spark.readStream.schema(schema).parquet(folder), root, mode=mode, trigger=ONCE))
        _land(spark, spark.createDataFrame([(2, "b", 1, t0, "b it's")], schema), folder, "b", time.time() - 50)
        run_to_end(jobs.start_running_word_count(spark.readStream.schema(schema).parquet(folder), root, mode=mode, trigger=ONCE))
        got = {r.word: r["count"] for r in jobs.running_word_totals(spark, root, mode).collect()}
        assert got == {"a": 2, "b": 2, "it's": 1}


def test_rejects_of_the_job_equal_those_of_the_table(spark, sf):
    from clickflow.plans import access, jobs as plans

    stored = plans.click_stats_job_rejects(spark, sf)
    assert stored.where("run_id IS NULL OR batch_id IS NULL").count() == 0
    rows = stored.drop("run_id", "batch_id")
    expected = access.access_log_rejects(spark, sf).select(rows.columns)
    assert rows.exceptAll(expected).count() == 0 and expected.exceptAll(rows).count() == 0
