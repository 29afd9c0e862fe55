"""Topic jobs with stand-ins for brokers, and a blocklist that grows while its stream runs."""

import os
import time
from datetime import datetime, timedelta

import pytest

from clickflow.plans import jobs as plans
from clickflow.sinks import outputs
from clickflow.streaming import jobs, topics
from clickflow.streaming.batches import run_to_end

START = datetime(2026, 3, 2, 10)
ONCE = {"availableNow": True}


@pytest.mark.parametrize("job", ["words", "records", "clean"])
def test_topic_jobs_connect_reader_and_writer(spark, sf, tmp_dir, monkeypatch, job):
    seen = {}
    messages = spark.readStream.schema(spark.read.parquet(f"{sf}/access_messages.parquet").schema).parquet(f"{sf}/access_message[s].parquet")

    def read(session, brokers, names, **options):
        seen.update(brokers=brokers, topics=names, group=options["group_id"])
        return messages

    def publish(df, brokers, topic, checkpoint, value_col="line"):
        seen.update(to=topic, sent_by=brokers)
        frame = outputs.message_frame(df, value_col)
        return frame.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(**ONCE).start(f"{tmp_dir}/sent")

    monkeypatch.setattr(topics, "read_kafka", read)
    monkeypatch.setattr(outputs, "publish_stream", publish)
    monkeypatch.setattr(topics, "shared_root", lambda session: tmp_dir)
    start_words, start_records = jobs.start_word_count, jobs.start_record_count
    monkeypatch.setattr(jobs, "start_word_count", lambda *a, trigger=None, **b: start_words(*a, trigger=ONCE, **b))
    monkeypatch.setattr(jobs, "start_record_count", lambda *a, trigger=None, **b: start_records(*a, trigger=ONCE, **b))
    topics.main([job, "host:9092", "a,b", "--group", "g", *(["--to", "clean"] if job == "clean" else [])])
    assert (seen["brokers"], seen["topics"], seen["group"]) == ("host:9092", "a,b", "g")
    if job == "clean":
        assert (seen["to"], seen["sent_by"]) == ("clean", "host:9092")
        expected = plans.publish_clean_lines(spark, sf)
        assert sorted(spark.read.parquet(f"{tmp_dir}/sent").collect()) == sorted(expected.collect())
    else:
        root = f"{tmp_dir}/clickflow/topics/{job}/g/a%2Cb/-"
        total = spark.read.parquet(f"{root}/counts").groupBy().sum("count" if job == "words" else "records").first()[0]
        assert total > 0 and os.path.isdir(f"{root}/checkpoint")


def test_topic_jobs_check_their_arguments():
    for argv in (["words", "host", "a", "--to", "b"], ["clean", "host", "a"], ["other", "host", "a"]):
        with pytest.raises(SystemExit):
            topics.main(argv)


def test_a_table_is_published_as_it_is(spark, sf, monkeypatch):
    seen = []
    monkeypatch.setattr(outputs, "publish_messages", lambda df, brokers, topic: seen.append((df.columns, df.count(), brokers, topic)))
    topics.publish_clean_lines(spark.read.parquet(f"{sf}/access_messages.parquet"), "host", "clean")
    assert seen == [(["line"], plans.publish_clean_lines(spark, sf).count(), "host", "clean")]


def test_keys_block_from_the_moment_they_are_listed(spark, tmp_dir):
    # Made-up lines and keys; the list grows between the two files and again before a replay.
    schema, folder, root = "line_id long, arrived_at timestamp, line string", f"{tmp_dir}/in", f"{tmp_dir}/job"
    os.makedirs(folder)
    listed = [("eve", START + timedelta(seconds=6))]
    read = lambda: spark.createDataFrame([*listed, (None, START), ("eve", START + timedelta(seconds=60))], "key string, added_at timestamp")

    def land(number, *lines):
        rows = [(number * 10 + i, START + timedelta(seconds=at), line) for i, (at, line) in enumerate(lines)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_dir}/{number}")
        part = next(f for f in os.listdir(f"{tmp_dir}/{number}") if f.endswith(".parquet"))
        os.rename(f"{tmp_dir}/{number}/{part}", f"{folder}/{number}.parquet")
        os.utime(f"{folder}/{number}.parquet", (time.time() - 100 + number,) * 2)

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
        run_to_end(jobs.start_live_blocklist_filter(stream, read, root, trigger=ONCE))
        kept = jobs.blocklist_kept(spark, root, "line_id LONG, line STRING, batch_start TIMESTAMP, list_version TIMESTAMP")
        seconds = lambda time: None if time is None else int((time - START).total_seconds())
        return sorted((r.line_id, seconds(r.batch_start), seconds(r.list_version)) for r in kept.collect())

    land(1, (1, "1,eve"), (7, "2,eve"), (11, "3,eve"), (12, "4,bob"), (12, "no key"))
    first = [(10, 0, None), (11, 5, None), (13, 10, 6)]
    assert run() == first
    listed.append(("bob", START + timedelta(seconds=9)))
    land(2, (13, "5,bob"), (14, "6,amy"))
    assert run() == [*first, (21, 10, 9)]
    # Without its commit the last batch is replayed, with the list that it first used.
    listed.append(("amy", START))
    for name in os.listdir(f"{root}/checkpoint/commits"):
        if name.strip(".").startswith("1"):
            os.remove(f"{root}/checkpoint/commits/{name}")
    assert run() == [*first, (21, 10, 9)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_live_list_keeps_all_that_the_fixed_list_keeps(spark, data_root, name):
    folder = f"{data_root}/{name}"
    rows = plans.live_blocklist_job(spark, folder).collect()
    lines = {r.line_id: r for r in spark.read.parquet(f"{folder}/keyed_lines.parquet").collect()}
    listed = [r for r in spark.read.parquet(f"{folder}/blocked_keys.parquet").collect() if r.key is not None]
    expected = set()
    for r in lines.values():
        start = r.arrived_at.replace(microsecond=0) - timedelta(seconds=r.arrived_at.second % 5)
        fields = r.line.rstrip(",").split(",")
        if len(fields) > 1 and not any(b.key == fields[1] and b.added_at <= start for b in listed):
            expected.add((r.line_id, r.line, start, max((b.added_at for b in listed if b.added_at <= start), default=None)))
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)
    assert {r.line_id for r in plans.blocklist_filter_job(spark, folder).collect()} <= {r.line_id for r in rows}
