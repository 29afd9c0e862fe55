"""Topic options, argument checks and sink shapes."""

import pytest

from clickflow.sinks.outputs import _kafka_options, message_frame, preview
from clickflow.sources.streams import kafka_options
from clickflow.streaming import jobs


def test_kafka_source_options():
    # Made-up broker addresses and topics.
    opts = kafka_options("b1:9092,b2:9092", " weblog , other ", group_id="g1", min_partitions=4, max_offsets_per_trigger=1000)
    assert opts["maxOffsetsPerTrigger"] == "1000"
    assert opts["failOnDataLoss"] == "true"
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert opts["subscribe"] == "weblog,other"
    assert opts["kafka.group.id"] == "g1"
    assert opts["minPartitions"] == "4"


def test_publish_shape_and_ack(spark):
    df = spark.createDataFrame([("a\tb",), ("c",)], "line string")
    msgs = message_frame(df)
    assert msgs.columns == ["value"] and [r.value for r in msgs.collect()] == ["a\tb", "c"]
    assert _kafka_options("b:9092", "clean")["kafka.acks"] == "1"


@pytest.mark.parametrize("argv", [[], ["b:9092", "g", "t"], ["b:9092", "g", "t", "1", "x"], ["b:9092", "g", "t", "two"]])
def test_main_rejects_other_argument_counts(argv):
    with pytest.raises(SystemExit):
        jobs.parse_args(argv)


def test_main_arguments():
    assert jobs.parse_args(["b:9092", "g", "t1,t2", "3"]) == ("b:9092", "g", "t1,t2", 3)


def test_command_line_runner(spark, sf, tmp_dir):
    from clickflow.__main__ import available, run

    assert {"daily_course_clicks", "click_stats_job", "upsert_cells"} <= set(available())
    out = run(spark, "increment_counters", sf, f"{tmp_dir}/totals")
    assert out.columns == ["counter", "day", "host", "course_id", "click_count"] and out.count() > 0
    with pytest.raises(SystemExit):
        run(spark, "no_such_query", sf, f"{tmp_dir}/x")


def test_topic_io_without_connector_fails_clearly(spark):
    from clickflow.sinks.outputs import publish_messages
    from clickflow.sources.streams import read_kafka

    # Made-up broker address; no broker or connector is present in the test environment.
    with pytest.raises(Exception, match="(?i)kafka"):
        read_kafka(spark, "localhost:1", "weblog")
    df = spark.createDataFrame([("a",)], "line string")
    with pytest.raises(Exception, match="(?i)kafka"):
        publish_messages(df, "localhost:1", "clean")


def test_all_rows_are_printed_from_a_few_long_texts(spark, capsys, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame as Fetched

    fetched, fetch = [], Fetched.toLocalIterator
    monkeypatch.setattr(Fetched, "toLocalIterator", lambda df, *a: (fetched.append(row) or row for row in fetch(df, *a)))
    rows = spark.range(0, 5000, 1, 2).selectExpr("timestamp '2026-03-02 10:00:00' AS batch_start", "IF(id = 3, NULL, 'w' || id) AS word", "id AS count")
    preview(rows, None, "Batch: 1")
    lines = capsys.readouterr().out.splitlines()
    assert lines[1:4] == ["Batch: 1", "-------------------------------------------", "batch_start | word | count"]
    assert lines[4:] == [f"2026-03-02 10:00:00 | {None if i == 3 else f'w{i}'} | {i}" for i in range(5000)]
    assert len(fetched) < 10
