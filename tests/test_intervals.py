"""Counts of an interval are handed on once, however many micro-batches its rows come in."""

import os
import time
from datetime import datetime, timedelta

import pytest

from clickflow.streaming import jobs
from clickflow.streaming.batches import run_to_end

SCHEMA = "line_id bigint, source string, line_no int, landed_at timestamp, line string"
START = datetime(2026, 3, 2, 10)
ONCE = {"availableNow": True}


def land(spark, folder, name, rows):
    """One file of made-up lines, given as (seconds after the start, text); files are read by age."""
    os.makedirs(folder, exist_ok=True)
    lines = [(i, name, i, START + timedelta(seconds=seconds), text) for i, (seconds, text) in enumerate(rows)]
    spark.createDataFrame(lines, SCHEMA).coalesce(1).write.parquet(f"{folder}.{name}")
    part = next(f for f in os.listdir(f"{folder}.{name}") if f.endswith(".parquet"))
    os.rename(f"{folder}.{name}/{part}", f"{folder}/{name}.parquet")
    age = 1000 - 10 * len(os.listdir(folder))
    os.utime(f"{folder}/{name}.parquet", (time.time() - age,) * 2)


def stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def appended(spark, table):
    return sorted((int((r.batch_start - START).total_seconds()), r.word, r.wordcount) for r in spark.read.parquet(table).collect())


def test_files_of_one_interval_give_one_row_per_word(spark, tmp_dir):
    folder, table = f"{tmp_dir}/in", f"{tmp_dir}/table"
    for name, rows in {"a": [(0, "x y")], "b": [(1, "x"), (4, "z x")], "c": [(5, "x")], "d": [(9, "x")], "e": [(11, "y")]}.items():
        land(spark, folder, name, rows)
    run_to_end(jobs.start_append_word_count(stream(spark, folder), f"{tmp_dir}/ck", jobs.append_parquet(table), trigger=ONCE))
    assert appended(spark, table) == [(0, "x", 3), (0, "y", 1), (0, "z", 1), (5, "x", 2), (10, "y", 1)]

    root = f"{tmp_dir}/words"
    run_to_end(jobs.start_word_count(stream(spark, folder), root, "landed_at", trigger=ONCE, preview_rows=2, keep_preview=True))
    shown = sorted((int((r.batch_start - START).total_seconds()), r.word, r["count"]) for r in jobs.previewed_rows(spark, root).collect())
    assert shown == [(0, "x", 3), (0, "y", 1), (5, "x", 2), (10, "y", 1)]

    root = f"{tmp_dir}/records"
    run_to_end(jobs.start_record_count(stream(spark, folder), root, "landed_at", trigger=ONCE))
    stored = spark.read.parquet(f"{root}/counts").collect()
    assert sorted((int((r.batch_start - START).total_seconds()), r.records) for r in stored) == [(0, 3), (5, 2), (10, 1)]


def test_an_interval_stays_open_across_a_restart_and_late_lines_are_kept(spark, tmp_dir):
    folder, table = f"{tmp_dir}/in", f"{tmp_dir}/table"

    def run(complete=False):
        sink = jobs.append_parquet(table)
        run_to_end(jobs.start_append_word_count(stream(spark, folder), f"{tmp_dir}/ck", sink, trigger=ONCE, complete=complete))

    land(spark, folder, "a", [(0, "x")])
    run()
    assert not os.path.exists(table)
    land(spark, folder, "b", [(3, "x y")])
    land(spark, folder, "c", [(6, "x")])
    run()
    assert appended(spark, table) == [(0, "x", 2), (0, "y", 1)]
    land(spark, folder, "d", [(2, "late")])
    run(complete=True)
    assert appended(spark, table) == [(0, "late", 1), (0, "x", 2), (0, "y", 1), (5, "x", 1)]


def test_a_failed_batch_hands_on_the_same_rows_when_it_is_replayed(spark, tmp_dir):
    folder, table = f"{tmp_dir}/in", f"{tmp_dir}/table"
    for name, seconds in (("a", 0), ("b", 1), ("c", 6), ("d", 12)):
        land(spark, folder, name, [(seconds, "x")])
    calls = []

    def sink(rows):
        calls.append(sorted(tuple(row) for row in rows.collect()))
        if len(calls) == 1:
            raise OSError("the table can't be reached")
        jobs.append_parquet(table)(rows)

    with pytest.raises(Exception, match="can't be reached"):
        run_to_end(jobs.start_append_word_count(stream(spark, folder), f"{tmp_dir}/ck", sink, trigger=ONCE))
    run_to_end(jobs.start_append_word_count(stream(spark, folder), f"{tmp_dir}/ck", sink, trigger=ONCE))
    assert calls[0] == calls[1] and appended(spark, table) == [(0, "x", 2), (5, "x", 1), (10, "x", 1)]
