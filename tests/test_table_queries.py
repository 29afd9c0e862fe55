"""Counter, cell, text and blocklist queries against DuckDB statements over the same tables."""

import pytest

from clickflow.plans import counters, counters_sql, jobs, text, text_sql
from oracle import assert_same, duck

CASES = [
    (counters.increment_counters, counters_sql.INCREMENT_COUNTERS_SQL),
    (counters.lookup_counters, counters_sql.LOOKUP_COUNTERS_SQL),
    (counters.counter_row_keys, counters_sql.COUNTER_ROW_KEYS_SQL),
    (counters.counter_replay_audit, counters_sql.COUNTER_REPLAY_AUDIT_SQL),
    (counters.counter_totals_as_of, counters_sql.INCREMENT_COUNTERS_SQL),
    (jobs.counter_rollup, counters_sql.INCREMENT_COUNTERS_SQL),
    (counters.upsert_cells, counters_sql.UPSERT_CELLS_SQL),
    (counters.cell_version_conflicts, counters_sql.CELL_VERSION_CONFLICTS_SQL),
    (text.tokenize_lines, text_sql.TOKENIZE_LINES_SQL),
    (text.document_word_count, text_sql.DOCUMENT_WORD_COUNT_SQL),
    (jobs.file_word_count_job, text_sql.FILE_WORD_COUNT_JOB_SQL),
    (jobs.sql_word_count_job, text_sql.FILE_WORD_COUNT_JOB_SQL),
    (jobs.jdbc_word_count_job, text_sql.FILE_WORD_COUNT_JOB_SQL),
    (jobs.running_word_count_job, text_sql.RUNNING_WORD_COUNT_JOB_SQL),
    (jobs.kafka_record_count_job, text_sql.KAFKA_RECORD_COUNT_JOB_SQL),
    (text.landed_file_inventory, text_sql.LANDED_FILE_INVENTORY_SQL),
    (text.key_by_field, text_sql.KEY_BY_FIELD_SQL),
    (text.flag_blocked, text_sql.FLAG_BLOCKED_SQL),
    (text.blocked_line_counts, text_sql.BLOCKED_LINE_COUNTS_SQL),
    (jobs.blocklist_filter_job, text_sql.BLOCKLIST_FILTER_JOB_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("query,sql", CASES, ids=[f"{q.__name__}-{i}" for i, (q, _) in enumerate(CASES)])
def test_matches_duckdb(spark, folder, query, sql):
    assert_same(query(spark, folder), duck(folder), sql)


def test_document_word_count_totals(spark, data_root):
    rows = text.document_word_count(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == 93_796
    assert sum(r["count"] for r in rows) == 390_171


def test_preview_batches_sample(spark, sf):
    sample = jobs.preview_batches(spark, sf).collect()
    full = {(r.batch_start, r.word): r["count"] for r in jobs.file_word_count_job(spark, sf).collect()}
    per_batch = {}
    for b, _ in full:
        per_batch[b] = per_batch.get(b, 0) + 1
    got = {}
    for r in sample:
        assert full[(r.batch_start, r.word)] == r["count"]
        got[r.batch_start] = got.get(r.batch_start, 0) + 1
    assert got == {b: min(10, n) for b, n in per_batch.items()}
