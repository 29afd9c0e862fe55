"""Counter deltas, lookups, replays, roll-ups and cell writes."""

from datetime import datetime

from clickflow.operators import cells

SCHEMA = (
    "run_id string, batch_id bigint, attempt int, counter string, day string, host string, course_id int, "
    "click_count bigint, written_at timestamp"
)


def _deltas(spark, rows):
    t = datetime(2024, 1, 5, 12)
    return spark.createDataFrame([(*r, t) for r in rows], SCHEMA)


def _totals(df):
    return {(r.counter, r.day, r.host, r.course_id): r.click_count for r in df.collect()}


def test_upsert_cells(spark):
    puts = spark.createDataFrame(
        [("r", "f", "q", "y", 2), ("r", "f", "q", "x", 1), ("r", "f", "o", "keep", 1), ("r", "f", "q", "y", 2),
         ("s", "f", "q", "a", 5), ("s", "f", "q", "b", 5)],
        "row_key string, family string, qualifier string, value string, version bigint",
    )
    got = {(r.row_key, r.qualifier): (r.value, r.version) for r in cells.upsert_cells(puts).collect()}
    assert got == {("r", "q"): ("y", 2), ("r", "o"): ("keep", 1), ("s", "q"): ("b", 5)}
    conflicts = cells.cell_version_conflicts(puts).collect()
    assert [(c.row_key, c.version, c["values"], c.writes) for c in conflicts] == [("s", 5, ["a", "b"], 2)]


def test_backfill_rerun_overwrites(spark, sf, tmp_dir):
    from clickflow.operators import backfill

    msgs = spark.read.parquet(f"{sf}/access_messages.parquet")
    out = f"{tmp_dir}/backfill"
    backfill.click_backfill(msgs, out)
    first = _totals(backfill.read_backfill(spark, out))
    backfill.click_backfill(msgs, out)
    assert _totals(backfill.read_backfill(spark, out)) == first
    from clickflow.operators import access_log as al

    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() == al.access_log_rejects(msgs).count()
    assert set(rejects.columns) >= {"line", "reason"}


def test_upsert_into_existing_cells(spark):
    cols = "row_key string, family string, qualifier string, value string, version bigint"
    # Made-up cells: the current table and a batch of writes, one of them older than what is stored.
    existing = spark.createDataFrame([("r", "f", "a", "old", 5), ("r", "f", "b", "keep", 1)], cols)
    puts = spark.createDataFrame([("r", "f", "a", "stale", 3), ("r", "f", "c", "new", 1), ("r", "f", "c", "new", 1)], cols)
    got = {r.qualifier: (r.value, r.version) for r in cells.upsert_cells(puts, existing).collect()}
    assert got == {"a": ("old", 5), "b": ("keep", 1), "c": ("new", 1)}


COLS = "day string, host string, course_id int, click_count bigint"
