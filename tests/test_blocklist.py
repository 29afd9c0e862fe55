"""Blocklist keying, flagging and filtering."""

from pyspark.sql import functions as F

from clickflow.operators import blocklist

# Made-up keyed lines for the test.
LINES = [
    (1, "1,bot", "dropped"),
    (2, "2,bot,extra", "dropped"),
    (3, "3,guest", "kept"),
    (4, "3,guest", "kept"),
    (5, "4,BOT", "kept"),
    (6, "5, bot", "kept"),
    (7, "6,,bot", "kept"),
    (8, "7,", "rejected"),
    (9, "8", "rejected"),
]


def _keyed(spark):
    lines = spark.createDataFrame([(i, s) for i, s, _ in LINES], "line_id bigint, line string")
    return blocklist.key_by_field(lines)


def _blocked(spark, keys=("bot",)):
    return spark.createDataFrame([(k,) for k in keys] + [(None,)], "key string")


def test_outcomes(spark):
    keyed = _keyed(spark)
    kept = {r.line_id for r in blocklist.drop_blocked(keyed, _blocked(spark)).collect()}
    rejected = {r.line_id for r in blocklist.unkeyed_lines(keyed).collect()}
    for i, _, outcome in LINES:
        got = "kept" if i in kept else "rejected" if i in rejected else "dropped"
        assert got == outcome, i


def test_flag_blocked_keeps_every_keyed_line(spark):
    flagged = blocklist.flag_blocked(_keyed(spark), _blocked(spark, ("bot", "bot", "")))
    rows = {r.line_id: r.blocked for r in flagged.collect()}
    assert rows == {1: True, 2: True, 3: None, 4: None, 5: None, 6: None, 7: True}


def test_anti_join_is_broadcast(spark):
    dropped = blocklist.drop_blocked(_keyed(spark), _blocked(spark))
    dropped.collect()  # the join is chosen by the size that the blocklist turns out to have
    final = dropped._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "BroadcastHashJoin" in final and "SortMergeJoin" not in final


def test_blocked_line_counts(spark):
    lines = spark.createDataFrame(
        [(1, "2026-03-02 10:00:00", "1,bot"), (2, "2026-03-02 11:00:00", "1,bot"), (3, "2026-03-03 00:00:00", "2,x")],
        "line_id bigint, arrived_at string, line string",
    ).withColumn("arrived_at", F.to_timestamp("arrived_at"))
    keyed = blocklist.key_by_field(lines, keep=["line_id", "arrived_at"])
    got = blocklist.blocked_line_counts(blocklist.flag_blocked(keyed, _blocked(spark, ("bot", "x")))).collect()
    assert sorted(tuple(r) for r in got) == [("20260302", "bot", 2), ("20260303", "x", 1)]
