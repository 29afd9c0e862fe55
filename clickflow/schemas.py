"""Schemas of the raw inputs and of the typed records derived from them."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A message as a topic consumer (Spark's Kafka source) delivers it.
MESSAGE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# A typed click (one parsed access-log line), with its message coordinates.
CLICK = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("ip", StringType()),
        StructField("ts", TimestampType()),
        StructField("course_id", IntegerType()),
        StructField("status_code", IntegerType()),
        StructField("referer", StringType()),
    ]
)

TEXT_LINE = StructType(
    [
        StructField("line_id", LongType()),
        StructField("source", StringType()),
        StructField("line_no", IntegerType()),
        StructField("landed_at", TimestampType()),
        StructField("line", StringType()),
    ]
)

AGENT_EVENT = StructType(
    [
        StructField("event_id", LongType()),
        StructField("agent", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("body", BinaryType()),
    ]
)

KEYED_LINE = StructType(
    [
        StructField("line_id", LongType()),
        StructField("arrived_at", TimestampType()),
        StructField("line", StringType()),
    ]
)

BLOCKED_KEY = StructType(
    [
        StructField("key", StringType()),
        StructField("added_at", TimestampType()),
        StructField("note", StringType()),
    ]
)

# Per-batch counter increments as written by streaming runs.
COUNTER_DELTA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("batch_id", LongType()),
        StructField("attempt", IntegerType()),
        StructField("counter", StringType()),
        StructField("day", StringType()),
        StructField("host", StringType()),
        StructField("course_id", IntegerType()),
        StructField("click_count", LongType()),
        StructField("written_at", TimestampType()),
    ]
)

COUNTER_TOTAL = StructType(
    [
        StructField("counter", StringType()),
        StructField("day", StringType()),
        StructField("host", StringType()),
        StructField("course_id", IntegerType()),
        StructField("click_count", LongType()),
    ]
)

LOOKUP_KEY = StructType(
    [
        StructField("lookup_id", LongType()),
        StructField("counter", StringType()),
        StructField("day", StringType()),
        StructField("host", StringType()),
        StructField("course_id", IntegerType()),
    ]
)

CELL_PUT = StructType(
    [
        StructField("row_key", StringType()),
        StructField("family", StringType()),
        StructField("qualifier", StringType()),
        StructField("value", StringType()),
        StructField("version", LongType()),
        StructField("put_at", TimestampType()),
    ]
)


# Declared schemas of the landed tables, used when they are read as streams.
TABLE_SCHEMAS = {
    "access_messages": MESSAGE,
    "text_lines": TEXT_LINE,
    "agent_events": AGENT_EVENT,
    "keyed_lines": KEYED_LINE,
    "blocked_keys": BLOCKED_KEY,
    "counter_deltas": COUNTER_DELTA,
    "lookup_keys": LOOKUP_KEY,
    "cell_puts": CELL_PUT,
}
