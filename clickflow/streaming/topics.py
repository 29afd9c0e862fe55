"""Jobs that read message topics until they are stopped: word counts, record counts, clean lines.

    python -m clickflow.streaming.topics words BROKERS TOPICS [--group GROUP]
    python -m clickflow.streaming.topics records BROKERS TOPICS [--group GROUP]
    python -m clickflow.streaming.topics clean BROKERS TOPICS --to TOPIC [--group GROUP]

TOPICS are separated by commas. Results and progress live below ``spark.checkpoint.dir``, so
a job that is started again goes on where it stopped.
"""

from __future__ import annotations

import argparse
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.operators import access_log as al
from clickflow.session import builder, shared_root
from clickflow.sinks import outputs
from clickflow.sources.streams import read_kafka
from clickflow.streaming import jobs


def count_topic_words(messages: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Words in the payloads of messages, per interval of their time; see ``start_word_count``."""
    lines = al.message_values(messages, keep=["timestamp"]).where(F.col("line").isNotNull())
    return jobs.start_word_count(lines, root, "timestamp", trigger=trigger)


def count_topic_records(messages: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Messages per interval of their time."""
    return jobs.start_record_count(messages, root, "timestamp", trigger=trigger)


def clean_lines(messages: DataFrame) -> DataFrame:
    """The lines of messages that can be parsed, unchanged."""
    return al.classify_messages(messages).where(F.col("reason").isNull()).select("line")


def publish_clean_lines(messages: DataFrame, brokers: str, topic: str, checkpoint: str | None = None) -> StreamingQuery | None:
    """Publish every line that can be parsed to ``topic``, as a text message without a key.

    Works for a table, and for a stream, which needs a ``checkpoint`` and returns its query.
    """
    if messages.isStreaming:
        return outputs.publish_stream(clean_lines(messages), brokers, topic, checkpoint)
    outputs.publish_messages(clean_lines(messages), brokers, topic)
    return None


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m clickflow.streaming.topics", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["words", "records", "clean"])
    parser.add_argument("brokers")
    parser.add_argument("topics")
    parser.add_argument("--group", help="consumer group that the brokers see")
    parser.add_argument("--to", help="topic that clean lines are published to")
    args = parser.parse_args(argv)
    if (args.job == "clean") != bool(args.to):
        parser.error("--to belongs to the job clean, which needs it")
    spark = builder(f"topic {args.job}").getOrCreate()
    names = [args.job, args.group or "", args.topics, args.to or ""]
    root = f"{shared_root(spark)}/clickflow/topics/{'/'.join(quote(name, safe='') or '-' for name in names)}"
    messages = read_kafka(spark, args.brokers, args.topics, group_id=args.group, max_offsets_per_trigger=jobs.MAX_OFFSETS)
    if args.job == "words":
        query = count_topic_words(messages, root)
    elif args.job == "records":
        query = count_topic_records(messages, root)
    else:
        query = publish_clean_lines(messages, args.brokers, args.to, f"{root}/checkpoint")
    query.awaitTermination()


if __name__ == "__main__":
    main()
