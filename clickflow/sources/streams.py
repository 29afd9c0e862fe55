"""Stream readers: landed text files, message topics and landed agent events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from clickflow.schemas import AGENT_EVENT
from clickflow.session import configure


def read_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files in ``folder`` as a stream: source, landed_at, line.

    Files already present at the start are read too; ``landed_at`` is the
    file's modification time, the moment it landed.
    """
    configure(spark)
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line"),
    )


def kafka_options(
    bootstrap_servers: str,
    topics: str,
    group_id: str | None = None,
    min_partitions: int | None = None,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = True,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for comma-separated ``topics``.

    Offsets are tracked in the query checkpoint; ``group_id`` only names the
    consumer group the brokers see, and ``min_partitions`` splits large topic
    partitions across more tasks. Offsets that vanished before they were read
    (retention) fail the query by default, since counters must not silently
    lose clicks. ``max_offsets_per_trigger`` bounds a micro-batch, so a
    backlog after downtime is worked off in several batches instead of one.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(t.strip() for t in topics.split(",") if t.strip()),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if group_id:
        opts["kafka.group.id"] = group_id
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: str, **kwargs) -> DataFrame:
    """Subscribe to topics; rows have the message schema (key, value, topic, partition, offset, timestamp, timestampType)."""
    configure(spark)
    return spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topics, **kwargs)).load()


def read_agent_events(spark: SparkSession, folder: str, schema: StructType | None = None) -> DataFrame:
    """Events a log agent landed in ``folder`` as Parquet; only ``body`` carries data."""
    configure(spark)
    return spark.readStream.schema(schema or AGENT_EVENT).parquet(folder)
