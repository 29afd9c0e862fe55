"""Queries over text lines, documents, agent events and comma-separated keyed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import blocklist, contacts, words
from clickflow.sources import read_table


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per space-separated token of each text line, with its position."""
    return words.tokenize_lines(read_table(spark, folder, "text_lines"))


def document_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over all lines of the shared documents."""
    return words.word_count(words.document_lines(read_table(spark, folder, "documents")))


def decode_agent_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Agent event bodies decoded to trimmed text lines."""
    return words.decode_agent_bodies(read_table(spark, folder, "agent_events"))


def agent_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Landed agent events per agent and hour, with repeated deliveries shown apart."""
    return words.agent_event_counts(read_table(spark, folder, "agent_events"))


def landed_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed text file with its line count, landing time and re-landed flag."""
    return words.landed_file_inventory(read_table(spark, folder, "text_lines"))


def key_by_field(spark: SparkSession, folder: str) -> DataFrame:
    """Each comma-separated line keyed by its second field."""
    return blocklist.key_by_field(read_table(spark, folder, "keyed_lines"))


def flag_blocked(spark: SparkSession, folder: str) -> DataFrame:
    """Each keyed line marked with whether its key is on the blocklist."""
    keyed = blocklist.key_by_field(read_table(spark, folder, "keyed_lines"))
    return blocklist.flag_blocked(keyed, read_table(spark, folder, "blocked_keys")).select(
        "line_id", "key", "line", "blocked"
    )


def blocked_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped by the blocklist per arrival day and blocked key."""
    keyed = blocklist.key_by_field(read_table(spark, folder, "keyed_lines"), keep=["line_id", "arrived_at"])
    flagged = blocklist.flag_blocked(keyed, read_table(spark, folder, "blocked_keys"))
    return blocklist.blocked_line_counts(flagged)


def agent_log_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """What the log agents report: event texts that differ only in their numbers, as one pattern."""
    return words.event_patterns(read_table(spark, folder, "agent_events"))


def revealing_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Terms that disclose a person's address or number because they mostly stand near it."""
    return contacts.revealing_terms(read_table(spark, folder, "contact_texts"))
