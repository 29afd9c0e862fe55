"""Helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.session import scratch_path

#: Whole texts that a Python worker gets at once.
TEXTS_AT_ONCE = 1000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_LARGE, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters other than digits and small letters.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table below ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def text_or_empty(name: str = "text") -> Column:
    """A text column in which null counts as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def row_key(id_col: str, text_col: str) -> Column:
    """Names a document by its id and text.

    Rows that agree in both get the same key, and so the same results; a null id is a
    value like any other (fields of a struct compare null-safe).
    """
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)).alias("text_hash")
    )


def words_of(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII; of capitals, only A to Z count as small."""
    ascii_only = F.char_length(text) == F.octet_length(text)
    small = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _LARGE, _SMALL))
    return F.array_remove(F.split(small, _BETWEEN_WORDS), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    Cuts the lineage: later steps reread the files when an executor is lost, and nothing
    above is computed twice. The shuffle files of the query that wrote it are freed at once.
    """
    path = scratch_path(df.sparkSession, name)
    with setting(df.sparkSession, _FREE_SHUFFLES, "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` for rows that hold whole texts: few at a time, to bound memory.

    The number of rows is a setting of the session, so this lowers it there.
    """
    conf = df.sparkSession.conf
    if int(conf.get(_BATCH_ROWS)) > TEXTS_AT_ONCE:
        conf.set(_BATCH_ROWS, str(TEXTS_AT_ONCE))
    return df.mapInArrow(function, schema)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Within it, queries that run have another value of a session setting."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def batches_of(spark: SparkSession, rows: int):
    """Within it, Python workers get so many rows at once from queries that run."""
    return setting(spark, _BATCH_ROWS, str(rows))
