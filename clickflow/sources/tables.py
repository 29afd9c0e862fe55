"""Batch and streaming readers for Parquet tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickflow.schemas import TABLE_SCHEMAS
from clickflow.session import configure


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table as a batch DataFrame (vectorized Parquet scan, pushdown on)."""
    configure(spark)
    return spark.read.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType | str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read one table as a stream: every file of it, present now or landing later.

    The schema is the table's declared one (``clickflow.schemas``) unless given.
    A table may be a single Parquet file or a folder of them; a file source
    needs a folder or glob, so a single file is addressed by a one-file glob.
    Files present before the start are read too.
    """
    configure(spark)
    if schema is None:
        schema = TABLE_SCHEMAS.get(name) or spark.read.parquet(table_path(folder, name)).schema
    path = table_path(folder, name)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
