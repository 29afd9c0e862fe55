"""A training corpus from raw documents, stage by stage.

Each stage gets what the one before kept. All but the last return the columns of the
documents; results are written to the shared scratch folder and read back between stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import packing, pii, quality, repeats, simhash
from clickflow.llm.common import read_documents, stored


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as the texts are now."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = quality.score_documents(docs.select(F.struct("*").alias("row"), "doc_id", "text", "n_chars"), labels, "quality")
    return scored.where(F.col("score") >= quality.GOOD).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere too."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    kept = repeats.remove_repeats(rows, as_text=True)
    changed = F.when(F.size("removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return _measured(kept.select(F.col("row").withField("text", changed).alias("row")).select("row.*"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data, and terms that reveal it, replaced by what they are."""
    return _measured(pii.generalise_personal_data(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens, piece by piece."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus of the documents below ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
