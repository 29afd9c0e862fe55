"""Corpus queries over a folder of tables: each applies one operator to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import (
    bpe,
    decontamination,
    licenses,
    packing,
    pii,
    quality,
    ranking,
    repeats,
    secrets,
    simhash,
    topk,
    whitening,
)
from clickflow.llm.common import read_documents
from clickflow.llm.spans import count_of, listed


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = packing.pack_documents(read_documents(spark, sf_dir), _tokenizer("byte_bpe_50k.tiktoken"))
    return pieces.select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur elsewhere too."""
    kept = repeats.remove_repeats(read_documents(spark, sf_dir))
    removed = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]
    )
    return kept.select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the text they decode to."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    encoded = bpe.encode_texts(docs, _tokenizer("byte_bpe_multi_50k.tiktoken"), decoded="decoded")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(read_documents(spark, sf_dir)).select(
        F.col("doc.id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten rows nearest to every row whose id is divisible by 100, by inner product."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    queries = vectors.where(F.col("vec_id") % 100 == 0)
    found = topk.top_k(vectors, queries, 10, "embedding", "vec_id")
    return found.withColumnRenamed("id", "vec_id")


def leaked_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of secrets in every document: known forms, and strings that look random."""
    docs = read_documents(spark, sf_dir)
    ratios = secrets.character_ratios(secrets.sample_strings(docs))
    found = secrets.find_secrets(docs.select("doc_id", "text"), ratios)
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *[count_of(F.col("secrets"), kind).alias(f"n_{kind}") for kind in secrets.KNOWN],
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of personal data in every document, and of terms that reveal it."""
    found = pii.find_personal_data(read_documents(spark, sf_dir).select("doc_id", "text"))
    known = F.filter("personal", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id",
        *[count_of(F.col("personal"), kind).alias(f"n_{kind}") for kind in pii.KNOWN],
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("personal")).alias("spans"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's quality, from a model that never saw the labels of a fixed quarter."""
    docs = read_documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scored = quality.score_documents(docs, labels, "quality").withColumn("held_out", held_out)
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted")
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every license notice in the documents, with its place and how much of it is there."""
    found = licenses.find_notices(read_documents(spark, sf_dir).select("doc_id", "text"))
    notice = F.explode("notices").alias("notice")
    return found.select("doc_id", notice).select("doc_id", "notice.*")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document stand in runs of ten that a benchmark item has, too."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_items(read_documents(spark, sf_dir).select("doc_id", "text"), items)
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        decontamination.words_covered(F.col("places")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("places") > 0).alias("contaminated"),
    )


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector along the four directions in which vectors vary most, with variance 1 in each."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return whitening.whitened_components(vectors, "embedding", "vec_id").withColumnRenamed("id", "vec_id")


def documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by the weight of common terms."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = ranking.rank_documents(read_documents(spark, sf_dir), items)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
