"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint's bit is 1 if it is set in more than half the hashes of the text's word
shingles. To find fingerprints up to ``2 * half`` bits apart, each emits all variants up to
``half`` bits away: two such fingerprints meet in at least one variant. Equal fingerprints
are one entry, so a variant gathers few entries however many copies a text has.

Defined cases: null and empty texts have the fingerprint zero and are linked like others;
null ids come after all others when the smallest id names a group; a group of null ids
only has no name (null); an empty table gives an empty table; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.common import map_texts, row_key, stored, text_or_empty
from clickflow.llm.components import connected_components

SEED = 42
#: Hashes whose bits are counted at once, which bounds memory for long texts.
_HASHES_AT_ONCE = 100_000


def fingerprint_of(text: str, shingle: int) -> int:
    """SimHash of one text: ASCII letters in lower case, words between ASCII white space."""
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends[shingle - 1 :] - 1).tolist() or [len(line)]
    hash_of, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), _HASHES_AT_ONCE):
        part = zip(starts[at : at + _HASHES_AT_ONCE], ends[at : at + _HASHES_AT_ONCE], strict=False)
        hashes = np.array([hash_of(line[a:b], SEED) for a, b in part], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(ends), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, text_col: str, id_col: str) -> DataFrame:
    """(doc, fingerprint) for every row; ``doc`` is the row's id and text hash."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint_of(text, shingle) for text in batch.column(1).to_pylist()]
            prints = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.record_batch([batch.column(0), prints], names=["doc", "fingerprint"])

    texts = docs.select(row_key(id_col, text_col).alias("doc"), text_or_empty(text_col).alias("text"))
    return map_texts(texts, sketch, f"doc {texts.schema['doc'].dataType.simpleString()}, fingerprint bigint"
    )


def close_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) that join all distinct ``fingerprint`` values up to ``distance`` bits apart.

    A variant has few neighbours among 64-bit numbers, so pairing all that meet is cheap.
    """
    half = (distance + 1) // 2
    masks = [0]
    for n in range(1, half + 1):
        masks += [sum(1 << bit for bit in bits) for bits in combinations(range(64), n)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >= 1 << 63 else m).cast("long") for m in masks])
    # Each fingerprint becomes dozens of rows, so they are spread before that, narrow as they are.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = prints.select("fingerprint").distinct().repartition(tasks)
    variants = spread.select("fingerprint", F.explode(masks).alias("mask"))
    variants = variants.select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), "fingerprint"
    )
    met = variants.groupBy("variant").agg(F.collect_list("fingerprint").alias("met")).where("size(met) > 1")
    pairs = met.select(
        F.explode(
            F.filter(
                F.flatten(
                    F.transform(
                        "met",
                        lambda a: F.transform("met", lambda b: F.struct(a.alias("a"), b.alias("b"))),
                    )
                ),
                lambda p: (p["a"] < p["b"])
                & (F.bit_count(p["a"].bitwiseXOR(p["b"])) <= distance),
            )
        ).alias("pair")
    )
    return pairs.select("pair.*").distinct()


def near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    distance: int = 2,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """(doc, fingerprint, first) for every row of ``docs``.

    ``doc`` holds the row's ``id`` and ``text_hash``; ``first`` is the ``doc`` with the
    smallest id of all rows that chains of links of up to ``distance`` bits reach.
    """
    prints = stored(fingerprints(docs, shingle, text_col, id_col), "fingerprints")
    components = connected_components(close_fingerprints(prints, distance))
    order = F.struct(F.col("doc.id").isNull().alias("unnamed"), F.col("doc").alias("doc"))
    firsts = prints.groupBy("fingerprint").agg(F.min(order).alias("first"))
    firsts = firsts.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    firsts = stored(
        firsts.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")),
        "first-documents",
    )
    reached = firsts.groupBy("component").agg(F.min("first").alias("first"))
    named = firsts.drop("first").join(reached, "component").select("fingerprint", F.col("first.doc").alias("first"))
    return prints.join(named, "fingerprint").select("doc", "fingerprint", "first")


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    distance: int = 2,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that with the smallest id."""
    found = near_duplicates(docs, shingle, distance, text_col, id_col)
    firsts = found.select(F.col("first").alias("doc")).distinct()
    rows = docs.select(row_key(id_col, text_col).alias("doc"), F.struct("*").alias("row"))
    return rows.join(firsts, "doc").dropDuplicates(["doc"]).select("row.*")
