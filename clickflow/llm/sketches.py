"""Bottom-k fingerprints of texts.

A fingerprint holds the ``k`` smallest distinct hashes of a text's shingles (runs of
``width`` bytes) in ascending order. That of two texts together follows from their
fingerprints alone, so parts can be sketched anywhere and merged. From fingerprints follow
estimates of resemblance, containment and the number of distinct shingles.

Defined cases: a text shorter than ``width`` is one shingle; null and empty texts have none
and an empty fingerprint, and resemble each other fully; repeated rows get equal
fingerprints; an empty table gives an empty table; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.common import map_texts, text_or_empty
from clickflow.llm.rolling import RollingHash, text_buffer

_RANGE = 2.0**63  # hashes are below it
#: Bytes hashed at once.
_PART_BYTES = 1 << 20


def smallest_hashes(data: np.ndarray, k: int, width: int) -> np.ndarray:
    """The fingerprint of one text's bytes."""
    if not len(data):
        return np.zeros(0, np.int64)
    best = np.zeros(0, np.uint64)
    for at in range(0, max(1, len(data) - width + 1), _PART_BYTES):
        part = RollingHash(data[at : at + _PART_BYTES + width - 1])
        hashes = part.windows(width) if len(data) >= width else part.spans(np.array([0]), np.array([len(data)]))
        hashes = hashes >> np.uint64(1)
        if len(hashes) > 8 * k:  # most are too large; a guess of the limit saves sorting them
            low = hashes[hashes < np.uint64(int(3 * k / len(hashes) * _RANGE))]
            low = np.unique(low)
            hashes = low if len(low) >= k else hashes
        best = np.unique(np.concatenate([best, hashes]))[:k]
    return best.view(np.int64)


def fingerprint_texts(
    docs: DataFrame, columns: dict[str, str], k: int = 128, width: int = 8
) -> DataFrame:
    """``docs`` with the fingerprint of each text column: ``columns`` maps new names to texts.

    The text columns themselves are left out.
    """
    texts = list(columns.values())

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [batch.column(0)]
            for column in batch.columns[1:]:
                data, starts = text_buffer(column)
                prints = [
                    smallest_hashes(data[a:b], k, width)
                    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)
                ]
                offsets = np.cumsum([0, *map(len, prints)])
                values = np.concatenate([np.zeros(0, np.int64), *prints])
                out.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values)))
            yield pa.record_batch(out, names=["row", *columns])

    kept = F.struct(*[name for name in docs.columns if name not in texts and name not in columns])
    rows = docs.select(kept.alias("row"), *[text_or_empty(name).alias(name) for name in texts])
    prints = ", ".join(f"`{name}` array<bigint>" for name in columns)
    result = map_texts(rows, sketch, f"row {rows.schema['row'].dataType.simpleString()}, {prints}")
    return result.select("row.*", *columns)


def merged(one: Column, other: Column, k: int = 128) -> Column:
    """The fingerprint of two texts' shingles together."""
    return F.slice(F.array_sort(F.array_union(one, other)), 1, k)


def resemblance(one: Column, other: Column, k: int = 128) -> Column:
    """Share of shingles, of those in either text, that are in both (0 to 1)."""
    def share(both: Column) -> Column:
        common = F.filter(F.array_intersect(one, other), lambda h: h <= F.element_at(both, -1))
        return F.when(F.size(both) == 0, 1.0).otherwise(F.size(common) / F.size(both))

    # The merged fingerprint goes in as an element, so it is built once and not per hash.
    return F.element_at(F.transform(F.array(merged(one, other, k)), share), 1)


def distinct_shingles(fingerprint: Column, k: int = 128) -> Column:
    """Number of distinct shingles; exact below ``k``."""
    full = (k - 1) * F.lit(_RANGE) / F.element_at(fingerprint, -1)
    return F.when(F.size(fingerprint) < k, F.size(fingerprint).cast("double")).otherwise(full)


def containment(one: Column, other: Column, k: int = 128) -> Column:
    """Share of the first text's shingles that the other has too (0 to 1)."""
    shared = resemblance(one, other, k) * distinct_shingles(merged(one, other, k), k)
    return F.when(F.size(one) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(one, k)))


def merge_by(prints: DataFrame, key: str, fingerprint: str, k: int = 128) -> DataFrame:
    """One fingerprint for all texts of each ``key``, such as a source.

    Only each task's smallest hashes of a key leave the task, so large keys are no burden.
    """
    hashes = prints.select(key, F.explode(fingerprint).alias("hash")).distinct()
    smallest = Window.partitionBy(key).orderBy("hash")
    hashes = hashes.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k)
    return hashes.groupBy(key).agg(F.array_sort(F.collect_list("hash")).alias(fingerprint))
