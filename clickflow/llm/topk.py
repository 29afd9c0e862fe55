"""Exact search for the rows with the highest inner products, by tiled matrix products.

Vectors are packed into blocks; a tile is a block of queries times a block of rows. Each
tile keeps only its best rows per query, and these lists are merged in a tree.

Defined cases: vectors that are null or hold null or non-finite components, and rows
without an id, take no part; vectors of different lengths aren't compared; a query isn't
compared with rows of its own id; repeated rows count one by one; ties go to the smaller id;
an empty table gives an empty table; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.common import batches_of, stored

#: Rows and queries of a tile: its scores take ROWS * QUERIES * 8 bytes.
ROWS, QUERIES = 4096, 1024
#: Groups of row blocks that meet the queries in different tasks.
LANES = 64
#: Groups of a query's lists that are merged on their own before the last merge.
FAN_IN = 64


def quantised(vector: str, scale: int):
    """Components as floor(scale * x); null if the vector is null or a component isn't finite."""
    cells = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))
    )
    return F.when(finite, cells)


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` (id, cells) in blocks: (width, ids, matrix), both as packed 64-bit integers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, cells = batch.column(0).to_numpy(), batch.column(1)
            widths = cells.value_lengths().to_numpy()
            for width in np.unique(widths):
                chosen = np.flatnonzero(widths == width)
                for at in range(0, len(chosen), size):
                    part = chosen[at : at + size]
                    matrix = cells.take(pa.array(part)).flatten().to_numpy()
                    yield pa.record_batch(
                        [
                            pa.array([int(width)], pa.int32()),
                            pa.array([ids[part].astype("<i8").tobytes()]),
                            pa.array([matrix.astype("<i8").tobytes()]),
                        ],
                        names=["width", "ids", "matrix"],
                    )

    return rows.mapInArrow(pack, "width int, ids binary, matrix binary")


def inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer products: in floating point where all sums stay below 2**53."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0))
    if bound * queries.shape[1] < 2**53:
        return (queries.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return queries @ rows.T


def _multiply(k: int):
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_pylist():
                query_ids = np.frombuffer(tile["query_ids"], "<i8")
                ids = np.frombuffer(tile["ids"], "<i8")
                order = np.argsort(ids, kind="stable")
                ids = ids[order]
                rows = np.frombuffer(tile["matrix"], "<i8").reshape(len(ids), -1)[order]
                queries = np.frombuffer(tile["query_matrix"], "<i8").reshape(len(query_ids), -1)
                scores = inner_products(queries, rows)
                found = []
                for query, own in zip(query_ids, scores, strict=True):
                    others = np.flatnonzero(ids != query)
                    own = own[others]
                    if len(own) > k:  # everything that ties with the k-th best stays for now
                        least = np.partition(own, len(own) - k)[len(own) - k]
                        near = np.flatnonzero(own >= least)
                        own, others = own[near], others[near]
                    best = np.argsort(-own, kind="stable")[:k]
                    found.append((np.full(len(best), query), ids[others[best]], own[best]))
                columns = [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)]
                shard = pa.array(np.full(len(columns[0]), tile["shard"], np.int64))
                yield pa.record_batch([*columns, shard], names=["query_id", "id", "score", "shard"])

    return multiply


def top_k(
    rows: DataFrame, queries: DataFrame, k: int, vector: str, id_col: str, scale: int = 1024
) -> DataFrame:
    """Each query's ``k`` rows with the highest inner products: (query_id, rank, id, score)."""

    def cells(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_col).cast("long").alias("id"), quantised(vector, scale).alias("cells"))
        return df.where("id is not null and cells is not null")

    # Written before tiles are formed, as tiles go to Python a few at a time, but rows by blocks.
    with batches_of(rows.sparkSession, ROWS):
        row_blocks = _blocks(cells(rows), ROWS).withColumn("shard", F.monotonically_increasing_id())
        row_blocks = stored(row_blocks, "row-blocks")
        query_blocks = stored(_blocks(cells(queries), QUERIES), "query-blocks").select(
            "width", F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix")
        )
    # Queries are few beside the rows, so a copy for each lane costs little.
    lanes = F.explode(F.sequence(F.lit(0), F.lit(LANES - 1)))
    row_blocks = row_blocks.withColumn("lane", F.pmod(F.xxhash64("shard"), F.lit(LANES)).cast("int"))
    # Merged, as Spark would judge the queries' size before they are copied, and broadcast them.
    tiles = row_blocks.join(query_blocks.withColumn("lane", lanes).hint("merge"), ["width", "lane"])
    tiles = tiles.select("query_ids", "query_matrix", "ids", "matrix", "shard")
    with batches_of(rows.sparkSession, 4):  # a tile takes a few MB
        best = stored(
            tiles.mapInArrow(
                _multiply(k), "query_id bigint, id bigint, score bigint, shard bigint"
            ),
            "best-of-tiles",
        )
    order = [F.desc("score"), F.asc("id")]
    merge = Window.partitionBy("query_id", "part").orderBy(*order)
    best = best.withColumn("part", F.pmod(F.xxhash64("shard"), F.lit(FAN_IN)))
    best = best.withColumn("place", F.row_number().over(merge)).where(F.col("place") <= k)
    last = Window.partitionBy("query_id").orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(last)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "id", "score")
