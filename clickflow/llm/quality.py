"""Text quality by a factorisation machine.

Features are hashed words, statistics of a text's structure and any numeric metadata
columns. A low-rank factor per feature models how each pair of them interacts; the sum over
all pairs costs no more than one pass over the features, since
``sum_{i<j} <v_i, v_j> x_i x_j = (|sum_i x_i v_i|^2 - sum_i x_i^2 |v_i|^2) / 2``.

Defined cases: null and empty texts and null metadata are scored like others, from the
features they have; rows without a label don't train; without any labelled row every score
is 0.5; an empty table gives an empty table; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.common import map_texts, text_or_empty
from clickflow.llm.rolling import RollingHash, text_buffer

WORDS = 1 << 14  # slots for hashed words
FACTORS = 4
#: Labelled rows that train the model, chosen by a hash of their ids.
TRAINING_ROWS = 6000
#: Score from which a document counts as good.
GOOD = 0.7

#: Groups of bytes whose shares describe a text's structure.
_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:", b"!?", b"|/\\<>{}[]()_=", b"#$%&*+@^~"]
_STATISTICS = len(_GROUPS) + 6


def _group_of_byte() -> np.ndarray:
    groups = np.full(256, len(_GROUPS), np.int64)
    for number, members in enumerate(_GROUPS):
        groups[list(members)] = number
    return groups


_GROUP_OF_BYTE = _group_of_byte()
_WHITE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


def features_of(data: np.ndarray, metadata: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one text's bytes."""
    white = _WHITE[data]
    inside = np.diff(np.concatenate([[True], white, [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(inside == -1), np.flatnonzero(inside == 1)
    hashes = RollingHash(data).spans(starts, ends)
    slots, counts = np.unique(hashes % np.uint64(WORDS), return_counts=True)
    words = max(1, len(starts))
    shares = np.bincount(_GROUP_OF_BYTE[data], minlength=len(_GROUPS) + 1)[:-1] / max(1, len(data))
    statistics = [
        1.0,
        np.log1p(len(data)) / 20,
        (len(starts) - len(np.unique(hashes))) / words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / words,
        min(1.0, len(data) / words / 20),
        (counts.max(initial=1) - 1) / words,
    ]
    extra = [*(shares ** 0.5).tolist(), *statistics, *(np.log1p(np.abs(metadata)) / 20)]
    numbers = np.concatenate([slots.astype(np.int64), WORDS + np.arange(len(extra))])
    return numbers, np.concatenate([np.sqrt(counts / words) * 0.3, extra])


class FactorisationMachine:
    """Binary classifier; rows come as (feature numbers, values, offset of each row)."""

    def __init__(self, size: int, factors: int = FACTORS, seed: int = 7):
        self.bias = 0.0
        self.weights = np.zeros(size)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (size, factors))

    def _sums(self, numbers, values, starts):
        weighted = self.factors[numbers] * values[:, None]
        sums = np.add.reduceat(weighted, starts)
        squares = np.add.reduceat((weighted**2).sum(1), starts)
        linear = np.add.reduceat(self.weights[numbers] * values, starts)
        return weighted, sums, self.bias + linear + ((sums**2).sum(1) - squares) / 2

    def scores(self, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        margin = np.clip(self._sums(numbers, values, starts)[2], -30, 30)
        return 1 / (1 + np.exp(-margin))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.1, decay: float = 1e-5) -> None:
        """Adaptive gradient steps over shuffled batches; both labels weigh the same."""
        random = np.random.default_rng(11)
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        weight = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share))
        seen_weights, seen_factors, seen_bias = np.full(len(self.weights), 1e-6), np.full(self.factors.shape, 1e-6), 1e-6
        for _ in range(epochs):
            order = random.permutation(len(rows))
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                numbers = np.concatenate([rows[i][0] for i in chosen])
                values = np.concatenate([rows[i][1] for i in chosen])
                sizes = np.array([len(rows[i][0]) for i in chosen])
                starts = np.cumsum(sizes) - sizes
                weighted, sums, margin = self._sums(numbers, values, starts)
                wrong = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) * weight[chosen] / len(chosen)
                each = np.repeat(wrong, sizes) * values
                used, place = np.unique(numbers, return_inverse=True)
                step = np.bincount(place, each) + decay * self.weights[used]
                seen_weights[used] += step**2
                self.weights[used] -= rate * step / np.sqrt(seen_weights[used])
                pair = each[:, None] * (np.repeat(sums, sizes, axis=0) - weighted)
                step = np.stack([np.bincount(place, column) for column in pair.T], 1) + decay * self.factors[used]
                seen_factors[used] += step**2
                self.factors[used] -= rate * 0.3 * step / np.sqrt(seen_factors[used])
                seen_bias += wrong.sum() ** 2
                self.bias -= rate * wrong.sum() / seen_bias**0.5


def _rows(docs: DataFrame, text_col: str, metadata: tuple[str, ...], *others) -> DataFrame:
    numbers = F.array(*[F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in metadata])
    return docs.select(*others, text_or_empty(text_col).alias("text"), numbers.cast("array<double>").alias("metadata"))


def _features(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, starts = text_buffer(batch.column(1))
    for i, metadata in enumerate(batch.column(2).to_pylist()):
        yield features_of(data[starts[i] : starts[i + 1]], metadata)


def train_quality(docs: DataFrame, label: str, text_col: str = "text", metadata: tuple[str, ...] = ()) -> FactorisationMachine:
    """A model of the 0/1 column ``label``, from its labelled rows.

    The caller bounds how many rows are labelled; their features go to the Spark driver.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_features(batch))
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array([n.astype("<i4").tobytes() for n, _ in found], pa.binary()),
                    pa.array([v.astype("<f4").tobytes() for _, v in found], pa.binary()),
                ],
                names=["label", "numbers", "values"],
            )

    labelled = docs.where(F.col(label).isNotNull())
    rows = _rows(labelled, text_col, metadata, F.col(label).cast("double").alias("label"))
    found = map_texts(rows, extract, "label double, numbers binary, values binary").collect()
    model = FactorisationMachine(WORDS + _STATISTICS + len(metadata))
    if found:
        found.sort(key=lambda row: (row["label"], bytes(row["values"]), bytes(row["numbers"])))
        model.fit(
            [
                (np.frombuffer(row["numbers"], "<i4"), np.frombuffer(row["values"], "<f4").astype(float))
                for row in found
            ],
            np.array([row["label"] for row in found]),
        )
    else:
        model.factors[:] = 0
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine, text_col: str = "text", metadata: tuple[str, ...] = (), out: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 as the last column."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [
                shared.value.scores(numbers, values, np.zeros(1, np.int64))[0]
                for numbers, values in _features(batch)
            ]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=["row", "score"])

    kept = F.struct(*[name for name in docs.columns if name != out])
    rows = _rows(docs, text_col, metadata, kept.alias("row"))
    result = map_texts(rows, score, f"row {rows.schema['row'].dataType.simpleString()}, score double")
    return result.select("row.*", F.col("score").alias(out))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, id_col: str = "doc_id", rows: int = TRAINING_ROWS) -> DataFrame:
    """The documents of up to ``rows`` labels, chosen by a hash of their ids."""
    chosen = labels.where(F.col(label).isNotNull()).select(F.col(id_col).alias("labelled"), F.col(label).alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("labelled"), "_label").limit(rows)
    # The sample only trains, so it can do without columns that have these names already.
    others = docs.drop("labelled", "_label")
    return others.join(F.broadcast(chosen), F.col(id_col) == F.col("labelled"))


def score_documents(docs: DataFrame, labels: DataFrame, label: str, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with a ``score``, by a model of up to ``TRAINING_ROWS`` of the ``labels``."""
    metadata = ("n_chars",) if "n_chars" in docs.columns else ()
    sample = labelled_sample(docs, labels, label, id_col)
    model = train_quality(sample, "_label", metadata=metadata)
    return score_quality(docs, model, metadata=metadata)
