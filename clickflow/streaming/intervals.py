"""Counts per interval of a stream, each handed on once, when its interval is over.

Rows of one interval can arrive in several micro-batches. Each micro-batch's counts wait in
a folder of their own until a later interval has begun; then all counts of the interval are
added up and handed on together. What a micro-batch needs to know of those before it is
stored as well, so a replayed one hands on the same rows, and a restart goes on in the
middle of an interval.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.streaming.batches import run_per_batch, run_to_end

_LONG_AGO = -(2**62)


class OpenIntervals:
    """Counts that wait below ``root`` for the end of their interval.

    Counts are tables of ``batch_start`` (the interval's start), any other keys and the
    column ``measure``, which is summed. ``emit(counts, number)`` gets them once their
    interval is over, with a number that is the same if a micro-batch is replayed. An
    interval is over ``delay`` seconds after a later one has begun, judged by the rows' own
    times; what arrives for it afterwards is handed on by itself.
    """

    def __init__(
        self, spark: SparkSession, root: str, measure: str, emit: Callable[[DataFrame, int], None], delay: int = 0
    ):
        self.spark, self.root, self.measure, self.emit = spark, root, measure, emit
        self.delay = delay * 1_000_000
        self._last: int | None = None
        # Since when intervals are open; micro-batches with counts of open ones: the first and last of these.
        self._open_since, self._waiting = _LONG_AGO, {}
        self._written, self._unneeded = set(), set()

    def _resume(self, batch_id: int) -> None:
        if self._last != batch_id:
            text = self.spark.read.text(f"{self.root}/progress/batch_id={batch_id}").first()[0]
            stored = json.loads(text)
            self._last, self._open_since = batch_id, stored["open_since"]
            self._waiting = {int(batch): bounds for batch, bounds in stored["waiting"].items()}

    def _save(self, batch_id: int) -> None:
        self._last = batch_id
        text = json.dumps({"open_since": self._open_since, "waiting": self._waiting})
        row = self.spark.createDataFrame([(text,)], "value string").coalesce(1)
        row.write.mode("overwrite").text(f"{self.root}/progress/batch_id={batch_id}")

    def _staged(self, batches: list[int], schema) -> DataFrame:
        paths = [f"{self.root}/counts/batch_id={batch}" for batch in batches]
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/counts").parquet(*paths)

    def _hand_on(self, staged: DataFrame, number: int) -> None:
        keys = [name for name in staged.columns if name not in (self.measure, "batch_id")]
        self.emit(staged.groupBy(*keys).agg(F.sum(self.measure).cast("bigint").alias(self.measure)), number)

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's counts, and hand on those of all intervals that are over now."""
        if batch_id:
            self._resume(batch_id - 1)
        self._remove_unneeded()
        counts.write.mode("overwrite").parquet(f"{self.root}/counts/batch_id={batch_id}")
        self._written.add(batch_id)
        start = F.unix_micros("batch_start")
        bounds = self._staged([batch_id], counts.schema).agg(F.min(start).alias("first"), F.max(start).alias("last")).first()
        if bounds["last"] is not None:
            before = self._open_since
            self._waiting[batch_id] = tuple(bounds)
            self._open_since = max(before, bounds["last"] - self.delay)
            if any(first < self._open_since for first, _ in self._waiting.values()):
                schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in counts.schema)}, batch_id bigint"
                staged = self._staged(sorted(self._waiting), schema)
                over = F.col("batch_start") < F.timestamp_micros(F.lit(self._open_since))
                new = (F.col("batch_id") == batch_id) | (start >= before)
                self._hand_on(staged.where(over & new), batch_id)
            left = {b: (max(first, self._open_since), last) for b, (first, last) in self._waiting.items() if last >= self._open_since}
            self._unneeded |= set(self._waiting) - set(left)
            self._waiting = left
        self._save(batch_id)
        self._schema = counts.schema

    def finish(self) -> None:
        """Hand on what still waits, as no more rows come."""
        if self._waiting:
            staged = self._staged(sorted(self._waiting), self._schema)
            self._hand_on(staged.where(F.unix_micros("batch_start") >= self._open_since), -self._last - 1)
            self._open_since, self._waiting = max(last for _, last in self._waiting.values()) + 1, {}
            self._save(self._last)

    def _remove_unneeded(self) -> None:
        """Delete counts that this run wrote and the last micro-batch, done by now, handed on."""
        for batch in self._unneeded & self._written:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/counts/batch_id={batch}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._unneeded = set()


def run_per_interval(
    stream: DataFrame,
    counts: Callable[[DataFrame], DataFrame],
    intervals: OpenIntervals,
    checkpoint: str,
    trigger: dict,
    complete: bool | None = None,
) -> StreamingQuery:
    """Start a query that gives ``intervals`` the ``counts`` of each micro-batch.

    With ``complete`` the input ends with what is there: this waits until all of it is read,
    and hands on the last intervals as well. That is the default for ``availableNow``; a job
    that is run again and again that way can leave the last interval open in between.
    """
    query = run_per_batch(stream, lambda batch, batch_id: intervals.add(counts(batch), batch_id), checkpoint, trigger)
    if complete or (complete is None and trigger.get("availableNow")):
        run_to_end(query)
        intervals.finish()
    return query
