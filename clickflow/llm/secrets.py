"""Secrets in texts: known forms by pattern, others by two character models.

A Markov model of random strings and one of ordinary words and identifiers give the
probability of each character after the one before. Where the random model makes a string
much likelier, the string is reported as ``random``. Both models are trained from labelled
samples. Everything runs on built-in functions.

Defined cases: a null text is the empty text; repeated rows get equal results; without
samples no string counts as random; an empty table gives an empty table; other columns
pass through.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.common import text_or_empty
from clickflow.llm.spans import matches, no_spans, spans_of

#: Kind, pattern and least length, in the order in which spans at one place are listed.
_ASSIGN = (
    r"(?:(?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
    r"([A-Za-z0-9+/_.=-]+)"
)
_VALUE = r"^.*?[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)$"
KNOWN = {
    "assign": (_ASSIGN, lambda m: F.char_length(F.regexp_extract(m, _VALUE, 1)) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: F.char_length(m) >= 16),
    "hex": (r"[0-9a-f]{32,}", lambda m: F.lit(True)),
}
#: Strings that the models judge. From 12 characters on, no ordinary word that the models
#: weren't trained on passes for random; of shorter ones, some in capitals do.
CANDIDATE = r"[A-Za-z0-9+/_=-]{12,}"
#: Mean log-likelihood ratio per character, in bits, from which a string counts as random.
LEAST_RATIO = 1.0

_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"


def character_ratios(samples: DataFrame) -> list[float]:
    """log2 P(next | character) under the random model less that under the ordinary one.

    ``samples`` holds ``value`` and a boolean ``random``. The result has an entry for each
    pair of characters.
    """
    size = len(_ALPHABET)
    pairs = samples.where(F.char_length("value") > 1).select(
        "random",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.char_length("value") - 1),
                lambda i: F.substring("value", i, F.lit(2)),
            )
        ).alias("pair"),
    )
    counts = pairs.groupBy("random", "pair").count().where(F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$"))
    index = {c: i for i, c in enumerate(_ALPHABET)}
    seen = {True: [[0.0] * size for _ in index], False: [[0.0] * size for _ in index]}
    rows = counts.collect()  # at most two per pair of characters
    for row in rows:
        first, second = row["pair"]
        seen[row["random"]][index[first]][index[second]] = float(row["count"])
    if {row["random"] for row in rows} != {True, False}:
        return [0.0] * size * size
    random, ordinary = (_next_probabilities(seen[kind]) for kind in (True, False))
    return [math.log2(r / o) for r, o in zip(random, ordinary, strict=True)]


def _next_probabilities(counts: list[list[float]], weight: float = 5.0) -> list[float]:
    """P(next | character); rare characters lean on how common the next one is overall."""
    overall = [sum(column) + 0.5 for column in zip(*counts, strict=True)]
    share = [n / sum(overall) for n in overall]
    return [
        (n + weight * share[i]) / (sum(row) + weight) for row in counts for i, n in enumerate(row)
    ]


def mean_ratio(value: Column, ratios: Column) -> Column:
    """Mean log-likelihood ratio of a string's characters, given the one before each."""
    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(_ALPHABET), c) - 1)
    steps = F.zip_with(
        F.slice(places, F.lit(1), F.size(places) - 1),
        F.slice(places, F.lit(2), F.size(places) - 1),
        lambda a, b: F.element_at(ratios, a * len(_ALPHABET) + b + 1),
    )
    return F.aggregate(steps, F.lit(0.0), lambda total, x: total + x) / F.size(steps)


def find_secrets(
    docs: DataFrame, ratios: list[float], text_col: str = "text", out: str = "secrets"
) -> DataFrame:
    """``docs`` with an array of spans as the last column.

    Kinds are those of ``KNOWN``, then ``random`` for strings that overlap none of them.
    """
    text = text_or_empty(text_col)
    kept = F.struct(*[name for name in docs.columns if name != out])
    found = docs.select(
        kept.alias("row"),
        text.alias("text"),
        *[matches(text, pattern).alias(kind) for kind, (pattern, _) in KNOWN.items()],
        matches(text, CANDIDATE).alias("candidate"),
    )
    # One constant: a string that Spark splits once, when it plans the query.
    table = F.split(F.lit(" ".join(f"{x:.4f}" for x in ratios)), " ").cast("array<double>")
    spans = found.select(
        "row",
        F.concat(
            *[
                _where_any(kind, spans_of(F.col("text"), F.col(kind), pattern, kind, rank, keep))
                for rank, (kind, (pattern, keep)) in enumerate(KNOWN.items())
            ]
        ).alias("known"),
        _where_any(
            "candidate",
            spans_of(
                F.col("text"),
                F.col("candidate"),
                CANDIDATE,
                "random",
                len(KNOWN),
                lambda m: mean_ratio(m, table) >= LEAST_RATIO,
            ),
        ).alias("random"),
    )
    apart = F.filter(
        "random",
        lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])),
    )
    return spans.select("row.*", F.array_sort(F.concat("known", apart)).alias(out))


def _where_any(found: str, spans: Column) -> Column:
    return F.when(F.size(found) > 0, spans).otherwise(no_spans())


def sample_strings(docs: DataFrame, text_col: str = "text", rows: int = 2000) -> DataFrame:
    """Labelled samples for ``character_ratios`` from up to ``rows`` different texts.

    The texts' words and numbers of 8 to 19 characters are ordinary; digests of the texts, in hex and
    in base64, are random. Texts are chosen by a hash: each task passes on those below a limit
    that about twice as many meet as are needed.
    """
    text = text_or_empty(text_col)
    limit = 2**63 * min(1.0, 2 * rows / max(1, docs.count())) - 1
    texts = docs.select(text.alias("text"), F.xxhash64(text).alias("hash"))
    low = texts.where(F.col("hash").bitwiseAND(F.lit(2**63 - 1)) <= F.lit(int(min(limit, 2**63 - 1))))
    chosen = low.dropDuplicates(["hash"]).orderBy("hash").limit(rows)
    words = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9+/_=-])([A-Za-z0-9_-]{8,19})(?![A-Za-z0-9+/_=-])"), 1)
    digest = F.sha2(F.col("text").cast("binary"), 256)
    ordinary = chosen.select(F.explode(words).alias("value"), F.lit(False).alias("random"))
    random = chosen.select(
        F.explode(F.array(digest, F.base64(F.unhex(digest)))).alias("value"), F.lit(True).alias("random")
    )
    return ordinary.union(random)
