"""Addresses that terms reveal, and the access log without clients' addresses."""

import os
import re
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from clickflow.functions import day_key
from clickflow.operators import access_log as al
from clickflow.operators.contacts import revealing_terms
from clickflow.plans import jobs, text
from clickflow.streaming import anonymous
from clickflow.streaming.batches import run_to_end

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
PHONE = re.compile(r"(?<![0-9A-Za-z+])[+0](?:[ ()./-]{0,2}[0-9]){8,14}(?![0-9A-Za-z]|:[0-9])")


def revealed(texts):
    """Plain version: (term, address, shared_texts, term_texts)."""
    texts = {t for t in texts if t is not None}
    linked, holding, mentioned = defaultdict(set), defaultdict(set), Counter()
    for t in texts:
        places, rest = [], t
        for m in EMAIL.finditer(t):
            places.append((m.start(), m[0].lower()))
            rest = rest[: m.start()] + "\n" * len(m[0]) + rest[m.end() :]
        for m in PHONE.finditer(rest):
            places.append((m.start(), re.sub("[^+0-9]", "", m[0])))
            rest = rest[: m.start()] + "\n" * len(m[0]) + rest[m.end() :]
        terms = [(m.start(), m[0].lower()) for m in regex.finditer(r"[\p{L}\p{M}]+", rest)]
        for _, term in terms:
            holding[term].add(t)
        mentioned.update({address for _, address in places})
        for at, address in places:
            nth = sum(place < at for place, _ in terms)
            for _, term in terms[max(0, nth - 5) : nth + 5]:
                linked[term, address].add(t)
    return {
        (term, address, len(both), len(holding[term]))
        for (term, address), both in linked.items()
        if len(both) >= 3 and 2 * len(both) >= len(holding[term]) and 10 * mentioned[address] <= len(texts)
    }


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_revealing_terms(spark, data_root, name):
    folder = f"{data_root}/{name}"
    texts = spark.read.parquet(f"{folder}/contact_texts.parquet")
    expected = revealed([r.text for r in texts.collect()])
    assert {tuple(r) for r in text.revealing_terms(spark, folder).collect()} == expected and expected
    assert {tuple(r) for r in revealing_terms(texts.union(texts)).collect()} == expected


def test_anonymous_log_follows_its_laws(spark, sf):
    rows = al.parse_access_log(spark.read.parquet(f"{sf}/access_messages.parquet"))
    found = jobs.anonymous_access_log(spark, sf)
    same = ["ts", "course_id", "status_code"]
    assert found.columns == ["client", *same, "host"]
    assert found.select(same).exceptAll(rows.select(same)).count() == 0 and found.count() == rows.count()
    names = lambda df, name: df.groupBy(day_key(F.col("ts")).alias("day"), name).count()
    sizes = lambda df: Counter((r["day"], r["count"]) for r in df.collect())
    assert sizes(names(found, "client")) == sizes(names(rows, "ip"))
    assert names(found, "client").groupBy("client").count().where("count > 1").count() == 0
    assert found.where("client is null or client = '' or host like '%@%' or host = ''").count() == 0


def test_names_stay_when_a_batch_is_replayed(spark, sf, tmp_dir):
    messages = spark.readStream.schema(spark.read.parquet(f"{sf}/access_messages.parquet").schema).parquet(f"{sf}/access_message[s].parquet")

    def run():
        run_to_end(anonymous.start_anonymous_log(messages, f"{tmp_dir}/log", f"{tmp_dir}/secrets", trigger={"availableNow": True}))
        return Counter(anonymous.published_rows(spark, f"{tmp_dir}/log").collect())

    first = run()
    for name in os.listdir(f"{tmp_dir}/log/checkpoint/commits"):
        os.remove(f"{tmp_dir}/log/checkpoint/commits/{name}")
    assert run() == first
