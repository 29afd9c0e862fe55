"""Agent events and message payloads against plain-Python decoding."""

from collections import Counter
from datetime import timezone

import pytest

from clickflow.plans import access, jobs, text

CONTROL = "".join(chr(c) for c in range(0x21))


def _tokens(line):
    if line != "" and line.rstrip(" ") == "":
        return []
    return line.rstrip(" ").split(" ")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def events(spark, sf):
    return spark.read.parquet(f"{sf}/agent_events.parquet").collect()


def test_decode_agent_bodies(spark, sf, events):
    got = sorted((r.event_id, r.text) for r in text.decode_agent_bodies(spark, sf).collect())
    exp = sorted((r.event_id, bytes(r.body).decode("utf-8", "replace").strip(CONTROL)) for r in events)
    assert got == exp


def test_agent_event_counts(spark, sf, events):
    exp = {}
    for r in events:
        key = (r.agent, r.landed_at.replace(minute=0, second=0, microsecond=0))
        e = exp.setdefault(key, [0, set(), 0])
        e[0] += 1
        e[1].add(r.event_id)
        e[2] += bytes(r.body).decode("utf-8", "replace").strip(CONTROL) == ""
    got = {(r.agent, r.hour_start): [r.events, r.distinct_events, r.empty_bodies] for r in text.agent_event_counts(spark, sf).collect()}
    assert got == {k: [v[0], len(v[1]), v[2]] for k, v in exp.items()}


def _batch(ts):
    epoch = int(ts.replace(tzinfo=timezone.utc).timestamp()) if ts.tzinfo is None else int(ts.timestamp())
    return epoch - epoch % 5


def test_agent_word_count_job(spark, sf, events):
    exp = Counter()
    for r in events:
        for tok in _tokens(bytes(r.body).decode("utf-8", "replace").strip(CONTROL)):
            exp[(_batch(r.landed_at), tok)] += 1
    got = {(_batch(r.batch_start), r.word): r["count"] for r in jobs.agent_word_count_job(spark, sf).collect()}
    assert got == dict(exp)


def test_payload_queries(spark, sf):
    msgs = spark.read.parquet(f"{sf}/access_messages.parquet").collect()
    decoded = sorted((m.topic, m.partition, m.offset, None if m.value is None else bytes(m.value).decode("utf-8", "replace")) for m in msgs)
    assert sorted(tuple(r) for r in access.kafka_message_values(spark, sf).collect()) == decoded

    def invalid(b):
        try:
            b.decode("utf-8")
            return False
        except UnicodeDecodeError:
            return True

    bad = sorted((m.topic, m.partition, m.offset, bytes(m.value).decode("utf-8", "replace"))
                 for m in msgs if m.value is not None and invalid(bytes(m.value)))
    assert sorted(tuple(r) for r in access.undecodable_messages(spark, sf).collect()) == bad

    words = Counter()
    for m in msgs:
        if m.value is not None:
            for tok in _tokens(bytes(m.value).decode("utf-8", "replace")):
                words[(_batch(m.timestamp), tok)] += 1
    got = {(_batch(r.batch_start), r.word): r["count"] for r in jobs.kafka_word_count_job(spark, sf).collect()}
    assert got == dict(words)
