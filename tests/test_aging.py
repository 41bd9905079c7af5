import os
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from enrichloop.config import EnrichConfig
from enrichloop.plans.common import seed
from enrichloop.session import shared_dir
from enrichloop.sources.tables import read_table
from enrichloop.streaming.aging import AgingEnrichment, enrich_stream_expiry
from enrichloop.streaming.answers import settled
from tests.test_answers import replay

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
SHORT = EnrichConfig(cache_ttl=timedelta(seconds=25), pending_max_wait=timedelta(seconds=8), allowed_lateness=timedelta(seconds=5))


def at(n):
    return START + timedelta(seconds=n)


def key_tables(spark):
    folder = f"{shared_dir(spark)}/enrichloop/keys"
    return set(os.listdir(folder)) if os.path.exists(folder) else set()


def test_batches_of_late_records_equal_a_replay_and_leave_little_state(spark, tmp_path):
    """Made-up streams: records come up to five seconds late, in six batches, one of which runs twice."""
    pick = random.Random(8)
    events = [(s, pick.randint(0, 120), pick.choice("abcdef")) for s in range(150)]
    responses = [(s, pick.randint(0, 120), pick.choice("abcdefg"), pick.choice([None, float(s), float(s)])) for s in range(70)]
    seeds = [("a", -5, -1.0), ("b", -22, -2.0)]
    rows = [(t, (s, at(t), k, "x", None, None, True)) for s, t, k in events]
    rows += [(t, (s, at(t), k, None, p, p, False)) for s, t, k, p in responses]
    rows = [row for _, row in sorted((t + pick.uniform(0, 5), row) for t, row in rows)]
    schema = "seq long, ts timestamp, address string, eventtype string, lat double, lng double, is_event boolean"
    start = spark.createDataFrame([(k, p, p, at(t)) for k, t, p in seeds], "key string, lat double, lng double, ts timestamp")
    before = key_tables(spark)

    stream = AgingEnrichment(spark, str(tmp_path), start, SHORT)
    size = len(rows) // 6 + 1
    for batch in range(6):
        part = spark.createDataFrame(rows[batch * size:(batch + 1) * size], schema)
        for _ in range(2 if batch == 3 else 1):
            stream.process(part, batch)

    found = stream.outcomes().collect()
    assert len(found) == len(events)
    assert {r.seq: (r.outcome, r.lat) for r in found} == replay(events, responses, seeds, 25, 8)
    horizon = min(max(t for _, t, _ in events), max(t for _, t, _, _ in responses)) - 5
    assert all(r.ts.timestamp() + 25 > at(horizon).timestamp() for r in stream.state("cache", 5).collect())
    assert all(r.ts.timestamp() + 8 > at(horizon).timestamp() for r in stream.state("open", 5).collect())
    assert all(r.ts.timestamp() >= at(horizon).timestamp() for r in stream.state("responses", 5).collect())
    assert key_tables(spark) == before


def test_records_later_than_allowed_are_settled_once(spark, tmp_path):
    schema = "seq long, ts timestamp, address string, eventtype string, lat double, lng double, is_event boolean"
    none = spark.createDataFrame([], "key string, lat double, lng double, ts timestamp")
    stream = AgingEnrichment(spark, str(tmp_path), none, SHORT)
    stream.process(spark.createDataFrame([(1, at(100), "a", "x", None, None, True), (1, at(100), "a", None, 1.0, 1.0, False)], schema), 0)
    stream.process(spark.createDataFrame([(2, at(3), "a", "x", None, None, True), (3, at(4), None, "x", None, None, True)], schema), 1)
    stream.process(spark.createDataFrame([], schema), 2)
    assert sorted((r.seq, r.outcome) for r in stream.outcomes().collect()) == [(1, "released"), (2, "expired"), (3, "quarantined")]


def test_whole_tables_and_a_restart(spark, odd_dir, tmp_path):
    """The stream gives what all landed records give at once, and a second start adds nothing."""
    events, responses = read_table(spark, odd_dir, "geo_events"), read_table(spark, odd_dir, "geo_responses")
    cfg = EnrichConfig()
    columns = ["seq", "address", "eventtype", "lat", "lng", "outcome"]
    rows = settled(events, responses, seed(spark, odd_dir), cfg.cache_ttl_us, cfg.pending_max_wait_us).select(columns)
    expected = sorted(rows.collect(), key=lambda r: r.seq)
    for _ in range(2):
        assert sorted(enrich_stream_expiry(spark, odd_dir, root=str(tmp_path)).collect(), key=lambda r: r.seq) == expected
    assert len(expected) == events.agg(F.countDistinct("seq")).first()[0]
