import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from enrichloop.streaming import answers
from tests.oracle import check


def replay(events, responses, seed, ttl, wait):
    """What becomes of every event, one record after the other; times are numbers."""
    log = sorted({(t, 0, s, k, None) for s, t, k in events} | {(t, 1, s, k, p) for s, t, k, p in responses})
    entries, parked, result = {k: (t, p) for k, t, p in seed}, defaultdict(list), {}
    for t, is_response, seq, key, place in log:
        if not is_response:
            filled, at = entries.get(key, (None, None))
            if filled is not None and filled <= t < filled + ttl:
                result[seq] = ("hit", at)
            else:
                parked[key].append((seq, t))
        elif place is not None:
            open_events = [s for s, asked in parked[key] if t < asked + wait]
            for s in open_events:
                result[s] = ("released", place)
            if open_events:
                entries[key] = (t, place)
            parked[key] = [(s, asked) for s, asked in parked[key] if s not in open_events]
    now = max(t for _, t, _ in events)
    for s, asked in (e for waiting in parked.values() for e in waiting):
        result[s] = ("expired" if asked + wait <= now else "parked", None)
    return result


def test_outcomes_equal_a_replay_record_by_record(spark):
    """Made-up streams with many ties, repeated answers, answers without a place and late refills."""
    pick = random.Random(5)
    events = [(s, pick.randint(0, 120), pick.choice("abcdef")) for s in range(150)]
    responses = [(s, pick.randint(0, 130), pick.choice("abcdefg"), pick.choice([None, float(s), float(s)])) for s in range(60)]
    seed = [("a", -5, -1.0), ("b", -30, -2.0)]
    at = lambda n: datetime(2026, 3, 1, tzinfo=timezone.utc) + timedelta(seconds=n)
    ev = spark.createDataFrame([(s, at(t), k, "x") for s, t, k in events * 2], "seq long, ts timestamp, address string, eventtype string")
    re = spark.createDataFrame([(s, at(t), k, p, p) for s, t, k, p in responses * 2], "seq long, ts timestamp, key string, lat double, lng double")
    se = spark.createDataFrame([(k, p, p, at(t)) for k, t, p in seed], "key string, lat double, lng double, ts timestamp")
    found = answers.settled(ev, re, se, ttl_us=25_000_000, wait_us=8_000_000).collect()
    assert len(found) == len(events)
    assert {r.seq: (r.outcome, r.lat) for r in found} == replay(events, responses, seed, 25, 8)


def test_whole_tables(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        check(answers.enrich_stream_responses(spark, folder), folder, answers.ENRICH_STREAM_RESPONSES_SQL)
