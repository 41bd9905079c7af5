from collections import defaultdict
from datetime import timedelta

import pytest

from enrichloop.plans import expiry
from enrichloop.plans.replay import ROUTED_SQL
from tests.oracle import check, duck

DAY = timedelta(days=1)


def _inputs(folder):
    ev = duck(folder, ROUTED_SQL + "SELECT seq, ts, address, eventtype FROM events")
    seed = duck(folder, ROUTED_SQL + "SELECT key, lat, lng, ts FROM seed")
    rep = duck(folder, ROUTED_SQL + "SELECT query, outcome, lat, lng FROM replies")
    seeds = {r.key: r for r in seed.itertuples()}
    replies = {r.query: r for r in rep.itertuples()}
    by_key = defaultdict(list)
    for r in ev.sort_values(["ts", "seq"]).itertuples():
        by_key[r.address].append(r)
    return by_key, seeds, replies


def simulate_requests(by_key, seeds, replies):
    """Event-by-event model of the lossless mode's requests."""
    out = set()
    for key, evs in by_key.items():
        if key in seeds:
            continue
        reply = replies.get(key + ",Germany")
        failing = reply is not None and reply.outcome == "error"
        last = None
        n = 0
        for e in evs:
            if last is None or (failing and e.ts >= last + DAY):
                n += 1
                last = e.ts
                out.add((key, e.ts.isoformat(), n))
    return out


def simulate_expiry(by_key, seeds, replies, ttl=timedelta(days=7), latency=DAY):
    """Event-by-event model of the replay with expiring cache entries."""
    rows = {}
    for key, evs in by_key.items():
        reply = replies.get(key + ",Germany")
        resolves = reply is not None and reply.outcome == "ok"
        entry = None
        if key in seeds:
            s = seeds[key]
            entry = (s.ts, s.lat, s.lng)
        pending = None
        gave_up = False
        for e in evs:
            if pending is not None and pending + latency <= e.ts:
                entry = (pending + latency, reply.lat, reply.lng)
                pending = None
            if entry is not None and entry[0] <= e.ts < entry[0] + ttl:
                rows[e.seq] = (entry[1], entry[2], "hit")
            elif pending is not None and e.ts < pending + latency:
                rows[e.seq] = (reply.lat, reply.lng, "resolved")
            elif gave_up:
                continue
            elif resolves:
                pending = e.ts
                rows[e.seq] = (reply.lat, reply.lng, "resolved")
            else:
                gave_up = True
    return rows


def _f(x):
    return None if x is None or x != x else round(float(x), 9)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_requests_all_mode_matches_event_model(spark, name):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    by_key, seeds, replies = _inputs(folder)
    want = simulate_requests(by_key, seeds, replies)
    got = {
        (r.address, r.request_ts.replace(tzinfo=None).isoformat(), r.attempt)
        for r in expiry.requests_all_mode(spark, folder).collect()
    }
    want = {(a, t[:26].replace("+00:00", ""), n) for a, t, n in want}
    assert got == want
    assert any(n > 1 for _, _, n in got)


def test_requests_all_mode_sql(spark, data_dir):
    check(expiry.requests_all_mode(spark, data_dir), data_dir, expiry.REQUESTS_ALL_MODE_SQL)


def test_chains_keep_the_gap(spark):
    from enrichloop.operators.chains import gap_chains

    minute = 60_000_000
    # One made-up key carries most of the times, over many minutes; others are small, repeated or null.
    hot = [t * 7_000_000 for t in range(3000)]
    rows = [("hot", t) for t in hot] + [("a", 5), ("a", 5), ("a", minute), ("a", 3 * minute + 5), ("b", 1), (None, 1), ("b", None)]
    want, following = [], 0
    for t in hot:
        if t >= following:
            want.append(("hot", t, len(want) + 1))
            following = t + 3 * minute
    df = spark.createDataFrame(rows, "key string, at_us long")
    got = sorted(map(tuple, gap_chains(df, 3 * minute).collect()))
    assert got == [("a", 5, 1), ("a", 3 * minute + 5, 2), ("b", 1, 1), *want]
    assert gap_chains(df.limit(0), minute).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_replay_expiry_matches_event_model(spark, name):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    by_key, seeds, replies = _inputs(folder)
    want = {k: (_f(a), _f(b), r) for k, (a, b, r) in simulate_expiry(by_key, seeds, replies).items()}
    got = {r.seq: (_f(r.lat), _f(r.lng), r.route) for r in expiry.enrich_replay_expiry(spark, folder).collect()}
    assert got == want
    assert sum(1 for v in got.values() if v[2] == "resolved") > 0
