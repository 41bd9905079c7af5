"""Property tests of the replay routing against a plain Python model."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from enrichloop.operators.lookup import ReplyTableResolver
from enrichloop.operators.routing import key_facts, route_events
from enrichloop.schemas import GEOCODER_REPLIES

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
# Made-up keys, including spellings that differ only in case and padding.
KEYS = ["A", "a", " A", "B", "C"]
STATUSES = ["ok", "ok_empty", "no_match", "rate_limited", None]

events_strategy = st.lists(
    st.tuples(st.sampled_from(KEYS), st.integers(0, 4 * 24 * 60), st.sampled_from(["fire", "storm"])),
    min_size=1,
    max_size=25,
)


def model(events, seeded, replies):
    """The replay rules, event by event: seed hit, unresolved, resolved within a day, else hit."""
    first = {}
    for key, minute, _ in events:
        first[key] = min(first.get(key, minute), minute)
    routes = {}
    for seq, (key, minute, _) in enumerate(events):
        if key in seeded:
            routes[seq] = "hit"
        elif replies.get(key) != "ok":
            routes[seq] = "unresolved"
        elif minute < first[key] + 24 * 60:
            routes[seq] = "resolved"
        else:
            routes[seq] = "hit"
    return routes


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    events=events_strategy,
    seeded=st.sets(st.sampled_from(KEYS), max_size=2),
    statuses=st.lists(st.sampled_from(STATUSES), min_size=len(KEYS), max_size=len(KEYS)),
    copies=st.integers(0, 3),
)
def test_routes_match_model(spark, events, seeded, statuses, copies):
    replies = dict(zip(KEYS, statuses))
    rows = [(seq, T0 + timedelta(minutes=m), T0 + timedelta(minutes=m), k, p) for seq, (k, m, p) in enumerate(events)]
    rows += rows[:copies]  # redelivered copies of the first events
    evs = spark.createDataFrame(rows, "seq long, ts timestamp, ingest_ts timestamp, address string, eventtype string")
    seed = spark.createDataFrame(
        [(k, 1.0, 2.0, T0 - timedelta(days=1)) for k in seeded], "key string, lat double, lng double, ts timestamp"
    )
    reply_rows = []
    for key, status in replies.items():
        if status is None:
            continue
        found = [{"label": key, "kind": "x", "geometry": {"location": {"lat": 3.0, "lng": 4.0}}}]
        if status == "ok":
            reply_rows.append((key + ",Germany", "ok", found, T0))
        elif status == "ok_empty":
            reply_rows.append((key + ",Germany", "ok", [], T0))
        else:
            reply_rows.append((key + ",Germany", status, None, T0))
    replies_df = spark.createDataFrame(reply_rows, GEOCODER_REPLIES)
    deduped = evs.select("seq", "ts", "address", "eventtype").distinct()
    facts = key_facts(evs.select("seq", "ts", "address", "eventtype"), seed, ReplyTableResolver(replies_df))
    got = {r.seq: r.route for r in route_events(deduped, facts).collect()}
    assert got == model(events, seeded, {k: ("ok" if s == "ok" else s) for k, s in replies.items()})
    looked = facts.where("not seeded").groupBy("address").count().where("count > 1").count()
    assert looked == 0
