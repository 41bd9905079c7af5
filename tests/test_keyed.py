from enrichloop.session import run_dir
from enrichloop.streaming import held, keyed
from tests.made_up import EVENT, RESPONSE, made_up, many_keys, seeds, state_rows


def one_by_one(batches):
    """The rules of the one-slot stream, record by record."""
    cache, parked, out = {}, {}, []
    for events, responses in batches:
        rows = [(t, 1, seq, key, payload, None, None) for seq, t, _, key, payload in events]
        rows += [(t, 0, seq, key, None, lat, lng) for seq, t, key, _, lat, lng in responses]
        for _, is_event, seq, key, payload, lat, lng in sorted(rows, key=lambda r: r[:3]):
            if is_event and key == "K0":
                out.append(("hit", seq, key, payload, 1.0, 2.0))
            elif is_event and key in cache:
                out.append(("hit", seq, key, payload, *cache[key]))
            elif is_event:
                parked[key] = (seq, key, payload)
                out.append(("request", seq, key, None, None, None))
            elif lat is not None and key in parked:
                cache[key] = (lat, lng)
                out.append(("released", *parked[key], lat, lng))
    return sorted(out, key=str)


def test_one_slot_stream_equals_its_rules(spark, monkeypatch):
    monkeypatch.setattr(held, "FOLD_EVERY", 2)
    batches = made_up(spark)
    loop = keyed.KeyedLatest(spark, run_dir(spark, "test_keyed"), seeds(spark))
    for b, (events, responses) in enumerate(batches):
        rows = loop.both(spark.createDataFrame(events, EVENT), spark.createDataFrame(responses, RESPONSE))
        for _ in range(1 + (b == 2)):  # one batch runs twice
            loop.process(rows, b)
    got = [(r.kind, r.seq, r.address, r.eventtype, r.lat, r.lng) for r in loop.output().collect()]
    assert sorted(got, key=str) == one_by_one(batches)


def test_no_call_per_key(spark):
    root = run_dir(spark, "test_keyed")
    assert state_rows(keyed.KeyedLatest(spark, root, seeds(spark)).start(*many_keys(spark, root))) < 200
