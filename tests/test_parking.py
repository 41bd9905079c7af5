from enrichloop.session import run_dir
from enrichloop.streaming import held, parking
from tests.made_up import EVENT, RESPONSE, made_up, many_keys, seeds, state_rows


def test_no_call_per_key(spark):
    root = run_dir(spark, "test_parking")
    assert state_rows(parking.start_parking(*many_keys(spark, root), seeds(spark), root)) < 200


def test_held_state_is_independent_of_batches(spark, monkeypatch):
    monkeypatch.setattr(held, "FOLD_EVERY", 2)
    found = []
    batches = made_up(spark)
    together = [(sum((e for e, _ in batches), []), sum((r for _, r in batches), []))]
    for cut in (batches, together):
        root = run_dir(spark, "test_parking")
        stream = parking.Parking(spark, root, seeds(spark))
        for b, (events, responses) in enumerate(cut):
            rows = parking.both(spark.createDataFrame(events, EVENT), spark.createDataFrame(responses, RESPONSE))
            for _ in range(1 + (b == 2)):
                stream.process(rows, b)
        written = spark.read.schema(parking.RECORD).parquet(f"{root}/topics").where("topic <> 'requests'")
        asked = spark.read.schema(parking.RECORD).parquet(f"{root}/topics").where("topic = 'requests'")
        held_now = parking.held_state(spark, f"{root}/checkpoint")
        found.append([sorted(map(tuple, t.collect()), key=str) for t in (written.select("topic", "seq"), asked.select("address"), held_now)])
    assert found[0] == found[1]
