from pyspark.sql import functions as F

from enrichloop.session import run_dir
from enrichloop.streaming import held
from enrichloop.streaming.parking import start_parking
from enrichloop.streaming.seen import first_deliveries
from tests.made_up import many_keys, seeds


def test_each_number_passes_once(spark, monkeypatch):
    monkeypatch.setattr(held, "FOLD_EVERY", 2)
    passed = []
    process = first_deliveries(lambda rows, b: passed.append(sorted(r.n or -1 for r in rows.collect())), spark, run_dir(spark, "test_seen"), F.col("n"))
    batches = [[1, 8, 8, 32768, None, None], [8, 9, 32769], [1, 2, 9, 1 << 40], [1 << 40, 3, 32768, 32769, None]]
    for b, numbers in enumerate(batches):
        for _ in range(1 + (b == 1)):
            process(spark.createDataFrame([(n,) for n in numbers], "n long"), b)
    assert passed == [[-1, -1, 1, 8, 32768], [9, 32769], [9, 32769], [2, 1 << 40], [-1, 3]]


def test_events_need_no_keyed_state(spark):
    root = run_dir(spark, "test_seen")
    query = start_parking(*many_keys(spark, root), seeds(spark), root)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
