import pytest
from pyspark.sql import functions as F

from enrichloop.plans.common import resolver, seed
from enrichloop.session import run_dir
from enrichloop.sources.tables import read_table
from enrichloop.streaming import exchange
from enrichloop.streaming.sources import event_stream, write_log_segments
from tests.oracle import check


def test_whole_tables(spark, data_dir):
    check(exchange.enrich_stream_with_worker(spark, data_dir), data_dir, exchange.ENRICH_STREAM_WITH_WORKER_SQL)


def test_turns_batches_and_stops_change_nothing(spark, odd_dir):
    """The worker fails inside its first batch and starts again; both begin while events still arrive."""
    root = run_dir(spark, "test_exchange")
    events = read_table(spark, odd_dir, "geo_events")
    middle = events.agg(F.median("seq")).first()[0]
    log = write_log_segments(events.where(F.col("seq") < middle), f"{root}/log", "seq", 2)
    calls = []

    class Failing:
        """Stops the worker once, after it took in its first requests."""

        def __init__(self, found):
            self.found = found

        def resolve(self, keys):
            calls.append(1)
            return self.found.resolve(keys.selectExpr("if(length(key) < 0, key, raise_error('stopped'))  as key") if len(calls) == 1 else keys)

    both = exchange.Exchange(spark, f"{root}/run", seed(spark, odd_dir), Failing(resolver(spark, odd_dir)))
    both.start_enrichment(event_stream(spark, log, 1)).awaitTermination()
    with pytest.raises(Exception, match="stopped"):
        both.start_worker().awaitTermination()
    both.start_worker().awaitTermination()
    events.where(F.col("seq") >= middle).coalesce(1).write.mode("append").parquet(log)
    rows = exchange.enrich_stream_with_worker(spark, odd_dir, root=f"{root}/run", source=log, max_files_per_trigger=1)
    check(rows, odd_dir, exchange.ENRICH_STREAM_WITH_WORKER_SQL)
    bad = read_table(spark, odd_dir, "geo_events").where("address is null or eventtype is null").select("seq").distinct()
    assert both.topic("quarantine").count() == bad.count()
    asked, answered = both.topic("requests").count(), both.topic("responses").count()
    assert both.topic("failures").where("error is not null").count() == asked - answered
