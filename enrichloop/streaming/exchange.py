"""Enrichment and lookup worker as two programs that meet only in stored topics.

The enrichment reads events and the worker's responses, and writes requests; the worker
reads requests and writes responses and failures. Each is a streaming query with its own
checkpoint and may stop and restart at any time: every record becomes visible once, with
all others of its batch, and Spark's file source reads each once. In
production both run all the time; ``run_in_turns`` runs them one after the other until
neither has anything left to read.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichloop.config import DEFAULT, EnrichConfig
from enrichloop.operators.keyed import stored_keys
from enrichloop.plans.common import EVENTS_CTE, REPLIES_CTE, ROUTED_CTE, SEED_CTE, resolver, seed, with_ctes
from enrichloop.plans.storage import make_folder
from enrichloop.session import run_dir, stream_state_partitions
from enrichloop.sources.tables import table_path
from enrichloop.streaming.parking import RECORD, parked_events, start_parking
from enrichloop.streaming.sources import event_stream

ANSWER = "key string, lat double, lng double, error string, topic string"
#: An answer to a request comes after all events that wait for it, whatever the clocks say.
AFTER_ALL_EVENTS = datetime(9999, 1, 1, tzinfo=timezone.utc)


class Exchange:
    """The topics and checkpoints of both programs, below ``root``."""

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame, resolver, cfg: EnrichConfig = DEFAULT):
        self.spark, self.root, self.seed, self.resolver, self.cfg = spark, root, seed, resolver, cfg
        self.enrichment, self.worker = (make_folder(spark, f"{root}/{name}/topics") for name in ("enrichment", "worker"))

    def topic(self, name: str) -> DataFrame:
        """All records of one topic so far."""
        folder, schema = (self.worker, ANSWER) if name in ("responses", "failures") else (self.enrichment, RECORD)
        return self.spark.read.schema(schema).parquet(folder).where(F.col("topic") == name)

    def start_enrichment(self, events: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Enrich a stream of events (seq, ts, address, eventtype), repeated deliveries included."""
        answers = self.spark.readStream.schema(ANSWER).parquet(self.worker).where("topic = 'responses'")
        answers = answers.select("key", F.lit(AFTER_ALL_EVENTS).alias("ts"), F.lit(0).cast("long").alias("seq"), "lat", "lng")
        return start_parking(events, answers, self.seed, f"{self.root}/enrichment", self.cfg.state_partitions, available_now)

    def start_worker(self, available_now: bool = True) -> StreamingQuery:
        """Look up every requested key; a failed lookup is a record with its reason and stops no other."""
        asked = self.spark.readStream.schema(RECORD).parquet(self.enrichment).where("topic = 'requests'")
        found = self.resolver.resolve(asked.select(F.col("address").alias("key")))
        answered = F.col("status") == "ok"
        rows = found.select(
            F.when(answered, "responses").otherwise("failures").alias("topic"), "key", "lat", "lng",
            F.when(~answered, F.coalesce("error", "status")).alias("error"),
        )
        writer = rows.writeStream.format("parquet").option("path", self.worker).partitionBy("topic")
        writer = writer.option("checkpointLocation", f"{self.root}/worker/checkpoint")
        with stream_state_partitions(self.spark, self.cfg.state_partitions):
            return (writer.trigger(availableNow=True) if available_now else writer).start()

    def parked(self) -> DataFrame:
        """Events that still wait: seq, ts, address, eventtype, from the stopped enrichment's checkpoint."""
        return parked_events(self.spark, f"{self.root}/enrichment/checkpoint")


def run_in_turns(*programs: Callable[[], StreamingQuery]) -> int:
    """Run the programs one after the other, again and again, until each has read nothing since the last that did; returns the turns."""
    idle = turns = 0
    while idle < len(programs) - 1 or not turns:
        query = programs[turns % len(programs)]()
        query.awaitTermination()
        turns += 1
        idle = 0 if any(p["numInputRows"] for p in query.recentProgress) else idle + 1
    return turns


def enrich_stream_with_worker(
    spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT, root: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """All records that enrichment and worker exchange and produce, by topic, once both are idle.

    ``requests`` (one per key that the cache lacks), ``responses``, ``enriched``, and
    ``pending`` for events whose key stays unknown. Called again with the same ``root``, both
    programs go on from where they stopped. ``source`` may name a folder of event files.
    """
    root = root or run_dir(spark, "enrich_stream_with_worker")
    exchange = Exchange(spark, root, stored_keys(seed(spark, folder, cfg)), resolver(spark, folder, cfg), cfg)
    events = lambda: event_stream(spark, source or table_path(folder, "geo_events"), max_files_per_trigger)
    run_in_turns(lambda: exchange.start_enrichment(events()), exchange.start_worker)
    columns = ["topic", "seq", "address", "eventtype", "lat", "lng"]
    parts = [
        exchange.topic("requests"), exchange.topic("enriched"), exchange.topic("responses").withColumnRenamed("key", "address"),
        exchange.parked().withColumn("topic", F.lit("pending")),
    ]
    empty = spark.createDataFrame([], RECORD).select(*columns)
    for part in parts:
        empty = empty.unionByName(part.select(*[c for c in columns if c in part.columns]), allowMissingColumns=True)
    return empty


ENRICH_STREAM_WITH_WORKER_SQL = with_ctes(EVENTS_CTE, SEED_CTE, REPLIES_CTE, ROUTED_CTE) + """
SELECT DISTINCT 'requests' AS topic, NULL::BIGINT AS seq, address, NULL AS eventtype, NULL::DOUBLE AS lat, NULL::DOUBLE AS lng
FROM routed WHERE NOT seeded
UNION ALL SELECT DISTINCT 'responses', NULL, address, NULL, lat, lng FROM routed WHERE NOT seeded AND outcome = 'ok'
UNION ALL SELECT 'enriched', seq, address, eventtype, lat, lng FROM routed WHERE route <> 'unresolved'
UNION ALL SELECT 'pending', seq, address, eventtype, NULL, NULL FROM routed WHERE route = 'unresolved'
"""
