"""Continuous enrichment whose cache entries age out and whose parked events expire.

The outcome is as if all records came by time, events before responses at the same
instant, however batches cut the streams. Records may be late by ``allowed_lateness``:
what lies further back than that, the horizon, can't change any more. A batch settles
the new events together with those still open, writes for good what lies behind the
horizon, and hands on to the next batch only

* the cache entries still in force at the horizon,
* the events whose outcome may still change, and
* the responses since the horizon.

So a batch costs as much after a year as after a day. A record later than allowed is
still settled, once, by what the state then holds.

State is kept in tables, not per key in memory: no task holds the events of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichloop.config import DEFAULT, EnrichConfig
from enrichloop.functions.time import from_micros, to_micros
from enrichloop.operators.events import is_valid_event
from enrichloop.operators.keyed import passing_tables, stored_keys
from enrichloop.plans.common import seed
from enrichloop.plans.storage import exists, make_folder
from enrichloop.session import run_dir, stream_state_partitions
from enrichloop.sources.tables import read_table_stream, table_path
from enrichloop.streaming.answers import FOREVER, cache_entries, outcomes
from enrichloop.streaming.seen import first_deliveries
from enrichloop.streaming.sources import event_stream

EVENT = ["seq", "ts", "address", "eventtype"]
RESPONSE = ["key", "ts", "seq", "lat", "lng"]
OUTCOME = "seq long, ts timestamp, address string, eventtype string, lat double, lng double, response_seq long, outcome string"
STATE = {
    "cache": "key string, ts timestamp, response_seq long, lat double, lng double",
    "open": OUTCOME,
    "responses": "key string, ts timestamp, seq long, lat double, lng double",
    "progress": "batch long",
}


class AgingEnrichment:
    """The state and the outputs of one stream, below ``root``.

    Two copies of the state take turns: a batch reads the one that the batch before left
    and replaces the other, so a batch that failed can run again. ``seed`` (key, ts, lat,
    lng) fills the cache when the stream starts for the first time.
    """

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame, cfg: EnrichConfig = DEFAULT):
        self.spark, self.root, self.cfg = spark, root, cfg
        make_folder(spark, f"{root}/outcomes")
        if self.last_batch() is None:
            self._keep(-1, cache=seed.select("key", "ts", F.lit(None).cast("long").alias("response_seq"), "lat", "lng"))

    def state(self, name: str, batch: int) -> DataFrame:
        """A table of the state that ``batch`` left: "cache", "open" or "responses"."""
        return self.spark.read.schema(STATE[name]).parquet(self._path(name, batch))

    def last_batch(self) -> int | None:
        """The last batch that is complete; -1 before the first."""
        kept = [self.state("progress", turn).first() for turn in (0, 1) if exists(self.spark, f"{self._path('progress', turn)}/_SUCCESS")]
        return max((row["batch"] for row in kept), default=None)

    def _path(self, name: str, batch: int) -> str:
        return f"{self.root}/state/{batch % 2}/{name}"

    def _keep(self, batch: int, **tables: DataFrame) -> None:
        """Write the state that ``batch`` leaves; its number comes last and makes it count."""
        tables["progress"] = self.spark.range(1).select(F.lit(batch).cast("long").alias("batch"))
        for name, schema in STATE.items():
            table = tables[name] if name in tables else self.spark.createDataFrame([], schema)
            table.write.mode("overwrite").parquet(self._path(name, batch))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Settle one micro-batch of events (``is_event``, as ``EVENT``) and responses (key in ``address``)."""
        with passing_tables(self.spark):
            self._process(stored_keys(batch, self.spark), batch_id)

    def _process(self, came: DataFrame, batch: int) -> None:
        ttl, wait = self.cfg.cache_ttl_us, self.cfg.pending_max_wait_us
        events = came.where("is_event").select(EVENT).unionByName(self.state("open", batch - 1).select(EVENT))
        responses = came.where("not is_event").withColumnRenamed("address", "key").select(RESPONSE)
        responses = responses.unionByName(self.state("responses", batch - 1))
        horizon = self._horizon(events.where(is_valid_event()), responses)

        entries = stored_keys(cache_entries(events.where(is_valid_event()), responses, self.state("cache", batch - 1), ttl, wait))
        rows = stored_keys(outcomes(events, entries, ttl, wait))
        t = to_micros("ts")
        final = (
            F.when(F.col("outcome") == "quarantined", True).when(F.col("outcome") == "hit", t < horizon)
            .when(F.col("outcome") == "released", F.col("filled") < horizon).otherwise(t + F.lit(wait) <= horizon)
        )
        rows = rows.withColumn("final", F.coalesce(final, F.lit(False))).drop("filled")
        rows.where("final").drop("final").write.mode("overwrite").partitionBy("outcome").parquet(f"{self.root}/outcomes/batch_id={batch}")

        # Entries of one key lie a time to live apart, so at most one is in force at the horizon.
        lasting = lambda e: (e["response_seq"].isNull() | (e["at"] < horizon)) & (e["at"] + F.lit(ttl) > horizon)
        cache = entries.select(F.col("address").alias("key"), F.get(F.filter("entries", lasting), F.lit(0)).alias("e")).where("e is not null")
        self._keep(
            batch,
            cache=cache.select("key", from_micros(F.col("e.at")).alias("ts"), "e.response_seq", "e.lat", "e.lng"),
            open=rows.where("not final").drop("final"),
            responses=responses.where(t >= horizon),
        )

    def _horizon(self, events: DataFrame, responses: DataFrame) -> int:
        """The instant before which no record is missing. The stream that lags behind decides; a silent one holds it back."""
        newest = [table.agg(F.max(to_micros("ts"))).first()[0] for table in (events, responses)]
        return -FOREVER if None in newest else min(newest) - self.cfg.allowed_lateness_us

    def outcomes(self) -> DataFrame:
        """Every event so far, once, with what became of it as of the last complete batch."""
        last = self.last_batch()
        settled = self.spark.read.schema(f"{OUTCOME}, batch_id long").parquet(f"{self.root}/outcomes")
        return settled.where(F.col("batch_id") <= last).drop("batch_id").unionByName(self.state("open", last))


def run_aging(events: DataFrame, responses: DataFrame, seed: DataFrame, root: str, cfg: EnrichConfig = DEFAULT) -> AgingEnrichment:
    """Read both streams to their present end. Called again with the same ``root``, it goes on from there."""
    spark = events.sparkSession
    enrichment = AgingEnrichment(spark, root, seed, cfg)
    process = first_deliveries(enrichment.process, spark, f"{root}/checkpoint", F.when(F.col("is_event"), F.col("seq")))
    asked = events.select(EVENT).withColumn("is_event", F.lit(True))
    given = responses.select(RESPONSE).withColumnRenamed("key", "address").withColumn("is_event", F.lit(False))
    with stream_state_partitions(spark, cfg.state_partitions):
        query = (
            asked.unionByName(given, allowMissingColumns=True).writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
        )
    query.awaitTermination()
    return enrichment


def enrich_stream_expiry(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT, root: str | None = None) -> DataFrame:
    """What became of every event when cache entries age out and parked events expire."""
    root = root or run_dir(spark, "enrich_stream_expiry")
    events = event_stream(spark, table_path(folder, "geo_events"))
    responses = read_table_stream(spark, table_path(folder, "geo_responses"), "geo_responses")
    rows = run_aging(events, responses, seed(spark, folder, cfg), root, cfg).outcomes()
    return rows.select("seq", "address", "eventtype", "lat", "lng", "outcome")
