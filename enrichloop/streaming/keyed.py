"""Continuous enrichment with one parked event per key.

Events and lookup responses arrive on their own streams. Per key the stream holds the
cached coordinates and the last parked event. Per key, in time order:

* an event of a cached key is enriched at once;
* an event of an uncached key replaces the parked event and sends a request;
* a response with both coordinates releases the parked event with the
  response's coordinates and fills the cache; the parked event stays, so a
  repeated response emits it again; a response with nothing parked is
  dropped and not cached;
* a response with a null coordinate counts as not found and changes nothing.

So one instant per key decides: the first response after an event. Events before it are
requests, the last of them is what every response from then on releases, and later events
take the coordinates of the latest such response. A micro-batch finds these instants for
all keys at once, by partial aggregations and joins, and no task holds the rows of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichloop.operators.asof import asof_match
from enrichloop.operators.keyed import passing_tables, stored_keys
from enrichloop.plans.storage import make_folder
from enrichloop.session import stream_state_partitions
from enrichloop.streaming.held import HeldTables
from enrichloop.streaming.seen import first_deliveries

OUTPUT_SCHEMA = "kind string, seq long, address string, eventtype string, lat double, lng double, ts timestamp"
#: The latest row of a key, by ``batch``, counts.
HELD = {"keys": "address string, batch long, position struct<lat: double, lng: double>, parked struct<seq: long, eventtype: string>"}


def latest_held(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """One row per key: what the last batch that touched it left."""
    last = F.max_by(F.struct("batch", "position", "parked"), "batch").alias("held")
    return {"keys": tables["keys"].groupBy("address").agg(last).select("address", "held.*")}


class KeyedLatest:
    """State and outputs of one stream, below ``root``. ``seed`` (key, lat, lng) answers its keys for good."""

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame):
        self.spark, self.root = spark, root
        self.seed = seed.select(F.col("key").alias("address"), F.struct("lat", "lng").alias("seeded"))
        self.held = HeldTables(spark, f"{root}/checkpoint", HELD)
        self.held.begin()
        make_folder(spark, f"{root}/output")

    def start(self, events: DataFrame, responses: DataFrame, partitions: int | None = None) -> StreamingQuery:
        """Read both streams, repeated deliveries included, to their present end."""
        number = F.col("seq") * 2 + F.col("is_event").cast("int")  # both streams count from one
        process = first_deliveries(self.process, self.spark, f"{self.root}/checkpoint", number)
        with stream_state_partitions(self.spark, partitions):
            return (
                self.both(events, responses).writeStream.foreachBatch(process).option("checkpointLocation", f"{self.root}/checkpoint")
                .trigger(availableNow=True).start()
            )

    @staticmethod
    def both(events: DataFrame, responses: DataFrame) -> DataFrame:
        """Both streams in one, as ``process`` takes them."""
        asked = events.where("address is not null and eventtype is not null").select(
            F.lit(True).alias("is_event"), "address", F.col("ingest_ts").alias("ts"), "seq", "eventtype"
        )
        given = responses.where("key is not null and lat is not null and lng is not null").select(
            F.lit(False).alias("is_event"), F.col("key").alias("address"), "ts", "seq", "lat", "lng"
        )
        return asked.unionByName(given, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with passing_tables(self.spark):
            rows = self._settle(stored_keys(batch, self.spark), batch_id)
            rows.write.mode("overwrite").parquet(f"{self.root}/output/batch_id={batch_id}")
            self.held.complete(batch_id)

    def _settle(self, came: DataFrame, batch: int) -> DataFrame:
        """Keep what the batch leaves behind and return its rows, tagged ``hit``, ``released`` or ``request``."""
        probed = came.where("is_event").select("address", "ts", "seq", "eventtype").join(self.seed, "address", "left")
        events = probed.where("seeded is null").drop("seeded")
        responses = came.where("not is_event").select("address", "ts", "seq", "lat", "lng")

        held = latest_held({"keys": self.held.before("keys", batch)})["keys"].drop("batch")
        first = events.groupBy("address").agg(F.min("ts").alias("first"))
        waiting = stored_keys(first.join(held, "address", "full"))
        # A response comes before an event of the same instant.
        releasing = responses.join(waiting.select("address", "first", "parked"), "address").where("parked is not null or ts > first")
        releasing = stored_keys(releasing.drop("first", "parked"))
        answered = releasing.groupBy("address").agg(
            F.min("ts").alias("answered"), F.max_by(F.struct("lat", "lng"), F.struct("ts", "seq")).alias("newest")
        )
        keys = stored_keys(waiting.join(answered, "address", "left"))

        placed = events.join(keys.select("address", "position", "answered"), "address", "left")
        cached = F.col("position").isNotNull() | F.coalesce(F.col("ts") >= F.col("answered"), F.lit(False))
        requests = placed.where(~cached)
        last = requests.groupBy("address").agg(F.max_by(F.struct("seq", "eventtype"), F.struct("ts", "seq")).alias("last"))
        keys = stored_keys(keys.join(last, "address", "left").select(
            "address", F.lit(batch).cast("long").alias("batch"), F.coalesce("newest", "position").alias("position"),
            F.coalesce("last", "parked").alias("parked"), (F.col("first").isNotNull() | F.col("newest").isNotNull()).alias("touched"),
        ))
        self.held.keep(batch, latest_held, keys=keys.where("touched").drop("touched"))

        hits = asof_match(placed.where(cached).drop("answered"), releasing, "address", "address")
        found = F.when(F.col("match").isNotNull(), F.struct("match.lat", "match.lng")).otherwise(F.col("position"))
        parts = {
            "hit": hits.withColumn("found", found).select("seq", "address", "eventtype", "found.lat", "found.lng", "ts"),
            "request": requests.select("seq", "address", "ts"),
            "released": releasing.drop("seq").join(keys.select("address", "parked.seq", "parked.eventtype"), "address"),
        }
        rows = probed.where("seeded is not null").select(F.lit("hit").alias("kind"), "seq", "address", "eventtype", "seeded.lat", "seeded.lng", "ts")
        for kind, part in parts.items():
            rows = rows.unionByName(part.withColumn("kind", F.lit(kind)), allowMissingColumns=True)
        return rows

    def output(self) -> DataFrame:
        """All rows written so far."""
        rows = self.spark.read.schema(f"{OUTPUT_SCHEMA}, batch_id long").parquet(f"{self.root}/output")
        return rows.drop("batch_id")
