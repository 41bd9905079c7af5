"""Enrichment that parks events until their key is answered: cached positions, parked events, early answers.

The outcome is as if all records came by time, events before answers at the same
instant, however batches cut the streams. An answer caches a key if an event of the
key came before it; of several such answers the first counts. A late event can still
make an earlier answer the right one, so unused answers are held too.

A micro-batch is settled for all its keys at once, by joins and partial aggregations:
the work grows with the rows, not with a call per key, and no task holds the events
of a hot key. What the stream holds lies in tables beside its checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichloop.functions.time import from_micros, to_micros
from enrichloop.operators.events import is_valid_event
from enrichloop.operators.keyed import passing_tables, stored_keys
from enrichloop.plans.common import EVENTS_CTE, SEED_CTE, with_ctes
from enrichloop.plans.storage import exists, make_folder, publish_folder
from enrichloop.session import stream_state_partitions
from enrichloop.streaming.held import HeldTables
from enrichloop.streaming.seen import first_deliveries

#: Records lie in folders by batch and topic, so these columns come last.
RECORD = "at long, seq long, address string, eventtype string, lat double, lng double, batch_id long, topic string"
POSITION = "struct<at: long, seq: long, lat: double, lng: double>"
#: ``first``: when the key's first event came. A cached position without ``seq`` was there from the start.
HELD = {
    "keys": f"address string, first long, cached {POSITION}",
    "parked": "at long, seq long, address string, eventtype string",
    "unused": f"address string, answer {POSITION}",
}


class Parking:
    """One stream below ``root``. Writes to the topics "enriched", "requests" and, without address or payload, "quarantine".

    ``seed`` (key, lat, lng, ts) fills the cache when the stream starts for the first time.
    """

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame):
        self.spark, self.root, self.held = spark, root, HeldTables(spark, f"{root}/checkpoint", HELD)
        cached = F.struct(to_micros("ts").alias("at"), F.lit(None).cast("long").alias("seq"), "lat", "lng")
        self.held.begin(keys=seed.select(F.col("key").alias("address"), F.lit(None).cast("long").alias("first"), cached.alias("cached")))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Settle one micro-batch. Its records appear all at once, and only once if it runs again."""
        topics = f"{self.root}/topics/batch_id={batch_id}"
        with passing_tables(self.spark):
            came = stored_keys(batch, self.spark)
            if not exists(self.spark, topics):
                made = f"{self.root}/made/{uuid.uuid4().hex}"
                self._settle(came, batch_id).write.partitionBy("topic").parquet(made)
                publish_folder(self.spark, made, topics)
            self.held.complete(batch_id)

    def _settle(self, came: DataFrame, batch: int) -> DataFrame:
        """Keep what the batch leaves behind and return the records that it writes."""
        delivered = came.where("topic = 'events'").select("at", "seq", "address", "eventtype")
        events = delivered.where(is_valid_event())
        answers = came.where("topic = 'responses'").select("address", F.struct("at", "seq", "lat", "lng").alias("answer"))

        known = self.held.before("keys", batch).withColumnRenamed("first", "before")
        touched = events.select("address", F.col("at").alias("came"), F.lit(True).alias("touched"))
        touched = touched.unionByName(answers.select("address", F.lit(True).alias("touched")), allowMissingColumns=True)
        keys = touched.unionByName(known, allowMissingColumns=True).groupBy("address").agg(
            F.max("touched").alias("touched"), F.min("before").alias("before"), F.least(F.min("before"), F.min("came")).alias("first"),
            F.min("cached").alias("cached"),
        )
        seeded = F.col("cached").isNotNull() & F.col("cached.seq").isNull()
        keys = stored_keys(keys.where("touched").withColumn("seeded", seeded).drop("touched"))
        waiting = answers.unionByName(self.held.before("unused", batch)).join(keys.where("not seeded"), "address")
        best = waiting.where(F.col("answer.at") >= F.col("first")).groupBy("address").agg(F.min("answer").alias("best"))
        position = F.when(F.col("seeded"), F.col("cached")).otherwise(F.least("cached", "best"))
        keys = stored_keys(keys.join(best, "address", "left").withColumn("position", position).drop("best"))

        placed = events.join(keys.select("address", "position"), "address", "left")
        fresh = keys.where("cached is null and position is not null").select("address", "position")
        released = self.held.before("parked", batch).join(fresh, "address")
        parked = placed.where("position is null").drop("position")
        self.held.keep(
            batch, still_held, parked=parked, keys=keys.where("not seeded").select("address", "first", F.col("position").alias("cached")),
            unused=_open_answers(answers, keys.select("address", F.col("position").alias("cached"))),
        )
        enriched = placed.where("position is not null").unionByName(released)
        asked = keys.where("before is null and first is not null and not seeded")
        parts = {
            "enriched": enriched.select("at", "seq", "address", "eventtype", "position.lat", "position.lng"),
            "requests": asked.select(F.col("first").alias("at"), "address"),
            "quarantine": delivered.where(~is_valid_event()),
        }
        records = self.spark.createDataFrame([], RECORD).drop("batch_id")
        for topic, rows in parts.items():
            records = records.unionByName(rows.withColumn("topic", F.lit(topic)), allowMissingColumns=True)
        return records


def _open_answers(answers: DataFrame, keys: DataFrame) -> DataFrame:
    """Answers that an even earlier event could still make the first one of their key."""
    known = answers.join(keys.select("address", "cached"), "address", "left")
    early = F.col("cached").isNull() | (F.col("cached.seq").isNotNull() & (F.col("answer") < F.col("cached")))
    return known.where(early).select("address", "answer").distinct()


def still_held(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The state that all batches left together: one row per key, and no events or answers that are settled."""
    keys = tables["keys"].groupBy("address").agg(F.min("first").alias("first"), F.min("cached").alias("cached"))
    parked = tables["parked"].join(keys.where("cached is not null"), "address", "left_anti")
    return {"keys": keys, "parked": parked, "unused": _open_answers(tables["unused"], keys)}


def both(events: DataFrame, responses: DataFrame) -> DataFrame:
    """Events and answers in one table, as ``Parking.process`` takes them."""
    asked = events.select(F.lit("events").alias("topic"), to_micros("ts").alias("at"), "seq", "address", "eventtype")
    given = responses.where("key is not null and lat is not null and lng is not null").select(
        F.lit("responses").alias("topic"), to_micros("ts").alias("at"), "seq", F.col("key").alias("address"), "lat", "lng"
    )
    return asked.unionByName(given, allowMissingColumns=True)


def start_parking(
    events: DataFrame, responses: DataFrame, seed: DataFrame, root: str, partitions: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Enrich a stream of events (seq, ts, address, eventtype), repeated deliveries included, from one of answers.

    ``responses``: ts, seq, key, lat, lng; those without a position change nothing. Records go to
    ``root``/topics. Called again with the same ``root``, it goes on from ``root``/checkpoint.
    """
    spark = events.sparkSession
    parking = Parking(spark, root, seed)
    make_folder(spark, f"{root}/topics")
    process = first_deliveries(parking.process, spark, f"{root}/checkpoint", F.when(F.col("topic") == "events", F.col("seq")))
    writer = both(events, responses).writeStream.foreachBatch(process)
    writer = writer.option("checkpointLocation", f"{root}/checkpoint")
    with stream_state_partitions(spark, partitions):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_parking(events: DataFrame, responses: DataFrame, seed: DataFrame, root: str) -> DataFrame:
    """Read both streams to their present end and return all records written so far, by topic."""
    start_parking(events, responses, seed, root).awaitTermination()
    return events.sparkSession.read.schema(RECORD).parquet(f"{root}/topics")


def _held(spark: SparkSession, checkpoint: str) -> dict[str, DataFrame]:
    held = HeldTables(spark, checkpoint, HELD)
    end = held.next_batch()
    return still_held({name: held.before(name, end) for name in HELD})


def held_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """What a stopped stream holds per key, from its checkpoint alone.

    Returns ``key``, ``state`` ("cached" or "parked"), ``lat``, ``lng``, ``events`` (number
    parked) and ``since``, when the position was cached or the earliest event parked.
    """
    cached = _held(spark, checkpoint)["keys"].where("cached is not null").select(
        F.col("address").alias("key"), F.lit("cached").alias("state"), "cached.lat", "cached.lng",
        F.lit(0).cast("long").alias("events"), from_micros(F.col("cached.at")).alias("since"),
    )
    parked = parked_events(spark, checkpoint).groupBy(F.col("address").alias("key")).agg(F.count(F.lit(1)).alias("events"), F.min("ts").alias("since"))
    return cached.unionByName(parked.withColumn("state", F.lit("parked")), allowMissingColumns=True)


def parked_events(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The events that a stopped stream still holds: seq, ts, address, eventtype."""
    return _held(spark, checkpoint)["parked"].select("seq", from_micros(F.col("at")).alias("ts"), "address", "eventtype")


HELD_STATE_SQL = with_ctes(EVENTS_CTE, SEED_CTE) + """,
e AS (SELECT * FROM events WHERE ts < TIMESTAMPTZ '2026-03-16 00:00:00+00'),
f AS (SELECT address, min(ts) AS t0, count(*) AS n FROM e ANTI JOIN seed ON key = address GROUP BY address),
r AS (
  SELECT f.address, g.ts, g.lat, g.lng FROM f JOIN geo_responses g ON g.key = f.address AND g.ts >= f.t0
  WHERE g.lat IS NOT NULL AND g.lng IS NOT NULL AND g.ts < TIMESTAMPTZ '2026-03-16 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY f.address ORDER BY g.ts, g.seq) = 1)
SELECT key, 'cached' AS state, lat, lng, 0::BIGINT AS events, ts AS since FROM seed
UNION ALL SELECT address, 'cached', lat, lng, 0, ts FROM r
UNION ALL SELECT address, 'parked', NULL, NULL, n, t0 FROM f WHERE address NOT IN (SELECT address FROM r)
"""
