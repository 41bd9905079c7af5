"""Made-up streams of events and responses for tests."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
EVENT = "seq long, ts timestamp, ingest_ts timestamp, address string, eventtype string"
RESPONSE = "seq long, ts timestamp, key string, address string, lat double, lng double"


def made_up(spark, batches=5):
    """Batches of made-up events and responses of a few keys; later batches may hold earlier records."""
    dice = random.Random(7)
    at = lambda b: T0 + timedelta(minutes=20 * b + dice.randrange(40))
    rows = []
    for b in range(batches):
        events = [(100 * b + i, t := at(b), t, f"K{dice.randrange(9)}", f"e{b}-{i}") for i in range(12)]
        responses = [(100 * b + i, at(b), k := f"K{dice.randrange(9)}", k, dice.choice([None, 50.0 + i]), 10.0 + b) for i in range(5)]
        rows.append((events, responses))
    return rows


def seeds(spark):
    return spark.createDataFrame([("K0", 1.0, 2.0, T0 - timedelta(days=9))], "key string, lat double, lng double, ts timestamp")


def many_keys(spark, root):
    """A stream of 3,000 events, each of a key of its own, and one of a single response."""
    events = spark.range(3000).select(
        F.col("id").alias("seq"), F.lit(T0).alias("ts"), F.lit(T0).alias("ingest_ts"), F.concat(F.lit("key "), "id").alias("address"), F.lit("fire").alias("eventtype")
    )
    events.write.parquet(f"{root}/events")
    spark.createDataFrame([(1, T0 + timedelta(hours=1), "key 5", "key 5", 50.0, 10.0)], RESPONSE).write.parquet(f"{root}/responses")
    return [spark.readStream.schema(s).parquet(f"{root}/{n}") for n, s in (("events", EVENT), ("responses", RESPONSE))]


def state_rows(query):
    """Rows of keyed state that a finished stream holds; each costs a call in every batch that touches it."""
    query.awaitTermination()
    return sum(o["numRowsTotal"] for o in query.lastProgress["stateOperators"])
