"""The replay model: how each event is served.

A lookup takes a fixed latency and its answer fills the cache at once. A
key's first event ``t0`` sends its only request, so every later event of the
key that arrives before ``t0 + latency`` is parked and released by the answer,
and every event after that finds the key cached. Per event, first match wins:

    key in the seed cache                 -> hit       (seed coordinates)
    lookup of the key is not ``ok``        -> unresolved (stays parked)
    ts < t0 + latency                     -> resolved  (looked-up coordinates)
    otherwise                             -> hit       (looked-up coordinates)

Everything is computed per key first (partial aggregation, so a hot key is
pre-reduced on every worker), then joined back to the events. Key facts need
no de-duplication (a redelivered copy changes neither the first nor the last
event time), so they come from one cheap pass over the raw rows, and the
events are de-duplicated once, in the pass that joins the facts back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichloop.config import DEFAULT, EnrichConfig
from enrichloop.functions.time import to_micros


def event_keys(events: DataFrame) -> DataFrame:
    """Per event key: first and last event time. Redelivered copies may be present."""
    return events.groupBy("address").agg(F.min("ts").alias("t0"), F.max("ts").alias("t_last"))


def key_facts(
    events: DataFrame, seed: DataFrame, resolver, cfg: EnrichConfig = DEFAULT, lookup_seeded: bool = False
) -> DataFrame:
    """One row per event key with its seed entry and, for unseeded keys, its lookup.

    Only keys missing from the seed are looked up, each exactly once, unless
    ``lookup_seeded`` asks for every key (for caches whose entries expire).
    """
    keys = event_keys(events)
    seed_side = seed.select(
        F.col("key").alias("address"),
        F.col("lat").alias("seed_lat"),
        F.col("lng").alias("seed_lng"),
        F.col("ts").alias("seed_ts"),
        F.lit(True).alias("in_seed"),
    )
    with_seed = keys.join(seed_side, "address", "left")
    asked = with_seed if lookup_seeded else with_seed.where(F.col("in_seed").isNull())
    misses = asked.select(F.col("address").alias("key"))
    looked = resolver.resolve(misses).select(
        F.col("key").alias("address"),
        F.col("lat").alias("res_lat"),
        F.col("lng").alias("res_lng"),
        "status",
        "error",
        "reply_status",
    )
    return (
        with_seed.join(looked, "address", "left")
        .withColumn("seeded", F.col("in_seed").isNotNull())
        .drop("in_seed")
    )


def route_column(cfg: EnrichConfig = DEFAULT):
    resolved_window = to_micros("ts") < to_micros("t0") + F.lit(cfg.latency_us)
    return (
        F.when(F.col("seeded"), F.lit("hit"))
        .when(F.col("status") != "ok", F.lit("unresolved"))
        .when(resolved_window, F.lit("resolved"))
        .otherwise(F.lit("hit"))
    )


def route_events(events: DataFrame, facts: DataFrame, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Every event with its route and the coordinates it is served with.

    Columns: seq, ts, address, eventtype, route, lat, lng, seeded, t0, status,
    reply_status. Unresolved events carry null coordinates.
    """
    joined = events.join(facts, "address", "inner")
    return joined.select(
        "seq",
        "ts",
        "address",
        "eventtype",
        route_column(cfg).alias("route"),
        F.when(F.col("seeded"), F.col("seed_lat")).otherwise(F.col("res_lat")).alias("lat"),
        F.when(F.col("seeded"), F.col("seed_lng")).otherwise(F.col("res_lng")).alias("lng"),
        "seeded",
        "t0",
        "status",
        "reply_status",
    )
