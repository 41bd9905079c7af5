"""Enrichment keyed by the normalised address, so spelling variants share one entry.

The cache, the lookups and the replay route all use ``normalize_key(address)``
as the key; the output keeps each event's address exactly as it arrived.
Seed writes of every spelling of a key merge into one entry (the last write by
``(ts, seq)`` wins). Each unseeded normal form is looked up once, with the
spelling of its earliest event: the request a running loop would have sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichloop.config import DEFAULT, EnrichConfig
from enrichloop.functions.keys import normalize_key
from enrichloop.operators.changelog import seed_cache
from enrichloop.operators.routing import route_column
from enrichloop.plans.common import changelog, events, resolver
from enrichloop.session import run_dir


def normalized_facts(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """One row per normal form: first event, spelling asked, seed entry and lookup outcome."""
    evs = events(spark, folder).withColumn("norm", normalize_key("address"))
    per_norm = evs.groupBy("norm").agg(
        F.min("ts").alias("t0"),
        F.count(F.lit(1)).alias("n_events"),
        F.min_by("address", F.struct("ts", "seq")).alias("asked_spelling"),
    )
    seed = seed_cache(changelog(spark, folder).withColumn("key", normalize_key("key")), cfg.seed_cutoff_us)
    seeded = per_norm.join(
        seed.select(
            F.col("key").alias("norm"), F.col("lat").alias("seed_lat"), F.col("lng").alias("seed_lng"),
            F.lit(True).alias("in_seed"),
        ),
        "norm", "left",
    )
    misses = seeded.where(F.col("in_seed").isNull()).select(F.col("asked_spelling").alias("key")).distinct()
    looked = resolver(spark, folder, cfg).resolve(misses).select(
        F.col("key").alias("asked_spelling"), F.col("lat").alias("res_lat"), F.col("lng").alias("res_lng"), "status"
    )
    return seeded.join(looked, "asked_spelling", "left").withColumn("seeded", F.col("in_seed").isNotNull()).drop("in_seed")


def enrich_normalized_keys(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Replay of the lossless loop keyed by normal form; unresolved events stay parked."""
    out = run_dir(spark, "enrich_normalized_keys")
    normalized_facts(spark, folder, cfg).write.mode("overwrite").parquet(f"{out}/key_facts")
    facts = spark.read.parquet(f"{out}/key_facts")
    evs = events(spark, folder).withColumn("norm", normalize_key("address"))
    joined = evs.join(facts, "norm", "inner")
    routed = joined.select(
        "seq", "address", "norm", "eventtype",
        F.when(F.col("seeded"), F.col("seed_lat")).otherwise(F.col("res_lat")).alias("lat"),
        F.when(F.col("seeded"), F.col("seed_lng")).otherwise(F.col("res_lng")).alias("lng"),
        route_column(cfg).alias("route"),
    )
    routed.where(F.col("route") != "unresolved").write.mode("overwrite").parquet(f"{out}/enriched")
    routed.where(F.col("route") == "unresolved").write.mode("overwrite").parquet(f"{out}/parked")
    return spark.read.parquet(f"{out}/enriched")
