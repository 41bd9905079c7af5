"""Replays whose lookups repeat: retries after failures, and refills after expiry.

Both build, per key, a short chain of request times (see ``operators.chains``)
and then place every event against its key's chain with array functions, so
the events themselves are never grouped by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichloop.config import DEFAULT, EnrichConfig
from enrichloop.functions.time import from_micros, to_micros
from enrichloop.operators.chains import gap_chains
from enrichloop.operators.keyed import join_to_keys
from enrichloop.operators.routing import key_facts
from enrichloop.plans.common import EVENTS_CTE, REPLIES_CTE, SEED_CTE, events, resolver, seed, valid_rows, with_ctes
from enrichloop.session import run_dir


def requests_all_mode(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Requests of the lossless mode: one per unseeded key, plus retries after failed lookups.

    A key whose lookup failed (a status other than ``ok`` and ``no_match``) is
    asked again at its first event at least one latency after the previous
    request, and so on.
    """
    out = run_dir(spark, "requests_all_mode")
    evs = events(spark, folder)
    facts = key_facts(valid_rows(spark, folder), seed(spark, folder, cfg), resolver(spark, folder, cfg), cfg)
    facts.write.mode("overwrite").parquet(f"{out}/key_facts")
    facts = spark.read.parquet(f"{out}/key_facts").where(~F.col("seeded"))
    failing = facts.where(F.col("status") == "error").select(F.col("address").alias("key"))
    candidates = evs.select(F.col("address").alias("key"), to_micros("ts").alias("at_us")).join(failing, "key", "left_semi")
    retried = gap_chains(candidates, cfg.latency_us).select(
        F.col("key").alias("address"), from_micros(F.col("at_us")).alias("request_ts"), F.col("step").alias("attempt")
    )
    once = facts.where(F.col("status") != "error").select(
        "address", F.col("t0").alias("request_ts"), F.lit(1).alias("attempt")
    )
    requests = once.unionByName(retried)
    requests.write.mode("overwrite").parquet(f"{out}/requests")
    return spark.read.parquet(f"{out}/requests")


REQUESTS_ALL_MODE_SQL = with_ctes(EVENTS_CTE, SEED_CTE, REPLIES_CTE) + """,
k AS (
  SELECT e.address, min(e.ts) AS t0, coalesce(any_value(r.outcome), 'not_found') AS outcome
  FROM events e LEFT JOIN replies r ON r.query = e.address || ',Germany'
  WHERE e.address NOT IN (SELECT key FROM seed) GROUP BY e.address),
chain AS (
  WITH RECURSIVE c(address, request_ts, attempt) AS (
    SELECT address, t0, 1 FROM k
    UNION ALL
    SELECT c.address,
      (SELECT min(e.ts) FROM events e WHERE e.address = c.address AND e.ts >= c.request_ts + INTERVAL 24 HOUR),
      c.attempt + 1
    FROM c JOIN k USING (address)
    WHERE k.outcome = 'error'
      AND EXISTS (SELECT 1 FROM events e WHERE e.address = c.address AND e.ts >= c.request_ts + INTERVAL 24 HOUR))
  SELECT * FROM c)
SELECT address, request_ts, attempt::INTEGER AS attempt FROM chain
"""


def enrich_replay_expiry(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Replay where cache entries serve only for a time to live, so expired keys are asked again.

    Per key in time order: an event within ``ttl`` of the entry's fill is a
    hit (reads do not extend it); else an event within ``latency`` of a
    pending request is resolved with it; else the event sends a request and is
    resolved when its key resolves, filling the entry ``latency`` later. A key
    that does not resolve is asked once and its uncovered events stay parked.
    """
    out = run_dir(spark, "enrich_replay_expiry")
    ttl, latency = cfg.cache_ttl_us, cfg.latency_us
    evs = events(spark, folder)
    facts = key_facts(valid_rows(spark, folder), seed(spark, folder, cfg), resolver(spark, folder, cfg), cfg, lookup_seeded=True)
    facts.write.mode("overwrite").parquet(f"{out}/key_facts")
    facts = spark.read.parquet(f"{out}/key_facts").withColumn("f0", to_micros("seed_ts")).withColumn(
        "resolves", F.col("status") == "ok"
    )

    t = to_micros("ts")
    seed_covers = F.col("seeded") & (t >= F.col("f0")) & (t < F.col("f0") + F.lit(ttl))
    placed = evs.join(facts.select("address", "seeded", "f0", "resolves"), "address", "inner")
    candidates = placed.where(~seed_covers).select(F.col("address").alias("key"), t.alias("at_us"))
    resolving = facts.where("resolves").select(F.col("address").alias("key"))
    chains = gap_chains(candidates.join(resolving, "key", "left_semi"), latency + ttl)
    first_only = (
        candidates.join(resolving, "key", "left_anti").groupBy("key").agg(F.min("at_us").alias("at_us"))
        .withColumn("step", F.lit(1))
    )
    requests = chains.unionByName(first_only)
    requests.select(
        F.col("key").alias("address"), from_micros(F.col("at_us")).alias("request_ts"), F.col("step").alias("attempt")
    ).write.mode("overwrite").parquet(f"{out}/requests")
    requests = spark.read.parquet(f"{out}/requests")

    fills = requests.join(facts.where("resolves").select("address", "res_lat", "res_lng"), "address").select(
        F.col("address").alias("key"), from_micros(to_micros("request_ts") + F.lit(latency)).alias("filled"),
        F.col("res_lat").alias("lat"), F.col("res_lng").alias("lng"), F.lit("lookup").alias("origin"),
    )
    seeds = facts.where("seeded").select(
        F.col("address").alias("key"), F.col("seed_ts").alias("filled"), F.col("seed_lat").alias("lat"),
        F.col("seed_lng").alias("lng"), F.lit("seed").alias("origin"),
    )
    seeds.unionByName(fills).write.mode("overwrite").parquet(f"{out}/cache_fills")

    per_key = requests.groupBy("address").agg(F.array_sort(F.collect_list(to_micros("request_ts"))).alias("reqs"))
    keyed = facts.join(per_key, "address", "left")
    ev = join_to_keys(evs, keyed, "address", "inner")
    last_req = F.array_max(F.filter(F.coalesce("reqs", F.array().cast("array<bigint>")), lambda r: r <= t))
    fill_req = F.when(F.col("resolves") & (last_req + F.lit(latency) <= t), last_req + F.lit(latency))
    fill_seed = F.when(F.col("seeded") & (F.col("f0") <= t), F.col("f0"))
    latest = F.greatest(fill_req, fill_seed)
    hit = latest.isNotNull() & (t < latest + F.lit(ttl))
    from_seed = fill_seed.isNotNull() & (fill_req.isNull() | (fill_seed > fill_req))
    resolved = F.col("resolves") & last_req.isNotNull() & (t < last_req + F.lit(latency))
    route = F.when(hit, F.lit("hit")).when(resolved, F.lit("resolved"))
    lat = F.when(hit & from_seed, F.col("seed_lat")).when(hit | resolved, F.col("res_lat"))
    lng = F.when(hit & from_seed, F.col("seed_lng")).when(hit | resolved, F.col("res_lng"))
    routed = ev.select("seq", "address", "eventtype", lat.alias("lat"), lng.alias("lng"), route.alias("route"))
    routed.where(F.col("route").isNotNull()).write.mode("overwrite").parquet(f"{out}/enriched")
    return spark.read.parquet(f"{out}/enriched")
