"""Enrichment through a lookup service that often fails."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichloop.config import DEFAULT, EnrichConfig
from enrichloop.operators.keyed import stored_keys
from enrichloop.operators.lookup import ReplyTableResolver
from enrichloop.plans.common import EVENTS_CTE, SEED_CTE, events, seed, valid_rows, with_ctes
from enrichloop.session import run_dir
from enrichloop.sources.tables import read_table

MAX_ATTEMPTS = 5


def lookup_with_retries(keys: DataFrame, resolver_for: Callable[[int], object], max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Look up distinct keys (column ``key``), the failed ones again, each at most ``max_attempts`` times.

    ``resolver_for(n)`` gives the resolver that makes attempt ``n``. The answers
    of an attempt are written before the next one starts, so no attempt is made
    twice. Returns the last answer of each key and ``attempts``, their number.
    """
    ended = []
    for attempt in range(1, max_attempts + 1):
        answers = stored_keys(resolver_for(attempt).resolve(keys).withColumn("attempts", F.lit(attempt)))
        failed = F.col("status") == "error"
        if attempt == max_attempts:
            ended.append(answers)
            break
        ended.append(answers.where(~failed))
        keys = answers.where(failed).select("key")
        if keys.isEmpty():
            break
    return reduce(DataFrame.unionByName, ended)


def enrich_with_retries(
    spark: SparkSession, folder: str, resolver_for: Callable[[int], object] | None = None, cfg: EnrichConfig = DEFAULT
) -> DataFrame:
    """Every event with its coordinates, if any, and what became of its key's lookup.

    Without ``resolver_for`` the recorded answers to each attempt serve. Resolved
    keys are written to ``cache``, events without coordinates to ``pending``.
    """
    out = run_dir(spark, "enrich_with_retries")
    if resolver_for is None:
        recorded = read_table(spark, folder, "lookup_attempts")
        resolver_for = lambda n: ReplyTableResolver(recorded.where(F.col("attempt") == n), cfg.country_suffix)
    cache = stored_keys(seed(spark, folder, cfg).select("key", "lat", "lng"))
    keys = valid_rows(spark, folder).select(F.col("address").alias("key")).distinct()
    looked = lookup_with_retries(keys.join(cache, "key", "left_anti"), resolver_for)
    looked.where("status = 'ok'").select("key", "lat", "lng").write.parquet(f"{out}/cache")
    outcome = F.when(F.col("status") == "ok", "lookup").when(F.col("status") == "error", "failed").otherwise("not_found")
    known = stored_keys(
        cache.select("key", "lat", "lng", F.lit("cache").alias("outcome"), F.lit(0).alias("attempts"))
        .unionByName(looked.select("key", "lat", "lng", outcome.alias("outcome"), "attempts"))
        .withColumnRenamed("key", "address")
    )
    enriched = events(spark, folder).join(known, "address")
    enriched.select("seq", "ts", "address", "eventtype", "lat", "lng", "outcome", "attempts").write.parquet(f"{out}/events")
    enriched = spark.read.parquet(f"{out}/events")
    enriched.where("outcome in ('failed', 'not_found')").select("seq", "ts", "address", "eventtype").write.parquet(f"{out}/pending")
    return enriched.drop("ts")


ENRICH_WITH_RETRIES_SQL = with_ctes(EVENTS_CTE, SEED_CTE) + """,
ends AS (
  SELECT query, least(coalesce(min(attempt) FILTER (WHERE status IN ('ok', 'no_match')), max(attempt) + 1), 5) AS attempts
  FROM lookup_attempts GROUP BY query),
looked AS (
  SELECT e.query, e.attempts, a.status, a.results[1].geometry.location AS place
  FROM ends e LEFT JOIN lookup_attempts a ON a.query = e.query AND a.attempt = e.attempts),
joined AS (
  SELECT e.*, s.key IS NOT NULL AS seeded, s.lat AS seed_lat, s.lng AS seed_lng, l.status, l.attempts, l.place,
    coalesce(l.status = 'ok' AND l.place.lat IS NOT NULL AND l.place.lng IS NOT NULL, false) AS resolves
  FROM events e LEFT JOIN seed s ON s.key = e.address LEFT JOIN looked l ON l.query = e.address || ',Germany')
SELECT seq, address, eventtype,
  CASE WHEN seeded THEN seed_lat WHEN resolves THEN place.lat END AS lat,
  CASE WHEN seeded THEN seed_lng WHEN resolves THEN place.lng END AS lng,
  CASE WHEN seeded THEN 'cache' WHEN resolves THEN 'lookup'
       WHEN status NOT IN ('ok', 'no_match') THEN 'failed' ELSE 'not_found' END AS outcome,
  CASE WHEN seeded THEN 0 ELSE coalesce(attempts, 1) END::INTEGER AS attempts
FROM joined
"""
