"""Jobs probing the cache: inner, left, anti and sharded joins, the as-of join, misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichloop.config import DEFAULT, EnrichConfig
from enrichloop.operators.asof import asof_writes
from enrichloop.operators.changelog import live_rows
from enrichloop.operators.keyed import join_to_keys, stored_keys
from enrichloop.plans.common import EVENTS_CTE, SEED_CTE, changelog, events, seed, with_ctes
from enrichloop.session import run_dir


def _seed_side(spark: SparkSession, folder: str, cfg: EnrichConfig) -> DataFrame:
    return seed(spark, folder, cfg).select(F.col("key").alias("address"), "lat", "lng")


def cache_join_left(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Every event with the seed cache's coordinates, null on a miss: one probe per event."""
    probed = join_to_keys(events(spark, folder), _seed_side(spark, folder, cfg), "address", "left")
    return probed.select("seq", "address", "eventtype", "lat", "lng")


def cache_join_inner(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """The events whose key the seed cache holds, with its coordinates."""
    probed = join_to_keys(events(spark, folder), _seed_side(spark, folder, cfg), "address", "inner")
    return probed.select("seq", "address", "eventtype", "lat", "lng")


def cache_join_anti(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """The events the seed cache misses."""
    missed = join_to_keys(events(spark, folder), _seed_side(spark, folder, cfg), "address", "left_anti")
    return missed.select("seq", "ts", "address", "eventtype")


def cache_join_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Left join to the whole current cache, sharded by key on both sides.

    The cache is assumed too large to copy to every worker, so the join is a
    shuffled sort-merge join; adaptive execution splits a hot key's partition.
    """
    cache = stored_keys(live_rows(changelog(spark, folder)).select(F.col("key").alias("address"), "lat", "lng"))
    joined = events(spark, folder).join(cache.hint("merge"), "address", "left")
    return joined.select("seq", "address", "eventtype", "lat", "lng")


SEED_PROBE_SQL = with_ctes(EVENTS_CTE, SEED_CTE)

CACHE_JOIN_LEFT_SQL = SEED_PROBE_SQL + """
SELECT e.seq, e.address, e.eventtype, s.lat, s.lng FROM events e LEFT JOIN seed s ON s.key = e.address
"""

CACHE_JOIN_INNER_SQL = SEED_PROBE_SQL + """
SELECT e.seq, e.address, e.eventtype, s.lat, s.lng FROM events e JOIN seed s ON s.key = e.address
"""

CACHE_JOIN_ANTI_SQL = SEED_PROBE_SQL + """
SELECT e.seq, e.ts, e.address, e.eventtype FROM events e ANTI JOIN seed s ON s.key = e.address
"""

CACHE_JOIN_PARTITIONED_SQL = with_ctes(EVENTS_CTE) + """,
cache AS (
  SELECT key, lat, lng FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, seq DESC) AS rn FROM cache_changelog)
  WHERE rn = 1 AND NOT deleted)
SELECT e.seq, e.address, e.eventtype, c.lat, c.lng FROM events e LEFT JOIN cache c ON c.key = e.address
"""


def table_join_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each event enriched from the cache as it stood at the event's time."""
    joined = asof_writes(events(spark, folder), changelog(spark, folder))
    live = ~F.col("hit.deleted")
    return joined.select(
        "seq",
        "address",
        "eventtype",
        F.when(live, F.col("hit.lat")).alias("lat"),
        F.when(live, F.col("hit.lng")).alias("lng"),
        F.col("hit.ts").alias("cache_ts"),
    )


TABLE_JOIN_ASOF_SQL = with_ctes(EVENTS_CTE) + """,
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key, ts ORDER BY seq DESC) AS rn
    FROM (SELECT DISTINCT key, lat, lng, deleted, ts, seq FROM cache_changelog))
  WHERE rn = 1)
SELECT e.seq, e.address, e.eventtype,
  CASE WHEN NOT w.deleted THEN w.lat END AS lat,
  CASE WHEN NOT w.deleted THEN w.lng END AS lng,
  w.ts AS cache_ts
FROM events e ASOF LEFT JOIN w ON e.address = w.key AND e.ts >= w.ts
"""


def misses(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    return cache_join_anti(spark, folder, cfg)


def project_pending(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Missed events as parked entries, written to a durable pending table and read back."""
    out = out or run_dir(spark, "project_pending")
    parked = misses(spark, folder).select(
        F.col("address").alias("key"),
        "seq",
        "ts",
        "address",
        "eventtype",
        F.lit(None).cast("double").alias("lat"),
        F.lit(None).cast("double").alias("lng"),
    )
    parked.write.mode("overwrite").parquet(f"{out}/pending")
    return spark.read.parquet(f"{out}/pending")


PROJECT_PENDING_SQL = SEED_PROBE_SQL + """
SELECT e.address AS key, e.seq, e.ts, e.address, e.eventtype, NULL::DOUBLE AS lat, NULL::DOUBLE AS lng
FROM events e ANTI JOIN seed s ON s.key = e.address
"""


def project_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One lookup request per missed event, carrying only the address."""
    return misses(spark, folder).select("seq", F.col("address").alias("key"), "address")


PROJECT_REQUESTS_SQL = SEED_PROBE_SQL + """
SELECT e.seq, e.address AS key, e.address FROM events e ANTI JOIN seed s ON s.key = e.address
"""


def miss_keys_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct uncached keys, each to be looked up once."""
    keys = events(spark, folder).groupBy("address").agg(F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"))
    return join_to_keys(keys, _seed_side(spark, folder, DEFAULT), "address", "left_anti")


MISS_KEYS_DISTINCT_SQL = SEED_PROBE_SQL + """
SELECT e.address, count(*) AS events, min(e.ts) AS first_ts
FROM events e ANTI JOIN seed s ON s.key = e.address GROUP BY e.address
"""


def cache_age_at_hit(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, how old the cache entry was when it served an event, in hours.

    Each event meets the cache as it stood at its own time (the as-of join);
    an event that finds a live entry is a hit, and its age is the time since
    that entry was written. The quantiles come from a fixed-size sketch per day
    and guide the choice of a cache time to live.
    """
    from enrichloop.functions.time import to_micros, utc_day

    joined = asof_writes(events(spark, folder), changelog(spark, folder))
    hits = joined.where(F.col("hit").isNotNull() & ~F.col("hit.deleted"))
    age = (to_micros("ts") - to_micros(F.col("hit.ts"))).cast("double") / F.lit(3_600_000_000.0)
    daily = hits.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.percentile_approx(age, [0.5, 0.9], 10_000).alias("q"),
        F.max(age).alias("max_age_hours"),
    )
    return daily.select(
        "day", "hits", F.col("q")[0].alias("p50_age_hours"), F.col("q")[1].alias("p90_age_hours"), "max_age_hours"
    )
