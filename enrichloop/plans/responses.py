"""Jobs on the response side: releasing parked events and filling the cache.

A parked event (its key missed the seed cache) is released by the first
usable response of its key, by ``(ts, seq)``, at or after the event's time.
Responses with a null coordinate are tolerated but release nothing, and a
repeated response finds nothing left to release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichloop.config import DEFAULT, EnrichConfig
from enrichloop.operators.asof import asof_match
from enrichloop.operators.keyed import join_to_keys, stored_keys
from enrichloop.plans.common import EVENTS_CTE, SEED_CTE, changelog, events, raw_events, seed, with_ctes
from enrichloop.plans.storage import publish_snapshot, read_current_snapshot
from enrichloop.session import run_dir
from enrichloop.sources.tables import read_table


def responses(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup responses, one row per seq (repeats of a seq are identical copies)."""
    return read_table(spark, folder, "geo_responses").distinct()


def usable_responses(spark: SparkSession, folder: str) -> DataFrame:
    return responses(spark, folder).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())


def _split_by_seed(spark: SparkSession, folder: str, cfg: EnrichConfig) -> tuple[DataFrame, DataFrame]:
    seeded = seed(spark, folder, cfg).select(
        F.col("key").alias("address"), F.col("lat").alias("seed_lat"), F.col("lng").alias("seed_lng"),
        F.lit(True).alias("in_seed"),
    )
    probed = join_to_keys(events(spark, folder), seeded, "address", "left")
    hits = probed.where(F.col("in_seed").isNotNull())
    parked = probed.where(F.col("in_seed").isNull()).select("seq", "ts", "address", "eventtype")
    return hits, parked


def _released(spark: SparkSession, folder: str, parked: DataFrame) -> DataFrame:
    usable = usable_responses(spark, folder).select("key", "ts", "seq", "lat", "lng")
    matched = asof_match(parked, usable, "address", "key", "forward")
    return matched.where(F.col("match").isNotNull()).select(
        "seq", "ts", "address", "eventtype",
        F.col("match.lat").alias("lat"), F.col("match.lng").alias("lng"),
        F.col("match.seq").alias("response_seq"), F.col("match.ts").alias("response_ts"),
    )


def resolve_pending(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """Parked events released by their key's first usable response at or after them.

    Released events leave the pending table, and their coordinates enter the
    cache; both are written.
    """
    out = out or run_dir(spark, "resolve_pending")
    _, parked = _split_by_seed(spark, folder, cfg)
    parked.write.mode("overwrite").parquet(f"{out}/pending_before")
    parked = spark.read.parquet(f"{out}/pending_before")
    _released(spark, folder, parked).write.mode("overwrite").parquet(f"{out}/released")
    released = spark.read.parquet(f"{out}/released")
    parked.join(released.select("seq"), "seq", "left_anti").write.mode("overwrite").parquet(f"{out}/pending")
    cache = released.groupBy(F.col("address").alias("key")).agg(
        F.max_by(F.struct("lat", "lng"), F.struct("response_ts", "response_seq")).alias("c")
    )
    cache.select("key", "c.lat", "c.lng").write.mode("overwrite").parquet(f"{out}/cache_delta")
    return released.select("seq", "address", "eventtype", "lat", "lng", "response_seq")


USABLE_RESPONSES_CTE = """usable AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key, ts ORDER BY seq) AS rn
    FROM (SELECT DISTINCT * FROM geo_responses WHERE lat IS NOT NULL AND lng IS NOT NULL))
  WHERE rn = 1)"""

PARKED_CTE = """parked AS (SELECT e.* FROM events e ANTI JOIN seed s ON s.key = e.address)"""

RESOLVE_PENDING_SQL = with_ctes(EVENTS_CTE, SEED_CTE, USABLE_RESPONSES_CTE, PARKED_CTE) + """
SELECT p.seq, p.address, p.eventtype, u.lat, u.lng, u.seq AS response_seq
FROM parked p ASOF JOIN usable u ON p.address = u.key AND p.ts <= u.ts
"""


def union_enriched(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Cache hits and events released by responses, as one enriched output."""
    hits, parked = _split_by_seed(spark, folder, cfg)
    from_cache = hits.select(
        "seq", "address", "eventtype", F.col("seed_lat").alias("lat"), F.col("seed_lng").alias("lng"),
        F.lit("cache").alias("source"),
    )
    from_responses = _released(spark, folder, parked).select(
        "seq", "address", "eventtype", "lat", "lng", F.lit("response").alias("source")
    )
    return from_cache.unionByName(from_responses)


UNION_ENRICHED_SQL = with_ctes(EVENTS_CTE, SEED_CTE, USABLE_RESPONSES_CTE, PARKED_CTE) + """
SELECT e.seq, e.address, e.eventtype, s.lat, s.lng, 'cache' AS source FROM events e JOIN seed s ON s.key = e.address
UNION ALL
SELECT p.seq, p.address, p.eventtype, u.lat, u.lng, 'response' AS source
FROM parked p ASOF JOIN usable u ON p.address = u.key AND p.ts <= u.ts
"""


def pending_cleanup(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """The pending table rewritten without the events a response has released.

    An event is released when its key has a usable response at or after it,
    i.e. when the key's latest usable response is not older than the event.
    """
    out = out or run_dir(spark, "pending_cleanup")
    _, parked = _split_by_seed(spark, folder, cfg)
    latest = usable_responses(spark, folder).groupBy(F.col("key").alias("address")).agg(
        F.max("ts").alias("last_answer")
    )
    joined = join_to_keys(parked, latest, "address", "left")
    kept = joined.where(F.col("last_answer").isNull() | (F.col("last_answer") < F.col("ts")))
    kept.select("seq", "ts", "address", "eventtype").write.mode("overwrite").parquet(f"{out}/pending")
    return spark.read.parquet(f"{out}/pending")


PENDING_CLEANUP_SQL = with_ctes(EVENTS_CTE, SEED_CTE, USABLE_RESPONSES_CTE, PARKED_CTE) + """
SELECT p.seq, p.ts, p.address, p.eventtype FROM parked p
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.key = p.address AND u.ts >= p.ts)
"""


def sink_cache_upsert(
    spark: SparkSession, folder: str, snapshot_root: str | None = None, cfg: EnrichConfig = DEFAULT
) -> DataFrame:
    """Merge the responses that released a parked event into the cache as upserts.

    Per key the write with the greatest ts wins; on equal ts a response beats
    a changelog row, then the greater seq wins. The merged table is published
    as a new snapshot; re-running the same input publishes the same rows.
    """
    root = snapshot_root or f"{run_dir(spark, 'sink_cache_upsert')}/cache"
    _, parked = _split_by_seed(spark, folder, cfg)
    releasing = stored_keys(_released(spark, folder, parked).select(F.col("response_seq").alias("seq")).distinct())
    answers = usable_responses(spark, folder).join(releasing, "seq", "left_semi").select(
        "key", "lat", "lng", F.lit(False).alias("deleted"), "ts", "seq", F.lit(1).alias("prio"),
        F.lit("response").alias("origin"),
    )
    writes = changelog(spark, folder).select(
        "key", "lat", "lng", "deleted", "ts", "seq", F.lit(0).alias("prio"), F.lit("changelog").alias("origin")
    )
    merged = answers.unionByName(writes).groupBy("key").agg(
        F.max_by(F.struct("lat", "lng", "deleted", "ts", "origin"), F.struct("ts", "prio", "seq")).alias("w")
    )
    table = merged.where(~F.col("w.deleted")).select("key", "w.lat", "w.lng", "w.ts", "w.origin")
    publish_snapshot(table, root)
    return read_current_snapshot(spark, root)


SINK_CACHE_UPSERT_SQL = with_ctes(EVENTS_CTE, SEED_CTE, USABLE_RESPONSES_CTE, PARKED_CTE) + """,
w AS (
  SELECT DISTINCT u.key, u.lat, u.lng, false AS deleted, u.ts, u.seq, 1 AS prio, 'response' AS origin
  FROM parked p ASOF JOIN usable u ON p.address = u.key AND p.ts <= u.ts
  UNION ALL
  SELECT key, lat, lng, deleted, ts, seq, 0 AS prio, 'changelog' AS origin FROM cache_changelog)
SELECT key, lat, lng, ts, origin FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, prio DESC, seq DESC) AS rn FROM w)
WHERE rn = 1 AND NOT deleted
"""


def response_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Each response classified: null coordinates, unsolicited, repeat, echo mismatch or normal."""
    resp = responses(spark, folder)
    asked = raw_events(spark, folder).where(F.col("address").isNotNull()).select(
        F.col("address").alias("key"), F.lit(True).alias("asked")
    ).distinct()
    first_usable = (
        resp.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
        .groupBy("key")
        .agg(F.min(F.struct("ts", "seq")).alias("first"))
    )
    joined = resp.join(asked, "key", "left").join(first_usable, "key", "left")
    kind = (
        F.when(F.col("lat").isNull() | F.col("lng").isNull(), F.lit("null_coordinates"))
        .when(F.col("asked").isNull(), F.lit("unsolicited"))
        .when(F.struct("ts", "seq") > F.col("first"), F.lit("repeat"))
        .when(F.col("address") != F.col("key"), F.lit("echo_mismatch"))
        .otherwise(F.lit("normal"))
    )
    return joined.select("seq", "key", kind.alias("kind"))


RESPONSE_ANOMALIES_SQL = """
WITH r AS (SELECT DISTINCT * FROM geo_responses),
asked AS (SELECT DISTINCT address FROM geo_events WHERE address IS NOT NULL)
SELECT r.seq, r.key,
  CASE WHEN r.lat IS NULL OR r.lng IS NULL THEN 'null_coordinates'
       WHEN r.key NOT IN (SELECT address FROM asked) THEN 'unsolicited'
       WHEN EXISTS (SELECT 1 FROM r r2 WHERE r2.key = r.key AND r2.lat IS NOT NULL AND r2.lng IS NOT NULL
                    AND (r2.ts < r.ts OR (r2.ts = r.ts AND r2.seq < r.seq))) THEN 'repeat'
       WHEN r.address <> r.key THEN 'echo_mismatch'
       ELSE 'normal' END AS kind
FROM r
"""
