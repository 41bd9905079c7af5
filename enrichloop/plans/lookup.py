"""Jobs of the lookup side: resolving keys, failures, retries, reply inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichloop.operators.keyed import join_to_keys
from enrichloop.operators.lookup import ambiguous_replies, first_candidates
from enrichloop.plans.common import (
    EVENTS_CTE,
    REPLIES_CTE,
    ROUTED_CTE,
    SEED_CTE,
    events,
    facts,
    raw_events,
    resolver,
    with_ctes,
)
from enrichloop.sources.tables import read_table


def first_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Each reply's first candidate location and candidate count."""
    return first_candidates(read_table(spark, folder, "geocoder_replies"))


FIRST_CANDIDATE_SQL = """
SELECT query, coalesce(len(results), 0)::INTEGER AS n_results,
  results[1].geometry.location.lat AS lat, results[1].geometry.location.lng AS lng
FROM geocoder_replies
"""


def ambiguous_geocodes(spark: SparkSession, folder: str) -> DataFrame:
    """Replies offering several places, with the spread of later candidates around the first."""
    return ambiguous_replies(read_table(spark, folder, "geocoder_replies"))


AMBIGUOUS_GEOCODES_SQL = """
WITH r AS (SELECT query, results, results[1].geometry.location AS f
           FROM geocoder_replies WHERE status = 'ok' AND len(results) >= 2),
c AS (SELECT query, unnest(results[2:]).geometry.location AS l FROM r)
SELECT r.query, len(r.results)::INTEGER AS n_results, r.f.lat AS lat, r.f.lng AS lng,
  (SELECT max(abs(c.l.lat - r.f.lat)) FROM c WHERE c.query = r.query) AS max_dlat,
  (SELECT max(abs(c.l.lng - r.f.lng)) FROM c WHERE c.query = r.query) AS max_dlng
FROM r
"""


def _distinct_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return raw_events(spark, folder).where(F.col("address").isNotNull()).select(F.col("address").alias("key")).distinct()


def external_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct address resolved once through the recorded service replies."""
    looked = resolver(spark, folder).resolve(_distinct_addresses(spark, folder))
    return looked.select("key", "lat", "lng", "status", "error")


ADDRESS_LOOKUPS_CTE = """lookups AS (
  SELECT a.address AS key, coalesce(r.outcome, 'not_found') AS status, r.reply_status,
    CASE WHEN r.outcome = 'ok' THEN r.lat END AS lat,
    CASE WHEN r.outcome = 'ok' THEN r.lng END AS lng,
    CASE WHEN r.outcome = 'error' THEN r.reply_status END AS error
  FROM (SELECT DISTINCT address FROM geo_events WHERE address IS NOT NULL) a
  LEFT JOIN replies r ON r.query = a.address || ',Germany')"""

EXTERNAL_LOOKUP_SQL = with_ctes(REPLIES_CTE, ADDRESS_LOOKUPS_CTE) + """
SELECT key, lat, lng, status, error FROM lookups
"""


def lookup_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Lookups that did not answer: not found or failed, each as a row."""
    looked = resolver(spark, folder).resolve(_distinct_addresses(spark, folder))
    return looked.where(F.col("status") != "ok").select("key", "status", "reply_status")


LOOKUP_FAILURES_SQL = with_ctes(REPLIES_CTE, ADDRESS_LOOKUPS_CTE) + """
SELECT key, status, reply_status FROM lookups WHERE status <> 'ok'
"""


def _event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: number of events, first and last event time."""
    return events(spark, folder).groupBy("address").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def lookup_retry_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Unseeded keys whose lookup failed with an error and that still have parked events."""
    failing = facts(spark, folder).where(~F.col("seeded") & (F.col("status") == "error"))
    return join_to_keys(_event_counts(spark, folder), failing, "address", "inner").select("address", F.col("events").alias("parked"), "reply_status")


ROUTED_SQL = with_ctes(EVENTS_CTE, SEED_CTE, REPLIES_CTE, ROUTED_CTE)

LOOKUP_RETRY_PLAN_SQL = ROUTED_SQL + """
SELECT address, count(*) AS parked, any_value(reply_status) AS reply_status
FROM routed WHERE NOT seeded AND outcome = 'error' GROUP BY address
"""


def pending_after_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Keys still parked after the lossless replay, with their waiting events."""
    parked = facts(spark, folder).where(~F.col("seeded") & (F.col("status") != "ok"))
    return join_to_keys(_event_counts(spark, folder), parked, "address", "inner").select(
        "address",
        "events",
        "first_ts",
        "last_ts",
        F.when(F.col("status") == "error", F.lit("error")).otherwise(F.lit("not_found")).alias("reason"),
    )


PENDING_AFTER_REPLAY_SQL = ROUTED_SQL + """
SELECT address, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts,
  CASE WHEN any_value(outcome) = 'error' THEN 'error' ELSE 'not_found' END AS reason
FROM routed WHERE NOT seeded AND outcome <> 'ok' GROUP BY address
"""
