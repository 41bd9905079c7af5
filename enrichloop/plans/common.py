"""Inputs shared by the jobs, and the SQL fragments that state them.

Every job reads its tables from a folder given as an argument. The SQL
fragments below restate the same inputs for DuckDB over tables registered
under their own names; jobs that can be stated in SQL compose them into a SQL
statement of the same result, kept beside their code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrichloop.config import DEFAULT, EnrichConfig
from enrichloop.operators.changelog import seed_cache
from enrichloop.operators.events import is_valid_event
from enrichloop.operators.lookup import ReplyTableResolver
from enrichloop.operators.routing import key_facts, route_events
from enrichloop.sources.tables import read_table


def raw_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "geo_events")


def events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events, one per seq: seq, ts, address, eventtype."""
    valid = raw_events(spark, folder).where(is_valid_event())
    return valid.select("seq", "ts", "address", "eventtype").distinct()


def valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with an address and a payload, redelivered copies included: enough for key facts."""
    return raw_events(spark, folder).where(is_valid_event()).select("seq", "ts", "address", "eventtype")


def changelog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cache_changelog")


def seed(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    return seed_cache(changelog(spark, folder), cfg.seed_cutoff_us)


def resolver(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> ReplyTableResolver:
    return ReplyTableResolver(read_table(spark, folder, "geocoder_replies"), cfg.country_suffix)


def facts(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    return key_facts(valid_rows(spark, folder), seed(spark, folder, cfg), resolver(spark, folder, cfg), cfg)


def routed(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    return route_events(events(spark, folder), facts(spark, folder, cfg), cfg)


# --- SQL fragments (DuckDB) -------------------------------------------------

EVENTS_CTE = """events AS (
  SELECT DISTINCT seq, ts, address, eventtype FROM geo_events
  WHERE address IS NOT NULL AND eventtype IS NOT NULL)"""

SEED_CTE = """seed AS (
  SELECT key, lat, lng, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, seq DESC) AS rn
    FROM cache_changelog WHERE ts < TIMESTAMPTZ '2026-03-01 00:00:00+00')
  WHERE rn = 1 AND NOT deleted)"""

REPLIES_CTE = """replies AS (
  SELECT query, status AS reply_status,
    CASE WHEN status = 'ok' AND results[1].geometry.location.lat IS NOT NULL
              AND results[1].geometry.location.lng IS NOT NULL THEN 'ok'
         WHEN status NOT IN ('ok', 'no_match') THEN 'error'
         ELSE 'not_found' END AS outcome,
    results[1].geometry.location.lat AS lat,
    results[1].geometry.location.lng AS lng
  FROM geocoder_replies)"""

ROUTED_CTE = """routed AS (
  SELECT e.seq, e.ts, e.address, e.eventtype,
    s.key IS NOT NULL AS seeded,
    coalesce(r.outcome, 'not_found') AS outcome,
    r.reply_status,
    min(e.ts) OVER (PARTITION BY e.address) AS t0,
    CASE WHEN s.key IS NOT NULL THEN 'hit'
         WHEN coalesce(r.outcome, 'not_found') <> 'ok' THEN 'unresolved'
         WHEN e.ts < min(e.ts) OVER (PARTITION BY e.address) + INTERVAL 24 HOUR THEN 'resolved'
         ELSE 'hit' END AS route,
    CASE WHEN s.key IS NOT NULL THEN s.lat WHEN r.outcome = 'ok' THEN r.lat END AS lat,
    CASE WHEN s.key IS NOT NULL THEN s.lng WHEN r.outcome = 'ok' THEN r.lng END AS lng
  FROM events e
  LEFT JOIN seed s ON s.key = e.address
  LEFT JOIN replies r ON r.query = e.address || ',Germany')"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
