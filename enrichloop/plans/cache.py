"""Jobs over the cache changelog: the current table, snapshots, expiry, audit."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from enrichloop.config import epoch_micros, micros
from enrichloop.operators import changelog as cl
from enrichloop.plans.common import changelog
from enrichloop.plans.storage import publish_snapshot, read_current_snapshot
from enrichloop.session import run_dir

SNAPSHOT_AS_OF = datetime(2026, 3, 15, tzinfo=timezone.utc)
EXPIRY_AT = datetime(2026, 3, 20, tzinfo=timezone.utc)
EXPIRY_TTL = timedelta(days=7)


def latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The cache table: per key its last write by (ts, seq), unless that write is a delete."""
    return cl.live_rows(changelog(spark, folder))


LATEST_BY_KEY_SQL = """
SELECT key, lat, lng, ts, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, seq DESC) AS rn
  FROM cache_changelog)
WHERE rn = 1 AND NOT deleted
"""


def cache_snapshot_asof(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """The cache as it stood at ``as_of``."""
    return cl.snapshot_asof(changelog(spark, folder), epoch_micros(as_of))


CACHE_SNAPSHOT_ASOF_SQL = """
SELECT key, lat, lng, ts, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, seq DESC) AS rn
  FROM cache_changelog WHERE ts <= TIMESTAMPTZ '2026-03-15 00:00:00+00')
WHERE rn = 1 AND NOT deleted
"""


def cache_expiry(
    spark: SparkSession, folder: str, at: datetime = EXPIRY_AT, ttl: timedelta = EXPIRY_TTL
) -> DataFrame:
    """Entries still serving at ``at``: filled less than ``ttl`` before it."""
    return cl.entries_valid_at(changelog(spark, folder), epoch_micros(at), micros(ttl))


CACHE_EXPIRY_SQL = """
SELECT key, lat, lng, ts AS filled, ts + INTERVAL 7 DAY AS expires FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, seq DESC) AS rn
  FROM cache_changelog WHERE ts <= TIMESTAMPTZ '2026-03-20 00:00:00+00')
WHERE rn = 1 AND NOT deleted AND TIMESTAMPTZ '2026-03-20 00:00:00+00' < ts + INTERVAL 7 DAY
"""


def compact_cache_log(spark: SparkSession, folder: str, snapshot_root: str | None = None) -> DataFrame:
    """Write the live rows as a new snapshot and return it as readers now see it.

    The snapshot is itself a changelog (deleted = false on every row), so it
    can replace the deltas it was built from; reducing it again is a no-op.
    """
    root = snapshot_root or f"{run_dir(spark, 'compact_cache_log')}/snapshots"
    publish_snapshot(cl.compacted(changelog(spark, folder)), root)
    return read_current_snapshot(spark, root)


COMPACT_CACHE_LOG_SQL = """
SELECT key, lat, lng, false AS deleted, ts, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, seq DESC) AS rn
  FROM cache_changelog)
WHERE rn = 1 AND NOT deleted
"""


def cache_changelog_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: writes, repeated deliveries, deletes, positions, ties, late writes, liveness."""
    return cl.audit(changelog(spark, folder))


CACHE_CHANGELOG_AUDIT_SQL = """
WITH w AS (
  SELECT key, seq, any_value(ts) AS ts, any_value(deleted) AS deleted,
         any_value(lat) AS lat, any_value(lng) AS lng, count(*) AS copies
  FROM cache_changelog GROUP BY key, seq),
lw AS (
  SELECT *,
    max(ts) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior,
    count(*) OVER (PARTITION BY key, ts) AS n_same,
    row_number() OVER (PARTITION BY key ORDER BY ts DESC, seq DESC) AS rn
  FROM w)
SELECT key, count(*) AS writes, sum(copies)::BIGINT AS deliveries,
  count(*) FILTER (WHERE deleted) AS deletes,
  count(DISTINCT CASE WHEN NOT deleted THEN {'lat': lat, 'lng': lng} END) AS positions,
  min(ts) AS first_ts, max(ts) AS last_ts,
  count(*) FILTER (WHERE n_same > 1) AS same_ts_writes,
  count(*) FILTER (WHERE prior > ts) AS late_writes,
  bool_or(rn = 1 AND NOT deleted) AS live
FROM lw GROUP BY key
"""
