"""Publish events again whose cached position was corrected after they were enriched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichloop.operators.asof import asof_writes
from enrichloop.operators.changelog import last_writes
from enrichloop.operators.keyed import join_to_keys, stored_keys
from enrichloop.plans.common import EVENTS_CTE, changelog, events, with_ctes
from enrichloop.plans.storage import exists
from enrichloop.session import run_dir


def corrected_events(events: DataFrame, changelog: DataFrame) -> DataFrame:
    """Events served from a live cache row whose key is live today at another position.

    An event used the last write at or before its own time. Events without one,
    and those whose key has been deleted since, need no correction.
    """
    used = asof_writes(events, changelog).where(~F.col("hit.deleted"))
    current = last_writes(changelog).where(~F.col("deleted"))
    current = current.select(F.col("key").alias("address"), "lat", "lng", F.col("ts").alias("corrected_ts"))
    used = used.select("seq", "address", "eventtype", F.col("hit.lat").alias("old_lat"), F.col("hit.lng").alias("old_lng"))
    moved = ~(F.col("old_lat").eqNullSafe(F.col("lat")) & F.col("old_lng").eqNullSafe(F.col("lng")))
    return join_to_keys(used, current, "address", "inner").where(moved).select(
        "seq", "address", "eventtype", "old_lat", "old_lng", "lat", "lng", "corrected_ts"
    )


def republish_corrected_positions(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append corrections to ``table`` that it doesn't hold yet, and return all that apply now."""
    table = table or f"{run_dir(spark, 'republish_corrected_positions')}/corrections"
    found = stored_keys(corrected_events(events(spark, folder), changelog(spark, folder)))
    new = found
    if exists(spark, table):
        published = spark.read.schema(found.schema).parquet(table).alias("p")
        same = [F.col(f"f.{c}").eqNullSafe(F.col(f"p.{c}")) for c in ("corrected_ts", "lat", "lng")]
        new = found.alias("f").join(published, [F.col("f.seq") == F.col("p.seq"), *same], "left_anti")
    new.write.mode("append").parquet(table)
    return found


REPUBLISH_CORRECTED_POSITIONS_SQL = with_ctes(EVENTS_CTE) + """,
w AS (SELECT DISTINCT key, lat, lng, deleted, ts, seq FROM cache_changelog),
current AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC, seq DESC) = 1),
used AS (
  SELECT e.seq, e.address, e.eventtype, w.lat AS old_lat, w.lng AS old_lng, w.deleted
  FROM events e JOIN w ON w.key = e.address AND w.ts <= e.ts
  QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY w.ts DESC, w.seq DESC) = 1)
SELECT u.seq, u.address, u.eventtype, u.old_lat, u.old_lng, c.lat, c.lng, c.ts AS corrected_ts
FROM used u JOIN current c ON c.key = u.address
WHERE NOT u.deleted AND NOT c.deleted AND (u.old_lat IS DISTINCT FROM c.lat OR u.old_lng IS DISTINCT FROM c.lng)
"""
