"""A keyed changelog reduced to a table: the last write per key wins.

Writes are ordered by ``(ts, seq)``: a write with a later ``ts`` wins even if
it was delivered earlier, and ``seq`` decides only between writes with the
same ``ts``. A winning delete removes the key; a later live write brings it
back. Redelivered rows repeat their ``seq`` with identical values and so
never change a winner. The reduction is a partial aggregation, so a key with
many writes is pre-reduced on every worker before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichloop.functions.time import from_micros, to_micros
from enrichloop.operators.ordering import max_before

LIVE_COLUMNS = ("key", "lat", "lng", "ts", "seq")


def last_writes(changelog: DataFrame) -> DataFrame:
    """Per key, its winning row by ``(ts, seq)``, deletes included."""
    values = [c for c in changelog.columns if c != "key"]
    winner = F.max_by(F.struct(*values), F.struct("ts", "seq"))
    return changelog.groupBy("key").agg(winner.alias("_w")).select("key", "_w.*")


def live_rows(changelog: DataFrame) -> DataFrame:
    """The table the changelog describes: one row per key whose winner is live."""
    return last_writes(changelog).where(~F.col("deleted")).select(*LIVE_COLUMNS)


def written_until(changelog: DataFrame, at: Column, inclusive: bool = True) -> DataFrame:
    """Only the writes at or before (or strictly before) an instant."""
    return changelog.where(F.col("ts") <= at if inclusive else F.col("ts") < at)


def snapshot_asof(changelog: DataFrame, as_of_us: int) -> DataFrame:
    """The table as it stood at an instant; a write at that instant is seen."""
    return live_rows(written_until(changelog, from_micros(F.lit(as_of_us))))


def seed_cache(changelog: DataFrame, cutoff_us: int) -> DataFrame:
    """The cache as it stood just before ``cutoff``: key, lat, lng and fill time ``ts``."""
    before = written_until(changelog, from_micros(F.lit(cutoff_us)), inclusive=False)
    return live_rows(before).select("key", "lat", "lng", "ts")


def entries_valid_at(changelog: DataFrame, at_us: int, ttl_us: int) -> DataFrame:
    """Entries serving at an instant: filled at or before it and less than ``ttl`` earlier.

    A read does not extend an entry; only a new write refills it.
    """
    live = live_rows(written_until(changelog, from_micros(F.lit(at_us))))
    fresh = F.lit(at_us) < to_micros("ts") + F.lit(ttl_us)
    return live.where(fresh).select(
        "key",
        "lat",
        "lng",
        F.col("ts").alias("filled"),
        from_micros(to_micros("ts") + F.lit(ttl_us)).alias("expires"),
    )


def compacted(changelog: DataFrame) -> DataFrame:
    """The live rows as a changelog again; reducing it once more changes nothing."""
    return live_rows(changelog).select(
        "key", "lat", "lng", F.lit(False).alias("deleted"), "ts", "seq"
    )


def audit(changelog: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """Per key: writes, deliveries, deletes, positions, time range, ties, late writes, liveness."""
    writes = changelog.groupBy("key", "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in ("ts", "deleted", "lat", "lng")],
    )
    ties = (
        writes.groupBy("key", "ts")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("key")
        .agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("same_ts_writes"))
    )
    late = (
        max_before(writes.select("key", "seq", "ts"), "seq", "ts", "_prior", ["key"], bucket_width)
        .groupBy("key")
        .agg(F.count_if(F.col("_prior") > F.col("ts")).alias("late_writes"))
    )
    live_position = F.when(~F.col("deleted"), F.struct("lat", "lng"))
    per_key = writes.groupBy("key").agg(
        F.count(F.lit(1)).alias("writes"),
        F.sum("copies").alias("deliveries"),
        F.count_if(F.col("deleted")).alias("deletes"),
        F.count_distinct(live_position).alias("positions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        (~F.max_by("deleted", F.struct("ts", "seq"))).alias("live"),
    )
    return (
        per_key.join(ties, "key")
        .join(late, "key")
        .select(
            "key",
            "writes",
            "deliveries",
            "deletes",
            "positions",
            "first_ts",
            "last_ts",
            F.col("same_ts_writes").cast("bigint").alias("same_ts_writes"),
            "late_writes",
            "live",
        )
    )
