"""As-of joins: each left row meets the nearest right row of its key in time.

``backward``: the right row with the greatest ``(ts, seq)`` among rows with
``ts`` at or before the left row's (a change at the same instant is seen).
``forward``: the right row with the least ``(ts, seq)`` among rows with ``ts``
at or after the left row's (an answer at the same instant counts).

Time is cut into buckets of ``bucket_us``. Inside a bucket, left and right
rows of one key are merged in time order and each left row takes the last
right row passed. What other buckets carry in comes from a small table of
per-bucket winners, scanned per key over buckets only. No task ever holds all
rows of one key, however hot it is, and no pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichloop.functions.time import to_micros

MINUTE_US = 60_000_000


def asof_match(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    direction: str = "backward",
    bucket_us: int = MINUTE_US,
) -> DataFrame:
    """``left``'s columns plus ``match``: a struct of the matching right row, or null.

    Both sides need a ``ts`` column; ``right`` also needs ``seq``, which breaks
    ties between right rows at the same instant.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    backward = direction == "backward"
    bucket = F.floor(to_micros("_t") / F.lit(bucket_us))
    lhs = left.select(
        F.col(left_key).alias("_k"), F.col("ts").alias("_t"), F.struct(*[F.col(c) for c in left.columns]).alias("_l")
    ).withColumn("_b", bucket)
    rhs = (
        right.where(F.col(right_key).isNotNull())
        .select(
            F.col(right_key).alias("_k"),
            F.col("ts").alias("_t"),
            F.col("seq").alias("_s"),
            F.struct(*[F.col(c) for c in right.columns]).alias("_r"),
        )
        .withColumn("_b", bucket)
    )

    merged = lhs.withColumn("_side", F.lit(1)).unionByName(
        rhs.withColumn("_side", F.lit(0)), allowMissingColumns=True
    )
    if backward:
        order = [F.asc("_t"), F.asc("_side"), F.asc("_s")]
    else:
        order = [F.desc("_t"), F.asc("_side"), F.desc("_s")]
    inside = Window.partitionBy("_k", "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    in_bucket = (
        merged.withColumn("_in", F.last("_r", ignorenulls=True).over(inside))
        .where(F.col("_side") == 1)
        .select("_k", "_b", "_l", "_in")
    )

    pick = F.max_by if backward else F.min_by
    winners = rhs.groupBy("_k", "_b").agg(pick("_r", F.struct("_t", "_s")).alias("_w"))
    asked = lhs.select("_k", "_b").distinct()
    marks = asked.withColumn("_side", F.lit(0)).unionByName(
        winners.withColumn("_side", F.lit(1)), allowMissingColumns=True
    )
    bucket_order = F.asc("_b") if backward else F.desc("_b")
    earlier = Window.partitionBy("_k").orderBy(bucket_order, F.asc("_side")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = (
        marks.withColumn("_carry", F.last("_w", ignorenulls=True).over(earlier))
        .where(F.col("_side") == 0)
        .select("_k", "_b", "_carry")
    )
    joined = in_bucket.join(carry, ["_k", "_b"], "left")
    return joined.select("_l.*", F.coalesce("_in", "_carry").alias("match"))


def asof_writes(events: DataFrame, changelog: DataFrame, bucket_us: int = MINUTE_US) -> DataFrame:
    """Events plus ``hit``: the changelog write applying at each event's time, or null."""
    writes = changelog.dropDuplicates(["key", "seq"]).select("key", "ts", "seq", "lat", "lng", "deleted")
    matched = asof_match(events, writes, "address", "key", "backward", bucket_us)
    return matched.withColumnRenamed("match", "hit")
