"""Per-key chains of events that are at least a gap apart.

Several replays need, per key, the sequence ``r1 = first candidate time``,
``r(k+1) = first candidate time >= r(k) + gap``: a lookup retried after a
failure, or a cache entry refilled after it expires.

Every candidate time is first matched with the one that would follow it. Then
chains double in length each round: those reached so far jump ahead by as many
steps as they have, and two jumps make one of twice the length. The rounds
number log2(span / gap), and all joins are on key and time together, so a key
with many events is spread like any other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichloop.operators.asof import asof_match
from enrichloop.operators.keyed import stored_keys


def gap_chains(candidates: DataFrame, gap_us: int) -> DataFrame:
    """Chains of candidate times per key: first time, then first time at least ``gap_us`` later, ...

    ``candidates`` has columns ``key`` and ``at_us`` (microseconds); rows with a
    null key or time are ignored. Returns key, at_us, step (1-based).
    """
    if gap_us <= 0:
        raise ValueError("gap_us must be positive")
    times = stored_keys(candidates.where("key is not null and at_us is not null").select("key", "at_us").distinct())
    at = lambda us: F.timestamp_micros(us).alias("ts")
    following = asof_match(
        times.select("key", "at_us", at(F.col("at_us") + gap_us)),
        times.select("key", "at_us", at(F.col("at_us")), F.col("at_us").alias("seq")),
        "key", "key", "forward",
    )
    jumps = stored_keys(following.select("key", "at_us", F.col("match.at_us").alias("to_us")).where("to_us is not null"))
    reached = stored_keys(times.groupBy("key").agg(F.min("at_us").alias("at_us")))
    while True:
        ahead = stored_keys(reached.join(jumps, ["key", "at_us"]).select("key", F.col("to_us").alias("at_us")))
        if ahead.isEmpty():
            break
        reached = reached.unionByName(ahead)
        onward = jumps.select("key", F.col("at_us").alias("to_us"), F.col("to_us").alias("end_us"))
        jumps = stored_keys(jumps.join(onward, ["key", "to_us"]).select("key", "at_us", F.col("end_us").alias("to_us")))
    step = F.row_number().over(Window.partitionBy("key").orderBy("at_us"))  # at most span / gap rows a key
    return reached.select("key", "at_us", step.alias("step"))
