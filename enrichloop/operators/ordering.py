"""Order-dependent scans split into bounded groups.

A running aggregate over a long ordered sequence (all events, or all writes
of one hot key) must not run in a single task. The sequence is cut into
buckets of ``bucket_width`` consecutive order values: a window runs inside
each bucket, and a small table of per-bucket aggregates supplies what the
earlier buckets carry in. Group sizes are bounded by the bucket width, never
by how many rows a key holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichloop.operators.keyed import join_to_keys


def max_before(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    partition_cols: Sequence[str] = (),
    bucket_width: int = 1 << 20,
) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows of lower ``order_col``.

    Rows are compared within ``partition_cols`` groups; null when no lower row.
    ``order_col`` must be an integer column whose values are unique per group.
    """
    parts = list(partition_cols)
    bucketed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    inside = Window.partitionBy(*parts, "_bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucketed = bucketed.withColumn("_inside", F.max(value_col).over(inside))
    per_bucket = bucketed.groupBy(*parts, "_bucket").agg(F.max(value_col).alias("_bucket_max"))
    earlier = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        *parts, "_bucket", F.max("_bucket_max").over(earlier).alias("_carry")
    )
    joined = join_to_keys(bucketed, carry, [*parts, "_bucket"], "left")
    return joined.withColumn(out_col, F.greatest("_inside", "_carry")).drop(
        "_bucket", "_inside", "_carry"
    )
