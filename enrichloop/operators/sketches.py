"""Bounded-memory summaries for planning at scale.

``heavy_hitters`` keeps a Misra-Gries summary of at most ``k`` counters per
partition. Each Arrow batch is counted with vectorised pandas, added to the
summary, and the summary is cut back to ``k`` counters by subtracting the
(k+1)-th largest count. Summaries are mergeable: adding them over partitions
undercounts any key by at most N / (k + 1) in total, whatever the skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichloop.session import ship_package

_SUMMARY_SCHEMA = "key string, count long, is_total boolean"


def _misra_gries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            total += len(batch)
            summary = summary.add(batch["key"].value_counts(), fill_value=0)
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        out = pd.DataFrame(
            {"key": summary.index.astype(object), "count": summary.values.astype("int64"), "is_total": False}
        )
        yield pd.concat(
            [out, pd.DataFrame({"key": [None], "count": [total], "is_total": [True]})],
            ignore_index=True,
        )

    return summarise


def heavy_hitters(keys: DataFrame, key_col: str, min_share: float, max_share_below: float, k: int = 4095) -> DataFrame:
    """Keys holding more than ``min_share`` of the rows, with count estimates.

    Every key above ``min_share`` is reported and none at or below
    ``max_share_below``; estimates undercount by at most N / (k + 1). ``k`` must
    make that error smaller than half the gap between the two shares.
    """
    if (min_share - max_share_below) / 2 <= 1.0 / (k + 1):
        raise ValueError("k too small for the requested separation")
    ship_package(keys.sparkSession)
    summaries = keys.select(F.col(key_col).alias("key")).mapInPandas(_misra_gries(k), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("key", "is_total").agg(F.sum("count").alias("count"))
    merged = merged.cache()
    total = merged.where(F.col("is_total")).agg(F.sum("count")).first()[0] or 0
    threshold = total * (min_share + max_share_below) / 2.0
    result = merged.where(~F.col("is_total") & (F.col("count") > F.lit(threshold))).select(
        F.col("key").alias(key_col), F.col("count").cast("double").alias("events_estimate")
    )
    return result
