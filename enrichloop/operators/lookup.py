"""Resolvers: how a set of distinct keys gets looked up.

A resolver turns a DataFrame of distinct keys into one lookup result per key
(``key, lat, lng, status, error``). ``status`` is ``ok``, ``not_found`` or
``error``; a failed or empty lookup is a row, never an exception that stops the
other lookups.

``ReplyTableResolver`` answers from a table of recorded service replies with
a join. ``BatchFunctionResolver`` calls a user function on Arrow batches of
keys, so the number of partitions bounds how many calls run at once. Both
de-duplicate nothing themselves: callers pass distinct keys, so every paid
lookup happens once per key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichloop.functions.geocoder import first_location, lookup_status, n_results
from enrichloop.functions.keys import qualify_address
from enrichloop.schemas import LOOKUP_RESULT
from enrichloop.session import ship_package


def reply_outcomes(replies: DataFrame) -> DataFrame:
    """Each recorded reply classified: query, status, lat, lng, error, reply_status."""
    loc = first_location("results")
    status = lookup_status("status", "results")
    ok = status == "ok"
    return replies.select(
        "query",
        status.alias("status"),
        F.when(ok, loc.getField("lat")).alias("lat"),
        F.when(ok, loc.getField("lng")).alias("lng"),
        F.when(status == "error", F.col("status")).alias("error"),
        F.col("status").alias("reply_status"),
    )


def first_candidates(replies: DataFrame) -> DataFrame:
    """query, n_results and the first candidate's location of each reply."""
    loc = first_location("results")
    return replies.select(
        "query",
        n_results("results").alias("n_results"),
        loc.getField("lat").alias("lat"),
        loc.getField("lng").alias("lng"),
    )


def ambiguous_replies(replies: DataFrame) -> DataFrame:
    """``ok`` replies with several candidates, and how far later ones lie from the first."""
    first = first_location("results")
    later = F.filter(
        F.slice("results", 2, F.greatest(F.size("results") - 1, F.lit(1))),
        lambda c: c.getField("geometry").getField("location").isNotNull(),
    )

    def spread(field: str):
        anchor = first.getField(field)
        deltas = F.transform(
            later,
            lambda c: F.abs(c.getField("geometry").getField("location").getField(field) - anchor),
        )
        return F.array_max(F.filter(deltas, lambda d: d.isNotNull()))

    return replies.where((F.col("status") == "ok") & (n_results("results") >= 2)).select(
        "query",
        n_results("results").alias("n_results"),
        first.getField("lat").alias("lat"),
        first.getField("lng").alias("lng"),
        spread("lat").alias("max_dlat"),
        spread("lng").alias("max_dlng"),
    )


class ReplyTableResolver:
    """Looks keys up in recorded replies; the query is the key plus a country suffix."""

    def __init__(self, replies: DataFrame, suffix: str = ",Germany") -> None:
        self.outcomes = reply_outcomes(replies)
        self.suffix = suffix

    def resolve(self, keys: DataFrame, key_col: str = "key") -> DataFrame:
        asked = keys.select(F.col(key_col).alias("key"), qualify_address(key_col, self.suffix).alias("query"))
        found = asked.join(self.outcomes, "query", "left")
        return found.select(
            "key",
            "lat",
            "lng",
            F.coalesce("status", F.lit("not_found")).alias("status"),
            "error",
            "reply_status",
        )


LookupFn = Callable[[pd.Series], pd.DataFrame]


class BatchFunctionResolver:
    """Looks keys up by calling ``fn`` on batches of queries.

    ``fn`` receives a Series of query strings and returns a DataFrame with
    columns lat, lng, status, error in the same order. It must be idempotent:
    a retried task calls it again. ``concurrency`` partitions bound how many
    calls run at once. An exception makes all keys of its call failures, so
    ``keys_per_call`` bounds how many one bad key takes along.
    """

    def __init__(self, fn: LookupFn, concurrency: int, suffix: str = ",Germany", keys_per_call: int = 10_000) -> None:
        self.fn = fn
        self.concurrency = concurrency
        self.suffix = suffix
        self.keys_per_call = keys_per_call

    def resolve(self, keys: DataFrame, key_col: str = "key") -> DataFrame:
        fn, suffix, size = self.fn, self.suffix, self.keys_per_call

        def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in (b.iloc[k : k + size] for b in batches for k in range(0, len(b), size)):
                try:
                    answer = fn(batch["key"] + suffix).reset_index(drop=True)
                except Exception as failure:  # any fault of the service is an answer about these keys
                    answer = pd.DataFrame({"lat": None, "lng": None, "status": "error", "error": repr(failure)}, index=range(len(batch)))
                yield pd.DataFrame(
                    {
                        "key": batch["key"].reset_index(drop=True),
                        "lat": answer["lat"],
                        "lng": answer["lng"],
                        "status": answer["status"],
                        "error": answer["error"],
                        "reply_status": answer["error"].where(answer["status"] == "error", answer["status"]),
                    }
                )

        ship_package(keys.sparkSession)
        asked = keys.select(F.col(key_col).alias("key")).repartition(self.concurrency)
        return asked.mapInPandas(call, f"{LOOKUP_RESULT}, reply_status string")
