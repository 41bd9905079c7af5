"""Raw events held to the event schema.

The source delivers at least once: a redelivered event repeats its ``seq``
with identical values, so one row per ``seq`` is kept. Because the copies are
identical, that is a ``distinct`` over the row, which plans as a hash
aggregation with map-side pre-aggregation (a ``first`` per string column would
force a sort). An event needs both an address and a payload; others are
quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichloop.functions.time import seconds_between
from enrichloop.operators.ordering import max_before

EVENT_COLUMNS = ("seq", "ts", "ingest_ts", "address", "eventtype")


def is_valid_event() -> Column:
    return F.col("address").isNotNull() & F.col("eventtype").isNotNull()


def conform_events(raw: DataFrame) -> DataFrame:
    """One row per ``seq`` with non-null address and eventtype, values unchanged."""
    return raw.where(is_valid_event()).select(*EVENT_COLUMNS).distinct()


def quarantined_events(raw: DataFrame) -> DataFrame:
    """One row per violating ``seq`` with the first reason that applies."""
    reason = F.when(F.col("address").isNull(), F.lit("address_null")).otherwise(
        F.lit("eventtype_null")
    )
    return (
        raw.where(~is_valid_event())
        .select(*EVENT_COLUMNS)
        .distinct()
        .select(*EVENT_COLUMNS, reason.alias("reason"))
    )


def rekey(raw: DataFrame) -> DataFrame:
    """Key each event by its exact address; rows without an address are dropped."""
    return raw.where(F.col("address").isNotNull()).select(
        F.col("address").alias("key"), "seq", "ts", "address", "eventtype"
    )


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Each ``seq`` delivered more than once, with its delivery count."""
    return (
        raw.groupBy("seq")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.first("address").alias("address"),
            F.first("eventtype").alias("eventtype"),
        )
        .where(F.col("deliveries") > 1)
    )


def late_events(raw: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """Events that arrived after an event with a later event time.

    ``lag_seconds`` is how far the greatest earlier-arrived event time lies
    ahead; ``arrival_delay_seconds`` is the event's own ingest delay.
    """
    distinct = raw.select("seq", "ts", "ingest_ts").dropDuplicates(["seq"])
    scanned = max_before(distinct, "seq", "ts", "max_ts_before", bucket_width=bucket_width)
    return scanned.where(F.col("max_ts_before") > F.col("ts")).select(
        "seq",
        "ts",
        "ingest_ts",
        seconds_between("max_ts_before", "ts").alias("lag_seconds"),
        seconds_between("ingest_ts", "ts").alias("arrival_delay_seconds"),
    )
