"""Jobs over the raw event log: keys, conformance, redelivery, lateness and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichloop.functions.keys import normalize_key as norm
from enrichloop.functions.keys import qualify_address as qualify
from enrichloop.operators import events as ev
from enrichloop.operators.sketches import heavy_hitters
from enrichloop.plans.common import EVENTS_CTE, events, raw_events, with_ctes
from enrichloop.session import run_dir

HOT_KEYS_K = 20


def rekey_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with an address, keyed by that exact address string."""
    return ev.rekey(raw_events(spark, folder))


REKEY_EVENTS_SQL = """
SELECT address AS key, seq, ts, address, eventtype FROM geo_events WHERE address IS NOT NULL
"""


def conform_event_schema(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Events held to the schema; violations are written to quarantine once per seq."""
    out = out or run_dir(spark, "conform_event_schema")
    raw = raw_events(spark, folder)
    ev.quarantined_events(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    return ev.conform_events(raw).select(*ev.EVENT_COLUMNS)


CONFORM_EVENT_SCHEMA_SQL = """
SELECT DISTINCT seq, ts, ingest_ts, address, eventtype FROM geo_events
WHERE address IS NOT NULL AND eventtype IS NOT NULL
"""


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence numbers the at-least-once source delivered more than once."""
    return ev.duplicate_deliveries(raw_events(spark, folder))


DUPLICATE_DELIVERIES_SQL = """
SELECT seq, count(*) AS deliveries, any_value(address) AS address, any_value(eventtype) AS eventtype
FROM geo_events GROUP BY seq HAVING count(*) > 1
"""


def late_events_report(spark: SparkSession, folder: str) -> DataFrame:
    """Events that arrived after an event with a later event time, and by how much."""
    return ev.late_events(raw_events(spark, folder))


LATE_EVENTS_REPORT_SQL = """
WITH d AS (SELECT DISTINCT seq, ts, ingest_ts FROM geo_events),
w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM d)
SELECT seq, ts, ingest_ts,
  (epoch_us(prior) - epoch_us(ts)) / 1e6 AS lag_seconds,
  (epoch_us(ingest_ts) - epoch_us(ts)) / 1e6 AS arrival_delay_seconds
FROM w WHERE prior > ts
"""


def hot_key_report(spark: SparkSession, folder: str, k: int = HOT_KEYS_K) -> DataFrame:
    """The k addresses with most events, ties by address in code-point order."""
    evs = events(spark, folder)
    total = evs.count()
    counts = evs.groupBy("address").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.desc("events"), F.asc("address")).limit(k)
    order = Window.orderBy(F.desc("events"), F.asc("address"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "address",
        "events",
        (F.col("events") / F.lit(float(max(total, 1)))).alias("share"),
    )


HOT_KEY_REPORT_SQL = with_ctes(EVENTS_CTE) + """,
c AS (SELECT address, count(*) AS events FROM events GROUP BY address)
SELECT CAST(row_number() OVER (ORDER BY events DESC, address) AS INTEGER) AS rank, address, events,
  events / (SELECT count(*) FROM events) AS share
FROM c ORDER BY events DESC, address LIMIT 20
"""


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses above 1% of the events, found in one bounded-memory pass."""
    return heavy_hitters(events(spark, folder), "address", min_share=0.01, max_share_below=0.009)


def normalize_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct address beside its normalised lookup key."""
    addresses = raw_events(spark, folder).where(F.col("address").isNotNull()).select("address").distinct()
    return addresses.select("address", norm("address").alias("norm"))


NORM_SQL = "lower(trim(regexp_replace(address, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), ' '))"

NORMALIZE_KEY_SQL = f"""
SELECT address, {NORM_SQL} AS norm FROM (SELECT DISTINCT address FROM geo_events WHERE address IS NOT NULL)
"""


def key_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Normal forms shared by several spellings, with the events and lookups at stake."""
    rows = raw_events(spark, folder).where(F.col("address").isNotNull())
    per_address = rows.select("address", "seq").distinct().groupBy("address").agg(
        F.count(F.lit(1)).alias("events")
    )
    grouped = per_address.withColumn("norm", norm("address")).groupBy("norm").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("events").alias("events"),
        F.array_sort(F.collect_list("address")).alias("variants"),
    )
    return grouped.where(F.col("spellings") >= 2).select("norm", "spellings", "events", "variants")


KEY_SPELLING_VARIANTS_SQL = f"""
WITH a AS (SELECT address, count(DISTINCT seq) AS events FROM geo_events
           WHERE address IS NOT NULL GROUP BY address)
SELECT {NORM_SQL} AS norm, count(*) AS spellings, sum(events)::BIGINT AS events,
  list_sort(list(address)) AS variants
FROM a GROUP BY 1 HAVING count(*) >= 2
"""


def qualify_address(spark: SparkSession, folder: str, suffix: str = ",Germany") -> DataFrame:
    """Each distinct address beside the lookup query formed from it."""
    addresses = raw_events(spark, folder).where(F.col("address").isNotNull()).select("address").distinct()
    return addresses.select("address", qualify("address", suffix).alias("query"))


QUALIFY_ADDRESS_SQL = """
SELECT DISTINCT address, address || ',Germany' AS query FROM geo_events WHERE address IS NOT NULL
"""
