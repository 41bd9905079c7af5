"""Jobs from typed-in JSON lines: ingest into events, and enrich end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichloop.config import DEFAULT, EnrichConfig
from enrichloop.operators.routing import key_facts
from enrichloop.plans.common import resolver, seed
from enrichloop.plans.storage import written
from enrichloop.session import run_dir
from enrichloop.sources.json_lines import parse_event_lines
from enrichloop.sources.tables import read_table


def _parsed(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Parse once, write good and bad lines in one pass, and read them back."""
    parsed = parse_event_lines(read_table(spark, folder, "event_lines"))
    state = F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("quarantined"))
    return written(parsed.withColumn("state", state), f"{out}/lines", ["state"])


def ingest_json_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed events from JSON lines; bad lines are set aside with line_id, line and reason.

    Good events are appended to the event table. Lines sent twice stay two
    events under their own line ids.
    """
    out = out or run_dir(spark, "ingest_json_events")
    lines = _parsed(spark, folder, out)
    good = lines.where(F.col("state") == "good").select("line_id", "address", "eventtype", "received_ts")
    good.write.mode("append").parquet(f"{out}/events")
    return good


def enrich_json_lines(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """JSON lines validated, enriched from the seed cache or one lookup per key, and emitted as key:json text.

    Good lines whose key neither the cache holds nor a lookup resolves are
    written to a parked table; bad lines to quarantine with their reason.
    """
    out = out or run_dir(spark, "enrich_json_lines")
    lines = _parsed(spark, folder, out)
    good = lines.where(F.col("state") == "good").select(
        "line_id", F.col("received_ts").alias("ts"), "address", "eventtype"
    )
    facts = key_facts(good, seed(spark, folder, cfg), resolver(spark, folder, cfg), cfg)
    facts.write.mode("overwrite").parquet(f"{out}/key_facts")
    facts = spark.read.parquet(f"{out}/key_facts")
    joined = good.join(facts, "address", "inner")
    served = F.col("seeded") | (F.col("status") == "ok")
    lat = F.when(F.col("seeded"), F.col("seed_lat")).otherwise(F.col("res_lat"))
    lng = F.when(F.col("seeded"), F.col("seed_lng")).otherwise(F.col("res_lng"))
    routed = joined.select("line_id", "address", "eventtype", lat.alias("lat"), lng.alias("lng"), served.alias("served"))
    body = F.to_json(F.struct("address", "eventtype", "lat", "lng"), {"ignoreNullFields": "false"})
    enriched = routed.where("served").select(
        "line_id", "address", "eventtype", "lat", "lng", F.concat("address", F.lit(":"), body).alias("text")
    )
    routed.where(~F.col("served")).drop("served").write.mode("overwrite").parquet(f"{out}/parked")
    enriched.write.mode("overwrite").parquet(f"{out}/enriched")
    written = spark.read.parquet(f"{out}/enriched")
    written.select("text").write.mode("overwrite").text(f"{out}/enriched_text")
    return written
