"""Enrichment from binary topics to binary topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichloop.config import DEFAULT, EnrichConfig
from enrichloop.operators.keyed import stored_keys
from enrichloop.plans.common import resolver
from enrichloop.session import run_dir
from enrichloop.sources.records import avro_double, avro_string, decode_log, framed
from enrichloop.sources.tables import read_table, read_table_stream, table_path
from enrichloop.streaming.sources import landed


def enrich_topic_records(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT, root: str | None = None) -> DataFrame:
    """Decode the event topic, enrich from the cache topic or a lookup, and encode what is written.

    Writes enriched events, one request per uncached key (at its first event) and
    the response of each resolving key; beside them ``quarantine`` (bad records with
    position and reason) and ``pending`` (events without coordinates).
    """
    root = root or run_dir(spark, "enrich_topic_records")
    log = read_table_stream(spark, table_path(folder, "record_log"), "record_log")
    taken = landed(decode_log(log.where("topic = 'enrich.events'")), f"{root}/events")
    cached = stored_keys(decode_log(read_table(spark, folder, "record_log").where("topic = 'enrich.cache'")))
    bad = taken.unionByName(cached).where("reason is not null")
    bad.select("topic", "partition", "offset", "value", "reason").write.mode("overwrite").parquet(f"{root}/quarantine")

    events = taken.where("reason is null").select("partition", "offset", "timestamp", "address", "eventtype")
    firsts = events.groupBy("address").agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"))
    cache = cached.where("reason is null").groupBy("key").agg(F.max_by(F.struct("lat", "lng"), F.struct("offset", "partition")).alias("c"))
    cache = cache.where("c.lat is not null and c.lng is not null")
    keys = stored_keys(firsts.join(cache, F.col("address").cast("binary") == F.col("key"), "left").drop("key"))
    misses = keys.where("c is null").select(F.col("address").alias("key"))
    answers = stored_keys(resolver(spark, folder, cfg).resolve(misses).where("status = 'ok'"))
    answers = answers.select(F.col("key").alias("address"), F.struct("lat", "lng").alias("r"))
    keys = stored_keys(keys.join(answers, "address", "left"))

    position = keys.select("address", F.coalesce("c", "r").alias("at"))
    served = stored_keys(events.join(position, "address"))
    served.where("at is null").drop("at").write.mode("overwrite").parquet(f"{root}/pending")
    text = avro_string(F.col("address"))
    place = lambda c: (avro_double(F.col(f"{c}.lat")), avro_double(F.col(f"{c}.lng")))

    def records(rows: DataFrame, topic: str, at: str, value) -> DataFrame:
        return rows.select(
            F.lit(topic).alias("topic"), f"{at}partition", f"{at}offset", F.col("address").cast("binary").alias("key"), value.alias("value")
        )

    asked = keys.where("c is null")
    written = (
        records(served.where("at is not null"), "enrich.enriched", "", framed(4, text, avro_string(F.col("eventtype")), *place("at")))
        .unionByName(records(asked, "enrich.requests", "first.", framed(3, text)))
        .unionByName(records(asked.where("r is not null"), "enrich.responses", "first.", framed(2, text, *place("r"))))
    )
    written.write.mode("overwrite").partitionBy("topic").parquet(f"{root}/records")
    return spark.read.schema(written.schema).parquet(f"{root}/records").select("topic", "partition", "offset", "key", "value")
