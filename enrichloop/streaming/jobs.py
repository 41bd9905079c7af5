"""Streaming jobs of (spark, folder): each runs its query until the input is drained.

Every query has its own checkpoint below the shared folder, so a restart
resumes where it stopped. Sources are the tables of ``folder`` read as file
streams with their declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichloop.config import DEFAULT, EnrichConfig
from enrichloop.operators.keyed import stored_keys
from enrichloop.plans.common import EVENTS_CTE, REPLIES_CTE, ROUTED_CTE, SEED_CTE, resolver, seed, with_ctes
from enrichloop.session import run_dir, stream_state_partitions
from enrichloop.sources.records import decode_log, key_text
from enrichloop.sources.tables import read_table_stream, table_path
from enrichloop.streaming.keyed import KeyedLatest
from enrichloop.streaming.loop import EnrichmentLoop
from enrichloop.streaming.sources import event_stream


def run_enrichment(
    spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT, source: str | None = None,
    max_files_per_trigger: int | None = None, root: str | None = None, tap=None,
) -> EnrichmentLoop:
    """Run the continuous enrichment over the event stream until it is drained."""
    root = root or run_dir(spark, "enrichment_stream")
    loop = EnrichmentLoop(spark, f"{root}/out", seed(spark, folder, cfg), resolver(spark, folder, cfg), cfg, tap)
    events = event_stream(spark, source or table_path(folder, "geo_events"), max_files_per_trigger)
    loop.start(events, f"{root}/checkpoint").awaitTermination()
    return loop


def enrich_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched events once the stream is drained and every lookup answered."""
    return run_enrichment(spark, folder).enriched().select("seq", "address", "eventtype", "lat", "lng")


def stream_cache_state(spark: SparkSession, folder: str) -> DataFrame:
    """The cache the stream holds when drained: seed entries and every key a lookup resolved."""
    return run_enrichment(spark, folder).cache_state()


def stream_pending_state(spark: SparkSession, folder: str) -> DataFrame:
    """Events still parked when the stream is drained: every one, not only the last per key."""
    parked = run_enrichment(spark, folder).pending_state()
    return parked.select(F.col("address").alias("key"), "seq", "ts", "eventtype")


def stream_fan_out(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Each event probes the seed cache once and goes to the output or to the request and pending branches.

    The micro-batch is read once and persisted; each branch is written to its
    own sink folder.
    """
    root = run_dir(spark, "stream_fan_out")
    seeded = seed(spark, folder, cfg).select(F.col("key").alias("address"), F.lit(True).alias("_hit"))
    seeded.write.mode("overwrite").parquet(f"{root}/seed")

    def fan_out(batch: DataFrame, batch_id: int) -> None:
        cache = spark.read.parquet(f"{root}/seed")
        events = batch.where(F.col("address").isNotNull() & F.col("eventtype").isNotNull())
        probed = events.join(cache, "address", "left").persist()
        try:
            hit = F.col("_hit").isNotNull()
            for branch, rows in (("output", probed.where(hit)), ("pending", probed.where(~hit)), ("request", probed.where(~hit))):
                rows.select("seq", F.lit(branch).alias("branch"), "address").write.mode("overwrite").parquet(
                    f"{root}/{branch}/batch_id={batch_id}"
                )
        finally:
            probed.unpersist()

    events = event_stream(spark, table_path(folder, "geo_events")).dropDuplicates(["seq"])
    with stream_state_partitions(spark, cfg.state_partitions):
        query = (
            events.writeStream.foreachBatch(fan_out).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start()
        )
    query.awaitTermination()
    branches = [spark.read.parquet(f"{root}/{b}").select("seq", "branch", "address") for b in ("output", "pending", "request")]
    return branches[0].unionByName(branches[1]).unionByName(branches[2])


def stream_latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The latest changelog row per key, maintained as the changelog streams in.

    A streaming aggregation keeps the winner per key by (ts, seq) and emits
    changed winners each micro-batch; a late row never replaces a newer winner.
    Deletes stay as rows with deleted = true.
    """
    root = run_dir(spark, "stream_latest_by_key")
    log = read_table_stream(spark, table_path(folder, "cache_changelog"), "cache_changelog")
    winners = log.groupBy("key").agg(
        F.max_by(F.struct("lat", "lng", "deleted", "ts", "seq"), F.struct("ts", "seq")).alias("w")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.select("key", "w.*").write.mode("overwrite").parquet(f"{root}/updates/batch_id={batch_id}")

    with stream_state_partitions(spark):
        query = (
            winners.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
        )
    query.awaitTermination()
    updates = spark.read.parquet(f"{root}/updates")
    latest = updates.groupBy("key").agg(
        F.max_by(F.struct("lat", "lng", "deleted", "ts", "seq"), F.struct("ts", "seq")).alias("w")
    )
    return latest.select("key", "w.lat", "w.lng", "w.deleted", "w.ts", "w.seq")


def enrich_stream_keyed_latest(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Enrichment with one parked event per key, answered by the response stream."""
    loop = KeyedLatest(spark, run_dir(spark, "enrich_stream_keyed_latest"), stored_keys(seed(spark, folder, cfg)))
    events = event_stream(spark, table_path(folder, "geo_events"))
    responses = read_table_stream(spark, table_path(folder, "geo_responses"), "geo_responses")
    loop.start(events, responses, cfg.state_partitions).awaitTermination()
    return loop.output()


def lookup_worker(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Consume the request topic, decode and validate, look up, and emit keyed responses and failures.

    Runs as its own streaming query with its own checkpoint. Undecodable
    records go to quarantine with partition, offset and reason; a failed
    lookup is a response row with status ``error`` or ``not_found`` and never
    stops the others. Each distinct address of a micro-batch is looked up once.
    """
    root = run_dir(spark, "lookup_worker")
    lookups = resolver(spark, folder, cfg)
    log = read_table_stream(spark, table_path(folder, "record_log"), "record_log")
    requests = log.where(F.col("topic") == "enrich.requests")

    def serve(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_log(batch).persist()
        try:
            bad = decoded.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "value", "reason")
            bad.write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
            good = decoded.where(F.col("reason").isNull()).select(
                "partition", "offset", key_text().alias("key"), "address"
            )
            asked = good.select(F.col("address").alias("key")).distinct()
            answers = lookups.resolve(asked).select(F.col("key").alias("address"), "lat", "lng", "status", "error")
            responses = good.join(answers, "address", "left").select(
                "partition", "offset", "key", "address",
                F.concat("address", F.lit(cfg.country_suffix)).alias("query"),
                "lat", "lng", "status", "error",
            )
            responses.write.mode("overwrite").parquet(f"{root}/responses/batch_id={batch_id}")
        finally:
            decoded.unpersist()

    with stream_state_partitions(spark, cfg.state_partitions):
        query = (
            requests.writeStream.foreachBatch(serve).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start()
        )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/responses").drop("batch_id")


ROUTED_SQL = with_ctes(EVENTS_CTE, SEED_CTE, REPLIES_CTE, ROUTED_CTE)

ENRICH_STREAM_SQL = ROUTED_SQL + """
SELECT seq, address, eventtype, lat, lng FROM routed WHERE route <> 'unresolved'
"""

STREAM_CACHE_STATE_SQL = ROUTED_SQL + """
SELECT key, lat, lng, 'seed' AS origin FROM seed
UNION ALL
SELECT DISTINCT address AS key, lat, lng, 'lookup' AS origin FROM routed WHERE NOT seeded AND outcome = 'ok'
"""

STREAM_PENDING_STATE_SQL = ROUTED_SQL + """
SELECT address AS key, seq, ts, eventtype FROM routed WHERE route = 'unresolved'
"""

STREAM_FAN_OUT_SQL = with_ctes(EVENTS_CTE, SEED_CTE) + """
SELECT e.seq, 'output' AS branch, e.address FROM events e JOIN seed s ON s.key = e.address
UNION ALL
SELECT e.seq, b.branch, e.address FROM events e ANTI JOIN seed s ON s.key = e.address
CROSS JOIN (VALUES ('pending'), ('request')) b(branch)
"""

STREAM_LATEST_BY_KEY_SQL = """
SELECT key, lat, lng, deleted, ts, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, seq DESC) AS rn FROM cache_changelog)
WHERE rn = 1
"""
