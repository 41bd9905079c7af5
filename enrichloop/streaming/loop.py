"""The enrichment loop on Structured Streaming, closed through storage.

A Spark plan is a DAG, so the loop's cycle (answers fill the cache that later
events probe) closes through tables written per micro-batch. For batch ``b``
the ``foreachBatch`` function:

1. sets aside events without an address or payload (quarantine);
2. probes the cache once: the seed plus every entry written by batches < b;
3. asks the resolver about distinct missed keys that were never asked, or
   whose last lookup failed with an error; lookups are written first and a
   retried batch reuses them, so an answered key is never asked again;
4. releases parked events (earlier or new) whose key now resolves;
5. writes enriched events, requests, the cache delta, pending additions and
   releases, and failures, each under ``batch_id=b``.

Every output of batch ``b`` lives in its own ``batch_id=b`` folder and is
overwritten when the batch is retried, and every read sees only batches < b,
so a retry never sees its own partial writes: re-running a batch changes
nothing. Redelivered events are dropped by their ``seq`` before a batch is
processed. Every ``seq`` is marked in a bit beside the checkpoint: a bound on
arrival time would drop late first deliveries too.

State that batches read (cache, lookup history, open pending events) would
otherwise grow with every batch. Every ``compact_every`` batches the loop
writes a snapshot of it, ``snapshots/through=b``, derived only from batches
<= b and therefore identical on a retry; later batches read the newest
committed snapshot plus the deltas after it, and open no older folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichloop.config import DEFAULT, EnrichConfig
from enrichloop.plans.storage import committed_subfolders, exists, touch
from enrichloop.session import stream_state_partitions
from enrichloop.streaming.seen import first_deliveries

OUTPUTS = ("quarantine", "enriched", "requests", "lookups", "cache", "pending", "released", "failures")

BranchTap = Callable[[str, int], None]


class EnrichmentLoop:
    """State and outputs of one continuous enrichment, all below ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: DataFrame,
        resolver,
        cfg: EnrichConfig = DEFAULT,
        tap: BranchTap | None = None,
        compact_every: int = 50,
    ) -> None:
        self.spark, self.root, self.resolver, self.cfg, self.tap = spark, root, resolver, cfg, tap
        self.compact_every = compact_every
        seed_path = f"{root}/seed"
        if not exists(spark, f"{seed_path}/_SUCCESS"):
            seed.select("key", "lat", "lng").write.mode("overwrite").parquet(seed_path)
        self.seed = spark.read.parquet(seed_path)

    # -- storage -----------------------------------------------------------
    def path(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{name}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(name, batch_id))
        if self.tap:
            self.tap(name, batch_id)

    def table(
        self, name: str, before: int | None = None, schema: str | None = None, keep_batch: bool = False
    ) -> DataFrame:
        """All batches of an output, or only those before a batch."""
        if not exists(self.spark, self.path(name)):
            empty = self.spark.createDataFrame([], schema)
            return empty.withColumn("batch_id", F.lit(None).cast("int")) if keep_batch else empty
        df = self.spark.read.option("basePath", self.path(name)).parquet(self.path(name))
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df if keep_batch else df.drop("batch_id")

    # -- state as batch b sees it -------------------------------------------
    def _snapshot_before(self, b: int) -> int | None:
        done = [int(n.split("=", 1)[1]) for n in committed_subfolders(self.spark, f"{self.root}/snapshots", "through=")]
        done = [s for s in done if s < b]
        return max(done) if done else None

    def _since(self, name: str, snap: int | None, b: int, schema: str, keep_batch: bool = False) -> DataFrame:
        """What the batches after snapshot ``snap`` and before ``b`` wrote, from their folders alone."""
        paths = [self.path(name, i) for i in range(0 if snap is None else snap + 1, b)]
        schema = f"{schema}, batch_id int"
        reader = self.spark.read.schema(schema).option("basePath", self.path(name))
        df = reader.parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return df if keep_batch else df.drop("batch_id")

    def _snap(self, snap: int | None, name: str, schema: str) -> DataFrame:
        if snap is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.root}/snapshots/through={snap}/{name}")

    def cache_before(self, b: int) -> DataFrame:
        """Looked-up cache entries (seed excluded) written by batches < b."""
        snap, schema = self._snapshot_before(b), "key string, lat double, lng double"
        return self._snap(snap, "cache", schema).unionByName(self._since("cache", snap, b, schema))

    def last_lookups_before(self, b: int) -> DataFrame:
        """Per key, the status of its most recent lookup in batches < b."""
        snap = self._snapshot_before(b)
        schema = "key string, lat double, lng double, status string, error string"
        recent = self._since("lookups", snap, b, schema, keep_batch=True).select("key", "status", "batch_id")
        both = self._snap(snap, "lookups", "key string, status string, batch_id int").unionByName(recent)
        return both.groupBy("key").agg(F.max_by("status", "batch_id").alias("last_status"))

    def pending_before(self, b: int) -> DataFrame:
        """Parked events still open after batches < b."""
        snap = self._snapshot_before(b)
        schema = "seq long, ts timestamp, address string, eventtype string"
        parked = self._snap(snap, "pending", schema).unionByName(self._since("pending", snap, b, schema))
        return parked.join(self._since("released", snap, b, "seq long"), "seq", "left_anti")

    def _compact(self, b: int) -> None:
        """Fold batches <= b into ``snapshots/through=b``."""
        target = f"{self.root}/snapshots/through={b}"
        if exists(self.spark, f"{target}/_SUCCESS"):
            return
        self.cache_before(b + 1).write.mode("overwrite").parquet(f"{target}/cache")
        last = self.last_lookups_before(b + 1).select("key", F.col("last_status").alias("status"), F.lit(b).alias("batch_id"))
        last.write.mode("overwrite").parquet(f"{target}/lookups")
        self.pending_before(b + 1).write.mode("overwrite").parquet(f"{target}/pending")
        touch(self.spark, f"{target}/_SUCCESS")

    # -- one micro-batch ---------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        batch = batch.persist()
        try:
            self._process(spark, batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, spark: SparkSession, batch: DataFrame, b: int) -> None:
        valid = F.col("address").isNotNull() & F.col("eventtype").isNotNull()
        reason = F.when(F.col("address").isNull(), F.lit("address_null")).otherwise(F.lit("eventtype_null"))
        self._write(batch.where(~valid).withColumn("reason", reason), "quarantine", b)
        events = batch.where(valid).select("seq", "ts", "address", "eventtype")

        cache = self.seed.unionByName(self.cache_before(b))
        cache = cache.select(F.col("key").alias("address"), "lat", "lng", F.lit(True).alias("_cached"))
        probed = events.join(cache, "address", "left").persist()
        hits = probed.where(F.col("_cached").isNotNull()).select(
            "seq", "address", "eventtype", "lat", "lng", F.lit("cache").alias("source")
        )
        missed = probed.where(F.col("_cached").isNull()).select("seq", "ts", "address", "eventtype")

        last = self.last_lookups_before(b)
        keys = missed.select(F.col("address").alias("key")).distinct().join(last, "key", "left")
        ask = keys.where(F.col("last_status").isNull() | (F.col("last_status") == "error")).select("key")
        if not exists(spark, f"{self.path('lookups', b)}/_SUCCESS"):
            looked = self.resolver.resolve(ask).select("key", "lat", "lng", "status", "error")
            self._write(looked, "lookups", b)
        answers = spark.read.parquet(self.path("lookups", b))
        self._write(answers.select(F.col("key").alias("address")), "requests", b)

        parked_before = self.pending_before(b)
        waiting = parked_before.unionByName(missed)
        ok = answers.where(F.col("status") == "ok").select(F.col("key").alias("address"), "lat", "lng")
        released = waiting.join(ok, "address").persist()
        new_parked = missed.join(released.select("seq"), "seq", "left_anti")

        enriched = hits.unionByName(
            released.select("seq", "address", "eventtype", "lat", "lng", F.lit("lookup").alias("source"))
        )
        self._write(enriched, "enriched", b)
        self._write(ok.select(F.col("address").alias("key"), "lat", "lng"), "cache", b)
        self._write(new_parked, "pending", b)
        self._write(released.join(parked_before.select("seq"), "seq", "left_semi").select("seq"), "released", b)
        self._write(answers.where(F.col("status") != "ok"), "failures", b)
        released.unpersist()
        probed.unpersist()
        if self.compact_every and (b + 1) % self.compact_every == 0:
            self._compact(b)

    # -- running -----------------------------------------------------------
    def start(self, events: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        process = first_deliveries(self.process, self.spark, checkpoint, F.col("seq"))
        writer = events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        with stream_state_partitions(self.spark, self.cfg.state_partitions):
            return writer.start()

    def enriched(self) -> DataFrame:
        return self.table("enriched", schema="seq long, address string, eventtype string, lat double, lng double, source string")

    def cache_state(self) -> DataFrame:
        seeded = self.seed.select("key", "lat", "lng", F.lit("seed").alias("origin"))
        looked = self.table("cache", schema="key string, lat double, lng double").select(
            "key", "lat", "lng", F.lit("lookup").alias("origin")
        )
        return seeded.unionByName(looked)

    def pending_state(self) -> DataFrame:
        parked = self.table("pending", schema="seq long, ts timestamp, address string, eventtype string")
        return parked.join(self.table("released", schema="seq long"), "seq", "left_anti")

