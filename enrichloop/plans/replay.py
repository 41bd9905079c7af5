"""Deterministic replays of the enrichment loop over the event history.

Lookups take a fixed latency and answer at once into the cache (see
``operators.routing``). Each job writes what the running loop would have
written, and returns the enriched events read back from storage. Key-level
facts, including every lookup result, are written first, so the resolver is
called once per key and never again when the outputs branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichloop.config import DEFAULT, EnrichConfig
from enrichloop.functions.time import from_micros, to_micros, utc_day
from enrichloop.operators.keyed import join_to_keys
from enrichloop.operators.routing import key_facts, route_column, route_events
from enrichloop.plans.common import (
    EVENTS_CTE,
    REPLIES_CTE,
    ROUTED_CTE,
    SEED_CTE,
    events,
    raw_events,
    resolver,
    seed,
    valid_rows,
    with_ctes,
)
from enrichloop.plans.storage import write_partitions, written
from enrichloop.session import run_dir

ROUTED_SQL = with_ctes(EVENTS_CTE, SEED_CTE, REPLIES_CTE, ROUTED_CTE)


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


class Replay:
    """One replay run: its facts are written once and every output derives from them.

    The events are read twice: once, raw, for the key facts (partial
    aggregation per key), and once, de-duplicated, in the single pass that
    joins the facts back and writes enriched, parked and quarantined events.
    """

    def __init__(self, spark: SparkSession, folder: str, job: str, cfg: EnrichConfig = DEFAULT, out: str | None = None):
        self.spark, self.folder, self.cfg = spark, folder, cfg
        self.out = out or run_dir(spark, job)
        self.events = events(spark, folder)
        self.seed = seed(spark, folder, cfg)
        facts = key_facts(valid_rows(spark, folder), self.seed, resolver(spark, folder, cfg), cfg)
        _write(facts, f"{self.out}/key_facts")
        self.facts = spark.read.parquet(f"{self.out}/key_facts")
        self.routed = route_events(self.events, self.facts, cfg)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/{name}")

    def write_outcomes(self) -> DataFrame:
        """Every delivered seq once, as enriched, parked or quarantined, in one pass.

        Rows are split by a ``state`` partition; quarantined rows carry a reason.
        """
        rows = raw_events(self.spark, self.folder).select("seq", "ts", "address", "eventtype").distinct()
        joined = rows.join(self.facts, "address", "left")
        bad = F.col("address").isNull() | F.col("eventtype").isNull()
        route = F.when(~bad, route_column(self.cfg))
        state = (
            F.when(bad, F.lit("quarantined"))
            .when(route == "unresolved", F.lit("parked"))
            .otherwise(F.lit("enriched"))
        )
        reason = F.when(F.col("address").isNull(), F.lit("address_null")).when(
            F.col("eventtype").isNull(), F.lit("eventtype_null")
        )
        out = joined.select(
            "seq", "ts", "address", "eventtype", route.alias("route"),
            F.when(F.col("seeded"), F.col("seed_lat")).otherwise(F.col("res_lat")).alias("lat"),
            F.when(F.col("seeded"), F.col("seed_lng")).otherwise(F.col("res_lng")).alias("lng"),
            "seeded", reason.alias("reason"), state.alias("state"),
        )
        return written(out, f"{self.out}/events", ["state"])

    def write_requests_all(self) -> None:
        """One request per unseeded key, sent at its first event."""
        requests = self.facts.where(~F.col("seeded")).select("address", F.col("t0").alias("request_ts"))
        _write(requests, f"{self.out}/requests")

    def write_final_cache(self) -> None:
        seeded = self.seed.select("key", "lat", "lng", F.lit("seed").alias("origin"))
        looked = self.facts.where(~F.col("seeded") & (F.col("status") == "ok")).select(
            F.col("address").alias("key"), F.col("res_lat").alias("lat"), F.col("res_lng").alias("lng"),
            F.lit("lookup").alias("origin"),
        )
        _write(seeded.unionByName(looked), f"{self.out}/cache")

    def write_failures(self) -> None:
        failed = self.facts.where(~F.col("seeded") & (F.col("status") != "ok")).select(
            "address", "status", "error", "reply_status"
        )
        _write(failed, f"{self.out}/failures")


def enrich_replay_all(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Lossless replay: every parked event is released with its own payload."""
    run = Replay(spark, folder, "enrich_replay_all", cfg)
    written = run.write_outcomes()
    run.write_requests_all()
    run.write_final_cache()
    run.write_failures()
    return written.where(F.col("state") == "enriched").select(
        "seq", "address", "eventtype", "lat", "lng", "route"
    )


ENRICH_REPLAY_ALL_SQL = ROUTED_SQL + """
SELECT seq, address, eventtype, lat, lng, route FROM routed WHERE route <> 'unresolved'
"""


def _last_resolved_payloads(routed: DataFrame) -> DataFrame:
    """Per key, the payload of its last resolved event by (ts, seq)."""
    return (
        routed.where(F.col("route") == "resolved")
        .groupBy("address")
        .agg(F.max_by("eventtype", F.struct("ts", "seq")).alias("emitted_eventtype"))
    )


def enrich_replay_latest(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Replay where parking keeps one event per key, the latest.

    A burst before the answer releases every parked event with the payload of
    the key's last one, and every miss sends its own request.
    """
    run = Replay(spark, folder, "enrich_replay_latest", cfg)
    written = run.write_outcomes()
    routed = written.where(F.col("state") != "quarantined")
    emitted = _last_resolved_payloads(routed)
    with_payload = join_to_keys(routed, emitted, "address", "left").withColumn(
        "eventtype",
        F.when(F.col("route") == "resolved", F.col("emitted_eventtype")).otherwise(F.col("eventtype")),
    )
    missed = routed.where(F.col("route") != "hit")
    _write(missed.select("seq", "address", F.col("ts").alias("request_ts")), f"{run.out}/requests")
    last_parked = missed.groupBy("address").agg(
        F.max_by(F.struct("seq", "ts", "eventtype"), F.struct("ts", "seq")).alias("p")
    )
    _write(last_parked.select(F.col("address").alias("key"), "p.*"), f"{run.out}/pending")
    run.write_final_cache()
    _write(with_payload.where(F.col("route") != "unresolved").select("seq", "address", "eventtype", "lat", "lng", "route"), f"{run.out}/enriched")
    return run.table("enriched")


ENRICH_REPLAY_LATEST_SQL = ROUTED_SQL + """,
res AS (
  SELECT address, eventtype AS last_et FROM (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY ts DESC, seq DESC) AS rn
    FROM routed WHERE route = 'resolved') WHERE rn = 1)
SELECT r.seq, r.address, CASE WHEN r.route = 'resolved' THEN res.last_et ELSE r.eventtype END AS eventtype,
  r.lat, r.lng, r.route
FROM routed r LEFT JOIN res USING (address) WHERE r.route <> 'unresolved'
"""


def enrich_batch(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Every event with its coordinates in one batch, looking up only uncached keys, once each."""
    run = Replay(spark, folder, "enrich_batch", cfg)
    source = F.when(F.col("seeded"), F.lit("cache")).otherwise(F.lit("lookup"))
    written = run.write_outcomes()
    newly = run.facts.where(~F.col("seeded") & (F.col("status") == "ok")).select(
        F.col("address").alias("key"), F.col("res_lat").alias("lat"), F.col("res_lng").alias("lng")
    )
    _write(newly, f"{run.out}/cache_delta")
    enriched = written.where(F.col("state") == "enriched")
    return enriched.select("seq", "address", "eventtype", "lat", "lng", source.alias("source"))


ENRICH_BATCH_SQL = ROUTED_SQL + """
SELECT seq, address, eventtype, lat, lng, CASE WHEN seeded THEN 'cache' ELSE 'lookup' END AS source
FROM routed WHERE route <> 'unresolved'
"""


def enrichment_reconciliation(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Every delivered event accounted for: enriched, parked or quarantined, once."""
    raw = raw_events(spark, folder)
    per_seq = raw.groupBy("seq").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.first("address").alias("address"),
        F.first("eventtype").alias("eventtype"),
    )
    f = key_facts(valid_rows(spark, folder), seed(spark, folder, cfg), resolver(spark, folder, cfg), cfg).select(
        "address", (F.col("seeded") | (F.col("status") == "ok")).alias("served")
    )
    joined = join_to_keys(per_seq, f, "address", "left")
    outcome = (
        F.when(F.col("address").isNull() | F.col("eventtype").isNull(), F.lit("quarantined"))
        .when(F.col("served"), F.lit("enriched"))
        .otherwise(F.lit("pending"))
    )
    return joined.select("seq", outcome.alias("outcome"), "deliveries")


ENRICHMENT_RECONCILIATION_SQL = ROUTED_SQL + """,
d AS (SELECT seq, count(*) AS deliveries, any_value(address) AS address, any_value(eventtype) AS eventtype
      FROM geo_events GROUP BY seq)
SELECT d.seq,
  CASE WHEN d.address IS NULL OR d.eventtype IS NULL THEN 'quarantined'
       WHEN r.route <> 'unresolved' THEN 'enriched' ELSE 'pending' END AS outcome,
  d.deliveries
FROM d LEFT JOIN routed r USING (seq)
"""


def requests_latest_mode(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Requests of one-slot parking: one per event that misses the cache on arrival."""
    run = Replay(spark, folder, "requests_latest_mode", cfg)
    missed = run.write_outcomes().where(F.col("route") != "hit")
    return missed.groupBy("address").agg(F.count(F.lit(1)).alias("requests"))


REQUESTS_LATEST_MODE_SQL = ROUTED_SQL + """
SELECT address, count(*) AS requests FROM routed WHERE route <> 'hit' GROUP BY address
"""


def payload_loss_audit(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Events whose payload one-per-key parking would replace with a later one."""
    run = Replay(spark, folder, "payload_loss_audit", cfg)
    written = run.write_outcomes()
    resolved = written.where(F.col("route") == "resolved")
    emitted = _last_resolved_payloads(written)
    joined = join_to_keys(resolved, emitted, "address", "inner")
    return joined.where(F.col("eventtype") != F.col("emitted_eventtype")).select(
        "seq", "address", F.col("eventtype").alias("own_eventtype"), "emitted_eventtype"
    )


PAYLOAD_LOSS_AUDIT_SQL = ROUTED_SQL + """,
res AS (
  SELECT address, eventtype AS last_et FROM (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY ts DESC, seq DESC) AS rn
    FROM routed WHERE route = 'resolved') WHERE rn = 1)
SELECT r.seq, r.address, r.eventtype AS own_eventtype, res.last_et AS emitted_eventtype
FROM routed r JOIN res USING (address) WHERE r.route = 'resolved' AND r.eventtype <> res.last_et
"""


def cache_hit_rate_daily(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Per UTC day, how events were served: from cache, after a lookup, or not at all."""
    run = Replay(spark, folder, "cache_hit_rate_daily", cfg)
    daily = run.routed.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("route") == "hit").alias("hits"),
        F.count_if(F.col("route") == "resolved").alias("resolved"),
        F.count_if(F.col("route") == "unresolved").alias("unresolved"),
    )
    return daily.withColumn("hit_rate", F.col("hits") / F.col("events"))


CACHE_HIT_RATE_DAILY_SQL = ROUTED_SQL + """
SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS events,
  count(*) FILTER (WHERE route = 'hit') AS hits,
  count(*) FILTER (WHERE route = 'resolved') AS resolved,
  count(*) FILTER (WHERE route = 'unresolved') AS unresolved,
  count(*) FILTER (WHERE route = 'hit') / count(*) AS hit_rate
FROM routed GROUP BY 1
"""


def stage_counts(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Row counts at each stage of the lossless replay, as debug taps would show them."""
    run = Replay(spark, folder, "stage_counts", cfg)
    raw = raw_events(spark, folder)
    per_seq = raw.groupBy("seq").agg(
        F.max(F.col("address").isNull() | F.col("eventtype").isNull()).alias("bad")
    )

    def stage(name: str, df: DataFrame, value) -> DataFrame:
        return df.agg(value.alias("count")).select(F.lit(name).alias("stage"), F.col("count").cast("bigint"))

    names = ("hit", "resolved", "unresolved")
    routes = run.routed.agg(*[F.count_if(F.col("route") == r).alias(r) for r in names])
    routes = routes.unpivot([], list(names), "stage", "count")
    f = run.facts
    parts = [
        stage("delivered", raw, F.count(F.lit(1))),
        stage("events", per_seq, F.count(F.lit(1))),
        stage("quarantined", per_seq, F.count_if("bad")),
        routes,
        stage("requests", f, F.count_if(~F.col("seeded"))),
        stage("cache_final", f, F.count_if(~F.col("seeded") & (F.col("status") == "ok")))
        .unionByName(stage("cache_final", run.seed, F.count(F.lit(1))))
        .groupBy("stage")
        .agg(F.sum("count").cast("bigint").alias("count")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STAGE_COUNTS_SQL = ROUTED_SQL + """
SELECT 'delivered' AS stage, count(*) AS count FROM geo_events
UNION ALL SELECT 'events', count(DISTINCT seq) FROM geo_events
UNION ALL SELECT 'quarantined', count(DISTINCT seq) FROM geo_events WHERE address IS NULL OR eventtype IS NULL
UNION ALL SELECT s.route, count(r.seq) FROM (VALUES ('hit'), ('resolved'), ('unresolved')) s(route)
  LEFT JOIN routed r ON r.route = s.route GROUP BY s.route
UNION ALL SELECT 'requests', count(DISTINCT address) FROM routed WHERE NOT seeded
UNION ALL SELECT 'cache_final', (SELECT count(*) FROM seed)
  + (SELECT count(DISTINCT address) FROM routed WHERE NOT seeded AND outcome = 'ok')
"""


def sink_enriched_by_day(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT, table: str | None = None) -> DataFrame:
    """Append enriched events to a table partitioned by UTC event day.

    Only the days present in this run are overwritten, so re-running a day
    replaces that day and leaves the others as they were.
    """
    run = Replay(spark, folder, "sink_enriched_by_day", cfg)
    target = table or f"{run.out}/enriched_by_day"
    enriched = run.routed.where(F.col("route") != "unresolved").select(
        utc_day("ts").alias("day"), "seq", "address", "eventtype", "lat", "lng"
    )
    write_partitions(enriched, target, ["day"])
    return spark.read.schema(enriched.schema).parquet(target).select(*enriched.columns)


SINK_ENRICHED_BY_DAY_SQL = ROUTED_SQL + """
SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, seq, address, eventtype, lat, lng
FROM routed WHERE route <> 'unresolved'
"""


def pending_expiry(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Events parked for good and older than the maximum wait move to an expired output.

    One pass writes them to ``parked/state=expired`` and the others, the new
    pending table, to ``parked/state=parked``.
    ``now`` is the greatest event time seen, i.e. the final event-time
    watermark with no allowed lateness.
    """
    run = Replay(spark, folder, "pending_expiry", cfg)
    now_us = run.events.agg(F.max(to_micros("ts"))).first()[0]
    parked = run.routed.where(F.col("route") == "unresolved")
    expired_at = to_micros("ts") + F.lit(cfg.pending_max_wait_us)
    state = F.when(expired_at <= F.lit(now_us), F.lit("expired")).otherwise(F.lit("parked"))
    split = written(parked.withColumn("state", state), f"{run.out}/parked", ["state"])
    return split.where(F.col("state") == "expired").select(
        "seq", "address", "eventtype", "ts", from_micros(expired_at).alias("expired_at")
    )


PENDING_EXPIRY_SQL = ROUTED_SQL + """
SELECT seq, address, eventtype, ts, ts + INTERVAL 48 HOUR AS expired_at
FROM routed WHERE route = 'unresolved' AND ts + INTERVAL 48 HOUR <= (SELECT max(ts) FROM events)
"""


def approx_pending_age_quantiles(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Approximate quantiles of how long events of never-resolving keys have waited, in hours."""
    run = Replay(spark, folder, "approx_pending_age_quantiles", cfg)
    now_us = run.events.agg(F.max(to_micros("ts"))).first()[0]
    parked = run.routed.where(F.col("route") == "unresolved")
    wait = (F.lit(now_us) - to_micros("ts")).cast("double") / F.lit(3_600_000_000.0)
    qs = [0.5, 0.9, 0.99]
    est = parked.agg(F.percentile_approx(wait, qs, 10_000).alias("w"), F.count(F.lit(1)).alias("n"))
    return est.where(F.col("n") > 0).select(
        F.posexplode("w").alias("i", "wait_hours")
    ).select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "wait_hours")


def _daily_keys(spark: SparkSession, folder: str, cfg: EnrichConfig) -> DataFrame:
    """Per UTC day and key: its events, and whether the seed cache holds it.

    Events are counted per key before the cache is joined, so a hot key is one row a day.
    """
    daily = events(spark, folder).groupBy(utc_day("ts").alias("day"), "address").agg(F.count(F.lit(1)).alias("events"))
    seeded = seed(spark, folder, cfg).select(F.col("key").alias("address"), F.lit(True).alias("found"))
    joined = join_to_keys(daily, seeded, "address", "left")
    return joined.select("day", "address", "events", F.col("found").isNotNull().alias("in_seed"))


def lookup_savings_daily(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Per day, lookups sent once per miss against once per key."""
    daily = _daily_keys(spark, folder, cfg)
    missed = daily.where(~F.col("in_seed"))
    per_day = daily.groupBy("day").agg(F.sum(F.when(F.col("in_seed"), 0).otherwise(F.col("events"))).alias("misses"))
    first_days = missed.groupBy("address").agg(F.min("day").alias("day")).groupBy("day").agg(
        F.count(F.lit(1)).alias("keyed_lookups")
    )
    joined = per_day.join(first_days, "day", "left").fillna(0, ["keyed_lookups"])
    return joined.select("day", "misses", "keyed_lookups", (F.col("misses") - F.col("keyed_lookups")).alias("saved"))


LOOKUP_SAVINGS_DAILY_SQL = with_ctes(EVENTS_CTE, SEED_CTE) + """,
m AS (SELECT e.* FROM events e ANTI JOIN seed s ON s.key = e.address),
d AS (SELECT (e.ts AT TIME ZONE 'UTC')::DATE AS day, count(m.seq) AS misses FROM events e LEFT JOIN m USING (seq) GROUP BY 1),
k AS (SELECT (t0 AT TIME ZONE 'UTC')::DATE AS day, count(*) AS keyed_lookups
      FROM (SELECT address, min(ts) AS t0 FROM m GROUP BY address) GROUP BY 1)
SELECT d.day, d.misses, coalesce(k.keyed_lookups, 0) AS keyed_lookups, d.misses - coalesce(k.keyed_lookups, 0) AS saved
FROM d LEFT JOIN k USING (day)
"""


def cache_coverage_daily(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Per day, how much of the traffic the starting cache already covers."""
    daily = _daily_keys(spark, folder, cfg).groupBy("day").agg(
        F.sum("events").alias("events"),
        F.count(F.lit(1)).alias("keys"),
        F.sum(F.when(F.col("in_seed"), F.col("events")).otherwise(0)).alias("seeded_events"),
        F.count_if("in_seed").alias("seeded_keys"),
    )
    return daily.withColumn("event_share", F.col("seeded_events") / F.col("events"))


CACHE_COVERAGE_DAILY_SQL = with_ctes(EVENTS_CTE, SEED_CTE) + """
SELECT (e.ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS events, count(DISTINCT e.address) AS keys,
  count(s.key) AS seeded_events, count(DISTINCT s.key) AS seeded_keys,
  count(s.key) / count(*) AS event_share
FROM events e LEFT JOIN seed s ON s.key = e.address GROUP BY 1
"""


def approx_distinct_miss_keys_daily(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Per day, an estimate of the distinct uncached keys, from a fixed-size sketch per day."""
    missed = F.when(~F.col("in_seed"), F.col("address"))
    return _daily_keys(spark, folder, cfg).groupBy("day").agg(
        F.approx_count_distinct(missed, 0.01).cast("double").alias("keys_estimate")
    )


APPROX_DISTINCT_MISS_KEYS_DAILY_EXACT_SQL = with_ctes(EVENTS_CTE, SEED_CTE) + """
SELECT (e.ts AT TIME ZONE 'UTC')::DATE AS day,
  count(DISTINCT CASE WHEN s.key IS NULL THEN e.address END)::DOUBLE AS keys_estimate
FROM events e LEFT JOIN seed s ON s.key = e.address GROUP BY 1
"""
