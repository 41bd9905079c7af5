"""Enrichment of an event stream whose lookup responses arrive on a stream of their own.

Both streams land in storage first, each record once. What became of every event
then follows from all that has landed, so it depends neither on batches nor on
the order of arrival: a late event finds the cache as it was at its own time.

Per key the cache holds one entry after another. An event without an entry in
force is parked; the first response that still finds parked events releases them
and becomes the next entry. Entries lie at least a time to live apart, so a key
has few of them; they are found in rounds for all keys at once, and no task
holds the events of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichloop.config import DEFAULT, EnrichConfig
from enrichloop.functions.time import to_micros
from enrichloop.operators.asof import asof_match
from enrichloop.operators.events import is_valid_event
from enrichloop.operators.keyed import passing_tables, stored_keys
from enrichloop.plans.common import EVENTS_CTE, SEED_CTE, seed, with_ctes
from enrichloop.plans.storage import written
from enrichloop.session import run_dir
from enrichloop.sources.tables import read_table_stream, table_path
from enrichloop.streaming.sources import event_stream, landed

#: Microseconds that no pair of instants lies apart.
FOREVER = 1 << 61


def cache_entries(events: DataFrame, responses: DataFrame, seed: DataFrame, ttl_us: int, wait_us: int) -> DataFrame:
    """Per ``address`` its cache entries over time: an array of (at, response_seq, lat, lng), oldest first.

    ``seed`` (key, ts, lat, lng) holds the entries to begin with; those that came from a response
    name it in ``response_seq``. Events must not be earlier than the seed.
    """
    usable = responses.where("lat is not null and lng is not null").select("key", "ts", "seq", "lat", "lng").distinct()
    latest = asof_match(usable, events.select("address", "ts", "seq"), "key", "address").where("match is not null")
    answers = latest.select(
        F.col("key").alias("address"), to_micros("match.ts").alias("asked"),
        F.struct(to_micros("ts").alias("at"), F.col("seq").alias("response_seq"), "lat", "lng").alias("entry"),
    )
    answers = stored_keys(answers.where(F.col("entry.at") < F.col("asked") + F.lit(wait_us)))
    source = F.col("response_seq") if "response_seq" in seed.columns else F.lit(None).cast("long")
    entry = F.struct(to_micros("ts").alias("at"), source.alias("response_seq"), "lat", "lng")
    seeded = stored_keys(seed.select(F.col("key").alias("address"), entry.alias("entry")))
    found, newest, how = seeded, seeded, "left"
    while True:
        before = newest.select("address", (F.col("entry.at") + F.lit(ttl_us)).alias("ends"))
        open_again = answers.join(before, "address", how).where("ends is null or asked >= ends")
        newest = stored_keys(open_again.groupBy("address").agg(F.min("entry").alias("entry")))
        if newest.isEmpty():
            return found.groupBy("address").agg(F.array_sort(F.collect_list("entry")).alias("entries"))
        found, how = found.unionByName(newest), "inner"


def settled(events: DataFrame, responses: DataFrame, seed: DataFrame, ttl_us: int = FOREVER, wait_us: int = FOREVER) -> DataFrame:
    """Every event once, with ``outcome``, coordinates and the response that they come from.

    Outcomes: "quarantined" (no address or payload), "hit", "released", "expired"
    (parked for ``wait_us`` or longer at the time of the latest event) and "parked".
    """
    events = events.select("seq", "ts", "address", "eventtype").distinct()
    entries = stored_keys(cache_entries(events.where(is_valid_event()), responses, seed, ttl_us, wait_us))
    return outcomes(events, entries, ttl_us, wait_us).drop("filled")


def outcomes(events: DataFrame, entries: DataFrame, ttl_us: int, wait_us: int) -> DataFrame:
    """As ``settled``, given the cache entries of every key; ``filled`` is when the used one was cached."""
    newest = events.where(is_valid_event()).agg(F.max(to_micros("ts")).alias("now"))
    t = to_micros("ts")
    # An event comes before a response of the same instant.
    in_force = lambda e: ((e["at"] < t) | (e["response_seq"].isNull() & (e["at"] == t))) & (t < e["at"] + F.lit(ttl_us))
    releases = lambda e: e["response_seq"].isNotNull() & (e["at"] >= t) & (e["at"] < t + F.lit(wait_us))
    placed = events.join(entries, "address", "left").crossJoin(F.broadcast(newest))  # one row
    placed = placed.withColumns(
        {"hit": F.get(F.filter("entries", in_force), F.lit(0)), "release": F.get(F.filter("entries", releases), F.lit(0))}
    )
    outcome = (
        F.when(~is_valid_event(), "quarantined").when(F.col("hit").isNotNull(), "hit").when(F.col("release").isNotNull(), "released")
        .when(t + F.lit(wait_us) <= F.col("now"), "expired").otherwise("parked")
    )
    source = F.when(is_valid_event(), F.coalesce("hit", "release"))
    return placed.withColumns({"outcome": outcome, "source": source}).select(
        "seq", "ts", "address", "eventtype", "source.lat", "source.lng", "outcome", "source.response_seq",
        F.col("source.at").alias("filled"),
    )


def enrich_stream_responses(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT, root: str | None = None) -> DataFrame:
    """Enriched events, each with its own payload, and the response that gave the coordinates.

    Writes every outcome to a folder of its own, and one request per key, at its first
    parked event. Called again with the same ``root``, it goes on from where the streams were.
    """
    root = root or run_dir(spark, "enrich_stream_responses")
    events = landed(event_stream(spark, table_path(folder, "geo_events")), f"{root}/events")
    responses = landed(read_table_stream(spark, table_path(folder, "geo_responses"), "geo_responses"), f"{root}/responses")
    with passing_tables(spark):
        rows = written(settled(events, responses, seed(spark, folder, cfg)), f"{root}/outcomes", ["outcome"])
    parked = rows.where("outcome = 'parked' or response_seq is not null")
    parked.groupBy("address").agg(F.min("ts").alias("request_ts")).write.mode("overwrite").parquet(f"{root}/requests")
    enriched = rows.where("outcome in ('hit', 'released')")
    return enriched.select("seq", "address", "eventtype", "lat", "lng", F.col("outcome").alias("route"), "response_seq")


ENRICH_STREAM_RESPONSES_SQL = with_ctes(EVENTS_CTE, SEED_CTE) + """,
f AS (SELECT address, min(ts) AS t0 FROM events ANTI JOIN seed ON key = address GROUP BY address),
r AS (
  SELECT f.address, g.ts, g.seq, g.lat, g.lng FROM f JOIN geo_responses g ON g.key = f.address AND g.ts >= f.t0
  WHERE g.lat IS NOT NULL AND g.lng IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY f.address ORDER BY g.ts, g.seq) = 1)
SELECT e.seq, e.address, e.eventtype, s.lat, s.lng, 'hit' AS route, NULL::BIGINT AS response_seq
FROM events e JOIN seed s ON s.key = e.address
UNION ALL
SELECT e.seq, e.address, e.eventtype, r.lat, r.lng, CASE WHEN e.ts <= r.ts THEN 'released' ELSE 'hit' END, r.seq
FROM events e JOIN r ON r.address = e.address
"""
