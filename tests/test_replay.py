import pytest

from enrichloop.plans import lookup, replay
from tests.oracle import check, duck

JOBS = [
    (lookup.first_candidate, lookup.FIRST_CANDIDATE_SQL),
    (lookup.ambiguous_geocodes, lookup.AMBIGUOUS_GEOCODES_SQL),
    (lookup.external_lookup, lookup.EXTERNAL_LOOKUP_SQL),
    (lookup.lookup_failures, lookup.LOOKUP_FAILURES_SQL),
    (lookup.lookup_retry_plan, lookup.LOOKUP_RETRY_PLAN_SQL),
    (lookup.pending_after_replay, lookup.PENDING_AFTER_REPLAY_SQL),
    (replay.enrich_replay_all, replay.ENRICH_REPLAY_ALL_SQL),
    (replay.enrich_replay_latest, replay.ENRICH_REPLAY_LATEST_SQL),
    (replay.enrich_batch, replay.ENRICH_BATCH_SQL),
    (replay.enrichment_reconciliation, replay.ENRICHMENT_RECONCILIATION_SQL),
    (replay.requests_latest_mode, replay.REQUESTS_LATEST_MODE_SQL),
    (replay.payload_loss_audit, replay.PAYLOAD_LOSS_AUDIT_SQL),
    (replay.cache_hit_rate_daily, replay.CACHE_HIT_RATE_DAILY_SQL),
    (replay.stage_counts, replay.STAGE_COUNTS_SQL),
    (replay.sink_enriched_by_day, replay.SINK_ENRICHED_BY_DAY_SQL),
    (replay.pending_expiry, replay.PENDING_EXPIRY_SQL),
    (replay.lookup_savings_daily, replay.LOOKUP_SAVINGS_DAILY_SQL),
    (replay.cache_coverage_daily, replay.CACHE_COVERAGE_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_replay_jobs_match_sql(spark, data_dir, odd_dir, job, sql):
    for folder in (data_dir, odd_dir):
        check(job(spark, folder), folder, sql)


def test_approx_distinct_miss_keys_within_five_percent(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        exact = duck(folder, replay.APPROX_DISTINCT_MISS_KEYS_DAILY_EXACT_SQL)
        want = {str(d)[:10]: v for d, v in zip(exact["day"], exact["keys_estimate"])}
        got = {str(r.day): r.keys_estimate for r in replay.approx_distinct_miss_keys_daily(spark, folder).collect()}
        assert set(got) == set(want)
        for day, v in want.items():
            assert abs(got[day] - v) <= 0.05 * v, day


def test_pending_age_quantiles_rank_error(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        waits = duck(
            folder,
            replay.ROUTED_SQL
            + "SELECT (epoch_us((SELECT max(ts) FROM events)) - epoch_us(ts)) / 3.6e9 AS w FROM routed WHERE route = 'unresolved'",
        )["w"].sort_values().tolist()
        got = replay.approx_pending_age_quantiles(spark, folder).collect()
        if not waits:
            assert got == []
            continue
        assert sorted(r.q for r in got) == [0.5, 0.9, 0.99]
        n = len(waits)
        for r in got:
            below = sum(1 for w in waits if w < r.wait_hours - 1e-9)
            upto = sum(1 for w in waits if w <= r.wait_hours + 1e-9)
            target = r.q * n
            assert below - 0.01 * n <= target <= upto + 0.01 * n


def test_enrich_batch_counts_and_writes(spark, data_dir):
    out = replay.enrich_batch(spark, data_dir)
    seeded = duck(data_dir, replay.ROUTED_SQL + "SELECT count(DISTINCT address) FROM routed WHERE NOT seeded").iloc[0, 0]
    facts_dir = out.inputFiles()[0].split("/events/")[0]
    facts = spark.read.parquet(f"{facts_dir}/key_facts")
    assert facts.where("not seeded").count() == seeded
    assert spark.read.parquet(f"{facts_dir}/cache_delta").count() == facts.where("not seeded and status = 'ok'").count()


def test_batch_function_resolver_one_call_per_key_and_failures_as_rows(spark):
    import pandas as pd

    from enrichloop.operators.lookup import BatchFunctionResolver

    # A made-up lookup service: knows two places, fails on one query, misses the rest.
    def service(queries: pd.Series) -> pd.DataFrame:
        rows = []
        for q in queries:
            if q == "A,Germany":
                rows.append((53.5, 10.0, "ok", None))
            elif q == "B,Germany":
                rows.append((48.125, 11.5, "ok", None))
            elif q == "down,Germany":
                rows.append((None, None, "error", "rate_limited"))
            else:
                rows.append((None, None, "not_found", None))
        return pd.DataFrame(rows, columns=["lat", "lng", "status", "error"])

    keys = spark.createDataFrame([("A",), ("B",), ("down",), ("nowhere",), ("",)], "key string")
    got = {r.key: (r.lat, r.lng, r.status, r.error) for r in BatchFunctionResolver(service, 3).resolve(keys).collect()}
    assert got == {
        "A": (53.5, 10.0, "ok", None),
        "B": (48.125, 11.5, "ok", None),
        "down": (None, None, "error", "rate_limited"),
        "nowhere": (None, None, "not_found", None),
        "": (None, None, "not_found", None),
    }


def test_sink_by_day_rerun_is_idempotent_and_replaces_only_written_days(spark, odd_dir, tmp_path):
    from pyspark.sql import functions as F

    from enrichloop.plans.storage import write_partitions

    table = str(tmp_path / "by_day")
    first = sorted(map(tuple, replay.sink_enriched_by_day(spark, odd_dir, table=table).collect()))
    second = sorted(map(tuple, replay.sink_enriched_by_day(spark, odd_dir, table=table).collect()))
    assert first == second
    days = sorted({r[0] for r in first})
    current = spark.read.parquet(table)
    one_day = spark.createDataFrame(current.where(F.col("day") == days[0]).limit(1).collect(), current.schema)
    write_partitions(one_day, table, ["day"])
    after = spark.read.parquet(table)
    assert after.where(F.col("day") == days[0]).count() == 1
    assert after.where(F.col("day") != days[0]).count() == sum(1 for r in first if r[0] != days[0])


def test_pending_expiry_moves_events_out_of_pending(spark, odd_dir):
    expired = replay.pending_expiry(spark, odd_dir)
    parked = expired.inputFiles()[0].split("/state=")[0]
    pending = spark.read.parquet(f"{parked}/state=parked")
    expired_seqs = {r.seq for r in expired.select("seq").collect()}
    pending_seqs = {r.seq for r in pending.select("seq").collect()}
    assert not expired_seqs & pending_seqs
    parked = duck(odd_dir, replay.ROUTED_SQL + "SELECT seq FROM routed WHERE route = 'unresolved'")
    assert expired_seqs | pending_seqs == set(parked["seq"])
    assert expired_seqs and pending_seqs


def test_pending_age_quantiles_empty_when_nothing_is_parked(spark, tmp_path):
    from datetime import datetime, timedelta, timezone

    from enrichloop.schemas import TABLES

    t0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
    folder = str(tmp_path / "tables")
    # Made-up tables in which every key resolves, so nothing stays parked.
    events = [(i, t0 + timedelta(hours=i), t0 + timedelta(hours=i), k, "fire") for i, k in enumerate(["A", "B", "A"])]
    found = [{"label": "x", "kind": "x", "geometry": {"location": {"lat": 1.0, "lng": 2.0}}}]
    replies = [("A,Germany", "ok", found, t0), ("B,Germany", "ok", found, t0)]
    spark.createDataFrame(events, TABLES["geo_events"]).write.parquet(f"{folder}/geo_events.parquet")
    spark.createDataFrame([], TABLES["cache_changelog"]).write.parquet(f"{folder}/cache_changelog.parquet")
    spark.createDataFrame(replies, TABLES["geocoder_replies"]).write.parquet(f"{folder}/geocoder_replies.parquet")
    assert replay.approx_pending_age_quantiles(spark, folder).collect() == []
    assert replay.enrich_replay_all(spark, folder).count() == 3
