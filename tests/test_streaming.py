from datetime import datetime, timedelta, timezone

import pytest

from enrichloop.schemas import TABLES
from enrichloop.session import run_dir
from enrichloop.sources.tables import read_table
from enrichloop.streaming import jobs
from enrichloop.streaming.sources import write_log_segments
from tests.oracle import check

JOBS = [
    (jobs.enrich_stream, jobs.ENRICH_STREAM_SQL),
    (jobs.stream_cache_state, jobs.STREAM_CACHE_STATE_SQL),
    (jobs.stream_pending_state, jobs.STREAM_PENDING_STATE_SQL),
    (jobs.stream_fan_out, jobs.STREAM_FAN_OUT_SQL),
    (jobs.stream_latest_by_key, jobs.STREAM_LATEST_BY_KEY_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_streaming_jobs_match_sql(spark, data_dir, odd_dir, job, sql):
    for folder in (data_dir, odd_dir):
        check(job(spark, folder), folder, sql)


def test_result_does_not_depend_on_batch_sizes(spark, odd_dir):
    root = run_dir(spark, "test_batches")
    log = write_log_segments(read_table(spark, odd_dir, "geo_events"), f"{root}/log", "seq", 5)
    many = jobs.run_enrichment(spark, odd_dir, source=log, max_files_per_trigger=1, root=f"{root}/many")
    check(many.enriched().select("seq", "address", "eventtype", "lat", "lng"), odd_dir, jobs.ENRICH_STREAM_SQL)
    asked = many.table("lookups").where("status <> 'error'").groupBy("key").count()
    assert asked.where("count > 1").count() == 0


def test_restart_inside_a_batch(spark, odd_dir):
    root = run_dir(spark, "test_restart")
    log = write_log_segments(read_table(spark, odd_dir, "geo_events"), f"{root}/log", "seq", 4)
    failed = []

    def crash_once(branch, batch_id):
        if batch_id == 2 and branch == "cache" and not failed:
            failed.append(batch_id)
            raise RuntimeError("stopped inside a batch")

    with pytest.raises(Exception):
        jobs.run_enrichment(spark, odd_dir, source=log, max_files_per_trigger=1, root=root, tap=crash_once)
    loop = jobs.run_enrichment(spark, odd_dir, source=log, max_files_per_trigger=1, root=root)
    out = loop.enriched()
    assert out.count() == out.select("seq").distinct().count()
    check(out.select("seq", "address", "eventtype", "lat", "lng"), odd_dir, jobs.ENRICH_STREAM_SQL)
    ok_asked = loop.table("lookups").where("status = 'ok'").groupBy("key").count()
    assert ok_asked.where("count > 1").count() == 0


def _t(minutes):
    return datetime(2026, 3, 2, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def _write_tables(spark, folder, events=(), responses=(), changelog=()):
    spark.createDataFrame(list(events), TABLES["geo_events"]).coalesce(1).write.parquet(f"{folder}/geo_events.parquet")
    spark.createDataFrame(list(responses), TABLES["geo_responses"]).coalesce(1).write.parquet(f"{folder}/geo_responses.parquet")
    spark.createDataFrame(list(changelog), TABLES["cache_changelog"]).coalesce(1).write.parquet(f"{folder}/cache_changelog.parquet")


def _keyed(spark, tmp_path, events, responses):
    folder = str(tmp_path / "tables")
    _write_tables(spark, folder, events, responses)
    rows = jobs.enrich_stream_keyed_latest(spark, folder).collect()
    return sorted((r.kind, r.seq, r.address, r.eventtype, r.lat, r.lng) for r in rows)


# Scenarios with made-up keys: A resolves to (53.5, 10.0).
def E(seq, minute, key, payload):
    return (seq, _t(minute), _t(minute), key, payload)


def R(seq, minute, key, lat=53.5, lng=10.0):
    return (seq, _t(minute), key, key, lat, lng)


def test_keyed_cold_miss_then_warm_hit(spark, tmp_path):
    got = _keyed(spark, tmp_path, [E(1, 0, "A", "fire"), E(2, 10, "A", "storm")], [R(1, 5, "A")])
    assert got == sorted([
        ("request", 1, "A", None, None, None),
        ("released", 1, "A", "fire", 53.5, 10.0),
        ("hit", 2, "A", "storm", 53.5, 10.0),
    ])


def test_keyed_burst_repeats_last_payload(spark, tmp_path):
    got = _keyed(spark, tmp_path, [E(1, 0, "A", "fire"), E(2, 1, "A", "storm")], [R(1, 5, "A"), R(2, 6, "A")])
    released = [g for g in got if g[0] == "released"]
    assert [g[3] for g in released] == ["storm", "storm"]
    assert sum(1 for g in got if g[0] == "request") == 2


def test_keyed_unsolicited_and_null_responses(spark, tmp_path):
    got = _keyed(
        spark, tmp_path, [E(1, 0, "A", "fire"), E(2, 10, "A", "storm")],
        [R(1, 1, "B", 48.125, 11.5), R(2, 2, "A", None, None)],
    )
    assert [g[0] for g in got] == ["request", "request"]


def test_compacted_state_gives_the_same_result(spark, odd_dir):
    from enrichloop.plans.common import resolver, seed
    from enrichloop.streaming.loop import EnrichmentLoop
    from enrichloop.streaming.sources import event_stream

    root = run_dir(spark, "test_compaction")
    log = write_log_segments(read_table(spark, odd_dir, "geo_events"), f"{root}/log", "seq", 6)
    loop = EnrichmentLoop(spark, f"{root}/out", seed(spark, odd_dir), resolver(spark, odd_dir), compact_every=2)
    loop.start(event_stream(spark, log, 1), f"{root}/checkpoint").awaitTermination()
    assert spark.read.parquet(f"{root}/out/snapshots/through=1/pending").count() >= 0
    check(loop.enriched().select("seq", "address", "eventtype", "lat", "lng"), odd_dir, jobs.ENRICH_STREAM_SQL)
    from tests.oracle import duck

    want = duck(odd_dir, jobs.STREAM_PENDING_STATE_SQL)
    assert loop.pending_before(6).count() == len(want)
    # Batch 5 opens the snapshot through batch 3 and what batch 4 wrote, no older folder.
    read = {f.split("/out/")[1].rsplit("/", 1)[0] for state in (loop.cache_before(5), loop.pending_before(5)) for f in state.inputFiles()}
    assert read <= {"snapshots/through=3/cache", "snapshots/through=3/pending", "cache/batch_id=4", "pending/batch_id=4", "released/batch_id=4"}
    assert "snapshots/through=3/pending" in read


def test_keyed_repeated_response_emits_parked_event_again(spark, tmp_path):
    got = _keyed(spark, tmp_path, [E(1, 0, "A", "fire")], [R(1, 5, "A"), R(2, 30, "A")])
    assert [g for g in got if g[0] == "released"] == [
        ("released", 1, "A", "fire", 53.5, 10.0),
        ("released", 1, "A", "fire", 53.5, 10.0),
    ]


def test_keyed_seeded_key_is_hit_without_request(spark, tmp_path):
    folder = str(tmp_path / "tables")
    seed_write = (
        "A", 53.5, 10.0, False, datetime(2026, 2, 1, tzinfo=timezone.utc), 1,
    )
    _write_tables(spark, folder, [E(1, 0, "A", "fire"), E(2, 1, "B", "storm")], [], [seed_write])
    rows = sorted((r.kind, r.seq) for r in jobs.enrich_stream_keyed_latest(spark, folder).collect())
    assert rows == [("hit", 1), ("request", 2)]
