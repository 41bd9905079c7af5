import pytest

from enrichloop.plans import joins as jobs
from tests.oracle import check

JOBS = [
    (jobs.cache_join_left, jobs.CACHE_JOIN_LEFT_SQL),
    (jobs.cache_join_inner, jobs.CACHE_JOIN_INNER_SQL),
    (jobs.cache_join_anti, jobs.CACHE_JOIN_ANTI_SQL),
    (jobs.cache_join_partitioned, jobs.CACHE_JOIN_PARTITIONED_SQL),
    (jobs.table_join_asof, jobs.TABLE_JOIN_ASOF_SQL),
    (jobs.project_pending, jobs.PROJECT_PENDING_SQL),
    (jobs.project_requests, jobs.PROJECT_REQUESTS_SQL),
    (jobs.miss_keys_distinct, jobs.MISS_KEYS_DISTINCT_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_join_jobs_match_sql(spark, data_dir, odd_dir, job, sql):
    for folder in (data_dir, odd_dir):
        check(job(spark, folder), folder, sql)


def test_inner_and_anti_partition_the_events(spark, odd_dir):
    inner = {r.seq for r in jobs.cache_join_inner(spark, odd_dir).collect()}
    anti = {r.seq for r in jobs.cache_join_anti(spark, odd_dir).collect()}
    left = jobs.cache_join_left(spark, odd_dir)
    assert not inner & anti
    assert inner | anti == {r.seq for r in left.collect()}
    assert left.count() == len(inner | anti)


def test_asof_bucket_width_does_not_change_result(spark):
    from datetime import datetime, timezone

    from enrichloop.operators.asof import asof_writes

    def t(m):
        return datetime(2026, 3, 1, 0, m, tzinfo=timezone.utc)

    evs = spark.createDataFrame(
        [(1, t(5), "A"), (2, t(10), "A"), (3, t(10), "A"), (4, t(0), "B"), (5, t(59), "A"), (6, t(30), "C")],
        "seq long, ts timestamp, address string",
    )
    # A: written at 1, rewritten at 10 (two writes at the same instant, seq decides), deleted at 40.
    cl = spark.createDataFrame(
        [
            ("A", 1.0, 1.0, False, t(1), 1),
            ("A", 2.0, 2.0, False, t(10), 3),
            ("A", 3.0, 3.0, False, t(10), 2),
            ("A", None, None, True, t(40), 4),
            ("A", None, None, True, t(40), 4),
            ("B", 5.0, 5.0, False, t(1), 5),
        ],
        "key string, lat double, lng double, deleted boolean, ts timestamp, seq long",
    )
    expect = {1: (1, 1.0), 2: (3, 2.0), 3: (3, 2.0), 4: None, 5: (4, None), 6: None}
    for width in (60_000_000, 7_000_000, 3_600_000_000):
        got = {}
        for r in asof_writes(evs, cl, width).collect():
            got[r.seq] = None if r.hit is None else (r.hit.seq, r.hit.lat)
        assert got == expect, width


def test_cache_age_at_hit_against_exact(spark, odd_dir):
    from tests.oracle import duck

    exact = duck(
        odd_dir,
        jobs.TABLE_JOIN_ASOF_SQL.replace(
            "SELECT e.seq, e.address, e.eventtype,",
            "SELECT (e.ts AT TIME ZONE 'UTC')::DATE AS day, (epoch_us(e.ts) - epoch_us(w.ts)) / 3.6e9 AS age, NOT w.deleted AS live, e.seq, e.address, e.eventtype,",
        ),
    )
    exact = exact[exact.live.fillna(False).astype(bool)]
    got = {str(r.day): r for r in jobs.cache_age_at_hit(spark, odd_dir).collect()}
    for day, ages in exact.groupby(exact.day.astype(str).str[:10])["age"]:
        r = got[day]
        assert r.hits == len(ages)
        assert abs(r.max_age_hours - ages.max()) < 1e-6
        srt = ages.sort_values().tolist()
        rank = sum(1 for a in srt if a <= r.p50_age_hours + 1e-9)
        assert abs(rank - 0.5 * len(srt)) <= 0.01 * len(srt) + 1
