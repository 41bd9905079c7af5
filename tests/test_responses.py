import pytest

from enrichloop.plans import responses as jobs
from tests.oracle import check

JOBS = [
    (jobs.resolve_pending, jobs.RESOLVE_PENDING_SQL),
    (jobs.union_enriched, jobs.UNION_ENRICHED_SQL),
    (jobs.pending_cleanup, jobs.PENDING_CLEANUP_SQL),
    (jobs.sink_cache_upsert, jobs.SINK_CACHE_UPSERT_SQL),
    (jobs.response_anomalies, jobs.RESPONSE_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_response_jobs_match_sql(spark, data_dir, odd_dir, job, sql):
    for folder in (data_dir, odd_dir):
        check(job(spark, folder), folder, sql)


def test_union_has_each_event_once(spark, odd_dir):
    rows = jobs.union_enriched(spark, odd_dir).collect()
    assert len(rows) == len({r.seq for r in rows})


def test_sink_cache_upsert_rerun_is_stable(spark, odd_dir, tmp_path):
    root = str(tmp_path / "cache")
    first = sorted(map(tuple, jobs.sink_cache_upsert(spark, odd_dir, root).collect()))
    second = sorted(map(tuple, jobs.sink_cache_upsert(spark, odd_dir, root).collect()))
    assert first == second
