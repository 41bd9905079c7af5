import pytest

from enrichloop.plans import cache
from tests.oracle import check

JOBS = [
    (cache.latest_by_key, cache.LATEST_BY_KEY_SQL),
    (cache.cache_snapshot_asof, cache.CACHE_SNAPSHOT_ASOF_SQL),
    (cache.cache_expiry, cache.CACHE_EXPIRY_SQL),
    (cache.compact_cache_log, cache.COMPACT_CACHE_LOG_SQL),
    (cache.cache_changelog_audit, cache.CACHE_CHANGELOG_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_cache_jobs_match_sql(spark, data_dir, odd_dir, job, sql):
    for folder in (data_dir, odd_dir):
        check(job(spark, folder), folder, sql)


def test_compacted_snapshot_reduces_to_itself(spark, odd_dir, tmp_path):
    from enrichloop.operators.changelog import compacted, live_rows

    snap = cache.compact_cache_log(spark, odd_dir)
    again = compacted(snap)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, snap.collect()))
    assert live_rows(snap).count() == snap.count()


def test_readers_ignore_a_snapshot_whose_write_did_not_commit(spark, odd_dir, tmp_path):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from enrichloop.plans.storage import read_current_snapshot

    root = str(tmp_path / "snapshots")
    committed = sorted(map(tuple, cache.compact_cache_log(spark, odd_dir, root).collect()))
    # A newer version folder holding one file and no commit marker, as a write cut off midway leaves it.
    partial = os.path.join(root, "v=99999999999999999999")
    os.makedirs(partial)
    pq.write_table(pa.table({"key": ["half-written"]}), os.path.join(partial, "part-0.parquet"))
    assert sorted(map(tuple, read_current_snapshot(spark, root).collect())) == committed
