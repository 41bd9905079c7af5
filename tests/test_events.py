import pytest

from enrichloop.plans import events as jobs
from tests.oracle import check, duck

JOBS = [
    (jobs.rekey_events, jobs.REKEY_EVENTS_SQL),
    (jobs.conform_event_schema, jobs.CONFORM_EVENT_SCHEMA_SQL),
    (jobs.duplicate_deliveries, jobs.DUPLICATE_DELIVERIES_SQL),
    (jobs.late_events_report, jobs.LATE_EVENTS_REPORT_SQL),
    (jobs.hot_key_report, jobs.HOT_KEY_REPORT_SQL),
    (jobs.normalize_key, jobs.NORMALIZE_KEY_SQL),
    (jobs.key_spelling_variants, jobs.KEY_SPELLING_VARIANTS_SQL),
    (jobs.qualify_address, jobs.QUALIFY_ADDRESS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_event_jobs_match_sql(spark, data_dir, odd_dir, job, sql):
    for folder in (data_dir, odd_dir):
        check(job(spark, folder), folder, sql)


def test_late_events_bucketed_scan_equals_one_bucket(spark, odd_dir):
    from enrichloop.operators.events import late_events
    from enrichloop.sources.tables import read_table

    raw = read_table(spark, odd_dir, "geo_events")
    wide = sorted(map(tuple, late_events(raw, bucket_width=1 << 40).collect()))
    narrow = sorted(map(tuple, late_events(raw, bucket_width=37).collect()))
    assert wide == narrow and len(wide) > 0


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_hot_keys_within_bounds(spark, folder_name):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    exact = duck(folder, jobs.with_ctes(jobs.EVENTS_CTE) + "SELECT address, count(*) AS n FROM events GROUP BY address")
    total = exact["n"].sum()
    got = {r["address"]: r["events_estimate"] for r in jobs.approx_hot_keys(spark, folder).collect()}
    counts = dict(zip(exact["address"], exact["n"]))
    for address, n in counts.items():
        if n > 0.01 * total:
            assert address in got
        if n <= 0.009 * total:
            assert address not in got
    for address, est in got.items():
        assert abs(est - counts[address]) <= 0.001 * total


def test_heavy_hitters_under_tight_summary(spark):
    from enrichloop.operators.sketches import heavy_hitters

    # One key holds a third of the rows; many keys appear once.
    rows = [("hot",)] * 3000 + [(f"k{i}",) for i in range(6000)] + [("warm",)] * 200
    df = spark.createDataFrame(rows, "address string").repartition(7)
    got = {r["address"]: r["events_estimate"] for r in heavy_hitters(df, "address", 0.02, 0.015, k=1000).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= 9200 / 1001 and got["hot"] <= 3000


def test_normal_form_is_idempotent(spark):
    from enrichloop.functions.keys import normalize_key

    # Made-up spellings: case, doubled spaces, tabs, padding, a no-break space and sharp s.
    values = ["  Haupt\tstraße  1,  Berlin ", "HAUPTSTRASSE 1", "a b", "x\r\n\fy\x0bz", ""]
    df = spark.createDataFrame([(v,) for v in values], "a string")
    once = df.select(normalize_key("a").alias("n"))
    twice = once.select(normalize_key("n").alias("n"))
    assert once.collect() == twice.collect()
    got = [r["n"] for r in once.collect()]
    assert got == ["haupt straße 1, berlin", "hauptstrasse 1", "a b", "x y z", ""]


def test_field_readers(spark):
    from enrichloop.functions import field_as_double, field_as_string

    # Made-up loosely typed values: numbers as text, text that is not a number, nulls.
    df = spark.createDataFrame([("53.5", 1), ("abc", 2), (None, None), (" 10 ", 3)], "t string, n int")
    got = [(r.s, r.d, r.ns) for r in df.select(
        field_as_string("n").alias("ns"), field_as_string("t").alias("s"), field_as_double("t").alias("d")
    ).collect()]
    assert got == [("53.5", 53.5, "1"), ("abc", None, "2"), (None, None, None), (" 10 ", 10.0, "3")]


def test_conform_quarantines_each_violating_seq_once(spark, odd_dir, tmp_path):
    out = str(tmp_path / "conform")
    jobs.conform_event_schema(spark, odd_dir, out).count()
    got = sorted((r.seq, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect())
    want = duck(
        odd_dir,
        "SELECT DISTINCT seq, CASE WHEN address IS NULL THEN 'address_null' ELSE 'eventtype_null' END AS reason "
        "FROM geo_events WHERE address IS NULL OR eventtype IS NULL",
    )
    assert got == sorted(zip(want["seq"], want["reason"]))
    assert len({s for s, _ in got}) == len(got)
