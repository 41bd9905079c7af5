from pyspark.sql import functions as F

from enrichloop.plans import normalized
from enrichloop.plans.replay import ROUTED_SQL
from tests.oracle import duck


def test_variants_share_one_entry_and_lookup(spark, odd_dir):
    out = normalized.enrich_normalized_keys(spark, odd_dir)
    per_norm = out.groupBy("norm").agg(F.countDistinct(F.struct("lat", "lng")).alias("n"))
    assert per_norm.where("n > 1").count() == 0
    facts = normalized.normalized_facts(spark, odd_dir)
    exact_lookups = duck(odd_dir, ROUTED_SQL + "SELECT count(DISTINCT address) FROM routed WHERE NOT seeded").iloc[0, 0]
    norm_lookups = facts.where("not seeded").count()
    assert norm_lookups < exact_lookups


def test_addresses_are_never_altered(spark, odd_dir):
    out = normalized.enrich_normalized_keys(spark, odd_dir)
    evs = {r.seq: r.address for r in normalized.events(spark, odd_dir).collect()}
    for r in out.collect():
        assert evs[r.seq] == r.address
