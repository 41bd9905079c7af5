"""Physical plans: pushdown, pruning, hash aggregation, bounded broadcasts, no Python stages."""

import pytest

from enrichloop.operators.routing import key_facts, route_events
from enrichloop.plans import common, joins, replay


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_event_scan_pushes_filters_and_prunes_columns(spark, data_dir):
    text = formatted(common.events(spark, data_dir))
    assert "PushedFilters: [IsNotNull(address), IsNotNull(eventtype)]" in text
    assert "ReadSchema: struct<seq:bigint,ts:timestamp,address:string,eventtype:string>" in text


def test_event_dedup_is_a_hash_aggregate(spark, data_dir):
    text = formatted(common.events(spark, data_dir))
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_routing_broadcasts_the_checked_key_table_and_stays_in_the_jvm(spark, data_dir):
    evs = common.events(spark, data_dir)
    facts = key_facts(common.valid_rows(spark, data_dir), common.seed(spark, data_dir), common.resolver(spark, data_dir))
    routed = route_events(evs, facts)
    text = formatted(routed)
    assert "BroadcastHashJoin" in text
    for python_stage in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_stage not in text


SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("job", [joins.cache_join_partitioned, joins.cache_join_left])
def test_hot_key_of_a_cache_join_is_split(spark, data_dir, job):
    for name, value in SKEW.items():
        spark.conf.set(name, value)
    try:
        joined = job(spark, data_dir)
        joined.collect()
        assert "SortMergeJoin(skew=true)" in joined._jdf.queryExecution().toString()
    finally:
        for name in SKEW:
            spark.conf.unset(name)


def test_sharded_cache_join_never_broadcasts(spark, data_dir):
    text = formatted(joins.cache_join_partitioned(spark, data_dir))
    assert "SortMergeJoin" in text


def test_replay_outcomes_read_events_with_pruned_columns(spark, data_dir):
    run = replay.Replay(spark, data_dir, "plan_check")
    text = formatted(run.routed)
    assert "MapInPandas" not in text and "ArrowEvalPython" not in text
    assert "ingest_ts" not in text.split("ReadSchema")[1].split("\n")[0]
