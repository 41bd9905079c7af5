"""Rows, made up for these tests, that the shared tables may lack."""

import struct
from datetime import date, datetime, timezone

import pandas as pd

from enrichloop.functions.keys import normalize_key
from enrichloop.operators.lookup import BatchFunctionResolver
from enrichloop.plans import replay
from enrichloop.schemas import TABLES


def at(day, hour=0):
    return datetime(2026, 3, day, hour, tzinfo=timezone.utc)


def tables(spark, folder):
    """Day 1 has only a cached key, day 2 an uncached one that the service knows."""
    events = [(1, at(1), at(1), "A", "fire"), (2, at(2), at(2), "B", "fire"), (3, at(2, 1), at(2, 1), "A", "fire")]
    cache = [("A", 1.0, 2.0, False, datetime(2026, 2, 1, tzinfo=timezone.utc), 1)]
    candidate = [("B", "street", ((3.0, 4.0),))]
    rows = {"geo_events": events, "cache_changelog": cache, "geocoder_replies": [("B,Germany", "ok", candidate, at(3))]}
    for name, data in rows.items():
        spark.createDataFrame(data, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")


def test_days_without_misses_and_routes_without_events_are_reported(spark, tmp_path):
    folder = str(tmp_path / "tables")
    tables(spark, folder)
    savings = {tuple(r) for r in replay.lookup_savings_daily(spark, folder).collect()}
    assert savings == {(date(2026, 3, 1), 0, 0, 0), (date(2026, 3, 2), 1, 1, 0)}
    estimates = {tuple(r) for r in replay.approx_distinct_miss_keys_daily(spark, folder).collect()}
    assert estimates == {(date(2026, 3, 1), 0.0), (date(2026, 3, 2), 1.0)}
    stages = {r.stage: r["count"] for r in replay.stage_counts(spark, folder).collect()}
    assert stages == {"delivered": 3, "events": 3, "quarantined": 0, "hit": 2, "resolved": 1, "unresolved": 0, "requests": 1, "cache_final": 2}


def test_each_letter_has_one_lower_case_form(spark):
    rows = spark.createDataFrame([("ΑΣ",), ("İX",), ("Straße  SS",)], "a string")
    assert [r[0] for r in rows.select(normalize_key("a")).collect()] == ["ας".replace("ς", "σ"), "ix", "straße ss"]


def test_failing_lookup_function_gives_error_rows(spark):
    def service(queries: pd.Series) -> pd.DataFrame:
        if queries.str.startswith("bad").any():
            raise TimeoutError("no answer")
        return pd.DataFrame({"lat": 1.0, "lng": 2.0, "status": "ok", "error": None}, index=queries.index)

    got = [BatchFunctionResolver(service, 1).resolve(spark.createDataFrame([(k,)], "key string")).first() for k in ("bad", "good")]
    assert [r.status for r in got] == ["error", "ok"] and "no answer" in got[0].error
