import pandas as pd

from enrichloop.operators.lookup import BatchFunctionResolver
from enrichloop.plans import retries
from tests.oracle import check


def test_recorded_attempts(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        check(retries.enrich_with_retries(spark, folder), folder, retries.ENRICH_WITH_RETRIES_SQL)


def test_function_that_raises_fails_only_its_own_key(spark):
    def resolver(attempt):
        def answer(queries: pd.Series) -> pd.DataFrame:
            if queries.iloc[0] == "bad,X" or (queries.iloc[0] == "slow,X" and attempt < 3):
                raise TimeoutError("no answer")
            return pd.DataFrame({"lat": [1.0], "lng": [2.0], "status": ["ok"], "error": [None]})

        return BatchFunctionResolver(answer, concurrency=1, suffix=",X", keys_per_call=1)

    keys = spark.createDataFrame([("good",), ("bad",), ("slow",)], "key string")
    found = {r.key: (r.status, r.attempts, r.lat) for r in retries.lookup_with_retries(keys, resolver).collect()}
    assert found == {"good": ("ok", 1, 1.0), "bad": ("error", 5, None), "slow": ("ok", 3, 1.0)}
