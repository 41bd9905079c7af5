"""Intermediate tables, kept in the cluster's shared folder so that a lost executor costs one task."""

from __future__ import annotations

from pyspark.sql import DataFrame

from enrichloop.session import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once and read it back.

    What follows sees a plain scan of known size: nothing upstream runs twice,
    Spark picks broadcast joins by real bytes, and it can split hot join keys.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
