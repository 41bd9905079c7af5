"""Joins of a large keyed table to a key-level table.

The key-level side (one row per key) is written once and read back. Spark then
knows its size in bytes and copies it to every worker only below its own limit;
above that both sides are plain shuffles, of which adaptive execution splits a hot
key's partition. Nothing upstream of the key table, paid lookups least of all,
runs a second time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from enrichloop.plans.storage import remove
from enrichloop.session import run_dir

_PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def stored_keys(table: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """``table``, written to the shared folder and read back, by the session ``reader`` if given."""
    path = run_dir(table.sparkSession, "keys")
    if (passing := _PASSING.get()) is not None:
        passing.append(path)
    table.write.parquet(path)
    return (reader or table.sparkSession).read.schema(table.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored_keys`` writes within the block as soon as it ends.

    For jobs that write their result within the block, micro-batches above all.
    """
    token = _PASSING.set([])
    try:
        yield
    finally:
        made = _PASSING.get()
        _PASSING.reset(token)
        for path in made:
            remove(spark, path)


def join_to_keys(big: DataFrame, table: DataFrame, on: str | Sequence[str] | Column, how: str = "left") -> DataFrame:
    """Join ``big`` to a key-level ``table`` that is still to be computed."""
    return big.join(stored_keys(table), on, how)
