"""What a stream holds between micro-batches, as tables beside its checkpoint.

Each batch writes what it adds. Every ``FOLD_EVERY`` batches all of it is folded into one
copy, so a batch reads that copy and the few additions since. A batch that failed runs
again on the same state, because it reads only what earlier batches left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from enrichloop.plans.storage import committed_subfolders, exists, touch

FOLD_EVERY = 50


class HeldTables:
    """Tables of the given schemas, below ``checkpoint``/held."""

    def __init__(self, spark: SparkSession, checkpoint: str, schemas: dict[str, str]):
        self.spark, self.root, self.schemas = spark, f"{checkpoint}/held", schemas

    def begin(self, **tables: DataFrame) -> None:
        """Fill the tables before the first batch; does nothing once that happened."""
        if not exists(self.spark, f"{self.root}/whole=-1/_SUCCESS"):
            self._write("whole=-1", tables)

    def before(self, name: str, batch: int) -> DataFrame:
        """All rows of a table that batches before ``batch`` left."""
        return self._read(name, batch // FOLD_EVERY * FOLD_EVERY - 1, batch)

    def keep(self, batch: int, folded: Callable[[dict[str, DataFrame]], dict[str, DataFrame]], **added: DataFrame) -> None:
        """Write what ``batch`` adds. ``folded`` reduces all rows so far to those that still count."""
        for name, table in added.items():
            table.write.mode("overwrite").parquet(f"{self.root}/batch={batch}/{name}")
        if (batch + 1) % FOLD_EVERY == 0:
            self._write(f"whole={batch}", folded({name: self._read(name, batch - FOLD_EVERY, batch + 1) for name in self.schemas}))

    def complete(self, batch: int) -> None:
        """From now on ``batch`` counts for those who look into the stream."""
        touch(self.spark, f"{self.root}/batch={batch}/_SUCCESS")

    def next_batch(self) -> int:
        """The number after the last complete batch."""
        return max((int(name.split("=")[1]) + 1 for name in committed_subfolders(self.spark, self.root, "batch=")), default=0)

    def _read(self, name: str, whole: int, end: int) -> DataFrame:
        paths = [f"{self.root}/whole={whole}/{name}", *(f"{self.root}/batch={i}/{name}" for i in range(whole + 1, end))]
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)

    def _write(self, folder: str, tables: dict[str, DataFrame]) -> None:
        for name, schema in self.schemas.items():
            table = tables[name] if name in tables else self.spark.createDataFrame([], schema)
            table.write.mode("overwrite").parquet(f"{self.root}/{folder}/{name}")
        touch(self.spark, f"{self.root}/{folder}/_SUCCESS")
