"""Drop repeated deliveries by number, in a bit per number.

A bound on arrival time would drop late first deliveries, and keeping every number as
a row costs far more than the events are worth. Here a row covers 32,768 numbers by one
bit each. A batch meets these rows in a join, so its own rows stay in Spark's columns
and spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichloop.streaming.held import HeldTables

Process = Callable[[DataFrame, int], None]
SEEN = {"numbers": "_block long, _bits binary"}
#: Whether the bit at ``_place`` is set in ``_bits``.
IS_SET = "shiftright(cast(conv(hex(substring(_bits, cast(_place div 8 as int) + 1, 1)), 16, 10) as int), cast(_place % 8 as int)) & 1 = 1"


def merged(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """One row per block of numbers."""
    return {"numbers": tables["numbers"].groupBy("_block").agg(F.bitmap_or_agg("_bits").alias("_bits"))}


def first_deliveries(process: Process, spark: SparkSession, checkpoint: str, number: Column) -> Process:
    """``process``, a function for ``foreachBatch``, without rows whose number came before, however long ago.

    Rows whose number is null all pass. The numbers lie beside the stream's ``checkpoint``;
    a batch that runs again finds those of earlier batches only.
    """
    seen = HeldTables(spark, f"{checkpoint}/seen", SEEN)
    seen.begin()

    def process_first(batch: DataFrame, batch_id: int) -> None:
        placed = batch.withColumns({"_block": F.bitmap_bucket_number(number), "_place": F.bitmap_bit_position(number)})
        numbered = placed.where("_block is not null")
        seen.keep(batch_id, merged, numbers=numbered.groupBy("_block").agg(F.bitmap_construct_agg("_place").alias("_bits")))
        known = merged({"numbers": seen.before("numbers", batch_id)})["numbers"]
        # Dealt by block once, for both the repeats within the batch and the join.
        new = numbered.repartition("_block").dropDuplicates(["_block", "_place"]).join(known, "_block", "left")
        new = new.where(f"_bits is null or not ({IS_SET})").select(batch.columns)
        process(new.unionByName(placed.where("_block is null").select(batch.columns)), batch_id)

    return process_first
