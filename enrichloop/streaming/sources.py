"""Streaming sources over Parquet: tables replayed as file logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrichloop.session import stream_state_partitions
from enrichloop.sources.tables import read_table_stream


def write_log_segments(df: DataFrame, folder: str, order_col: str, segments: int) -> str:
    """Write ``df`` as ``segments`` files, each a contiguous range of ``order_col``.

    A file stream over ``folder`` with ``maxFilesPerTrigger`` set then replays
    the table in several micro-batches, as a log would arrive.
    """
    ranged = df.repartitionByRange(segments, order_col).sortWithinPartitions(order_col)
    ranged.write.mode("overwrite").parquet(folder)
    return folder


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """geo_events as a stream with its declared schema; ``path`` is a file or a folder of files."""
    return read_table_stream(spark, path, "geo_events", max_files_per_trigger)


def landed(stream: DataFrame, folder: str) -> DataFrame:
    """Write what the stream holds now to ``folder``, each record exactly once, and return all that landed there.

    A later call with the same folder goes on from the checkpoint beside the data.
    """
    spark = stream.sparkSession
    with stream_state_partitions(spark):
        query = (
            stream.writeStream.format("parquet").option("path", f"{folder}/data").option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True).start()
        )
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{folder}/data")
