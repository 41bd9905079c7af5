"""Batch and stream readers of the Parquet tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrichloop.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_table_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a table as an unbounded stream of Parquet files with its declared schema.

    ``path`` is a folder of files, or a single file; new files appended to the
    folder become new micro-batches.
    """
    reader = spark.readStream.schema(TABLES[name])
    if path.endswith(".parquet"):
        # A file stream lists a folder or a glob; a glob whose last character is
        # a one-letter class matches exactly this one file.
        path = f"{path[:-1]}[{path[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
