"""Writing job outputs so that readers never see half of a write.

A snapshot is written into a new version folder and becomes current only
once Spark has committed it (its ``_SUCCESS`` marker exists); readers pick the
greatest committed version, so they see the old or the new snapshot, never a
mix. Per-batch outputs overwrite only their own ``batch_id`` partition, so a
retried batch replaces what an earlier attempt wrote.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, for instance ``_SUCCESS`` once several writes are complete."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def make_folder(spark: SparkSession, path: str) -> str:
    """``path``, which exists from now on, so that a stream can wait for its first file."""
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)
    return path


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder. Only for folders that the same run made under a name of its own."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def publish_folder(spark: SparkSession, made: str, path: str) -> None:
    """Give the finished folder ``made`` its name ``path``, so that readers see all of it at once."""
    fs, target = _fs(spark, path)
    fs.mkdirs(target.getParent())
    if not fs.rename(_fs(spark, made)[1], target):
        raise OSError(f"can't publish {made} as {path}")


def committed_subfolders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of folders below ``root`` starting with ``prefix`` whose write committed."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    names = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and exists(spark, f"{root}/{name}/_SUCCESS"):
            names.append(name)
    return sorted(names)


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Version folders below ``root`` whose write committed, oldest first."""
    return [f"{root}/{n}" for n in committed_subfolders(spark, root, "v=")]


def publish_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next snapshot version below ``root``; returns its folder."""
    version = f"{root}/v={time.time_ns():020d}"
    df.write.mode("errorifexists").parquet(version)
    return version


def read_current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed snapshot below {root}")
    return spark.read.parquet(versions[-1])


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; others are kept."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def written(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` and read it back under its own schema, which holds for an empty table too."""
    writer = df.write.mode("overwrite")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
