"""Where jobs keep what they write.

Jobs write their outputs below the shared folder that the cluster names in
``spark.checkpoint.dir``; that folder is read from the session and never
invented here, so outputs survive the loss of any executor or host.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their outputs"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/enrichloop/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs that run Python on the executors (Arrow-batched decoding, grouped
    scans, keyed state) call this; the zip is served by the driver like any
    ``--py-files`` entry.
    """
    import os
    import shutil
    import tempfile

    import enrichloop

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(enrichloop.__file__))
    staging = tempfile.mkdtemp(prefix="enrichloop-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(staging, "enrichloop"), "zip", os.path.dirname(package_dir), "enrichloop"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


@contextmanager
def stream_state_partitions(spark: SparkSession, partitions: int | None = None) -> Iterator[int]:
    """Start a streaming query with a chosen number of state partitions.

    A streaming query copies the session's settings when it starts and keeps
    its state partitioning for the life of its checkpoint; the session's own
    setting is restored as soon as the query has started.
    """
    n = partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield n
    finally:
        spark.conf.set(key, before)
