"""Exact neighbour comparison in tiles.

Rows are placed in cells of a small integer grid such that rows that can match
lie in neighbouring cells. Cells are cut into blocks of bounded size, and each
pair of neighbouring blocks becomes one row, compared by one call in a task:
no task holds a whole cell, however many rows fall into it.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichloop.llm.storage import stored


def half_space(dimensions: int, reach: int, total: int) -> list[list[int]]:
    """Offsets of at most ``reach`` per axis and ``total`` altogether, one of each opposite pair."""
    steps = itertools.product(range(-reach, reach + 1), repeat=dimensions)
    return [list(s) for s in steps if sum(map(abs, s)) <= total and s >= (0,) * dimensions]


def compare_neighbours(
    rows: DataFrame,
    payload: str,
    offsets: Sequence[Sequence[int]],
    compare: Callable[[np.ndarray, np.ndarray, bool], tuple[np.ndarray, ...]],
    schema: str,
    block_rows: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compare(left, right, same_block)`` to the payloads of all neighbouring blocks.

    ``rows`` has an array<int> column ``cell`` and the columns ``within``, in
    which compared rows must agree. ``compare`` returns the columns of ``schema``.
    """
    rows = stored(rows.select(*within, "cell", payload), "tiles")
    keys = [*within, "cell"]
    sizes = stored(rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("parts")), "tiles")
    # Stored before it is grouped: else the join's shuffle, by cell alone, serves the grouping too and gathers a hot cell.
    parted = stored(rows.join(sizes, keys).withColumn("part", F.pmod(F.xxhash64(payload), F.col("parts"))).drop("parts"), "tiles")
    blocks = stored(parted.groupBy(*keys, "part").agg(F.collect_list(payload).alias("right")), "tiles")
    steps = F.array(*[F.array(*map(F.lit, o)) for o in offsets])
    moved = blocks.withColumn("step", F.explode(steps)).select(
        *within,
        F.zip_with("cell", "step", lambda a, b: a + b).alias("cell"),
        F.exists("step", lambda x: x != 0).alias("apart"),
        F.col("part").alias("left_part"),
        F.col("right").alias("left"),
    )
    pairs = moved.join(blocks, keys).where("apart or left_part <= part")
    pairs = pairs.select("left", "right", (~F.col("apart") & (F.col("left_part") == F.col("part"))).alias("same"))
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                left, right = batch.column(0)[k].values, batch.column(1)[k].values
                found = compare(left, right, batch.column(2)[k].as_py())
                if len(found[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names)

    return pairs.mapInArrow(run, schema)


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest index reachable from each of ``n`` nodes over the links a-b, within one task."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
