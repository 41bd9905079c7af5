"""Near-duplicate vectors found by counting collisions on sorted random projections."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichloop.llm.components import connected_components
from enrichloop.llm.storage import stored
from enrichloop.llm.tiles import compare_neighbours, half_space, local_roots
from enrichloop.session import ship_package

#: Projections that place vectors in a grid, and further ones whose collisions are counted.
GRID, COUNTED = 2, 16
#: Half-widths of the windows, as multiples of the greatest distance that still links.
GRID_WINDOW, COUNTED_WINDOW = 4.0, 2.5
BLOCK_ROWS = 2048


def calibrated_count(projections: int, window: float, miss: float) -> int:
    """Most collisions that may be asked for if at most a share ``miss`` of linked pairs may fall short.

    A pair at the linking distance differs on one Gaussian projection by a normal
    deviate of that scale; closer pairs collide more often.
    """
    hit = math.erf(window / math.sqrt(2))
    short = 0.0
    for count in range(projections + 1):
        short += math.comb(projections, count) * hit**count * (1 - hit) ** (projections - count)
        if short > miss:
            return count
    return projections


def near_duplicates(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    min_cosine: float = 0.98,
    miss: float = 1e-3,
    seed: int = 7,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine``.

    Returns one row per input row: ``key``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest key reachable), ``kept`` (whether that
    is its own key). Rows with a null label, or a vector that is null, empty,
    zero or has null or non-finite components, link with nothing, nor do vectors
    of different lengths. Equal rows are compared once and counted in full.
    No pair below the bound is linked; a pair at the bound is missed with a
    probability of about ``miss``, a closer one with less.
    """
    ship_package(vectors.sparkSession)
    rows = stored(
        vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("v")), "vectors"
    )
    sound = ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("v", lambda x: x != 0)
    distinct = rows.where(F.col("label").isNotNull() & sound).groupBy("label", "v")
    distinct = distinct.agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")

    reach = math.sqrt(2 - 2 * min_cosine)
    enough = calibrated_count(COUNTED, COUNTED_WINDOW, miss)

    def projected(v: np.ndarray, skip: int, take: int) -> np.ndarray:
        """The given projections of unit vectors; the same axes in every task."""
        axes = np.random.default_rng((seed, v.shape[1])).standard_normal((v.shape[1], GRID + COUNTED))
        return v @ axes[:, skip : skip + take]

    def unit(flat, n: int) -> np.ndarray:
        v = np.asarray(flat, np.float64).reshape(n, -1)
        v = v / np.abs(v).max(axis=1, keepdims=True)
        return v / np.linalg.norm(v, axis=1, keepdims=True)

    @F.pandas_udf("array<int>")
    def cell(v):
        at = [np.floor(projected(unit(x, 1), 0, GRID)[0] / (GRID_WINDOW * reach)).astype(np.int32) for x in v]
        return type(v)(at)

    def compare(left, right, same: bool) -> tuple[np.ndarray, ...]:
        (ids_a, copies_a, a), (ids_b, copies_b, b) = (
            (x.field(0).to_numpy(), x.field(1).to_numpy(), unit(x.field(2).flatten(), len(x))) for x in (left, right)
        )
        pa, pb = projected(a, GRID, COUNTED), projected(b, GRID, COUNTED)
        hits = np.zeros((len(a), len(b)), np.uint8)
        for k in range(COUNTED):
            order = np.argsort(pb[:, k])
            ends = np.searchsorted(pb[order, k], pa[:, k, None] + np.array([-1, 1]) * COUNTED_WINDOW * reach)
            for i, (lo, hi) in enumerate(ends):
                hits[i, order[lo:hi]] += 1
        i, j = np.nonzero(hits >= enough)
        if same:
            i, j = i[i < j], j[i < j]
        close = [np.einsum("nd,nd->n", a[i[k : k + 50_000]], b[j[k : k + 50_000]]) >= min_cosine for k in range(0, len(i), 50_000)]
        close = np.concatenate(close) if close else np.zeros(0, bool)
        i, j = i[close], j[close]
        n, ids = len(a), ids_a if same else np.concatenate([ids_a, ids_b])
        j = j if same else j + n
        copies = copies_a if same else np.concatenate([copies_a, copies_b])
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        touched = np.nonzero(links)[0]
        return ids[touched], ids[local_roots(i, j, len(ids))[touched]], links[touched].astype(np.int64)

    placed = distinct.select("label", F.size("v").alias("length"), cell("v").alias("cell"), F.struct("node", "copies", "v").alias("item"))
    found = stored(
        compare_neighbours(placed, "item", half_space(GRID, 1, GRID), compare, "a long, b long, n long", BLOCK_ROWS, ("label", "length")),
        "vectors",
    )
    roots = connected_components(found)
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    groups = distinct.join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = stored(groups.select("label", "v", "first", "root", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vectors")
    lowest = stored(groups.groupBy("root").agg(F.min("first").alias("component_id")), "vectors")
    groups = stored(groups.join(lowest, "root").select("label", "v", "n_links", "component_id"), "vectors")
    return rows.join(groups, ["label", "v"], "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )
