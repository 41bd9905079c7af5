"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichloop.llm.components import connected_components
from enrichloop.llm.storage import stored
from enrichloop.llm.tiles import compare_neighbours, half_space, local_roots
from enrichloop.session import ship_package

#: Fingerprints are tiled by the population counts of this many equal lanes.
LANES = 4
BLOCK_ROWS = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash over all word shingles, repeats included; no words give zero.

    ASCII letters are lower-cased; words are runs without ASCII white space. A text
    of fewer words is one shingle. Bits are summed in slices, so memory stays
    bounded for very long texts.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - np.array([len(w) + 1 for w in words])).tolist()
    stops = (ends - 1).tolist()[min(shingle_words, len(words)) - 1 :]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(stops), 1 << 16):
        part = zip(starts[k : k + (1 << 16)], stops[k : k + (1 << 16)])
        hashes = np.array([digest(joined[i:j], 42) for i, j in part], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(stops), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: str, shingle_words: int = 3) -> Column:
    """The fingerprint of column ``text`` as a bigint with the same 64 bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(F.col(text))


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints within ``max_bits`` of each other.

    Tiles hold fingerprints whose lanes have equal population counts. Counts of two
    fingerprints differ in total by no more than their distance, so tile pairs
    further apart are never compared; all others are compared exactly. Each
    comparison of two tiles returns a spanning forest of its links, not the pairs.
    """
    width = 64 // LANES
    lane = lambda i: F.bit_count(F.shiftright("fp", i * width).bitwiseAND((1 << width) - 1))
    rows = fingerprints.select("fp").distinct().withColumn("cell", F.array(*[lane(i) for i in range(LANES)]))

    def compare(left, right, same: bool) -> tuple[np.ndarray, np.ndarray]:
        a, b = (x.to_numpy(zero_copy_only=False).view(np.uint64) for x in (left, right))
        ids = np.concatenate([a, b]).view(np.int64)
        step = max(1, (1 << 22) // len(b))
        found = [np.empty((2, 0), np.int64)]
        for k in range(0, len(a), step):
            i, j = np.nonzero(np.bitwise_count(a[k : k + step, None] ^ b[None, :]) <= max_bits)
            keep = i + k < j if same else slice(None)
            found.append(np.stack([i[keep] + k, j[keep] + len(a)]))
        i, j = np.concatenate(found, axis=1)
        if same:
            j = j - len(a)
        root = local_roots(i, j, len(ids))
        touched = np.nonzero(root != np.arange(len(ids)))[0]
        return ids[touched], ids[root[touched]]

    offsets = half_space(LANES, max_bits, max_bits)
    return compare_neighbours(rows, "fp", offsets, compare, "a long, b long", BLOCK_ROWS)


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits``.

    Returns one row per input row: ``key``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest key of its group. Null and blank texts have
    fingerprint zero and link like any other. A null key is never the smallest
    unless its group has no other. Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    prints = stored(documents.select(F.col(key).alias("id"), fingerprint_column(text, shingle_words).alias("fp")), "simhash")
    roots = connected_components(linked_fingerprints(prints, max_bits))
    firsts = prints.groupBy("fp").agg(F.min("id").alias("first")).join(roots.withColumnRenamed("node", "fp"), "fp", "left")
    firsts = stored(firsts.withColumn("root", F.coalesce("root", "fp")), "simhash")
    lowest = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(firsts.join(lowest, "root").select("fp", "component_id"), "simhash")
    return prints.join(groups, "fp").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep one row of each group of near duplicates, that of the smallest key; columns are unchanged.

    Rows that repeat a key are told apart by a row number given while the
    table is stored, so exactly one row of a group stays.
    """
    numbered = stored(documents.withColumn("_row", F.monotonically_increasing_id()), "simhash")
    groups = near_duplicates(
        numbered.withColumn("_id", F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), F.col("_row").alias("row"))),
        "_id", text, shingle_words, max_bits,
    )
    kept = groups.where("_id = component_id").select(F.col("_id.row").alias("_row"))
    return numbered.join(kept, "_row", "left_semi").select(*documents.columns)
