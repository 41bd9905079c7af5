"""Document fingerprints that keep a fixed share of all shingle hashes.

A hash is kept if it lies below a fixed threshold, whatever the text's length; a
text without such a hash keeps its smallest, so that equal texts are found alike.
So the fingerprint of two texts together follows from theirs, and how much of
a short text a very long one contains can be estimated from the two fingerprints.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichloop.session import ship_package

#: One hash in this many is kept.
SCALE = 4
SHINGLE_WORDS = 5


def _kept(hashes: np.ndarray, scale: int) -> np.ndarray:
    """The hashes below the threshold, or else the smallest one; sorted."""
    below = np.unique(hashes[hashes < (1 << 32) // scale])
    return below if len(below) or not len(hashes) else hashes.min(keepdims=True)


def sketch(text: str | None, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 32-bit hashes below the threshold, of all word shingles in ASCII lower case.

    If none lies below it, the smallest hash stands alone. A text with fewer words
    is one shingle; one without words has an empty sketch.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint32)
    joined = b" ".join(words)
    lengths = np.array([len(w) + 1 for w in words])
    ends = np.cumsum(lengths)
    digest = xxhash.xxh32_intdigest
    spans = zip((ends - lengths).tolist(), (ends - 1).tolist()[min(shingle_words, len(words)) - 1 :])
    hashes = np.fromiter((digest(joined[i:j]) for i, j in spans), np.uint32)
    return _kept(hashes, scale)


def pack(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


def unpack(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def merged(first: str, second: str, scale: int = SCALE) -> str:
    """The fingerprint of two texts taken together; ``scale`` is the one that both were made with."""
    return pack(_kept(np.union1d(unpack(first), unpack(second)), scale))


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller shingle set that the other contains.

    Only texts without words have empty fingerprints; they are like each other and unlike any
    other text. A hash that stands in for a short text can't occur in the fingerprint of a
    long one, so texts of fewer than some twenty words are only found in texts as short.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def with_next(documents: DataFrame, key: str, text: str, buckets: int) -> DataFrame:
    """``key``, ``text`` and ``next_text``, the text of the next row in descending ``key``.

    After the last row comes the first. Keys are cut into ranges of about equal
    numbers of rows; each range also gets a copy of the row that follows it, so one
    shuffle brings neighbours together and no window holds more than a range.
    """
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("t"))
    cuts = sorted(set(rows.approxQuantile("id", [i / buckets for i in range(1, buckets)], 0.2 / buckets)))
    above = F.array(*[F.lit(int(c)) for c in cuts]) if cuts else F.array().cast("array<long>")
    placed = rows.withColumn("bucket", F.coalesce(F.size(F.filter(above, lambda c: c < F.col("id"))), F.lit(-1)))
    heads = placed.groupBy("bucket").agg(F.max("id").alias("id")).collect()  # at most ``buckets`` + 1 rows
    order = sorted((h.bucket, h.id) for h in heads)
    follows = [(order[i][0], order[i - 1][1]) for i in range(len(order))]
    if not order:
        return placed.select(F.col("id").alias(key), F.col("t").alias(text), F.col("t").alias("next_text"))
    guests = documents.sparkSession.createDataFrame(follows, "bucket int, id long")
    copies = rows.join(F.broadcast(guests), rows.id.eqNullSafe(guests.id)).select(rows.id, "t", "bucket")
    copies = copies.groupBy("bucket").agg(F.min_by(F.struct("id", "t"), F.xxhash64("t")).alias("r")).select("r.id", "r.t", "bucket")
    both = placed.withColumn("guest", F.lit(False)).unionByName(copies.withColumn("guest", F.lit(True)))
    order_by = Window.partitionBy("bucket").orderBy("guest", F.col("id").desc_nulls_last(), F.xxhash64("t"))
    return both.withColumn("next_text", F.lead("t").over(order_by)).where("not guest").select(F.col("id").alias(key), F.col("t").alias(text), "next_text")


def compare_with_edited(
    documents: DataFrame, key: str = "doc_id", text: str = "text", scale: int = SCALE, shingle_words: int = SHINGLE_WORDS, buckets: int = 512
) -> DataFrame:
    """Fingerprint each text and an edited copy, and compare both and the next text with it.

    In the copy the next text's beginning (descending key, then the first again)
    replaces the last third. Returns one row per input row: ``key``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``. Null texts count as empty; rows with a null key come last, and
    rows of equal keys in an order that their texts decide.
    """
    ship_package(documents.sparkSession)
    fields = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    @F.pandas_udf(fields)
    def compared(texts: pd.Series, following: pd.Series) -> pd.DataFrame:
        of = lru_cache(4)(lambda t: sketch(t, scale, shingle_words))  # a text is its neighbour's next
        rows = []
        for t, n in zip(texts, following):
            t, n = t or "", n or ""
            cut = len(t) // 3
            edited = t[: len(t) - cut] + n[:cut]
            own, other = of(t), of(edited)
            digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
            rows.append((len(t), digest, pack(own), pack(other), containment(own, other), containment(own, of(n))))
        return pd.DataFrame(rows, columns=[f.split()[0] for f in fields.split(", ")])

    return with_next(documents, key, text, buckets).select(key, compared(text, "next_text").alias("c")).select(key, "c.*")
