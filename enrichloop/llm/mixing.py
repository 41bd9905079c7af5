"""Mixing sources to target weights, in DataFrame operations only.

Documents of a source get random keys derived from their content. Sums of sizes
over ranges of the key, and then within the one range that holds the cut, give
the key up to which a source fills its budget. The cuts form a small table, one
row per source, so texts are neither shuffled nor sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichloop.llm.storage import stored

SPACE = r"\x20\x09-\x0D"
#: Ranges of the random key within a source; no window holds more than one range.
KEY_RANGES = 4096


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def _sized(documents: DataFrame, key: str, text: str, source: str, seed: int) -> DataFrame:
    draw = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    return documents.withColumns({"_source": F.col(source), "_size": word_count(text), "_draw": draw})


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Share the total size among sources by weight, none above ``max_repeats`` times its size.

    ``sizes`` has ``source``, ``source_size``, ``weight``; ``target`` is added. The
    excess of full sources is shared by weight among the others until none is above.
    """
    full = F.lit(max_repeats) * F.col("source_size")
    level = 0.0
    while True:
        is_full = full <= F.col("weight") * F.lit(level)
        left, weight = sizes.agg(
            F.sum(F.col("source_size") - F.when(is_full, full).otherwise(0)), F.sum(F.when(is_full, 0.0).otherwise(F.col("weight")))
        ).first()
        if not weight or left / weight <= level:
            return sizes.withColumn("target", F.least(full, F.col("weight") * F.lit(level)).cast("double"))
        level = left / weight


def source_cuts(sized: DataFrame, weights: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Per source: size, target, whole repeats, and the key and share at which the last repeat ends."""
    by_key = sized.groupBy("_source", "_draw").agg(F.sum("_size").alias("size"), F.count(F.lit(1)).alias("ties"))
    by_key = by_key.withColumn("range", F.shiftright("_draw", 64 - KEY_RANGES.bit_length() + 1))
    by_key = stored(by_key, "mixing")
    ranges = stored(by_key.groupBy("_source", "range").agg(F.sum("size").alias("range_size")), "mixing")
    totals = ranges.groupBy(F.col("_source").alias("source")).agg(F.sum("range_size").alias("source_size"))
    weighted = totals.join(weights.withColumnRenamed("source", "w"), F.col("source").eqNullSafe(F.col("w"))).drop("w")
    budget = source_targets(stored(weighted, "mixing"), max_repeats)
    budget = budget.withColumn("words", F.round("target").cast("long"))
    budget = budget.withColumn("repeats", F.when(F.col("source_size") > 0, F.floor(F.col("words") / F.col("source_size"))).otherwise(0))
    budget = stored(budget.withColumn("rest", F.col("words") - F.col("repeats") * F.col("source_size")), "mixing")

    same_source = F.col("_source").eqNullSafe(F.col("source"))
    before = Window.partitionBy("_source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("range_size").over(before), F.lit(0))
    cut_range = (
        ranges.withColumn("start", start).join(budget.select("source", "rest"), same_source)
        .where("start <= rest and rest < start + range_size")
        .select("source", F.col("range").alias("cut_range"), (F.col("rest") - F.col("start")).alias("rest"))
    )
    before = Window.partitionBy("_source").orderBy("_draw").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        by_key.join(stored(cut_range, "mixing"), same_source & (F.col("range") == F.col("cut_range")))
        .withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .where("start <= rest and rest < start + size")
        .select(F.col("source").alias("s"), F.col("_draw").alias("cut"), F.floor((F.col("rest") - F.col("start")) / F.col("ties")).alias("part"))
    )
    return stored(budget.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "words", "rest", "weight"), "mixing")


def _taken(cuts: str) -> Column:
    """Words taken of a document; ``cuts`` is the column that holds its source's row of ``source_cuts``."""
    cut = F.col(f"{cuts}.cut")
    last = F.when(F.col("_draw") < cut, F.col("_size")).when(F.col("_draw") == cut, F.least(f"{cuts}.part", "_size"))
    return F.col(f"{cuts}.repeats") * F.col("_size") + F.coalesce(last, F.lit(0))


def mix_plan(
    documents: DataFrame, weights: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    max_repeats: int = 3, seed: int = 11,
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    ``weights`` has ``source`` and ``weight`` (above 0) for every source; a null
    source is one of its own. The mix is as large as all documents together. A
    source takes whole repeats of its documents, then a random selection up to
    its target; the last document is cut to fit. Returns one row per input row:
    ``key``, ``size``, ``source_size``, ``target``, ``taken``. Reruns agree; equal
    rows at the cut share what is left. An empty table gives an empty plan.
    """
    sized = _sized(documents, key, text, source, seed).select(F.col(key).alias("_key"), "_source", "_size", "_draw")
    sized = stored(sized, "mixing")
    cuts = source_cuts(sized, weights, max_repeats).select(F.struct("*").alias("_cuts"))
    rows = sized.join(cuts, F.col("_source").eqNullSafe(F.col("_cuts.source")))
    return rows.select(F.col("_key").alias(key), F.col("_size").alias("size"), "_cuts.source_size", "_cuts.target", _taken("_cuts").alias("taken"))


def mix_documents(
    documents: DataFrame, weights: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    max_repeats: int = 3, seed: int = 11,
) -> DataFrame:
    """The mix itself: each document as often as ``mix_plan`` takes it, the last repeat cut to whole words.

    Columns are those of ``documents``. Documents without words are left out,
    as no part of a budget.
    """
    sized = _sized(documents, key, text, source, seed)
    cuts = source_cuts(sized.select("_source", "_size", "_draw"), weights, max_repeats)
    cuts = cuts.select(F.struct("source", "repeats", "cut", "part").alias("_cuts"))
    rows = sized.join(cuts, F.col("_source").eqNullSafe(F.col("_cuts.source"))).withColumn("_taken", _taken("_cuts")).where("_taken > 0")
    copies = F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")))
    rows = rows.withColumn("_words", F.explode(F.transform(copies, lambda n: F.least(F.col("_size"), F.col("_taken") - (n - 1) * F.col("_size")))))
    pieces = F.split(text, f"(?<=[^{SPACE}])(?=[{SPACE}])")
    cut = F.array_join(F.slice(pieces, F.lit(1), F.col("_words").cast("int")), "")
    return rows.withColumn(text, F.when(F.col("_words") < F.col("_size"), cut).otherwise(F.col(text))).select(*documents.columns)
