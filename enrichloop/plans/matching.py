"""Rescue parked events whose address the lookup service doesn't know as it is spelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichloop.config import DEFAULT, EnrichConfig
from enrichloop.functions.keys import normalize_key
from enrichloop.operators.keyed import stored_keys
from enrichloop.operators.lookup import reply_outcomes
from enrichloop.operators.similar import within_two_edits
from enrichloop.plans.common import events, seed
from enrichloop.session import run_dir
from enrichloop.sources.tables import read_table


def known_positions(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Addresses with coordinates: those of the seed cache, and others that the service resolves."""
    cached = seed(spark, folder, cfg).where("lat is not null and lng is not null").select(F.col("key").alias("address"), "lat", "lng")
    suffix = cfg.country_suffix
    answered = reply_outcomes(read_table(spark, folder, "geocoder_replies")).where((F.col("status") == "ok") & F.col("query").endswith(suffix))
    answered = answered.select(F.expr(f"left(query, length(query) - {len(suffix)})").alias("address"), "lat", "lng")
    return cached.unionByName(answered.join(cached, "address", "left_anti"))


def nearest_known(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """For each ``address`` of ``unknown`` the known one that is nearly equal: ``match``, ``edits``, ``lat``, ``lng``.

    House numbers and postcodes must agree digit by digit; the rest may differ by
    two edits, leaving aside case and white space. The fewest edits win, then the
    least address. Spellings with one normal form are compared once.
    """
    digits = F.regexp_replace("address", "[^0-9]", "").alias("digits")
    form = normalize_key("address").alias("form")
    unknown = stored_keys(unknown.select("address", digits, form))
    forms = unknown.select("digits", "form").distinct()
    known = known.select("address", digits, form, "lat", "lng").join(unknown.select("digits").distinct(), "digits", "left_semi")
    known = known.groupBy("digits", "form").agg(F.min(F.struct(F.col("address").alias("match"), "lat", "lng")).alias("best"))
    pairs = within_two_edits(forms, known, "form", "digits")
    best = pairs.groupBy("left").agg(F.min(F.struct("edits", F.col("right.best").alias("best"))).alias("b"))
    best = best.select("left.digits", "left.form", "b.edits", "b.best.*")
    return unknown.join(best, ["digits", "form"]).select("address", "match", "edits", "lat", "lng")


def match_unresolved_addresses(spark: SparkSession, folder: str, cfg: EnrichConfig = DEFAULT) -> DataFrame:
    """Unresolved event addresses that nearly equal a known one; their parked events are written to ``released``."""
    out = run_dir(spark, "match_unresolved_addresses")
    known = stored_keys(known_positions(spark, folder, cfg))
    counts = events(spark, folder).groupBy("address").agg(F.count(F.lit(1)).alias("events"))
    unresolved = stored_keys(counts.join(known, "address", "left_anti"))
    matched = stored_keys(unresolved.join(nearest_known(unresolved, known), "address"))
    released = events(spark, folder).join(matched.drop("events"), "address")
    released.select("seq", "ts", "address", "eventtype", "match", "lat", "lng").write.parquet(f"{out}/released")
    return matched.select("address", "events", "match", "edits", "lat", "lng")
