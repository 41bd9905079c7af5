"""Resolve not-modified captures of web archives to the full responses that they confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichloop.llm.storage import stored

#: Query parameters that track visitors and don't select content.
TRACKING = r"(?:utm_[a-z]+|fbclid|gclid|msclkid|ref)"

#: Fields of a not-modified response that never replace stored ones: they belong to
#: one connection, or describe the stored body.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
)

SECOND = 1_000_000


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same resource; what is no web address stays as it is.

    Scheme and host in lower case, no user, default port, fragment or tracking
    parameter, the others in order, and "/" for an empty path.
    """
    part = lambda n: F.regexp_extract(url, r"^\s*([A-Za-z]+)://(?:[^/?#@]*@)?([^/?#:]+)(?::(\d*))?([^?#]*)(?:\?([^#]*))?", n)
    scheme, port = F.lower(part(1)), part(3)
    default = (port == "") | ((scheme == "http") & (port == "80")) | ((scheme == "https") & (port == "443"))
    query = F.array_join(F.array_sort(F.filter(F.split(part(5), "&"), lambda p: (p != "") & ~p.rlike(f"^{TRACKING}(?:=|$)"))), "&")
    whole = F.concat(
        scheme, F.lit("://"), F.lower(part(2)), F.when(default, "").otherwise(F.concat(F.lit(":"), port)),
        F.when(part(4) == "", "/").otherwise(part(4)), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)),
    )
    return F.when(part(2) == "", url).otherwise(whole)


def header(headers: Column, name: str) -> Column:
    """The first value of a header, whatever its name's case; null if there is none."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored_headers: Column, update: Column) -> Column:
    """Stored headers with those of a not-modified response in place of equal names, where permitted."""
    permitted = F.filter(update, lambda h: ~F.lower(h["name"]).isin(*FIXED_HEADERS))
    names = F.transform(permitted, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored_headers, lambda h: ~F.array_contains(names, F.lower(h["name"]))), permitted)


def resolve_revisits(captures: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Match every not-modified capture with the latest earlier full response of its address.

    ``captures`` has ``record_id``, ``url``, ``captured_at`` (timestamp), ``status``
    (200: full response, 304: not modified; others are ignored) and ``headers``, an
    array of (name, value). Returns one row per not-modified capture:
    ``record_id``, ``url`` (canonical), ``captured_at``, ``outcome``, ``response_id``
    (the record that holds the body), ``status`` and ``headers``.

    Outcomes are "resolved" (status 200 and merged headers), "changed" (entity tag, or
    without one the modification date, differs from the response's),
    "unconfirmed" (no validator in common) and "missing" (no earlier response, or a
    null address or time); the last three keep their own status and headers. Of
    responses at one instant that of the greatest ``record_id`` counts.

    Captures of an address are ordered within spans of time, and only the last
    response of each span is carried on, so no task holds a popular address whole.
    """
    at = F.unix_micros(F.col("captured_at").cast("timestamp"))
    rows = captures.where(F.col("status").isin(200, 304)).select(
        "record_id", canonical_url(F.col("url")).alias("url"), "captured_at", "status", "headers", at.alias("at")
    )
    rows = stored(rows.withColumn("span", F.floor(F.col("at") / (bucket_seconds * SECOND))), "revisits")
    full = (F.col("status") == 200) & F.col("at").isNotNull() & F.col("record_id").isNotNull()
    response = F.when(full, F.struct("at", "record_id"))

    spans = rows.where("url is not null and span is not null").groupBy("url", "span").agg(F.max(response).alias("newest"))
    before = Window.partitionBy("url").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = stored(spans.select("url", "span", F.max("newest").over(before).alias("carried")), "revisits")
    earlier = Window.partitionBy("url", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    revisits = stored(rows.withColumn("inside", F.max(response).over(earlier)).where("status = 304"), "revisits")
    revisits = revisits.join(carried, ["url", "span"], "left").withColumn("found", F.coalesce("inside", "carried"))

    bodies = rows.where(full).groupBy("url", F.struct("at", "record_id").alias("found"))
    bodies = stored(bodies.agg(F.min("headers").alias("found_headers"), F.lit(True).alias("known")), "revisits")
    hits = revisits.join(bodies, ["url", "found"], "left")

    tag = lambda h: F.regexp_replace(header(F.col(h), "etag"), "^W/", "")
    date = lambda h: header(F.col(h), "last-modified")
    same = F.coalesce(tag("headers") == tag("found_headers"), date("headers") == date("found_headers"))
    outcome = F.when(F.col("known").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unconfirmed")
    resolved = F.col("outcome") == "resolved"
    return hits.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome",
        F.when(resolved, F.col("found.record_id")).alias("response_id"),
        F.when(resolved, 200).otherwise(F.col("status")).alias("status"),
        F.when(resolved, merged_headers(F.col("found_headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
    )
