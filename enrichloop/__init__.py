"""Enrich keyed events from a cache that fills on demand, as Spark jobs.

An event whose key is cached is enriched at once; the others are parked while
their keys are looked up, and each answer releases the parked events and fills
the cache. The package offers that loop as batch replays, as Structured
Streaming queries, and as ordinary DataFrame functions (cache joins, as-of
joins, latest-value tables, bad-record quarantine, cache expiry).

Layout:
    sources/    readers of the raw tables, the binary record log and JSON lines
    functions/  column expressions (key normalisation, geocoder reply fields)
    operators/  DataFrame -> DataFrame building blocks
    plans/      whole jobs of (spark, folder) that read tables and run a plan
    streaming/  Structured Streaming forms of the loop
"""

__version__ = "0.1.0"
