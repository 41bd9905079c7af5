"""Fields of a geocoder reply, and how a reply classifies as a lookup result.

A reply is ``ok`` when its status is ``ok`` and its first candidate has both
coordinates; later candidates never stand in for a defective first one. A reply
whose status is neither ``ok`` nor ``no_match`` is a failure (``error``) that
may be retried. Anything else, including no reply at all, is ``not_found``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ANSWER_STATUSES = ("ok", "no_match")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_location(results: Column | str) -> Column:
    """The first candidate's ``geometry.location`` struct, null when absent."""
    first = F.try_element_at(_col(results), F.lit(1))
    return first.getField("geometry").getField("location")


def n_results(results: Column | str) -> Column:
    """Number of candidates; 0 for a null or empty list."""
    r = _col(results)
    return F.when(r.isNull(), F.lit(0)).otherwise(F.size(r)).cast("int")


def lookup_status(status: Column | str, results: Column | str) -> Column:
    """``ok``, ``error`` or ``not_found`` for a reply; a null status means no reply."""
    s = _col(status)
    loc = first_location(results)
    ok = (s == "ok") & loc.getField("lat").isNotNull() & loc.getField("lng").isNotNull()
    return (
        F.when(s.isNull(), F.lit("not_found"))
        .when(ok, F.lit("ok"))
        .when(~s.isin(*ANSWER_STATUSES), F.lit("error"))
        .otherwise(F.lit("not_found"))
    )


def lookup_error(status: Column | str, results: Column | str) -> Column:
    """The reply's status text when the lookup failed with an error, else null."""
    return F.when(lookup_status(status, results) == "error", _col(status))
