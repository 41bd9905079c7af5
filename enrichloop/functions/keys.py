"""Lookup keys: the exact address, its lookup query, and an opt-in normal form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace that normalisation collapses: space, tab, LF, VT, FF, CR.
# The no-break space U+00A0 is deliberately not among them.
ASCII_WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def qualify_address(address: Column | str, suffix: str = ",Germany") -> Column:
    """The lookup query: the address exactly as given, followed by the country suffix."""
    return F.concat(F.col(address) if isinstance(address, str) else address, F.lit(suffix))


def normalize_key(address: Column | str) -> Column:
    """Collapse ASCII whitespace runs to one space, trim spaces, lower-case.

    Used only as a lookup key; the address carried in the output is never
    changed. Idempotent: normalising a normal form gives it back.
    """
    col = F.col(address) if isinstance(address, str) else address
    collapsed = F.regexp_replace(col, ASCII_WHITESPACE_RUN, " ")
    # The two letters whose full lower-case form depends on context or is longer than one.
    return F.lower(F.translate(F.btrim(collapsed, F.lit(" ")), "\u03a3\u0130", "\u03c3i"))
