"""Reading typed fields from loosely typed records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field_as_string(field: Column | str) -> Column:
    """A field read as text, whatever its stored type; null stays null."""
    col = F.col(field) if isinstance(field, str) else field
    return col.cast("string")


def field_as_double(field: Column | str) -> Column:
    """A field read as a double by way of its text; unparseable text gives null, not an error."""
    return field_as_string(field).try_cast("double")
