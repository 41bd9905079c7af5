"""Column expressions. Each returns a ``Column`` and stays inside the JVM."""

from enrichloop.functions.fields import field_as_double, field_as_string
from enrichloop.functions.geocoder import first_location, lookup_error, lookup_status, n_results
from enrichloop.functions.keys import normalize_key, qualify_address
from enrichloop.functions.time import seconds_between, to_micros, utc_day

__all__ = [
    "field_as_double",
    "field_as_string",
    "first_location",
    "lookup_error",
    "lookup_status",
    "n_results",
    "normalize_key",
    "qualify_address",
    "seconds_between",
    "to_micros",
    "utc_day",
]
