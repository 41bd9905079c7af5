"""Typed-in JSON lines held to the event schema, entirely in the JVM.

A good line is, apart from surrounding spaces and tabs, exactly one strict
JSON object (no trailing comma, comments, byte-order mark, repeated field
names or trailing content) whose ``address`` and ``eventtype`` fields, named in
exact case, are JSON strings. Escapes are decoded; other fields are ignored.

Spark's strict parser stops after the first complete value, so trailing
content is caught by parsing the line twice more, wrapped once as the only
element of an array and once as the value of an object: any text after the
object breaks at least one of the two wrappers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_WHITESPACE_AROUND = " \t"


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def parse_event_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``lines`` plus address, eventtype (null for a bad line) and ``reason`` (null for a good line)."""
    text = F.btrim(F.col(line_col), F.lit(JSON_WHITESPACE_AROUND))
    doc = F.try_parse_json(text)
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_value = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    address = F.try_variant_get(doc, "$.address", "variant")
    eventtype = F.try_variant_get(doc, "$.eventtype", "variant")
    single = (
        as_element.isNotNull()
        & (F.size(F.try_variant_get(as_element, "$", "array<variant>")) == 1)
        & as_value.isNotNull()
    )
    reason = (
        F.when(text == "", F.lit("empty"))
        .when(doc.isNull() | ~single, F.lit("invalid_json"))
        .when(~_kind(doc).startswith("OBJECT"), F.lit("not_an_object"))
        .when(address.isNull(), F.lit("address_missing"))
        .when(_kind(address) != "STRING", F.lit("address_not_string"))
        .when(eventtype.isNull(), F.lit("eventtype_missing"))
        .when(_kind(eventtype) != "STRING", F.lit("eventtype_not_string"))
    )
    return (
        lines.withColumn("reason", reason)
        .withColumn("address", F.when(F.col("reason").isNull(), F.try_variant_get(doc, "$.address", "string")))
        .withColumn("eventtype", F.when(F.col("reason").isNull(), F.try_variant_get(doc, "$.eventtype", "string")))
    )
