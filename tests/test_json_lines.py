import json

import pyarrow.parquet as pq
import pytest

from enrichloop.plans import json_lines as jobs
from enrichloop.sources.json_lines import parse_event_lines


def strict_brute_force(line: str):
    """Brute force with Python's json module, held to the same strictness."""
    text = line.strip(" \t")

    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated field")
        return dict(items)

    def no_constants(_):
        raise ValueError("non-standard constant")

    try:
        obj = json.loads(text, object_pairs_hook=pairs, parse_constant=no_constants)
    except (ValueError, RecursionError):
        return None
    if text.startswith("﻿") or not isinstance(obj, dict):
        return None
    a, e = obj.get("address"), obj.get("eventtype")
    if not isinstance(a, str) or not isinstance(e, str):
        return None
    return (a, e)


# Made-up lines covering the ways typed input goes wrong.
LINES = [
    '{"address": "Hauptstraße 1, 10115 Berlin", "eventtype": "fire"}',
    ' \t{"address":"A","eventtype":"storm"}\t ',
    '{"address": "A", "eventtype": "storm",}',
    '﻿{"address": "A", "eventtype": "storm"}',
    '{"address": "A", "eventtype": "storm"} x',
    '{"address": "A", "eventtype": "storm"}{"b": 1}',
    '{"address": "A", "eventtype": "storm"}]',
    '{"address": "A", "eventtype": "storm"}}',
    '{"address": "A", "eventtype": "storm"}, {"x": 1}',
    '{"address": "A", "eventtype": 3}',
    '{"address": null, "eventtype": "x"}',
    '{"Address": "A", "EventType": "x"}',
    '{"address": "A"}',
    '["storm"]',
    '',
    '   ',
    '{"address": "A\\u00df\\n", "eventtype": "\\"q\\""}',
    '{"address": "", "eventtype": ""}',
    '{"address": "A", "eventtype": "x", "meta": {"address": 1, "n": [1, 2]}}',
    '{"address": "A", "eventtype": "x", "address": "B"}',
    '{"address": "Baguremaallee 49, 97468 Savdo',
    '{"address": "A", "eventtype": "x"}\r',
    '{"address": "A", "eventtype": NaN}',
    "{'address': 'A', 'eventtype': 'x'}",
    '{"address": "A", /* c */ "eventtype": "x"}',
    '"just a string"',
]


def test_validator_agrees_with_brute_force(spark):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(LINES)], "line_id long, line string")
    got = {r.line_id: (r.address, r.eventtype) if r.reason is None else None for r in parse_event_lines(df).collect()}
    for i, line in enumerate(LINES):
        assert got[i] == strict_brute_force(line), repr(line)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_ingest_matches_brute_force(spark, name):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    table = pq.read_table(f"{folder}/event_lines.parquet").to_pandas()
    want = {}
    for lid, line in zip(table.line_id, table.line):
        ref = strict_brute_force(line)
        if ref is not None:
            want[lid] = ref
    got = {r.line_id: (r.address, r.eventtype) for r in jobs.ingest_json_events(spark, folder).collect()}
    assert got == want


def test_enrich_json_lines_text(spark, odd_dir):
    rows = jobs.enrich_json_lines(spark, odd_dir).collect()
    assert rows
    for r in rows:
        assert r.text.startswith(r.address + ":")
        body = json.loads(r.text[len(r.address) + 1 :])
        assert body == {"address": r.address, "eventtype": r.eventtype, "lat": r.lat, "lng": r.lng}
