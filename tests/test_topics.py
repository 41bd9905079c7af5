import struct
from datetime import datetime, timezone

from enrichloop.schemas import GEOCODER_REPLIES, RECORD_LOG
from enrichloop.streaming.topics import enrich_topic_records


def test_records_written_byte_for_byte(spark, tmp_path):
    """Made-up records: "A" is cached, "B" resolves, "C" is unknown, "D" was deleted from the cache; one value is bad."""
    at = lambda s: datetime(2026, 3, 1, 0, 0, s, tzinfo=timezone.utc)
    head = lambda n: b"\0" + struct.pack(">i", n)
    event = lambda k: head(1) + b"\x02" + k + b"\x02x"
    place = lambda lat, lng: b"\x02" + struct.pack("<d", lat) + b"\x02" + struct.pack("<d", lng)
    full = lambda k, lat, lng: head(4) + b"\x02" + k + b"\x02x" + place(lat, lng)
    log = [
        *[("enrich.events", 0, o, None, event(k), at(10 - o)) for o, k in enumerate([b"A", b"B", b"B", b"C", b"D"])],
        ("enrich.events", 0, 5, None, b"{}", at(20)),
        ("enrich.cache", 0, 0, b"A", full(b"A", 9.0, 9.0), at(0)),
        ("enrich.cache", 0, 1, b"A", full(b"A", 1.5, -2.0), at(0)),
        ("enrich.cache", 0, 2, b"D", full(b"D", 9.0, 9.0), at(0)),
        ("enrich.cache", 0, 3, b"D", None, at(0)),
    ]
    spark.createDataFrame(log, RECORD_LOG).write.parquet(f"{tmp_path}/record_log.parquet/")
    reply = ("B,Germany", "ok", [("B", "place", ((3.0, 4.0),))], at(0))
    spark.createDataFrame([reply], GEOCODER_REPLIES).write.parquet(f"{tmp_path}/geocoder_replies.parquet")
    root = str(tmp_path / "out")
    found = {(r.topic, r.offset, bytes(r.key), bytes(r.value)) for r in enrich_topic_records(spark, str(tmp_path), root=root).collect()}
    request = lambda k: head(3) + b"\x02" + k
    assert found == {
        ("enrich.enriched", 0, b"A", full(b"A", 1.5, -2.0)),
        ("enrich.enriched", 1, b"B", full(b"B", 3.0, 4.0)),
        ("enrich.enriched", 2, b"B", full(b"B", 3.0, 4.0)),
        ("enrich.requests", 2, b"B", request(b"B")),
        ("enrich.requests", 3, b"C", request(b"C")),
        ("enrich.requests", 4, b"D", request(b"D")),
        ("enrich.responses", 2, b"B", head(2) + b"\x02B" + place(3.0, 4.0)),
    }
    assert [(r.offset, r.reason) for r in spark.read.parquet(f"{root}/quarantine").collect()] == [(5, "short")]
    assert {r.address for r in spark.read.parquet(f"{root}/pending").collect()} == {"C", "D"}
