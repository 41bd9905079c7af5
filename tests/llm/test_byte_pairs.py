"""Byte-pair tokens against the tiktoken library, and round trips."""

import hashlib

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from enrichloop.llm import byte_pairs
from enrichloop.llm.queries import byte_pair_documents

TEXTS = [
    "", " ", "they're we'll 'rex  a   b\n\n c\t\t d'", "日本語 🎉🎉 ñandú", "==== ======\t====", "a" * 3000, "\r\n \r\n  z", "1234 x²", "a\x85b\x1c c\x1d　 x",
    "<|endoftext|>", " " * 70 + "x", "long " * 30_000,
]


def library():
    ranks = byte_pairs.read_ranks(byte_pairs.default_file())
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def ids(text):
    return memoryview(byte_pairs.codec(byte_pairs.default_file()).encode_ids(text)).cast("i").tolist()


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=40), st.text(st.sampled_from(list(" \n\t\x1c\x85\xa0'=aselv.É日1")), max_size=60)))
def test_ids_equal_those_of_the_library(text):
    assert ids(text) == library().encode_ordinary(text)


def test_starts_point_at_the_characters_of_tokens():
    codec, reference = byte_pairs.codec(byte_pairs.default_file()), library()
    for text in TEXTS[:-1]:
        tokens = reference.encode_ordinary(text)
        assert codec.encode(text) == (tokens, reference.decode_with_offsets(tokens)[1])


def test_forgetting_parts_changes_nothing(monkeypatch):
    monkeypatch.setattr(byte_pairs, "KEPT_CHARACTERS", 3)
    assert [ids(t) for t in TEXTS] == [library().encode_ordinary(t) for t in TEXTS]


def test_tables(spark, tmp_path):
    rows = spark.createDataFrame([*[(i, t, 1) for i, t in enumerate(TEXTS)], (None, None, 1)], "doc_id long, text string, token_ids int")
    back = byte_pairs.decode_documents(byte_pairs.encode_documents(rows, starts=True)).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in back} == {**dict(enumerate(TEXTS)), None: ""}
    split = spark.createDataFrame([([t],) for t in ids("🎉")] + [(None,), ([],)], "token_ids array<int>")
    parts = [r.decoded for r in byte_pairs.decode_documents(split).collect()]
    assert b"".join(parts[:-2]).decode() == "🎉" and len(parts) > 3 and parts[-2:] == [None, b""]
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda b: hashlib.sha256(b).hexdigest()
    want = {(i, len(k := library().encode_ordinary(t or "")), digest(",".join(map(str, k)).encode()), digest((t or "").encode())) for i, t in [*enumerate(TEXTS), (None, None)]}
    assert {tuple(r) for r in byte_pair_documents(spark, str(tmp_path)).collect()} == want
    assert byte_pairs.encode_documents(rows.limit(0)).count() == 0
