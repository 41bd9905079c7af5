"""Byte-level BPE with a vocabulary of token ranks.

The tokenizers library does the merging. It works on characters, so each byte has a
visible character of its own; decoding turns that table round. A file of ranks has
no list of merges: a token may come from any two tokens that make it up, and the
lowest rank merges first.

A text is cut before white space and after plain words, where no match of the split
pattern can reach across, and frequent parts are encoded once per worker. So the
length of a text doesn't matter, only that of its longest stretch without white space.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from enrichloop.session import ship_package

#: Contractions, words, numbers and other signs, each with one space in front, and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: All characters that Unicode counts as white space.
WHITE = "\t-\r \x85\xa0  -     　"
#: Letters in every version of Unicode, and what surely ends a run of them.
LETTERS, SIGNS = "A-Za-zÀ-ÖØ-öø-ɏ", r"!-/:-@\[-`{-~"
PART = re.compile(f"[{WHITE}]*(?:[{LETTERS}]+(?=[{SIGNS}{WHITE}])|[^{WHITE}]+)|[{WHITE}]+")
#: Parts remembered per worker: none above this length, and so many characters in all.
LONGEST_KEPT, KEPT_CHARACTERS = 64, 1 << 23


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it can be seen, else one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ids of a file with a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class BytePairCodec:
    """Encodes and decodes with one file of ranks; ``pattern`` must end a match where letters end and before white space that follows other characters."""

    def __init__(self, path: str, pattern: str):
        ranks = read_ranks(path)
        shown = byte_characters()
        names = {token: "".join(map(shown.__getitem__, token)) for token in ranks}
        merges = [
            (names[token[:k]], names[token[k:]])
            for token in sorted(ranks, key=ranks.__getitem__)
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        ]
        self.library = Tokenizer(models.BPE({names[token]: rank for token, rank in ranks.items()}, merges, ignore_merges=True))
        split = pre_tokenizers.Split(Regex(pattern), "isolated")
        self.library.pre_tokenizer = pre_tokenizers.Sequence([split, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        of_byte = {c: bytes([b]) for b, c in enumerate(shown)}
        table = [b""] * (max(ranks.values()) + 1)
        for name, rank in self.library.get_vocab().items():
            table[rank] = b"".join(map(of_byte.__getitem__, name))
        self.tokens = pa.array(table, pa.large_binary())
        self.known: dict[str, bytes] = {}
        self.kept = 0

    def encode_ids(self, text: str | None) -> bytes:
        """Token ids as the bytes of 32-bit integers."""
        parts = PART.findall(text or "")
        found = list(map(self.known.get, parts))
        if None in found:
            new = list({p for p, ids in zip(parts, found) if ids is None})
            coded = {p: np.array(e.ids, "<i4").tobytes() for p, e in zip(new, self.library.encode_batch_fast(new, add_special_tokens=False))}
            found = [ids or coded[p] for p, ids in zip(parts, found)]
            if self.kept > KEPT_CHARACTERS:
                self.known, self.kept = {}, 0
            short = {p: ids for p, ids in coded.items() if len(p) <= LONGEST_KEPT}
            self.known |= short
            self.kept += sum(map(len, short))
        return b"".join(found)

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Token ids, and the character at which each token starts; tokens that split one share its place."""
        parts = PART.findall(text or "")
        coded = self.library.encode_batch(parts, add_special_tokens=False)
        before = accumulate(map(len, parts), initial=0)
        return [i for e in coded for i in e.ids], [at + a for at, e in zip(before, coded) for a, _ in e.offsets]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids; null for a null list."""
        ends = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype("i8")
        taken = self.tokens.take(ids.flatten())
        at = np.frombuffer(taken.buffers()[1], "<i8", len(taken) + 1, 8 * taken.offset) if len(taken) else np.zeros(1, "<i8")
        data = taken.buffers()[2] if len(taken) else pa.py_buffer(b"")
        whole = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(at[ends].tobytes()), data])
        return pa.compute.if_else(ids.is_null(), pa.scalar(None, pa.large_binary()), whole).cast(pa.binary())


@lru_cache(4)
def codec(path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
    """The codec of a file, read once per worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    return BytePairCodec(path, pattern)


def default_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _lists(rows: Iterable[bytes]) -> pa.ListArray:
    """Arrow lists from the bytes of their 32-bit integers."""
    rows = list(rows)
    ends = np.cumsum([0, *(len(r) // 4 for r in rows)]).astype("<i4")
    values = b"".join(rows)
    return pa.ListArray.from_arrays(pa.array(ends), pa.Array.from_buffers(pa.int32(), len(values) // 4, [None, pa.py_buffer(values)]))


def encode_documents(
    documents: DataFrame, text: str = "text", ranks_file: str | None = None, pattern: str = SPLIT_PATTERN, starts: bool = False
) -> DataFrame:
    """Add ``token_ids`` (array<int>) and, if asked for, ``token_starts``, the character at which each token starts.

    Each match of ``pattern`` is encoded by itself, without special tokens. A null text
    counts as empty and has no ids. All input columns are kept; those named like the
    new ones are replaced.
    """
    ship_package(documents.sparkSession)
    path = ranks_file or default_file()

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _lists(codec(path, pattern).encode_ids(t) for t in texts.to_pylist())

    @F.arrow_udf("struct<ids array<int>, starts array<int>>")
    def both(texts: pa.Array) -> pa.Array:
        rows = [codec(path, pattern).encode(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], pa.list_(pa.int32())) for k in (0, 1)], ["ids", "starts"])

    if not starts:
        return documents.withColumn("token_ids", ids(text))
    coded = documents.withColumn("token_ids", both(text))
    return coded.withColumn("token_starts", F.col("token_ids.starts")).withColumn("token_ids", F.col("token_ids.ids"))


def decode_documents(encoded: DataFrame, ids: str = "token_ids", decoded: str = "decoded", ranks_file: str | None = None) -> DataFrame:
    """Add column ``decoded``, the bytes that the ids stand for; null ids give null.

    Cast to text, the bytes of a list that ends inside a character end in a part of it;
    joined with those of the rest of the list they are whole again.
    """
    ship_package(encoded.sparkSession)
    path = ranks_file or default_file()

    @F.arrow_udf("binary")
    def to_bytes(rows: pa.Array) -> pa.Array:
        return codec(path).decode(rows)

    return encoded.withColumn(decoded, to_bytes(ids))
