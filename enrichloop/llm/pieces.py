"""Encoding and decoding with a SentencePiece vocabulary.

An Aho-Corasick automaton over the pieces reads a text once. At each position its
output links give every piece that ends there, and each relaxes the best
segmentation up to that position. In a unigram vocabulary the best one has the
highest sum of scores. In a merge (BPE) vocabulary scores are merge ranks, not
probabilities, so a piece may only follow one from which the merges keep it
apart; that leaves the segmentation that the merges give.
"""

from __future__ import annotations

import os
import re
from collections.abc import Mapping
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from enrichloop.session import ship_package

SPACE = "▁"
#: Text up to the next space; pieces hold spaces only in front, so none crosses such a border.
SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CACHED_SEGMENTS, CACHED_PAIRS = 1 << 18, 1 << 18
#: Longer segments are encoded anew each time, so that the cache stays small in texts without spaces.
CACHED_CHARACTERS = 48
BPE = 2


def scored_automaton(scores: Mapping[str, float]) -> ahocorasick.Automaton:
    """An Aho-Corasick automaton that reports each piece with its length and score."""
    automaton = ahocorasick.Automaton()
    for piece, score in scores.items():
        automaton.add_word(piece, (piece, len(piece), score))
    automaton.make_automaton()
    return automaton


class PieceCodec:
    """Encodes and decodes with one model file, which must not normalise characters."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto.FromString(self.library.serialized_model_proto())
        if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("models that normalise text are not supported: their encoding can't be undone")
        self.prefix = SPACE if model.normalizer_spec.add_dummy_prefix else ""
        self.merges = model.trainer_spec.model_type == BPE
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.pieces = [p.piece for p in model.pieces]
        self.scores = {p.piece: p.score for p in model.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        self.ids = {p: i for i, p in enumerate(self.pieces)}
        if any(SPACE in p.lstrip(SPACE) for p in self.scores):
            raise ValueError("models with spaces inside pieces are not supported")
        self.bytes = [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE]
        self.raw = [p.encode() for p in self.pieces]
        for n, i in enumerate(self.bytes):
            self.raw[i] = bytes([n])
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN)
        self.lowest = min(self.scores.values()) - 10.0
        self.automaton = scored_automaton(self.scores)
        self.inside = frozenset(p[i : i + 2] for p in self.scores for i in range(len(p) - 1))
        self.apart = lru_cache(CACHED_PAIRS)(self._apart)
        self.cached = lru_cache(CACHED_SEGMENTS)(self._segment)

    def segment(self, text: str) -> tuple[int, ...]:
        """Ids of the best segmentation of one segment."""
        return self.cached(text) if len(text) <= CACHED_CHARACTERS else self._segment(text)

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces together gives back the two."""
        if left + right in self.scores:
            return False
        parts, none = [*left, *right], float("-inf")
        score = lambda k: self.scores.get(parts[k] + parts[k + 1], none)
        joined = [score(k) for k in range(len(parts) - 1)]
        while joined and (best := max(joined)) > none:
            k = joined.index(best)
            parts[k] += parts.pop(k + 1)
            del joined[k]
            for near in range(max(0, k - 1), min(k + 1, len(joined))):
                joined[near] = score(near)
        return parts == [left, right]

    def _segment(self, text: str) -> tuple[int, ...]:
        inside = self.inside
        borders = [i for i in range(1, len(text)) if text[i - 1 : i + 1] not in inside]
        if borders:  # which no piece crosses
            return tuple(i for lo, hi in zip([0, *borders], [*borders, len(text)]) for i in self.segment(text[lo:hi]))
        score, last = [0.0] * (len(text) + 1), ["", *text]
        none, end = float("-inf"), 0
        merges, apart = self.merges, self.apart
        for at, (piece, length, own) in self.automaton.iter(text):  # by end, the longest piece first
            if at >= end:
                while end <= at:  # a character without a piece stands for itself
                    end += 1
                    score[end] = score[end - 1] + self.lowest
                best = none
            elif merges and best > none:  # no other piece fits
                continue
            start = end - length
            value = score[start] + own
            if value > best and (not merges or not start or apart(last[start], piece)):
                best = score[end] = value
                last[end] = piece
        ids: list[int] = []
        end = len(text)
        while end:
            piece = last[end]
            if piece in self.scores:
                ids.append(self.ids[piece])
            else:
                raw = piece.encode("utf-8", "surrogatepass")
                ids.extend([self.bytes[b] for b in reversed(raw)] if self.bytes else [self.unknown])
            end -= len(piece)
        return tuple(reversed(ids))

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        marked = self.prefix + text.replace(" ", SPACE)
        cached, anew = self.cached, self._segment
        return [i for part in SEGMENT.findall(marked) for i in (cached(part) if len(part) <= CACHED_CHARACTERS else anew(part))]

    def decode(self, ids) -> str:
        """The text of the ids; exact for texts without the character that stands for spaces."""
        raw = b"".join(map(self.raw.__getitem__, ids))
        text = raw.decode("utf-8", "replace")
        return text.removeprefix(self.prefix).replace(SPACE, " ")


@lru_cache(4)
def codec(path: str) -> PieceCodec:
    """The codec of a file, read once per worker."""
    return PieceCodec(path)


def default_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(documents: DataFrame, text: str = "text", model_file: str | None = None) -> DataFrame:
    """Add ``piece_ids`` (array<int>) and ``exact``, whether decoding them gives the text back.

    Characters outside the vocabulary become bytes, or the unknown piece where the
    vocabulary has no bytes. A null or empty text has no ids and counts as exact. All
    input columns are kept; those named like the new ones are replaced.
    """
    ship_package(documents.sparkSession)
    path = model_file or default_file()

    @F.pandas_udf("piece_ids array<int>, exact boolean")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        ids = [codec(path).encode(t) for t in texts]
        exact = [codec(path).decode(i) == (t or "") for i, t in zip(ids, texts)]
        return pd.DataFrame({"piece_ids": pd.Series(ids, dtype=object), "exact": pd.Series(exact, dtype=bool)})

    found = documents.withColumn("_encoded", encoded(text))
    return found.withColumns({"piece_ids": F.col("_encoded.piece_ids"), "exact": F.col("_encoded.exact")}).drop("_encoded")


def decode_documents(encoded: DataFrame, ids: str = "piece_ids", text: str = "text", model_file: str | None = None) -> DataFrame:
    """Set column ``text`` to the decoded ``ids``; null ids give a null text."""
    ship_package(encoded.sparkSession)
    path = model_file or default_file()

    @F.pandas_udf("string")
    def decoded(rows: pd.Series) -> pd.Series:
        return pd.Series([None if r is None else codec(path).decode(r) for r in rows], dtype=object)

    return encoded.withColumn(text, decoded(ids))
