"""Exact token counts of every prefix of a text, for a byte-level BPE vocabulary.

One pass of dynamic programming per word fills the counts of all its prefixes:
the last token of a prefix is the one whose left neighbour, the last token of the
shorter prefix, stays apart from it under the merge rules. Questions about
truncation and budgets are then look-ups.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from enrichloop.session import ship_package

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_WORDS, CACHED_PAIRS = 1 << 19, 1 << 18
#: Longer words are counted anew each time, so that the cache stays small in texts without spaces.
CACHED_CHARACTERS = 48


def _byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in vocabularies of this kind."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def require_supported(tokenizer: Tokenizer) -> None:
    """Refuse files that prepare, split or merge texts in another way than ``PrefixCounter`` does."""
    file = json.loads(tokenizer.to_str())
    model, split = file["model"], file["pre_tokenizer"] or {}
    if file["normalizer"]:
        raise ValueError("tokenizer files that normalise text are not supported")
    if split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True):
        raise ValueError("only tokenizer files with the plain byte-level word pattern are supported")
    others = ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")
    if model["type"] != "BPE" or any(model.get(name) for name in others):
        raise ValueError("only plain merge (BPE) vocabularies are supported")
    if any(token[name] for token in file["added_tokens"] for name in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens that depend on the text around them are not supported")


class PrefixCounter:
    """Counts tokens of all prefixes of texts with the vocabulary of one tokenizer file."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        require_supported(tokenizer)
        self.model = tokenizer.model
        self.special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.split = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.alphabet = dict(enumerate(_byte_alphabet()))
        whole = lambda token: [t.value for t in self.model.tokenize(token)] == [token]
        self.vocabulary = frozenset(filter(whole, tokenizer.get_vocab(with_added_tokens=False)))
        self.longest = max(map(len, self.vocabulary))
        self.apart = lru_cache(CACHED_PAIRS)(self._apart)
        self.cached = lru_cache(CACHED_WORDS)(self._word)

    def _apart(self, left: str, right: str) -> bool:
        return [t.value for t in self.model.tokenize(left + right)] == [left, right]

    def _chain(self, symbols: str) -> list[int]:
        """Token counts of all prefixes of one word in the byte alphabet, from the empty one on."""
        counts, last, vocabulary, longest, apart = [0], [""], self.vocabulary, self.longest, self.apart
        for end in range(1, len(symbols) + 1):
            for start in range(end - 1, max(end - longest, 0) - 1, -1):  # most tokens are short
                token = symbols[start:end]
                if token in vocabulary and (not start or apart(last[start], token)):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        return counts

    def word(self, word: str) -> np.ndarray:
        return self.cached(word) if len(word) <= CACHED_CHARACTERS else self._word(word)

    def _word(self, word: str) -> np.ndarray:
        """Counts after each character of a word, with every prefix split as a text of its own."""
        raw = word.encode("utf-8", "surrogatepass")
        counts = np.array(self._chain(raw.decode("latin-1").translate(self.alphabet))[1:], np.int32)
        if len(raw) > len(word):
            counts = counts[np.cumsum([len(c.encode("utf-8", "surrogatepass")) for c in word]) - 1]
        if word[0] == "'":  # a cut contraction is a mark and letters
            for n in range(2, len(word)):
                parts = WORDS.findall(word[:n])
                counts[n - 1] = sum(int(self.word(p)[-1]) for p in parts) if len(parts) > 1 else counts[n - 1]
        return counts

    def _plain(self, text: str) -> np.ndarray:
        """Counts after each character of a text without special strings."""
        words = WORDS.findall(text)
        cached, anew = self.cached, self._word
        counts = [cached(w) if len(w) <= CACHED_CHARACTERS else anew(w) for w in words]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        out = np.concatenate(counts)
        own = out[starts + lengths - 1]
        before = np.cumsum(own) - own
        out += np.repeat(before, lengths)
        for k in [k for k, w in enumerate(words) if w.isspace()]:  # its successor's first character may join it
            if k + 1 < len(words) and words[k + 1][0].isspace():
                out[starts[k + 1]] = before[k] + self.word(words[k] + words[k + 1][0])[-1]
        return out

    def prefixes(self, text: str | None) -> np.ndarray:
        """``counts[n]``: the number of tokens of the first ``n`` characters, for n from 0 to all."""
        text, parts, start, base = text or "", [np.zeros(1, np.int32)], 0, 0
        for found in self.split.finditer(text) if self.split else ():
            lo, hi = found.span()  # a special string is plain text until it is complete
            cut = self._plain(text[start : hi - 1]) if hi - 1 > start else parts[0]
            parts.append(cut + base)
            base += 1 + (int(cut[lo - start - 1]) if lo > start else 0)
            parts.append(np.array([base], np.int32))
            start = hi
        if start < len(text):
            parts.append(self._plain(text[start:]) + base)
        return np.concatenate(parts).astype(np.int32, copy=False)


@lru_cache(4)
def counter(path: str) -> PrefixCounter:
    """The counter of a file, read once per worker."""
    return PrefixCounter(path)


def default_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prefix_token_counts(documents: DataFrame, key: str = "doc_id", text: str = "text", tokenizer_file: str | None = None) -> DataFrame:
    """``key`` and ``counts``: element n + 1 is the exact token count of the first n characters.

    A null text counts as empty and has the single element 0. ``tokenizer_file`` is
    read on the workers; files that work in another way than plain byte-level BPE are refused.
    """
    ship_package(documents.sparkSession)
    path = tokenizer_file or default_file()

    @F.pandas_udf("array<int>")
    def counts(texts: pd.Series) -> pd.Series:
        return pd.Series([counter(path).prefixes(t) for t in texts], dtype=object)

    return documents.select(key, counts(text).alias("counts"))


def token_budgets(
    documents: DataFrame, limit: int, key: str = "doc_id", text: str = "text", tokenizer_file: str | None = None
) -> DataFrame:
    """Answer from the prefix counts how long each text is and where it must end to fit a budget.

    Returns one row per input row: ``key``, ``n_bytes`` (UTF-8), ``n_tokens``,
    ``over_limit`` and ``chars_within_limit``, the length of the longest prefix of at
    most ``limit`` tokens. A null text counts as empty. Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    path = tokenizer_file or default_file()

    @F.pandas_udf("n_tokens long, chars_within_limit long")
    def answers(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            counts = counter(path).prefixes(text)
            rows.append((counts[-1], len(counts) - 1 if counts[-1] <= limit else np.nonzero(counts <= limit)[0][-1]))
        return pd.DataFrame(rows, columns=["n_tokens", "chars_within_limit"], dtype="int64")

    found = documents.select(F.col(key).alias(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), answers(text).alias("a"))
    return found.select(key, "n_bytes", "a.n_tokens", (F.col("a.n_tokens") > limit).alias("over_limit"), "a.chars_within_limit")
