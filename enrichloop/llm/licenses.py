"""Short licence notices in texts, found also where they are misspelt."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Mapping
from functools import lru_cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichloop.session import ship_package

#: Phrases whose words must stand consecutively, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Short notices that are searched with a bounded number of errors, and their labels.
NOTICES = {
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the gnu affero general public license": "agpl",
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under the mozilla public license": "mpl",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nd": "cc-by-nd",
    "licensed under a creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
}

#: Phrases of at least so many characters are searched with errors too.
LONG_PHRASE = 10

#: Lower-cases ASCII letters and turns every other ASCII character but digits into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

SPAN = "label string, first_word long, last_word long, errors int, similarity double, found string"


class NoticeScanner:
    """Exact phrases, and notices and long phrases with few errors.

    One error is allowed per ``letters_per_error`` characters, and one in any case.
    Phrases must begin and end with a word. In one that is too short for an error of
    its own, the first word must be right: "git license" is no misspelt "mit license".
    """

    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, str], letters_per_error: int):
        self.phrases = {p.encode(): label for p, label in phrases.items()}
        self.notices = []
        self.seeds = ahocorasick.Automaton()
        owners: dict[str, list[tuple[int, int]]] = {}
        long = {p: label for p, label in phrases.items() if len(p) >= LONG_PHRASE and p not in notices}
        for k, (notice, label) in enumerate([*notices.items(), *long.items()]):
            errors = max(1, len(notice) // letters_per_error)
            pattern = f"(?:{regex.escape(notice)}){{e<={errors}}}"
            if notice in long:
                first = f"(?={regex.escape(notice.split()[0])} )" if len(notice) < letters_per_error else ""
                pattern = f"(?<= ){first}{pattern}(?= )"
            self.notices.append((notice, label, errors, notice in long, regex.compile(f"(?b){pattern}")))
            # One of errors + 1 parts stands unchanged in any text within that many errors.
            cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
            for lo, hi in zip(cuts, cuts[1:]):
                owners.setdefault(notice[lo:hi], []).append((k, lo))
        for seed, of in owners.items():
            self.seeds.add_word(seed, (len(seed), of))
        self.seeds.make_automaton()

    def scan(self, text: str | None) -> tuple[int, list[int], set[str], list[tuple]]:
        """Number of words, start words of exact phrases, their labels, and the spans of notices."""
        words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
        joined = b" " + b" ".join(words) + b" "
        starts, labels = [], set()
        for phrase, label in self.phrases.items():
            at = joined.find(b" " + phrase + b" ")
            counted = word = 0
            while at >= 0:
                word += joined.count(b" ", counted, at)
                counted = at
                starts.append(word)
                labels.add(label)
                at = joined.find(b" " + phrase + b" ", at + 1)
        return len(words), starts, labels, self._spans(joined.decode("utf-8", "surrogatepass"))

    def _spans(self, joined: str) -> list[tuple]:
        windows: dict[int, set[tuple[int, int]]] = {}
        for end, (length, owners) in self.seeds.iter(joined):
            for k, offset in owners:
                notice, _, errors, whole_words, _ = self.notices[k]
                lo = end + 1 - length - offset - errors
                windows.setdefault(k, set()).add((max(0, lo), lo + len(notice) + 2 * errors + whole_words))
        spans = []
        for k, own in windows.items():
            notice, label, _, is_phrase, pattern = self.notices[k]
            counted = word = 0
            # A window has room for one notice, so a better copy beside it hides none.
            matches = {m.span(): m for lo, hi in own if (m := pattern.search(joined, lo, hi))}
            for _, m in sorted(matches.items()):
                errors, found = sum(m.fuzzy_counts), m[0].strip()
                at = m.start() + (m[0][:1] == " ")
                word += joined.count(" ", counted, at)
                counted = at
                span = (label, word - 1, word - 1 + found.count(" "), errors, 1 - errors / len(notice), found)
                spans.append((is_phrase, -span[4], -len(found), span))
        best: list[tuple] = []
        for *_, span in sorted(spans):  # of overlapping notices the most similar one counts, and any before a phrase
            k = bisect(best, span[1], key=lambda s: s[1])
            if (not k or best[k - 1][2] < span[1]) and (k == len(best) or span[2] < best[k][1]):
                best.insert(k, span)
        return best


@lru_cache(4)
def _scanner(phrases: tuple, notices: tuple, letters_per_error: int) -> NoticeScanner:
    return NoticeScanner(dict(phrases), dict(notices), letters_per_error)


def license_notices(
    documents: DataFrame, key: str = "doc_id", text: str = "text",
    phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES, letters_per_error: int = 12,
) -> DataFrame:
    """Licence phrases and notices of every whole text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII
    letters in lower case. Returns one row per input row: ``key``, ``n_words``,
    ``n_base`` (places of exact phrases), ``first_word`` and ``last_word`` (their
    smallest and greatest start, from 0, null if none), ``base_labels``, ``labels``
    (those of notices too; both sorted and joined by commas), ``score`` (similarity of
    the best match, 1 for an exact phrase, 0 without any) and ``spans`` (the notices
    and long phrases found, with their words, errors and wording). A null text counts as empty.
    """
    ship_package(documents.sparkSession)
    args = (tuple(phrases.items()), tuple(notices.items()), letters_per_error)

    @F.pandas_udf(f"n_words long, starts array<long>, base array<string>, spans array<struct<{SPAN.replace(' ', ':').replace(',:', ',')}>>")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        names = [field.split()[0] for field in SPAN.split(", ")]
        rows = [_scanner(*args).scan(t) for t in texts]
        return pd.DataFrame(
            {
                "n_words": [n for n, *_ in rows],
                "starts": [starts for _, starts, *_ in rows],
                "base": [sorted(base) for *_, base, _ in rows],
                "spans": [[dict(zip(names, s)) for s in spans] for *_, spans in rows],
            }
        )

    found = documents.select(F.col(key).alias(key), scanned(text).alias("s")).select(key, "s.*")
    best = F.coalesce(F.array_max("spans.similarity"), F.lit(0.0))
    return found.select(
        key,
        "n_words",
        F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").alias("first_word"),
        F.array_max("starts").alias("last_word"),
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", "spans.label")), ",").alias("labels"),
        F.when(F.size("starts") > 0, 1.0).otherwise(best).alias("score"),
        "spans",
    )
