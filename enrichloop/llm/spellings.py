"""Group words that differ by one edit under their most frequent spelling.

One edit changes few letter counts: an added letter raises one count by one, a
replaced letter raises one and lowers another. So near words lie near each other in
the space of letter counts, where a k-d tree finds them. The upper part of the tree,
built from a bounded sample, deals the words to tasks; each word also visits the
other cells that one edit can reach. Inside a cell, trees per word length find the
letter counts within reach, and only their words are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichloop.llm.storage import stored
from enrichloop.session import ship_package

#: Counts per word: letters whose code points agree modulo this share one, which never moves words apart.
LETTERS = 32
#: Words that build the upper tree (its cells hold all words, whatever the sample), and words wanted per cell.
SAMPLE_ROWS, CELL_WORDS = 100_000, 8192
LEAF = 48
#: Pairs compared at once, in letters.
BLOCK = 1 << 23

PLACED = "cell int, part int, home boolean, word string, n long"
NEAR = "word string, n_near long, best_n long, best string"


def document_words(documents: DataFrame, text: str = "text", letters: str = "A-Za-z\\u00C0-\\u00FF") -> DataFrame:
    """All columns but the text, and ``word``: one row per run of letters, with A to Z in lower case."""
    kept = [c for c in documents.columns if c not in (text, "word")]
    runs = documents.select(*kept, F.explode(F.regexp_extract_all(text, F.lit(f"[{letters}]+"), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def letter_table(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(words: pd.Series) -> np.ndarray:
    """How often each letter occurs, a row per word; counts above 255 are held there."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % LETTERS
    rows = np.repeat(np.arange(len(words)), words.str.len().to_numpy(np.int64))
    counts = np.bincount(rows * LETTERS + points, minlength=len(words) * LETTERS)
    return np.minimum(counts, 255).astype(np.int16).reshape(-1, LETTERS)


@dataclass(frozen=True)
class Split:
    """Words with at most ``bound`` of a letter lie below, the others above."""

    letter: int
    bound: int
    below: Split | int
    above: Split | int


def upper_tree(sample: np.ndarray, cells: int) -> Split | int:
    """A k-d tree with at most ``cells`` leaves, numbered from 0, that halves the sample as evenly as counts allow."""
    numbers = iter(range(cells))

    def grow(rows: np.ndarray, leaves: int) -> Split | int:
        if leaves > 1 and len(rows) > 1:
            bounds = np.median(rows, axis=0).astype(int)
            best = None
            for bound in (bounds - 1, bounds):
                share = np.abs((rows <= bound).mean(0) - 0.5)
                letter = int(share.argmin())
                if best is None or share[letter] < best[0]:
                    best = (share[letter], letter, int(bound[letter]))
            if best[0] < 0.5:
                below = rows[:, best[1]] <= best[2]
                return Split(best[1], best[2], grow(rows[below], leaves // 2), grow(rows[~below], leaves - leaves // 2))
        return next(numbers)

    return grow(sample, cells)


def reached(tree: Split | int, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray, bool]]:
    """Cells with the rows that lie in them (True) or get there by raising one count, lowering one, or both (False)."""
    stack = [(tree, np.arange(len(counts)), 1, 1)]
    while stack:
        node, rows, up, down = stack.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows, bool(up and down)
            continue
        value = counts[rows, node.letter]
        below = value <= node.bound
        stack += [(node.below, rows[below], up, down), (node.above, rows[~below], up, down)]
        if up:
            stack.append((node.above, rows[value == node.bound], 0, down))
        if down:
            stack.append((node.below, rows[value == node.bound + 1], up, 0))


def in_range(points: np.ndarray, queries: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows (query, point) whose counts differ by at most ``reach`` in all."""
    stack = [(np.arange(len(points)), np.arange(len(queries)))]
    while stack:
        inside, asking = stack.pop()
        box, asked = points[inside], queries[asking]
        low, high = box.min(0), box.max(0)
        gap = np.maximum(low - asked, 0).sum(1) + np.maximum(asked - high, 0).sum(1)
        asking = asking[gap <= reach]
        if not len(asking):
            continue
        if len(inside) > LEAF:
            order = inside[np.argsort(box[:, (high - low).argmax()], kind="stable")]
            stack += [(half, asking) for half in np.array_split(order, 2)]
            continue
        for part in np.array_split(asking, 1 + len(asking) * len(inside) * LETTERS // BLOCK):
            query, point = np.nonzero(np.abs(queries[part][:, None] - box[None]).sum(2) <= reach)
            yield part[query], inside[point]


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows differ by exactly one replaced letter or, if ``long`` has one letter more, by one added letter."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(1) == 1
    front = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    back = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return front + back >= short.shape[1]


def _expanded(groups: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], a: np.ndarray, b: np.ndarray, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of members of groups ``a`` and ``b``, at most about ``rows`` at once. Groups are given as starts and sizes."""
    sizes = groups[1][a] * other[1][b]
    for part in np.split(np.arange(len(a)), np.searchsorted(np.cumsum(sizes), np.arange(rows, sizes.sum() + 1, rows))):
        size = sizes[part]
        pair = np.repeat(part, size)
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        width = other[1][b[pair]]
        yield groups[0][a[pair]] + place // width, other[0][b[pair]] + place % width


def near_words(cell: pd.DataFrame) -> pd.DataFrame:
    """Per word of a cell: how many near words it found there, and the most frequent one.

    Home words are found; every word looks among those of its own length and, one letter
    longer, for both sides.
    """
    cell = cell.sort_values("word", ignore_index=True)  # code-point order breaks ties
    counts, lengths, sizes, home = letter_counts(cell["word"]), cell["word"].str.len().to_numpy(), cell["n"].to_numpy(), cell["home"].to_numpy()
    found = []
    for length in np.unique(lengths[home]):
        for shorter in (0, 1):
            sides = []
            for rows in (np.nonzero(lengths == length - shorter)[0], np.nonzero((lengths == length) & home)[0]):
                distinct, group = np.unique(counts[rows], axis=0, return_inverse=True)
                members = np.bincount(group.ravel(), minlength=len(distinct))
                rows = rows[np.argsort(group.ravel(), kind="stable")]
                sides.append((distinct, rows, (np.cumsum(members) - members, members), letter_table(cell["word"][rows].tolist()) if len(rows) else None))
            (asking, asked_rows, asked_groups, asked_letters), (points, rows, groups, letters) = sides
            if not len(asking):
                continue
            for query, point in in_range(points, asking, 2 - shorter):
                for a, b in _expanded(asked_groups, groups, query, point, max(1, BLOCK // int(length))):
                    near = one_edit(asked_letters[a], letters[b])
                    a, b = asked_rows[a[near]], rows[b[near]]
                    found += [(a, b), (b, a)] if shorter else [(a, b)]
    if not found:
        return pd.DataFrame({"word": [], "n_near": [], "best_n": [], "best": []})
    word, other = (np.concatenate(side) for side in zip(*found))
    order = np.lexsort((other, -sizes[other], word))
    words, first, near = np.unique(word[order], return_index=True, return_counts=True)
    best = other[order][first]
    return pd.DataFrame({"word": cell["word"].to_numpy()[words], "n_near": near, "best_n": sizes[best], "best": cell["word"].to_numpy()[best]})


def _placed(vocabulary: DataFrame) -> DataFrame:
    """Every word in its cell and in those that it can reach; cells of too many words are dealt out in parts."""
    rows = vocabulary.count()
    share = min(1.0, SAMPLE_ROWS / max(rows, 1))
    sample = [r.word for r in vocabulary.select("word").sample(share, seed=1).limit(2 * SAMPLE_ROWS).collect()]
    tree = upper_tree(letter_counts(pd.Series(sample, dtype=object)), 1 + rows // CELL_WORDS) if sample else 0

    def homes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = [(cell, len(there)) for cell, there, home in reached(tree, letter_counts(frame["word"])) if home]
            yield pd.DataFrame(at, columns=["cell", "words"])

    sizes = vocabulary.select("word").mapInPandas(homes, "cell int, words long").groupBy("cell").agg(F.sum("words").alias("words"))
    parts = {r.cell: -(-r.words // (4 * CELL_WORDS)) for r in sizes.where(F.col("words") > 4 * CELL_WORDS).collect()}

    def visits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = pd.util.hash_array(frame["word"].to_numpy(object))
            for cell, there, home in reached(tree, letter_counts(frame["word"])):
                dealt = parts.get(cell, 1)
                for part in range(dealt):
                    at_home = (own[there] % dealt == part) & home
                    yield pd.DataFrame({"cell": cell, "part": part, "home": at_home, "word": frame["word"].to_numpy()[there], "n": frame["n"].to_numpy()[there]})

    return vocabulary.select("word", "n").mapInPandas(visits, PLACED)


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends. Each round doubles the steps taken."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "spellings")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(steps.join(further, "root", "left"), "spellings")
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return steps


def group_spellings(words: DataFrame, word: str = "word", min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Find the usual form of rare spellings among all words of a corpus.

    ``words`` has a row per occurrence. Words count from ``min_length`` letters and
    ``min_count`` occurrences on; two are near if one inserted, deleted or replaced letter
    makes them equal. Returns ``word``, ``form`` (its most frequent near word, the first in
    code-point order of several, if it is ``ratio`` times as frequent; else null), ``root``
    (where forms lead in the end, or the word itself), ``n``, ``n_near``, ``form_n``.
    Null words are ignored, as are other columns.
    """
    ship_package(words.sparkSession)
    counted = words.select(F.col(word).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counted.where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "spellings")
    near = _placed(vocabulary).groupBy("cell", "part").applyInPandas(near_words, NEAR)
    every = vocabulary.select("word", "n").unionByName(near, allowMissingColumns=True)
    first = F.min(F.when(F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("m"), "best")))
    found = every.groupBy("word").agg(F.max("n").alias("n"), F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"), first.alias("first"))
    usual = -F.col("first.m") >= ratio * F.col("n")
    found = stored(found.select("word", F.when(usual, F.col("first.best")).alias("form"), "n", "n_near", F.when(usual, -F.col("first.m")).alias("form_n")), "spellings")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
