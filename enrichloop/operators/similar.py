"""Join strings that are at most two edits apart, without comparing all pairs.

A string is cut into three parts. Two edits can touch two of them at most, so one
part stands unchanged in every string within reach, moved by no more places than
the edits allow. Both sides meet on hashes of such parts; the edit distance of
the pairs found is then computed exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
#: Difference in length, and shift of an unchanged part, that two edits can cause.
MOVES = [
    (longer, shift)
    for longer in range(-MAX_EDITS, MAX_EDITS + 1)
    for shift in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(shift) + abs(longer - shift) <= MAX_EDITS
]


def _part(text: Column, length: Column, part: int, shift: int, group: Column) -> Column:
    """Hash of one part of a string of ``length``, as it stands in ``text`` after a shift; null outside it."""
    border = lambda i: F.floor(length * i / (MAX_EDITS + 1)).cast("int")
    start, size = border(part) + shift, border(part + 1) - border(part)
    inside = (length >= 0) & (start >= 0) & (start + size <= F.length(text))
    return F.when(inside, F.xxhash64(group, length, F.lit(part), F.substr(text, start + 1, size)))


def within_two_edits(left: DataFrame, right: DataFrame, text: str, group: str) -> DataFrame:
    """Pairs of rows that agree in ``group`` and whose ``text`` is at most two edits apart.

    Returns structs ``left`` and ``right`` and ``edits``; a pair may appear more
    than once. Nulls match nothing.
    """
    size = F.length(text).cast("int")
    parts = range(MAX_EDITS + 1)
    own = F.array(*[_part(F.col(text), size, p, 0, F.col(group)) for p in parts])
    reach = F.array(*[_part(F.col(text), size - longer, p, shift, F.col(group)) for longer, shift in MOVES for p in parts])
    a = left.select(F.struct(*left.columns).alias("left"), F.explode(F.array_distinct(own)).alias("part"))
    b = right.select(F.struct(*right.columns).alias("right"), F.explode(F.array_distinct(reach)).alias("part"))
    pairs = a.join(b.where("part is not null"), "part").where(F.col(f"left.{group}") == F.col(f"right.{group}"))
    edits = F.levenshtein(F.col(f"left.{text}"), F.col(f"right.{text}"), MAX_EDITS)
    return pairs.select("left", "right", edits.alias("edits")).where("edits >= 0")
