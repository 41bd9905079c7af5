"""Repair the structure of conversations at least cost.

A well-formed conversation is empty, or holds turns of user and assistant, user
first and assistant last, perhaps behind one system message. Its form so far is one
of four states, and a message moves costs between them by a min-plus matrix. Only a
message's role and fault matter for that, so equal ones in a row are one run: its
matrix power comes from cached powers of two, and so do the edits inside the run,
once the cost of all that follows is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichloop.session import ship_package

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: States: nothing yet, after the system message, after a user, after an assistant. Where each role leads from each.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
FULL_ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Cost of the messages still missing at the end, and their number.
MISSING = (0, 2, 1, 0)
AT_END = tuple(INSERT_COST * n for n in MISSING)
#: A message as one letter: upper case if cut off, "-" if it has to go, "x" for any other role.
HAS_TO_GO, OTHER = "-", "x"
WHITE = " \t\n\x0b\f\r"
FAULTS = ("blank", "duplicate", "truncated")
#: Turns whose symbols are gathered first, as a power of two; a conversation then gathers one short text for each such stretch.
STRETCH_BITS = 12

Costs = tuple[float, ...]


def _turn(state: int) -> int:
    """The state after the user or assistant message that may come next."""
    return ASSISTANT if state == USER else USER


def _options(symbol: str, state: int) -> list[tuple[str, float, int]]:
    """Edits of one message: letter, cost, next state."""
    found = [(DELETE, DELETE_COST, state)]
    if symbol != HAS_TO_GO:
        extra = TRUNCATED_COST if symbol.isupper() else 0
        if state in (kept := NEXT.get(symbol.lower(), {})):
            found.append((KEEP, extra, kept[state]))
        found.append((REROLE, REROLE_COST + extra, _turn(state)))
    return found


@lru_cache(None)
def _power(symbol: str, doublings: int) -> tuple[Costs, ...]:
    """Least cost from state to state over 2 ** ``doublings`` equal messages, with any inserted before each."""
    if doublings:
        half = _power(symbol, doublings - 1)
        return tuple(tuple(min(row[k] + half[k][j] for k in range(4)) for j in range(4)) for row in half)
    rows = []
    for start in range(4):
        row, state = [float("inf")] * 4, start
        for inserted in range(4):
            for _, cost, to in _options(symbol, state):
                row[to] = min(row[to], inserted * INSERT_COST + cost)
            state = _turn(state)
        rows.append(tuple(row))
    return tuple(rows)


def _before(symbol: str, doublings: int, after: Costs) -> Costs:
    """Cost of all that follows, seen from before the messages instead of from behind them."""
    return tuple(min(c + a for c, a in zip(row, after)) for row in _power(symbol, doublings))


@lru_cache(1 << 16)
def _edits(symbol: str, doublings: int, state: int, after: Costs) -> tuple[str, int]:
    """The cheapest edits of 2 ** ``doublings`` equal messages, first in ASCII order, and the state behind them."""
    if doublings:
        middle = _before(symbol, doublings - 1, after)
        first, state = _edits(symbol, doublings - 1, state, _level(middle))
        second, state = _edits(symbol, doublings - 1, state, after)
        return first + second, state
    letters = ""
    while True:
        left = _before(symbol, 0, after)
        steps = [(letter, to) for letter, cost, to in _options(symbol, state) if cost + after[to] == left[state]]
        if INSERT_COST + left[_turn(state)] == left[state]:
            steps.append((INSERT, _turn(state)))
        letter, state = min(steps)
        letters += letter
        if letter != INSERT:
            return letters, state


def _level(costs: Costs) -> Costs:
    """The same differences with least cost 0, so that equal situations share their edits."""
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation given as symbols; ties: least in ASCII order."""
    blocks = []
    for symbol, run in groupby(symbols):
        size = sum(1 for _ in run)
        blocks += [(symbol, k) for k in range(size.bit_length()) if size >> k & 1]
    after = [AT_END]
    for symbol, doublings in reversed(blocks):
        after.append(_before(symbol, doublings, after[-1]))
    cost, letters, state = after.pop()[EMPTY], [], EMPTY
    for symbol, doublings in blocks:
        found, state = _edits(symbol, doublings, state, _level(after.pop()))
        letters.append(found)
    return int(cost), "".join(letters) + INSERT * MISSING[state]


def _prepared(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Messages under names of their own. ``o`` puts those of one turn in order; all but the first few signs of a text are in its digest."""
    named = rows.select(
        F.col(conversation).alias("c"), F.col(turn).cast("long").alias("t"),
        F.coalesce(F.col(role), F.lit(" ")).alias("r"), F.coalesce(F.col(text), F.lit(" ")).alias("x"),
    )
    return named.withColumn("o", F.struct("r", F.substring("x", 1, 64).alias("x"), F.md5("x").alias("k")))


def audit_conversations(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair it.

    Returns ``conversation``, ``gaps`` (turn numbers missing between the least and the
    greatest), ``blank``, ``duplicate`` and ``truncated`` (messages by first fault),
    ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and
    ``audit``, a letter per edit: K keeps a message, R gives it the role that is due, D
    deletes it, I inserts an empty one. Blank and repeated messages have to go.

    Messages go by turn, null first, then by role and text. A null role or text
    counts as one space; a null conversation is one of its own. Other columns are ignored.
    """
    ship_package(rows.sparkSession)
    last = F.substring(F.rtrim("x", F.lit(WHITE)), -1, 1)
    found = _prepared(rows, conversation, turn, role, text).select("c", "t", "o", F.substring("r", 1, 1).alias("i"), last.alias("last"))
    found = found.withColumn("n", F.row_number().over(Window.partitionBy("c", "o.r", "o.k").orderBy(F.asc_nulls_first("t"))))
    fault = F.when(F.col("last") == "", "blank").when(F.col("n") > 1, "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    letter = F.when(F.col("i").isin("s", "u", "a"), F.col("i")).otherwise(OTHER)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), HAS_TO_GO).when(F.col("fault") == "truncated", F.upper("i")).otherwise(F.col("i"))
    marked = found.withColumn("i", letter).withColumn("fault", fault).withColumn("symbol", symbol)
    stretches = marked.groupBy("c", F.shiftright("t", STRETCH_BITS).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("t", "o", "n", "i", "symbol"))).alias("m"), F.min("t").alias("lo"), F.max("t").alias("hi"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in FAULTS],
    )
    whole = stretches.groupBy("c").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("part", F.lit(-1 << 63)), F.array_join("m.symbol", "").alias("symbols"), F.array_join("m.i", "").alias("roles")))).alias("s"),
        (F.max("hi") - F.min("lo") + 1 - F.sum(F.when(F.col("part").isNotNull(), F.size(F.array_distinct("m.t"))))).alias("gaps"),
        *[F.sum(f).alias(f) for f in FAULTS],
    )

    @F.pandas_udf("cost long, audit string")
    def edits(symbols: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cheapest_edits(s) for s in symbols], columns=["cost", "audit"])

    roles = F.array_join("s.roles", "")
    legal = F.size(F.regexp_extract_all(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"), F.lit(0)))
    return whole.withColumn("e", edits(F.array_join("s.symbols", ""))).select(
        F.col("c").alias(conversation), F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated",
        (F.length(roles) - 1 - legal).cast("long").alias("illegal"), "e.cost", "e.audit",
    )


def repair_conversations(
    rows: DataFrame, audits: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Carry out the edits of ``audit_conversations``.

    Returns the messages that stay or are new: ``conversation``, ``position`` (from 0),
    ``edit``, ``role``, ``text``. Each conversation streams through one task in order, so
    its length doesn't matter, and leaves it in order.
    """
    ship_package(rows.sparkSession)
    messages = _prepared(rows, conversation, turn, role, text).select("c", F.lit(1).alias("side"), "t", "o", "x")
    plans = audits.select(F.col(conversation).alias("c"), F.lit(0).alias("side"), F.col("audit").alias("x"))
    both = plans.unionByName(messages, allowMissingColumns=True)
    ordered = both.repartition("c").sortWithinPartitions("c", "side", F.asc_nulls_first("t"), "o").select("c", "side", "o.r", "x")

    def carried_out(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        audit, at, position, state = "", 0, 0, EMPTY
        for frame in frames:
            out = []
            for c, side, old, x in zip(frame["c"].tolist(), frame["side"], frame["r"], frame["x"]):
                if side == 0:
                    audit, at, position, state = x, 0, 0, EMPTY
                elif (edit := audit[at]) == DELETE:
                    at += 1
                else:
                    at, state = at + 1, NEXT[old[0]][state] if edit == KEEP else _turn(state)
                    out.append((c, position, edit, old if edit == KEEP else FULL_ROLE[state], x))
                    position += 1
                while audit[at : at + 1] == INSERT:
                    at, state = at + 1, _turn(state)
                    out.append((c, position, INSERT, FULL_ROLE[state], ""))
                    position += 1
            yield pd.DataFrame(out, columns=["c", "position", "edit", "role", "text"])

    kind = rows.schema[conversation].dataType.simpleString()
    done = ordered.mapInPandas(carried_out, f"c {kind}, position long, edit string, role string, text string")
    return done.withColumnRenamed("c", conversation)
