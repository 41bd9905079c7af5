"""Repairs of conversations against a search through all edits; all conversations are made up for the tests."""

import random
from collections import defaultdict
from heapq import heappop, heappush

from enrichloop.llm import conversations

WORDS = ["Yes.", "No!", "cut off", "", " \t", "Why?", "Yes.", None]


def by_search(messages):
    """Cost and letters of the cheapest edits, by trying them in order of cost and letters."""
    seen, faults = set(), []
    for role, text in messages:
        stripped = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, letters, at, form = heappop(queue)
        if at == len(messages) and (not form or form[-1] == "a"):
            return cost, letters, faults
        if (at, form[-1:]) in done:
            continue
        done.add((at, form[-1:]))
        due = "a" if form[-1:] == "u" else "u"
        heappush(queue, (cost + 3, letters + "I", at, due))
        if at < len(messages):
            role, fault = messages[at][0][:1], faults[at]
            heappush(queue, (cost + 4, letters + "D", at + 1, form))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                heappush(queue, (cost + 3 + extra, letters + "R", at + 1, due))
                if role == due or (role == "s" and not form):
                    heappush(queue, (cost + extra, letters + "K", at + 1, role))


def symbols(messages, faults):
    letter = lambda role: role[0] if role[0] in "sua" else "x"
    return "".join("-" if f in ("blank", "duplicate") else letter(r).upper() if f else letter(r) for (r, _), f in zip(messages, faults))


def test_edits_equal_those_of_a_search():
    pick = random.Random(3)
    for _ in range(3000):
        roles = pick.choice([["user", "assistant"], ["system", "user", "assistant", "tool"], ["user"], ["system", "assistant"]])
        messages = [(pick.choice(roles), pick.choice(["cut off", "", f"{n}."])) for n in range(pick.randint(0, 9))]
        cost, letters, faults = by_search(messages)
        assert conversations.cheapest_edits(symbols(messages, faults)) == (cost, letters)


def test_long_runs():
    assert conversations.cheapest_edits("u" * 100_000) == (150_000, "KR" * 50_000)
    cost, letters = conversations.cheapest_edits("ua" * 50_000 + "-" * 1_000_001)
    assert cost == 4_000_004 and letters == "K" * 100_000 + "D" * 1_000_001


def test_tables(spark):
    pick = random.Random(4)
    rows = [(c, t, pick.choice(["user", "assistant", "system", None]), pick.choice(WORDS), 7) for c in [*range(60), None] for t in range(pick.randint(1, 12))]
    rows += [(100, 5_000 * t, "user" if t % 2 == 0 else "assistant", f"{t}.", 7) for t in range(6)] + [(101, None, "user", "Yes.", 7)] * 3
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, c int").repartition(5)
    audits = conversations.audit_conversations(table).persist()
    repaired = defaultdict(list)
    for r in conversations.repair_conversations(table, audits).collect():
        repaired[r.conv_id].append(r)
    found = {r.conv_id: r for r in audits.collect()}
    assert len(found) == 63
    for key, audit in found.items():
        own = sorted((r for r in rows if r[0] == key), key=lambda r: (-1 if r[1] is None else r[1], r[2] or " ", " " if r[3] is None else r[3]))
        messages = [(r[2] or " ", " " if r[3] is None else r[3]) for r in own]
        cost, letters, faults = by_search(messages)
        assert (audit.cost, audit.audit) == (cost, letters)
        assert [audit.blank, audit.duplicate, audit.truncated] == [faults.count(f) for f in conversations.FAULTS]
        initials = [m[0][0] for m in messages]
        assert audit.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        turns = {r[1] for r in own} - {None}
        assert audit.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        kept = [m for m, e in zip(messages, letters.replace("I", "")) if e != "D"]
        result = repaired[key]
        assert [r.text for r in result if r.edit != "I"] == [m[1] for m in kept] and [r.position for r in result] == list(range(len(result)))
        form = "".join(r.role[0] for r in result)
        assert form.removeprefix("s") == "ua" * (len(form) // 2) and "".join(r.edit for r in result) == letters.replace("D", "")
    assert conversations.audit_conversations(table.limit(0)).count() == 0
