"""Near words and their forms against comparisons of all pairs."""

import random
from collections import Counter

import pytest

from enrichloop.llm import spellings


def edits(word, letters):
    """All words that one edit makes of a word."""
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    made = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return made - {word}


def expected(counts, ratio=5):
    letters = {c for w in counts for c in w}
    rows = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in edits(word, letters) & counts.keys())
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        rows[word] = (form, n, len(near), counts[form] if form else None)
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        yield (word, row[0], root, *row[1:])


@pytest.mark.parametrize("cell_words", [40, 8192])
def test_forms_equal_those_of_all_pairs(spark, monkeypatch, cell_words):
    """Words made up of few letters, so that many are near and many have equal letter counts."""
    monkeypatch.setattr(spellings, "CELL_WORDS", cell_words)
    pick = random.Random(cell_words)
    words = {"".join(pick.choice("abcé") for _ in range(pick.randint(6, 9))) for _ in range(900)} | {"x" * 300, "x" * 301, "ēabcabc"}
    counts = {w: pick.choice([5, 5, 6, 25, 30, 125, 700]) for w in words}
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [("tooshort"[:5], 1)] * 9 + [("toorare", 1)] * 4 + [(None, 1)] * 9
    table = spark.createDataFrame(rows, "word string, n int")
    got = sorted(map(tuple, spellings.group_spellings(table).collect()), key=str)
    assert got == sorted(expected(counts), key=str)


def test_one_edit_is_seen_wherever_it_lies():
    pick = random.Random(2)
    for _ in range(2000):
        a, b = ("".join(pick.choice("ab") for _ in range(n)) for n in pick.choice([(4, 4), (4, 5)]))
        assert spellings.one_edit(spellings.letter_table([a]), spellings.letter_table([b]))[0] == (b in edits(a, "ab"))


def test_words_of_documents(spark):
    rows = spark.createDataFrame([(1, "Äpfel & BIRNEN, don't"), (2, None), (3, "")], "doc_id long, text string")
    assert Counter(map(tuple, spellings.document_words(rows).collect())) == Counter({(1, w): 1 for w in ("Äpfel", "birnen", "don", "t")})
    assert spellings.group_spellings(spellings.document_words(rows)).collect() == []
