"""Token counts and piece encoding against the libraries that define them."""

import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from enrichloop.llm import pieces, token_counts

TEXTS = [
    "", "  ", "they're we'll 'rex  a   b\n\n c\t\t d'", "x <|endoftext|> y<|endo", "<|endoftext|><|endoftext|>", "日本語 🎉🎉 ñandú",
    "'s's 'S don't....'s", "a" * 3000, "\r\n \r\n  z", "a\x85b\x1c c\x1d　 x", "1234 x²",
]
LETTERS = st.text(st.sampled_from(list(" \n\tabeinorst'lvEé日1.,!<|>")), max_size=40)


def exact_prefixes(text):
    counter = token_counts.counter(token_counts.default_file())
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(token_counts.default_file())
    ends = range(len(text) + 1) if len(text) < 200 else (0, 7, len(text))
    want = {n: len(library.encode(text[:n], add_special_tokens=False).ids) for n in ends}
    got = counter.prefixes(text)
    assert len(got) == len(text) + 1 and {n: got[n] for n in want} == want


@pytest.mark.parametrize("text", TEXTS)
def test_every_prefix_counts_as_the_library_counts_it(text):
    exact_prefixes(text)


@settings(max_examples=60, deadline=None)
@given(LETTERS)
def test_prefixes_of_any_text(text):
    exact_prefixes(text)


@settings(max_examples=150, deadline=None)
@given(LETTERS)
def test_pieces_equal_those_of_the_library(text):
    codec = pieces.codec(pieces.default_file())
    assert codec.encode(text) == codec.library.encode(text) and codec.decode(codec.encode(text)) == text


@pytest.mark.parametrize("text", TEXTS)
def test_pieces_of_odd_texts(text):
    codec = pieces.codec(pieces.default_file())
    assert codec.encode(text) == codec.library.encode(text) and codec.decode(codec.encode(text)) == text


@pytest.mark.parametrize("part,change", [
    ("pre_tokenizer", {"type": "Sequence", "pretokenizers": [{"type": "Digits", "individual_digits": True}]}),
    ("pre_tokenizer", {"type": "ByteLevel", "add_prefix_space": True, "trim_offsets": True, "use_regex": True}),
    ("normalizer", {"type": "Lowercase"}),
])
def test_other_kinds_of_tokenizer_files_are_refused(tmp_path, part, change):
    with open(token_counts.default_file(), encoding="utf-8") as file:
        settings_of_file = json.load(file)
    path = tmp_path / "other.json"
    path.write_text(json.dumps({**settings_of_file, part: change}), encoding="utf-8")
    with pytest.raises(ValueError, match="supported"):
        token_counts.PrefixCounter(str(path))


def test_long_words_are_not_kept():
    """Made-up paragraphs without spaces."""
    counter, codec = token_counts.PrefixCounter(token_counts.default_file()), pieces.PieceCodec(pieces.default_file())
    texts = ["".join(chr(0x4E00 + (n * 97 + i * 31) % 3000) for i in range(400)) for n in range(20)]
    for text in texts:
        assert counter.prefixes(text)[-1] > 0 and codec.encode(text) == codec.library.encode(text)
    assert counter.cached.cache_info().currsize == 0
    assert codec.cached.cache_info().currsize <= len({*"".join(texts)}) + 1  # characters and the leading space, no paragraph


def best_score(scores, text):
    """Highest sum of scores of any segmentation, by trying every last piece."""
    best = [0.0]
    for end in range(1, len(text) + 1):
        best.append(max(best[k] + scores[text[k:end]] for k in range(end) if text[k:end] in scores))
    return best[-1]


def test_unigram_scores_give_the_best_segmentation():
    codec = pieces.PieceCodec(pieces.default_file())
    codec.merges = False
    codec.scores = {p: -1.0 - len(p) % 3 - i % 7 / 10 for i, p in enumerate(codec.scores)}
    codec.automaton = pieces.scored_automaton(codec.scores)
    for word in ("▁international", "▁segmentation", "banana"):
        ids = codec._segment(word)
        assert "".join(codec.pieces[i] for i in ids) == word
        assert sum(codec.scores[codec.pieces[i]] for i in ids) == pytest.approx(best_score(codec.scores, word))


def test_tables_of_tokens(spark):
    rows = spark.createDataFrame([*[(i, t, 1) for i, t in enumerate(TEXTS)], (None, None, 1)], "doc_id long, text string, counts int")
    got = {r.doc_id: r for r in token_counts.token_budgets(rows, 5).collect()}
    counter = token_counts.counter(token_counts.default_file())
    for i, text in enumerate(TEXTS):
        counts = counter.prefixes(text)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (counts[-1], len(text.encode()), counts[-1] > 5)
        assert got[i].chars_within_limit == max(n for n, c in enumerate(counts) if c <= 5)
    assert tuple(got[None])[1:] == (0, 0, False, 0)
    full = token_counts.prefix_token_counts(rows).where("doc_id = 2").first()
    assert full["counts"] == counter.prefixes(TEXTS[2]).tolist()
    encoded = pieces.encode_documents(rows)
    assert encoded.where("exact").count() == len(TEXTS) + 1
    back = pieces.decode_documents(encoded.drop("text")).select("doc_id", "text").collect()
    assert {r.doc_id: r.text for r in back} == {**dict(enumerate(TEXTS)), None: ""}
    assert token_counts.token_budgets(rows.limit(0), 5).count() == pieces.encode_documents(rows.limit(0)).count() == 0


def test_files_come_from_the_environment():
    assert os.path.exists(token_counts.default_file()) and os.path.exists(pieces.default_file())
