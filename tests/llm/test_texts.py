"""Mixing, fingerprints, licences, quality, surrogates and revisits on rows made up for the tests."""

import hashlib
import re
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrichloop.llm import licenses, mixing, quality, queries, revisits, sketches, surrogates

ODD = [None, "", " \n ", "one", "word " * 3000, "same text", "same text"]


def documents(spark, texts, extra="x"):
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, extra) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string")


def plain_targets(sizes, weights):
    """Targets by repeated sharing, source by source."""
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        share = {s: left * weights[s] / sum(weights[o] for o in sizes if o not in full) for s in sizes if s not in full}
        over = {s for s, t in share.items() if t > 3 * sizes[s]}
        if not over:
            return {s: 3 * sizes[s] if s in full else share[s] for s in sizes}
        full |= over


def test_mix_fills_every_target(spark):
    rng = np.random.default_rng(4)
    rows = documents(spark, [*ODD, *[" a" * int(n) for n in rng.integers(0, 60, 300)]])
    weights = queries.cyclic_weights(rows)
    plan = mixing.mix_plan(rows, weights)
    got = plan.join(rows.select("doc_id", "source"), "doc_id").toPandas().fillna({"source": "null"})
    sizes = got.groupby("source")["size"].sum().to_dict()
    want = plain_targets(sizes, {(r.source or "null"): r.weight for r in weights.collect()})
    for source, part in got.groupby("source"):
        assert part.target.iloc[0] == pytest.approx(want[source]) and abs(part.taken.sum() - want[source]) <= 2
        assert (part.taken <= 3 * part["size"]).all()
    assert sorted(map(tuple, plan.collect())) == sorted(map(tuple, mixing.mix_plan(rows.repartition(7), weights).collect()))
    mixed = mixing.mix_documents(rows, weights)
    assert mixed.columns == rows.columns
    words = {r.doc_id: r.n for r in mixed.groupBy("doc_id").agg(F.sum(mixing.word_count("text")).alias("n")).collect()}
    assert words == {i: t for i, t in zip(got.doc_id, got.taken) if t}
    names = ["part", "cut", "repeats", "target", "range"]
    clashing = rows.select("*", *[F.lit(name).alias(name) for name in names])
    mixed = mixing.mix_documents(clashing, weights)
    assert mixed.columns == clashing.columns and mixed.select(names).distinct().collect() == [tuple(names)]
    assert mixing.mix_plan(clashing, weights).count() == rows.count()


def test_small_and_empty_mixes(spark):
    for rows in (documents(spark, []), documents(spark, ["", None])):
        weights = queries.cyclic_weights(rows)
        assert mixing.mix_plan(rows, weights).count() == rows.count() and mixing.mix_documents(rows, weights).count() == 0


def test_edited_copies_follow_the_descending_order(spark):
    texts = [*ODD, *[" ".join(f"w{i}x{j}" for j in range(60 + i)) for i in range(40)], "日本語 🎉 " * 9]
    got = {r.doc_id: r for r in sketches.compare_with_edited(documents(spark, texts), buckets=8).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(text)
        assert got[i].fingerprint == sketches.pack(sketches.sketch(text))
    long = [got[i] for i in range(8, 47)]
    assert np.mean([r.near_edited for r in long]) == pytest.approx(0.63, abs=0.08) and max(r.near_next for r in long) == 0
    assert sketches.compare_with_edited(documents(spark, [])).count() == 0
    assert sketches.compare_with_edited(documents(spark, ["a b c"])).first().near_next == sketches.containment(*[sketches.sketch("a b c")] * 2)


def test_containment_of_unequal_and_merged_texts():
    words = [f"w{i}" for i in range(9000)]
    whole, part = sketches.sketch(" ".join(words)), sketches.sketch(" ".join(words[100:500] + ["x"] * 400))
    assert sketches.containment(whole, part) > 0.9
    both = sketches.merged(sketches.pack(whole), sketches.pack(part))
    assert sketches.unpack(both).tolist() == sorted({*whole.tolist(), *part.tolist()})


def test_equal_short_texts_are_alike(spark):
    texts = ["Released under the MIT License.", "page not found", "All rights reserved.", "a b c", *(f"w{i}" for i in range(20))]
    got = sketches.compare_with_edited(documents(spark, [t for t in texts for _ in range(2)])).collect()
    assert all(r.near_next == (r.doc_id % 2) for r in got)
    assert sketches.containment(sketches.sketch(""), sketches.sketch(None)) == 1 and sketches.containment(sketches.sketch(""), sketches.sketch("a")) == 0


def test_merging_drops_a_hash_that_stood_in():
    parts = [sketches.sketch(f"w{i}") for i in range(40)]
    below = [p for p in parts if p[0] < 2**32 // sketches.SCALE]
    above = [p for p in parts if p[0] >= 2**32 // sketches.SCALE]
    both = lambda a, b: sketches.unpack(sketches.merged(sketches.pack(a), sketches.pack(b))).tolist()
    assert both(above[0], below[0]) == below[0].tolist() and both(above[0], above[1]) == [min(above[0][0], above[1][0])]


def test_license_phrases_and_misspelt_notices(spark):
    texts = [*ODD, "Licensed under the Apache License, Version 2.0.", "x Licenced undr the Apache Licence version 2.0 y", "MIT License; MIT-License",
             "permit license", "Permision is hereby granted, free of charge, to any persn"]
    got = {r.doc_id: r for r in licenses.license_notices(documents(spark, texts)).collect()}
    assert len(got) == len(texts) and all(got[i].labels == "" and got[i].score == 0 for i in range(len(ODD)))
    assert (got[7].base_labels, got[7].labels, got[7].n_base, got[7].first_word, got[7].score) == ("apache", "apache,apache-2.0", 1, 3, 1.0)
    assert (got[8].base_labels, got[8].labels, got[8].n_base, got[8].first_word) == ("", "apache-2.0", 0, None)
    assert 0.9 < got[8].score < 1 and (got[8].spans[0].first_word, got[8].spans[0].last_word, got[8].spans[0].errors) == (1, 8, 3)
    assert (got[9].n_base, got[9].first_word, got[9].last_word) == (2, 0, 2) and got[10].labels == "" and got[11].labels == "mit"


def test_quality_is_learnt_and_held_out_texts_are_told_apart(spark):
    rng = np.random.default_rng(6)
    word = lambda: "".join(rng.choice(list("aeinrst"), int(rng.integers(2, 9))))
    good = [" ".join(word() for _ in range(int(rng.integers(20, 200)))) + "." for _ in range(250)]
    bad = [" ".join(word() + "$$" for _ in range(60)) for _ in range(100)] + [f"{word()} " * 80 for _ in range(100)]
    rows = documents(spark, [*good, *bad, *ODD])
    labels = spark.createDataFrame([(i, int(i < 250), 0) for i in range(0, 450, 2)] + [(None, 1, 0), (1, None, 0), (9999, 1, 0)], "doc_id long, quality int, text int")
    model = quality.fit_quality(rows, labels)
    got = {r.doc_id: r.s for r in rows.select("doc_id", quality.quality_score(model, "text").alias("s")).collect()}
    held = range(1, 450, 2)
    assert np.mean([(got[i] >= 0.3) == (i < 250) for i in held]) > 0.97 and all(0 <= s <= 1 for s in got.values())
    untaught = quality.fit_quality(rows, labels.limit(0))
    assert {r[0] for r in rows.select(quality.quality_score(untaught, "text")).collect()} == {1.0}


def test_isotonic_fit_never_falls():
    x, y = quality.isotonic(np.arange(8.0), np.array([0, 1, 0, 0, 1, 1, 0, 1.0]))
    assert (np.diff(x) > 0).all() and (np.diff(y) > 0).all()


PRIVATE = [  # invented persons, numbers and secrets
    "Write to anna.12@mail.example.net or +1 (361) 555-8283, card 4689387053447878.",
    "Mrs. Anna Smith and Mr. Smith at 10.20.30.40; г-жа Анна Петрова",
    'token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce" anna.12@mail.example.net',
]


def test_surrogates_keep_kind_and_identity(spark):
    texts = [*ODD, *PRIVATE]
    rows = surrogates.replace_personal_data(documents(spark, texts), "k")
    got = {r.doc_id: r for r in rows.collect()}
    assert [got[i].text for i in range(len(ODD))] == ODD
    first, second, third = (got[len(ODD) + i].text for i in range(3))
    mail = re.search(r"[a-z]+\.\d\d@[a-z]+\.example\.com", first)[0]
    assert re.fullmatch(r"Write to \S+ or \+1 \(\d{3}\) \d{3}-\d{4}, card \d{16}\.", first) and third.endswith(" " + mail)
    name = re.fullmatch(r"Mrs\. [A-Z][a-z]+na ([A-Z][a-z]+) and Mr\. ([A-Z][a-z]+) at \d+\.\d+\.\d+\.\d+; г-жа [А-Я][а-я]+на [А-Я][а-я]+ва", second)
    assert name and name[1] == name[2]
    found = re.findall(surrogates.EMAIL.replace(r"\p{L}\p{N}", r"\w"), " ".join(PRIVATE)) + ["4689387053447878", "555-8283", "Smith", "Петрова", "10.20.30.40", "b44e15"]
    assert not any(value in text for value in found for text in (first, second, third))


NUMBERS = [  # made up for the test, or from ranges kept free for examples
    "+1 (286) 555-5136", "+44 20 7946 0958", "+44 (0)20 7946 0958", "+49 30 1234567", "+49 (30) 1234567", "+49 30/1234567", "+49 170 1234567",
    "+33 1 23 45 67 89", "+33.1.23.45.67.89", "+33\u00a01\u00a023\u00a045\u00a067\u00a089", "+7 (912) 345-67-89",
    "+442079460958", "(555) 1234567", "(030) 12345678", "(01632) 960123", "(555) 123-4567", "3782 822463 10005", "3782-822463-10005", "4689 3870 5344 7878",
]
NO_NUMBERS = ["+2024-01-15", "(2018) 030001", "+1 234", "3 + 4"]


def test_numbers_of_all_forms_are_replaced_whole(spark):
    texts = [f"call {n} 10 times" if n.startswith("+1 ") else f"call {n}, please" for n in NUMBERS] + NO_NUMBERS
    got = [r.text for r in surrogates.replace_personal_data(documents(spark, texts), "k").orderBy("doc_id").collect()]
    assert got[len(NUMBERS) :] == NO_NUMBERS
    for number, old, new in zip(NUMBERS, texts, got):
        country = re.match(r"(\+\d{1,3}(?!\d))?", number)[0]
        shape = re.escape(country) + re.sub(r"\d", r"\\d", re.escape(number[len(country) :]))
        assert new != old and re.fullmatch(re.escape(old).replace(re.escape(number), f"({shape})"), new)[1] != number
    found = documents(spark, texts).select(F.explode(surrogates.entities("text"))).collect()
    assert sorted(r[0] for r in found) == sorted(NUMBERS)


def test_numbers_never_share_a_surrogate(spark):
    numbers = spark.range(10_000).select(F.concat(F.lit("+1 "), F.lpad(F.col("id").cast("string"), 4, "0")).alias("v"))
    new = numbers.select(surrogates.Surrogates("k").digits(F.col("v")).alias("v"))
    assert new.distinct().count() == 10_000 and new.where("v rlike '^[+]1 [0-9]{4}$'").count() == 10_000


def test_revisits_find_the_latest_earlier_response(spark):
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rng = np.random.default_rng(8)
    rows = []
    for i in range(400):
        url = ["HTTP://Example.com:80/a?utm_source=x&b=1&a=2#top", "http://example.com/a?a=2&b=1", "http://example.com/b", None][int(rng.integers(4))]
        tag = f'"{int(rng.integers(2))}"'
        rows.append((i, url, start + timedelta(hours=int(rng.integers(200))), [200, 304, 404][int(rng.choice(3, p=[0.3, 0.6, 0.1]))], [("ETag", tag), ("X", str(i)), ("Content-Length", str(i))], "x"))
    rows.append((None, "http://example.com/b", None, 304, None, "x"))
    schema = "record_id long, url string, captured_at timestamp, status int, headers array<struct<name:string,value:string>>, span string"
    got = revisits.resolve_revisits(spark.createDataFrame(rows, schema), bucket_seconds=36_000).collect()
    assert len(got) == sum(r[3] == 304 for r in rows)
    page = lambda url: url and url[-1] == "b"
    by_id = {r[0]: r for r in rows}
    for r in got:
        own = by_id[r.record_id]
        earlier = [o for o in rows if o[3] == 200 and o[1] and own[1] and own[2] and page(o[1]) == page(own[1]) and o[2] < own[2]]
        best = max(earlier, key=lambda o: (o[2], o[0]), default=None)
        outcome = "missing" if not best else "resolved" if best[4][0] == own[4][0] else "changed"
        assert r.outcome == outcome and r.response_id == (best[0] if outcome == "resolved" else None)
        if outcome == "resolved":
            assert {h.name: h.value for h in r.headers} == {"ETag": own[4][0][1], "X": str(own[0]), "Content-Length": str(best[0])}
    assert revisits.resolve_revisits(spark.createDataFrame([], schema)).count() == 0


def test_misspelt_notice_whose_words_repeat():
    scanner = licenses.NoticeScanner({}, {"na na na na hey": "song"}, letters_per_error=4)
    assert scanner.scan("nx nx na na hey")[3] == [("song", 0, 4, 2, 1 - 2 / 15, "nx nx na na hey")]


def test_misspelt_phrases_in_any_wording():
    scanner = licenses.NoticeScanner(licenses.PHRASES, licenses.NOTICES, letters_per_error=12)
    found = lambda text: [(label, errors) for label, _, _, errors, _, _ in scanner.scan(text)[3]]
    assert found("distributed under the GNU General Public Licence") == [("gpl", 1)]
    assert found("under the terms of the GNU Genral Public Licence, v2") == [("gpl", 2)]
    assert found("Licensed under the Apache Licence") == [("apache", 1)] and found("The MIT Licence (MIT)") == [("mit", 1)]
    assert found("Licenced under the Apache License, version 2.0") == [("apache-2.0", 1)]
    assert not any(map(found, ["permit license", "a git license", "it license", "emit license", "apache lice"]))
    assert scanner.scan("The MIT Licence")[1:3] == ([], set())


def test_notices_back_to_back_are_all_found():
    scanner = licenses.NoticeScanner(licenses.PHRASES, licenses.NOTICES, letters_per_error=12)
    wrong, right = "released under the mit licence", "released under the mit license"
    for copies in ([wrong, right], [right, wrong], [wrong, wrong, right, wrong]):
        spans = scanner.scan(" ".join(copies))[3]
        assert [(s[1], s[2], s[3], s[5]) for s in spans] == [(5 * i, 5 * i + 4, int(c == wrong), c) for i, c in enumerate(copies)]
