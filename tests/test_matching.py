import random

from enrichloop.plans.matching import match_unresolved_addresses, nearest_known


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_nearest_known_equals_comparison_of_all_pairs(spark):
    """Made-up addresses over a tiny alphabet, so that many are near each other."""
    pick = random.Random(3)
    words = lambda n: sorted({"".join(pick.choices("aäb1 ", k=pick.randint(0, 9))).strip() for _ in range(n)})
    unknown, known = words(150), words(150)
    digits = lambda s: [c for c in s if c.isdigit()]
    form = lambda s: " ".join(s.split())
    expected = {}
    for a in unknown:
        near = [(edits(form(a), form(b)), b.encode(), b) for b in known if digits(a) == digits(b)]
        if near and min(near)[0] <= 2:
            expected[a] = (min(near)[2], min(near)[0])
    found = nearest_known(
        spark.createDataFrame([(a,) for a in unknown], "address string"),
        spark.createDataFrame([(b, 1.0, 2.0) for b in known], "address string, lat double, lng double"),
    ).collect()
    assert len(found) == len(expected) and {r.address: (r.match, r.edits) for r in found} == expected


def test_whole_tables(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        rows = match_unresolved_addresses(spark, folder).collect()
        assert len({r.address for r in rows}) == len(rows)
        assert all(r.events > 0 and r.lat is not None and r.lng is not None for r in rows)
