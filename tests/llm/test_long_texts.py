"""Personal data in texts of some megabytes, and names mentioned again. All data in them are made up for the tests."""

from enrichloop.llm.surrogates import replace_personal_data


def replaced(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in replace_personal_data(rows, "a secret").orderBy("doc_id").collect()]


def test_no_text_overflows_the_stack(spark):
    size = 1_000_000
    texts = [
        "x a@" + "b." * size + "com", "a@" + "b" * size, "a." * size + "@b.com", "+1 " + "2 " * size, "1" * size, "1.2." * size, "(12) " * size,
        "DE12 " + "ABCD " * size, "Mr. A" + "b-" * size, "Mr. Ab " * 1000, "a" * size, "AKIA" + "A" * size, "-".join(["1234"] * size), "+" * size, "Dr. " + "A'" * size,
    ]
    assert len(replaced(spark, texts)) == len(texts)


def test_later_mentions_of_a_name_take_its_surrogate(spark):
    first, second, third = replaced(spark, [
        "Mr. Smith arrived. Smith then left; Smithers stayed, and so did SMITH.", "Dr. Anna Jones came. Jones sat down. Anna smiled at Mrs. Jones.", "Smith is a trade.",
    ])
    name = first.split()[1].rstrip(".")
    assert "Smith " not in first and first.count(name) == 2 and "Smithers" in first
    given, surname = second.split()[1:3]
    assert "Jones" not in second and "Anna" not in second and second.count(surname) == 3 and second.count(given) == 2
    assert third == "Smith is a trade."
