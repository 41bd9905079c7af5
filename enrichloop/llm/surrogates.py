"""Replace personal data in texts by surrogates of the same kind, in DataFrame operations only.

A surrogate is a keyed function of the value it stands for, so a person, address
or number keeps one surrogate in all texts. Digits are permuted, which can't make
two numbers equal; names and words are drawn from a hash, and a check over all
distinct values lengthens them until no two share a surrogate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichloop.llm.storage import stored

MALE = "Mr|Herr|Monsieur|Señor|Sr|Signor|г-н|господин"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|г-жа|госпожа"
#: Forms of address that say nothing about gender.
NEUTRAL = "Dr|Prof|Doktor|Professor"
TITLE = f"{MALE}|{FEMALE}|{NEUTRAL}"
NAME = rf"(?<!\p{{L}})(?:{TITLE})\.?\x20\p{{Lu}}[\p{{L}}'-]+(?:\x20\p{{Lu}}[\p{{L}}'-]+)?"
#: A host name has at most 253 characters. No pattern repeats a group without a bound: each repetition takes room on the stack.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,126}[A-Za-z]{2,24}"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
SECRET = r"(?<![0-9A-Za-z])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[a-z]_[0-9A-Za-z]{36}|[0-9a-f]{32,64})(?![0-9A-Za-z])"
GAP = r"[ ./\u00A0\u202F\u2011-]?"
#: After "+": a North American number, one with a bracketed area code, or 8 to 15 digits in any groups; no network address or date.
ABROAD = (
    rf"\+(?!{ADDRESS}|(?:19|20)\d\d-[01]\d-[0-3]\d(?!\d))(?:1{GAP}(?:\(\d{{3}}\)|\d{{3}}){GAP}\d{{3}}{GAP}\d{{4}}"
    rf"|(?=(?:[(]?\d[)]?{GAP}){{8}})[1-9]\d{{0,2}}{GAP}\(\d{{1,5}}\)(?:{GAP}\d){{3,12}}|[1-9](?:{GAP}\d){{7,14}})(?!\d)"
)
LOCAL = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3,4}[ .-]\d{3,4}(?!\d)"
#: An area code in brackets; four digits without a leading zero would be a year.
AREA = r"\((?:0\d{1,4}|\d{2,3})\)[ .-]?(?:\d{6,8}|\d{3,4}[ .-]\d{3,4})(?!\d)"
PHONE = rf"(?<![\p{{L}}\d])(?:{ABROAD}|{LOCAL}|{AREA})|\+\d{{8,15}}(?!\d)"
NUMBER = r"(?<![\p{L}\d])(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{3}-\d{2}-\d{4}|\d{13,19}|[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?)(?![\p{L}\d])"
ENTITY = "|".join(f"(?:{p})" for p in (EMAIL, SECRET, ADDRESS, NUMBER, PHONE, NAME))
#: Texts without any of these hold no entity.
INITIALS = "".join(sorted({title[0] for title in TITLE.split("|")}))
HINT = rf"(?=[@0-9{INITIALS}])(?:[@0-9]|(?:{TITLE})\.?\x20\p{{Lu}})"

HEX = "0123456789abcdef"
LATIN = ("bdfgklmnprstvzhj", "aeiouaeiouaeioua")
CYRILLIC = ("бвгдзклмнпрстфхж", "аеиоуаеиоуаеиоуа")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


class Surrogates:
    """Surrogate expressions under one secret; ``extra`` syllables lengthen drawn words."""

    def __init__(self, secret: str, extra: int = 0):
        self.secret, self.extra = secret, extra

    def _digest(self, *parts: Column) -> Column:
        return F.sha2(F.concat_ws("\x1f", F.lit(self.secret), *parts), 256)

    def _word(self, digest: Column, syllables: int, alphabet: tuple[str, str] = LATIN) -> Column:
        letter = lambda i, k: F.translate(F.substr(digest, 2 * i + k, F.lit(1)), HEX, alphabet[k])
        return F.array_join(F.transform(F.sequence(F.lit(1), F.lit(syllables + self.extra)), lambda i: F.concat(letter(i, 0), letter(i, 1))), "")

    def _permuted(self, left: Column, right: Column, left_size: Column, right_size: Column, kind: Column) -> Column:
        """A keyed permutation of number pairs below the given sizes, as an array of two."""
        step = lambda n, x: F.conv(F.substr(self._digest(F.lit(n), kind, x.cast("string")), F.lit(1), F.lit(12)), 16, 10).cast("long")
        pair = F.array(left, right)
        for n in range(0, 4, 2):
            half = lambda p, n=n: F.array((p[0] + step(str(n), p[1])) % left_size, p[1])
            other = lambda p, n=n: F.array(p[0], (p[1] + step(str(n + 1), p[0])) % right_size)
            pair = _let(_let(pair, half), other)
        return pair

    def digits(self, value: Column) -> Column:
        """Other digits in the same places; a leading country code and all letters stay."""
        head = F.regexp_extract(value, r"^\+\d{1,3}(?!\d)", 0)
        rest = F.substr(value, F.length(head) + 1)
        plain = F.regexp_replace(rest, "[^0-9]", "")

        def fill(digits: Column) -> Column:
            size, half = F.length(digits), F.floor(F.length(digits) / 2).cast("int")
            power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
            left, right = F.substr(digits, F.lit(1), half).cast("long"), F.substr(digits, half + 1).cast("long")
            pair = self._permuted(left, right, power(half), power(size - half), size.cast("string"))
            new = _let(pair, lambda p: F.concat(F.lpad(p[0].cast("string"), half, "0"), F.lpad(p[1].cast("string"), size - half, "0")))
            place = lambda c, i: F.when(c.between("0", "9"), F.substr(new_digits, F.length(F.regexp_replace(F.substr(rest, F.lit(1), i + 1), "[^0-9]", "")), F.lit(1))).otherwise(c)

            def put(digits_now: Column) -> Column:
                nonlocal new_digits
                new_digits = digits_now
                return F.array_join(F.transform(F.split(rest, ""), place), "")

            new_digits = new
            return _let(new, put)

        return F.concat(head, _let(plain, fill))

    def address(self, value: Column) -> Column:
        part = lambda i: F.split(value, r"\.")[i].cast("long")
        pair = self._permuted(part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536), F.lit("ip"))
        return _let(pair, lambda p: F.concat_ws(".", *[f.cast("string") for x in (p[0], p[1]) for f in (F.floor(x / 256), x % 256)]))

    def secret_string(self, value: Column) -> Column:
        prefix = F.regexp_extract(value, "^(?:A[KS]IA|gh[a-z]_)", 0)
        new = F.concat(prefix, F.substr(self._digest(F.lit("secret"), value), F.lit(1), F.length(value) - F.length(prefix)))
        return F.when(value.rlike("^A[KS]IA"), F.upper(new)).otherwise(new)

    def email(self, value: Column) -> Column:
        """A drawn name with as many final digits, at a reserved domain that stands for the old one."""
        local, domain = F.substring_index(value, "@", 1), F.lower(F.substring_index(value, "@", -1))
        number = F.regexp_extract(local, r"[._+-]?\d*$", 0)
        mark = F.regexp_extract(number, r"^[._+-]", 0)
        digest = self._digest(F.lit("email"), F.lower(value))
        drawn = F.substr(F.translate(F.reverse(digest), HEX, "0123456789012345"), F.lit(1), F.length(number) - F.length(mark))
        return F.concat(self._word(digest, 6), mark, drawn, F.lit("@"), self._word(self._digest(F.lit("domain"), domain), 3), F.lit(".example.com"))

    def name(self, value: Column) -> Column:
        """Names of the same gender and script, given name and surname each in its own right."""
        words = F.split(value, " ")
        female = value.rlike(f"^(?:{FEMALE})[. ]")

        def drawn(word: Column, i: Column) -> Column:
            surname = i == F.size(words) - 2
            digest = lambda kind: self._digest(F.lit(kind), F.lower(word))
            latin = F.when(surname, F.concat(self._word(digest("surname"), 4), F.lit("r"))).otherwise(
                F.concat(self._word(digest("given"), 2), F.when(female, "na").otherwise("n"))
            )
            cyrillic = F.when(surname, F.concat(self._word(digest("surname"), 4, CYRILLIC), F.when(female, "ва").otherwise("в"))).otherwise(
                F.concat(self._word(digest("given"), 2, CYRILLIC), F.when(female, "на").otherwise("н"))
            )
            new = F.when(word.rlike(r"\p{IsCyrillic}"), cyrillic).otherwise(latin)
            return F.when(F.upper(word) == word, F.upper(new)).otherwise(F.initcap(new))

        return F.concat_ws(" ", words[0], F.array_join(F.transform(F.slice(words, 2, 9), drawn), " "))

    def __call__(self, value: Column) -> Column:
        return (
            F.when(value.contains("@"), self.email(value))
            .when(value.rlike(f"^(?:{NAME})$"), self.name(value))
            .when(value.rlike(f"^(?:{SECRET})$"), self.secret_string(value))
            .when(value.rlike(f"^(?:{ADDRESS})$"), self.address(value))
            .otherwise(self.digits(value))
        )


def entities(text: str, pattern: Column | None = None) -> Column:
    """All entities of a text in order; empty for null."""
    none = F.array().cast("array<string>")
    return F.when(F.col(text).rlike(HINT), F.regexp_extract_all(text, F.lit(ENTITY) if pattern is None else pattern, F.lit(0))).otherwise(none)


def names_of(text: str) -> Column:
    """The names that follow a form of address, each split into words; empty for most texts."""
    titled = F.regexp_extract_all(text, F.lit(NAME), F.lit(0))
    return F.when(F.col(text).rlike(f"(?:{TITLE})\\.?\\x20\\p{{Lu}}"), F.transform(titled, lambda n: F.split(n, " "))).otherwise(F.array().cast("array<array<string>>"))


def pattern_with(names: Column) -> Column:
    """The pattern of all entities, and of later mentions of the names by a single word."""
    words = F.filter(F.array_distinct(F.flatten(F.transform(names, lambda n: F.slice(n, 2, 9)))), lambda w: F.length(w) > 2)
    mention = F.concat(F.lit(f"{ENTITY}|(?<![\\p{{L}}\\d])(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\d])"))
    return F.when(F.size(words) > 0, mention).otherwise(F.lit(ENTITY))


def distinct_surrogates(documents: DataFrame, secret: str, text: str = "text") -> Surrogates:
    """The shortest surrogates under which no two different values of the corpus look alike."""
    values = stored(documents.select(F.explode(entities(text)).alias("value")).distinct(), "surrogates")
    # E-mail addresses, names and domains are the same in any case.
    spelling = F.when(F.col("value").rlike(f"@|^(?:{NAME})$"), F.lower("value")).otherwise(F.col("value"))
    chosen = Surrogates(secret)
    while True:
        shared = values.groupBy(F.lower(chosen(F.col("value")))).agg(F.min(spelling).alias("a"), F.max(spelling).alias("b"))
        if shared.where("a <> b").isEmpty():
            return chosen
        chosen = Surrogates(secret, chosen.extra + 2)


def replace_personal_data(documents: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """Replace every entity in column ``text``; add ``n_replaced``, their number.

    Entities are e-mail and network addresses, telephone, card, account and identity
    numbers, secrets, and names after a form of address with their later mentions in the
    same text, also by one word. Texts without any, null and empty ones among them, stay as they are. All other columns are kept; one
    named ``n_replaced`` is replaced.
    """
    surrogate = distinct_surrogates(documents, secret, text)
    known = documents.withColumn("_names", names_of(text)).withColumn("_pattern", pattern_with(F.col("_names")))

    def replaced(value: Column) -> Column:
        """A single word takes its place in the surrogate of the name that it belongs to."""
        name = F.get(F.filter("_names", lambda n: F.array_contains(F.slice(n, 2, 9), value)), F.lit(0))
        word = lambda n: F.element_at(F.split(surrogate.name(F.array_join(n, " ")), " "), F.array_position(n, value).cast("int"))
        return F.when(name.isNotNull(), _let(name, word)).otherwise(surrogate(value))

    between = F.split(text, F.col("_pattern"), -1)
    joined = lambda found: F.array_join(
        F.flatten(F.zip_with(between, F.transform(found, replaced), lambda t, s: F.array(t, F.coalesce(s, F.lit(""))))), ""
    )
    found = known.withColumn("n_replaced", F.size(entities(text, F.col("_pattern"))))
    changed = F.when(F.col("n_replaced") > 0, joined(entities(text, F.col("_pattern")))).otherwise(F.col(text))
    return found.withColumn(text, changed).drop("_names", "_pattern")
