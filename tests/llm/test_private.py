"""Personal data against plain patterns.  All names, addresses and numbers are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from dukkan.llm import private

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "phone":
        return 8 <= len(digits) <= 15
    return kind == "email" or 16 <= len(digits) <= 19 and luhn(digits) == 0


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
               for i, d in enumerate(reversed(digits))) % 10


def card(rng):
    start = "4" + "".join(rng.choices("0123456789", k=14))
    return start + str(-luhn(start + "0") % 10)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)

    def item():
        phone = f"+1 ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"
        return rng.choice([
            f"ann.{rng.randint(1, 99)}@mail.example.com", f"é@x.org_b@c.d-e", "a@b@c.de",
            ".".join(str(rng.randint(0, 300)) for _ in range(rng.randint(3, 6))), card(rng),
            str(rng.randint(10 ** 15, 10 ** 16)), phone, phone, card(rng), "1 2-3", "+12", "007.08.0.1"])

    def words():
        return "".join(rng.choices("abcdé 漢😀\n", k=rng.randint(1, 9)))

    return [None, "", "no digits", "7" * 40_000, "a" * 40_000, "12 34 " * 3000, "1.2.3.4.5.6.7.8"] + [
        "".join(words() + " " + item() + " " + words() for _ in range(rng.randint(0, 5)))
        for _ in range(300)]


def test_patterns_find_what_plain_ones_find(spark, texts):
    table = spark.createDataFrame([(i // 2 or None, t, "x") for i, t in enumerate(texts)],
                                  "doc_id int, text string, base string")
    found = private.find_private(table, keep=["doc_id", "text"]).collect()
    assert len(found) == len(texts)
    for row in found:
        want = [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items()
                for m in re.finditer(pattern, row.text or "") if passes(kind, m[0])]
        assert list(map(tuple, row.base)) == want
        assert set(want) <= set(map(tuple, row.spans))


def test_numbers_side_by_side_are_taken_apart(spark):
    rng = random.Random(3)
    rows = []
    for i in range(200):
        phone = f"+1 ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"
        rows += [f"call {phone} now", f"paid with {card(rng)} today"]
    first, second = card(rng), card(rng)
    crowded = [f"x {first} {second} y", f"x +1 (212) 555-0199 {first} y", "order 4000000000000001 y"]
    table = spark.createDataFrame(list(enumerate([*crowded, *rows])), "doc_id int, text string")
    found = private.find_private(table, keep=["doc_id", "text"])
    hidden = {r.doc_id: r.text for r in found.filter("doc_id < 4").select(
        "doc_id", private.redacted("text", "spans").alias("text")).collect()}
    assert hidden == {0: "x [card] [card] y", 1: "x [phone] [card] y", 2: crowded[2],
                      3: "call [phone] now"}


def test_overlapping_spans_are_redacted_once(spark):
    spans = F.expr("""from_json('[{"kind":"card","start":2,"end":7},{"kind":"phone","start":4,"end":8}]',
                              'array<struct<kind:string,start:int,end:int>>')""")
    row = spark.range(1).select(private.redacted(F.lit("ab12 34cd"), spans)).first()
    assert row[0] == "ab[card]d"


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    assert private.find_private(none).count() == 0


def test_rare_examples_are_learned_from(spark):
    # Made-up features: only the rarest of 68,000 different spans are right.
    known = {"digits": "id % 41", "numbers": "id div 41 % 41", "first": "id div 1681", "is_card": "1"}
    features = ", ".join(f"'{f}', cast({known.get(f, '0')} as int)" for f in private.FEATURES)
    spans = spark.range(68_000).selectExpr(
        f"array_repeat(named_struct('kind', 'card', 'label', int(id >= 55473), 'held_out', id % 5 = 0, "
        f"{features}), if(id < 55473, 2, 1)) as spans")
    assert "card" in private.learn_private(spans).cuts
