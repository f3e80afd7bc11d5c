"""Personal data in texts: mail and network addresses, card and telephone numbers.

Patterns find what is written in the usual form.  Where numbers stand next to each other the patterns
take them for one, which is then too long or has a wrong check digit.  So every part of such a match is
proposed as well, and boosted trees that know the form and the surroundings of a span decide.  They
learn from the matches that stand alone: those that pass are examples, and their parts, the same
with another number behind them, and matches that don't pass are counterexamples.

All of it runs as built-in functions on one row at a time, the trees included, so texts are read
once and never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dukkan.operators.common import materialize

#: Kinds of personal data and how they are written.  Possessive repeats and the look behind keep the
#: search linear in texts that are one long word or number.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Mail addresses that hide the sign from programs, as in "name (at) host (dot) org".
HIDDEN_MAIL = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++"
               r"(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)++")
#: Four numbers up to 255.
BYTES = r"^0*(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.0*(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}$"
#: Fewest and most digits.
DIGITS = {"card": (16, 19), "phone": (8, 15)}
#: Numbers that one span is made of at most, and matches located together.
PARTS, BLOCK = 8, 200
#: What the trees see of a span.
FEATURES = ["is_email", "is_ip", "is_card", "is_phone", "digits", "numbers", "first", "last",
            "signs", "plus", "check", "before", "after"]
#: Most values of a feature that the trees tell apart: more than any has.
BINS = 1024


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def located(text: Column, pattern: Column) -> Column:
    """All matches of ``pattern`` in order: ``start``, ``value`` and the characters ``before`` and
    ``after`` it."""
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    items = _let(gaps, lambda g: F.zip_with(g, found, lambda gap, value: F.struct(
        F.length(gap).alias("gap"), value.alias("value"), F.right(gap, F.lit(1)).alias("before"),
        F.left(gap, F.lit(1)).alias("first"))))
    none = F.array().cast("array<struct<start:int,value:string,before:string,first:string>>")

    def placed(block: Column, at: Column) -> Column:
        return F.aggregate(block, F.struct(at.alias("at"), none.alias("out")), lambda a, x: F.struct(
            (a["at"] + x["gap"] + F.coalesce(F.length(x["value"]), F.lit(0))).alias("at"),
            F.concat(a["out"], F.array(F.struct(
                (a["at"] + x["gap"]).alias("start"), x["value"], x["before"], x["first"]))
            ).alias("out")))

    # Lists grow by copying, so matches are placed in blocks.
    blocks = _let(items, lambda all_: F.aggregate(
        F.sequence(F.lit(1), F.size(all_), F.lit(BLOCK)),
        F.struct(F.lit(0).alias("at"), F.array(none).alias("out")),
        lambda a, i: _let(placed(F.slice(all_, i, F.lit(BLOCK)), a["at"]), lambda b: F.struct(
            b["at"], F.concat(a["out"], F.array(b["out"])).alias("out")))))
    return _let(F.flatten(blocks["out"]), lambda all_: F.filter(
        F.transform(all_, lambda x, i: F.struct(
            x["start"], x["value"], x["before"], F.get(all_, i + 1)["first"].alias("after"))),
        lambda x: x["value"].isNotNull()))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _checks(digits: Column) -> Column:
    """The last digit is right: every second one is doubled, and the sum of all is a multiple of 10."""
    doubled = F.translate(digits, "0123456789", "0246813579")
    total = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0),
        lambda s, i: s + F.when(i % 2 == 0, F.substr(doubled, -i, F.lit(1)))
        .otherwise(F.substr(digits, -i, F.lit(1))).cast("int"))
    return F.when(F.length(digits).between(*DIGITS["card"]), total % 10 == 0).otherwise(False)


def _fits(kind: Column, digits: Column) -> Column:
    """As many digits as the kind of number has."""
    return (F.when(kind == "card", F.length(digits).between(*DIGITS["card"]))
            .when(kind == "phone", F.length(digits).between(*DIGITS["phone"])).otherwise(False))


def _passes(kind: Column, value: Column) -> Column:
    """A match that is right by itself."""
    return (F.when(kind == "email", True).when(kind == "ip", value.rlike(BYTES))
            .when(kind == "card", _checks(_digits(value))).otherwise(_fits(kind, _digits(value))))


def _group(character: Column) -> Column:
    """Nothing, space, letter, digit or other sign."""
    return (F.when(F.coalesce(character, F.lit("")) == "", 0).when(character.rlike(r"\s"), 1)
            .when(character.rlike(r"\p{L}"), 2).when(character.rlike("[0-9]"), 3).otherwise(4))


def _features(span: Column) -> list[Column]:
    """What the trees see of a span.  Of addresses that is only the surroundings: hosts differ."""
    number, value = span["kind"] != "email", span["value"]
    numbers = F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))
    seen = {"digits": F.length(_digits(value)), "numbers": F.size(numbers),
            "first": F.length(F.get(numbers, F.lit(0))),
            "last": F.length(F.element_at(numbers, -1)),
            "signs": F.length(value) - F.length(_digits(value)),
            "check": _checks(_digits(value)).cast("int")}
    seen = {name: F.when(number, F.least(c, F.lit(40))).otherwise(0) for name, c in seen.items()}
    seen |= {f"is_{k}": (span["kind"] == k).cast("int") for k in PATTERNS}
    seen |= {"plus": F.startswith(value, F.lit("+")).cast("int"),
             "before": _group(span["before"]), "after": _group(span["after"])}
    return [seen[f].alias(f) for f in FEATURES]


def _parts(match: Column) -> Column:
    """Every run of up to ``PARTS`` numbers in a match, with a plus sign before it."""

    def part(first: Column, last: Column) -> Column:
        at = first["start"] - (first["before"] == "+").cast("int")
        end = last["start"] + F.length(last["value"])
        return F.struct(match["kind"], (match["start"] + at).alias("start"),
                        F.substr(match["value"], at + 1, end - at).alias("value"),
                        first["before"], last["after"], F.when(match["kept"], 0).alias("label"))

    parts = _let(located(match["value"], F.lit("[0-9]+")), lambda all_: F.flatten(F.transform(
        all_, lambda first, i: F.transform(F.slice(all_, i + 1, F.lit(PARTS)),
                                           lambda last: part(first, last)))))
    return F.filter(parts, lambda p: (F.length(p["value"]) < F.length(match["value"]))
                    & _fits(p["kind"], _digits(p["value"])))


def _proposed(match: Column) -> Column:
    """The spans that one match of a pattern gives: itself, its parts, and longer counterexamples.

    ``label`` says whether a span is right, and is NULL for what no pattern can decide: parts of a
    match that doesn't pass, and addresses that hide their sign."""
    own = [match[c] for c in ("kind", "start", "value", "before", "after")]
    number = match["kind"].isin(*DIGITS)
    longer = F.transform(F.array(F.lit(" 27"), F.lit(" 190")), lambda more: F.struct(
        *own[:2], F.concat(match["value"], more).alias("value"), *own[3:], F.lit(0).alias("label")))
    return F.concat(F.array(F.struct(*own, match["kept"].cast("int").alias("label"))),
                    F.when(number, _parts(match)).otherwise(F.array()),
                    F.when(number & match["kept"], longer).otherwise(F.array()))


def propose(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every row with ``base``, the spans that the patterns find, and ``spans``,
    all that are proposed."""
    full = F.coalesce(F.col(text).cast("string"), F.lit(""))
    patterns = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(p).alias("pattern"),
                                  F.lit(p != HIDDEN_MAIL).alias("plain"))
                         for k, p in [*PATTERNS.items(), ("email", HIDDEN_MAIL)]])
    found = F.flatten(F.transform(patterns, lambda p: F.transform(
        located(F.col("_text"), p["pattern"]), lambda m: F.struct(
            p["kind"], m["start"], m["value"], m["before"], m["after"],
            F.when(p["plain"], _passes(p["kind"], m["value"])).alias("kept")))))
    # Most texts hold neither a digit nor the sign of an address.
    some = F.col("_text").rlike(r"[0-9@]|[(\[]at[)\]]")
    rows = docs.select(*keep, full.alias("_text")).withColumn("_found", F.when(some, found))
    rows = rows.withColumn("_found", F.coalesce("_found", F.array()))
    spans = F.transform(F.flatten(F.transform("_found", _proposed)), lambda s: F.struct(
        s["kind"], s["start"], (s["start"] + F.length(s["value"])).alias("end"), s["label"],
        (F.pmod(F.xxhash64(s["value"]), F.lit(5)) == 0).alias("held_out"), *_features(s)))
    base = F.transform(F.filter("_found", lambda m: F.coalesce(m["kept"], F.lit(False))),
                       lambda m: F.struct(m["kind"], m["start"],
                                          (m["start"] + F.length(m["value"])).alias("end")))
    return rows.select(*keep, base.alias("base"), spans.alias("spans"))


@dataclass(frozen=True)
class Trees:
    """Boosted trees as text, their weights, and the score from which each kind is redacted."""
    trees: list[str]
    weights: list[float]
    cuts: dict[str, float]


def _tree(lines: list[str], span: Column) -> Column:
    """One tree as an expression; takes its lines from the front of ``lines``."""
    line = lines.pop(0)
    if found := re.match(r"Predict: (.*)", line):
        return F.lit(float(found[1]))
    feature, limit = re.match(r"If \(feature (\d+) <= (.*)\)", line).groups()
    low = _tree(lines, span)
    lines.pop(0)  # Else
    return F.when(span[FEATURES[int(feature)]] <= float(limit), low).otherwise(_tree(lines, span))


def _score(model: Trees, span: Column) -> Column:
    """Probability that a span is personal data."""
    trees = [_tree([x.strip() for x in tree.splitlines()[1:] if x.strip()], span) * weight
             for tree, weight in zip(model.trees, model.weights)]
    return 1 / (1 + F.exp(-2 * reduce(Column.__add__, trees)))


def learn_private(proposed: DataFrame, precision: float = 0.99) -> Trees | None:
    """Trees that tell right spans from others, and for each kind the lowest score above which
    ``precision`` of the held-out spans are right; None if there is nothing to learn from.

    All spans count; equal ones are added up first."""
    examples = materialize(
        proposed.select(F.explode("spans").alias("s")).select("s.*").filter("label is not null")
        .groupBy("kind", "held_out", "label", *FEATURES).agg(F.count("*").cast("double").alias("n"))
        .orderBy(*FEATURES, "kind", "label", "held_out"))
    train = examples.filter("not held_out")
    if train.isEmpty():
        return None
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train)
    fitted = GBTClassifier(labelCol="label", weightCol="n", maxIter=10, maxDepth=4, stepSize=0.3,
                           minInstancesPerNode=1, maxBins=BINS, seed=1).fit(vectors)
    model = Trees([t.toDebugString for t in fitted.trees], list(fitted.treeWeights), {})
    falling = Window.partitionBy("kind").orderBy(F.desc("score"))
    cuts = (examples.filter("held_out")
            .withColumn("score", F.floor(100 * _score(model, F.struct(*FEATURES))) / 100)
            .groupBy("kind", "score").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label"))
                                          .alias("right"))
            .withColumn("share", F.sum("right").over(falling) / F.sum("n").over(falling))
            .filter((F.col("share") >= precision) & (F.col("right") > 0))
            .groupBy("kind").agg(F.min("score").alias("cut")).collect())
    return Trees(model.trees, model.weights, {r.kind: max(0.5, float(r.cut)) for r in cuts})


def _chosen(spans: Column, model: Trees) -> Column:
    """Spans above the cut of their kind; of those that overlap, the one with the highest score."""
    limits = F.create_map(*[F.lit(x) for k in PATTERNS for x in (k, model.cuts.get(k, 0.5))])
    scored = F.transform(F.filter(spans, lambda s: s["label"].isNull()), lambda s: F.struct(
        s["kind"], s["start"], s["end"], _score(model, s).alias("score")))
    likely = F.filter(scored, lambda s: s["score"] >= F.element_at(limits, s["kind"]))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")

    def pick(chosen: Column, span: Column) -> Column:
        last = F.try_element_at(chosen, F.lit(-1))
        apart = last.isNull() | (last["kind"] != span["kind"]) | (last["end"] <= span["start"])
        return (F.when(apart, F.concat(chosen, F.array(span)))
                .when(span["score"] > last["score"], F.concat(
                    F.slice(chosen, F.lit(1), F.size(chosen) - 1), F.array(span)))
                .otherwise(chosen))

    return F.transform(F.aggregate(likely, none, pick),
                       lambda s: F.struct(s["kind"], s["start"], s["end"]))


def find_private(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Personal data in every row of ``docs``: ``base``, the spans that patterns find, and ``spans``,
    these and those that the trees add, by kind in the order of ``PATTERNS`` and then by start.

    A span has a ``kind``, and ``start`` and ``end`` in characters, the end exclusive.  Columns
    ``keep`` stay (default: ``doc_id``); they may be NULL or repeat.  Texts that are NULL, empty or hold
    no digit have no spans, and an empty table gives an empty one."""
    found = materialize(propose(docs, text, keep or ["doc_id"]))
    model = learn_private(found)
    order = F.create_map(*[F.lit(x) for i, k in enumerate(PATTERNS) for x in (k, i)])
    added = _chosen(F.col("spans"), model) if model else F.array().cast(found.schema["base"].dataType)
    ranked = F.array_sort(F.transform(F.concat("base", added), lambda s: F.struct(
        F.element_at(order, s["kind"]).alias("order"), s["start"], s["end"], s["kind"])))
    return found.withColumn("spans", F.transform(
        ranked, lambda s: F.struct(s["kind"], s["start"], s["end"])))


def redacted(text: str | Column, spans: str | Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; spans that overlap become one."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    left = F.aggregate(
        by_start, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.when(s["start"] < a["at"], F.struct(
            F.greatest(a["at"], s["end"]).alias("at"), a["out"].alias("out"))).otherwise(F.struct(
                s["end"].alias("at"), F.concat(
                    a["out"], F.substr(text, a["at"] + 1, s["start"] - a["at"]),
                    F.lit("["), s["kind"], F.lit("]")).alias("out"))))
    return _let(left, lambda a: F.concat(a["out"], F.substr(text, a["at"] + 1)))
