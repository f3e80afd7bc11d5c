"""A small convolutional classifier for toxic text, trained and applied with numpy.

Every word is the sum of hashed embeddings of the word and of its first letters, so that
inflected or made-up forms of a known stem are recognised.  Filters of several widths slide
over the words, each keeps its strongest response anywhere in the text, and a logistic layer
turns these into a score.  Cuts for a verdict are calibrated by language.

All labelled texts are learned from.  They are dealt to parts of similar size: one is learned first, the
others go on from there side by side, and what they change is averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dukkan.llm.near_copies import likely
from dukkan.operators.common import materialize

WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
TABLE_BITS = 17
#: First letters that are embedded beside the whole word.
STEMS = (3, 4, 5)
REMEMBERED_WORDS = 300_000
#: Labelled texts that one task learns, about, and how often it reads those of the first part and others.
PART_ROWS = 4_000
PASSES = (6, 2)
#: Numbers of a network that are averaged together.
BLOCK = 2 ** 14
_EDGES = ".,;:!?\"'()[]|*#&%$-"


def _slot(part: str) -> int:
    return xxhash.xxh3_64_intdigest(part.encode()) >> (64 - TABLE_BITS)


class StemSlots(dict):
    """Rows of the embedding table for the stems of words that begin alike."""

    def __missing__(self, start: str) -> list[int]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[start] = [_slot(f"{n} {start[:n]}" if len(start) >= n else start) for n in STEMS]
        return value


class WordSlots(dict):
    """Rows of the embedding table for each word, as bytes, remembered because words repeat."""

    kind, width = np.int32, 1 + len(STEMS)

    def __init__(self):
        super().__init__()
        self.stems = StemSlots()

    def found(self, words: list[bytes]) -> np.ndarray:
        """One row for each of ``words``."""
        slots = []
        for word in words:
            plain = word.decode().lower().strip(_EDGES)
            slots.append(_slot(plain))
            slots += self.stems[plain[:max(STEMS)]]
        return np.array(slots, np.int32).reshape(-1, 1 + len(STEMS))

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().split()
        new = [word for word in set(words) if word not in self]
        if new and len(self) + len(new) > REMEMBERED_WORDS:
            self.clear()
            new = list(set(words))
        if new:  # all at once, as most texts have many
            rows, size = self.found(new).tobytes(), self.width * np.dtype(self.kind).itemsize
            self.update(zip(new, (rows[at:at + size] for at in range(0, len(rows), size))))
        return np.frombuffer(b"".join(map(self.__getitem__, words)), self.kind).reshape(-1, self.width)


class WordVectors(WordSlots):
    """The summed embeddings of each word under a trained network, as bytes."""

    kind, width = np.float32, DIMENSIONS

    def __init__(self, net: TextFilters):
        super().__init__()
        self.net = net

    def found(self, words: list[bytes]) -> np.ndarray:
        return self.net.vectors(super().found(words))


@dataclass
class TextFilters:
    """The trained network; its size is fixed by the constants above."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0
    cuts: dict[str, float] = field(default_factory=dict)

    @classmethod
    def new(cls, seed: int = 5) -> TextFilters:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.1, (1 << TABLE_BITS, DIMENSIONS)).astype(np.float32),
                   [rng.normal(0, 0.3, (w * DIMENSIONS, FILTERS)).astype(np.float32)
                    for w in WIDTHS],
                   np.zeros(len(WIDTHS) * FILTERS, np.float32),
                   rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32), 0.0)

    def strongest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strongest response of each filter, where it starts, and the padded word vectors."""
        words = np.zeros((len(vectors) + max(WIDTHS), DIMENSIONS), np.float32)
        words[:len(vectors)] = vectors
        n = max(1, len(vectors))
        peaks, places = [], []
        for width, weights in zip(WIDTHS, self.filters):
            response = words[:n] @ weights[:DIMENSIONS]
            for i in range(1, width):
                response += words[i:i + n] @ weights[i * DIMENSIONS:(i + 1) * DIMENSIONS]
            at = response.argmax(axis=0)
            places.append(at)
            peaks.append(response[at, np.arange(FILTERS)])
        return np.concatenate(peaks) + self.biases, np.concatenate(places), words

    def vectors(self, slots: np.ndarray) -> np.ndarray:
        return self.embeddings[slots].sum(axis=1)

    def logit(self, vectors: np.ndarray) -> float:
        peaks, _, _ = self.strongest(vectors)
        return float(np.maximum(peaks, 0) @ self.weights + self.bias)

    def score(self, vectors: np.ndarray) -> float:
        """Calibrated probability that the text with these word vectors is toxic."""
        z = np.clip(self.scale * self.logit(vectors) + self.shift, -30, 30)
        return float(1 / (1 + np.exp(-z)))


@dataclass
class Learner:
    """A network in training, with the sums of squared gradients that set the steps of Adagrad."""

    net: TextFilters
    table_sums: np.ndarray
    sums: dict[str | int, np.ndarray]

    @classmethod
    def new(cls) -> Learner:
        net = TextFilters.new()
        parts = {"biases": net.biases, "weights": net.weights, "bias": np.zeros(1), **dict(
            enumerate(net.filters))}
        return cls(net, np.zeros(len(net.embeddings), np.float32),
                   {name: np.full(x.shape, 1e-6, np.float32) for name, x in parts.items()})

    def numbers(self) -> np.ndarray:
        """Everything that training changes."""
        net = self.net
        return np.concatenate([np.ravel(x) for x in (
            net.embeddings, *net.filters, net.biases, net.weights, net.bias, self.table_sums,
            *self.sums.values())]).astype(np.float32)

    def changed(self, by: np.ndarray) -> Learner:
        """A learner whose ``numbers`` differ by ``by``."""
        new, left = Learner.new(), self.numbers() + by

        def take(like: np.ndarray) -> np.ndarray:
            nonlocal left
            taken, left = left[:like.size].reshape(like.shape), left[like.size:]
            return taken.copy()

        net = new.net
        net.embeddings = take(net.embeddings)
        net.filters = [take(f) for f in net.filters]
        net.biases, net.weights = take(net.biases), take(net.weights)
        net.bias = float(take(np.zeros(1))[0])
        new.table_sums = take(new.table_sums)
        new.sums = {name: take(x) for name, x in new.sums.items()}
        return new

    def learn(self, texts: list[str], labels: np.ndarray, weights: tuple[float, float], passes: int,
              batch: int = 32, rate: float = 0.05, seed: int = 5) -> None:
        """Fit the network to texts, those of label 0 and 1 weighing as much as ``weights`` says."""
        net, known, rng = self.net, WordSlots(), np.random.default_rng(seed)

        def step(name, gradient):
            self.sums[name] = self.sums[name] + gradient * gradient
            return rate * gradient / np.sqrt(self.sums[name])

        for _ in range(passes):
            order = rng.permutation(len(texts))
            for start in range(0, len(order), batch):
                rows = order[start:start + batch]
                g_filters = [np.zeros_like(f) for f in net.filters]
                g_bias, g_out, g_last = np.zeros_like(net.biases), np.zeros_like(net.weights), 0.0
                touched, changes = [], []
                for row in rows:
                    slots = known.of(texts[row])
                    peaks, places, words = net.strongest(net.vectors(slots))
                    active = np.maximum(peaks, 0)
                    z = np.clip(active @ net.weights + net.bias, -30, 30)
                    error = float((1 / (1 + np.exp(-z)) - labels[row]) * weights[labels[row]]
                                  / len(rows))
                    g_out += error * active
                    g_last += error
                    back = error * net.weights * (peaks > 0)
                    g_bias += back
                    for f in np.flatnonzero(back):
                        kind, column = divmod(f, FILTERS)
                        at, width = places[f], WIDTHS[kind]
                        g_filters[kind][:, column] += back[f] * words[at:at + width].ravel()
                        own = back[f] * net.filters[kind][:, column].reshape(width, DIMENSIONS)
                        for i in range(min(width, len(slots) - at)):
                            touched.append(slots[at + i])
                            changes.append(own[i])
                net.weights -= step("weights", g_out)
                net.bias -= float(step("bias", np.array([g_last]))[0])
                net.biases -= step("biases", g_bias)
                for i, g in enumerate(g_filters):
                    net.filters[i] -= step(i, g)
                if touched:
                    slots = np.concatenate(touched)
                    unique, place = np.unique(slots, return_inverse=True)
                    g = np.zeros((len(unique), DIMENSIONS), np.float32)
                    np.add.at(g, place, np.repeat(np.array(changes), 1 + len(STEMS), axis=0))
                    self.table_sums[unique] += (g * g).mean(axis=1)
                    net.embeddings[unique] -= (rate * g / np.sqrt(self.table_sums[unique] + 1e-10)
                                               [:, None])


def train(texts: DataFrame, flags: DataFrame, learner: Learner, weights: tuple[float, float],
          passes: int) -> Learner:
    """``learner`` after all ``texts`` (``_part``, ``_at``, ``_id``, ``_text``) with a label in ``flags``
    (``_part``, ``_id``, ``_y``): every part is learned in one task, and each number changes by the mean
    over the parts that changed it.

    A text meets its label in the task that learns it, so that texts are shuffled once."""
    shared = texts.sparkSession.sparkContext.broadcast(learner)

    def learn(part: pa.Table, known: pa.Table) -> pa.Table:
        place = pc.index_in(part["_id"], known["_id"].combine_chunks())
        part = (part.append_column("_y", known["_y"].take(place)).filter(pc.is_valid(place))
                .sort_by([("_at", "ascending"), ("_text", "ascending")]))
        before = shared.value.numbers()
        own = shared.value.changed(np.zeros_like(before))
        own.learn(part["_text"].to_pylist(), part["_y"].to_numpy(), weights, passes)
        change = own.numbers() - before
        starts = range(0, len(change), BLOCK)
        return pa.table({"block": pa.array([at // BLOCK for at in starts], pa.int32()),
                         "change": [change[at:at + BLOCK].tobytes() for at in starts]})

    def average(block: pa.Table) -> pa.Table:
        total, parts = 0.0, 0
        for change in sorted(block["change"].to_pylist()):
            change = np.frombuffer(change, np.float32)
            total, parts = total + change.astype(np.float64), parts + (change != 0)
        mean = (total / np.maximum(parts, 1)).astype(np.float32)
        return pa.table({"block": block["block"][:1], "change": [mean.tobytes()]})

    schema = "block int, change binary"
    means = (texts.groupBy("_part").cogroup(flags.groupBy("_part")).applyInArrow(learn, schema)
             .groupBy("block").applyInArrow(average, schema).toArrow().sort_by("block"))
    if not len(means):
        return learner
    return learner.changed(np.frombuffer(b"".join(means["change"].to_pylist()), np.float32))


def calibrate(net: TextFilters, logits: np.ndarray, labels: np.ndarray, counts: np.ndarray,
              languages: list[str | None], least: int = 30) -> TextFilters:
    """Set scale and shift so that scores are probabilities and 0.5 separates best, and a cut
    for each language with at least ``least`` texts of either class.

    There are ``counts`` texts of each logit, label and language."""
    total = counts.sum()
    if 0 < (counts * labels).sum() < total:
        mean = (counts * logits).sum() / total
        spread = float(np.sqrt((counts * (logits - mean) ** 2).sum() / total)) or 1.0
        a, b, x, share = 1.0, 0.0, (logits - mean) / spread, counts / total
        for _ in range(500):
            p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
            a -= 0.5 * float((share * (p - labels) * x).sum() + 1e-3 * a)
            b -= 0.5 * float((share * (p - labels)).sum())
        net.scale = max(a, 1e-3) / spread
        net.shift = b - net.scale * mean
        net.shift += _logit(0.5) - _logit(_best_cut(_probability(net, logits), labels, counts))
    scores = _probability(net, logits)
    for language in sorted({x for x in languages if x is not None}):
        own = np.array([x == language for x in languages])
        toxic = (counts * labels)[own].sum()
        if min(toxic, counts[own].sum() - toxic) >= least:
            net.cuts[language] = float(_best_cut(scores[own], labels[own], counts[own]))
    return net


def _probability(net: TextFilters, logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(net.scale * logits + net.shift, -30, 30)))


def _logit(p: float) -> float:
    p = min(max(p, 1e-9), 1 - 1e-9)
    return float(np.log(p / (1 - p)))


def _best_cut(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> float:
    """The score between two texts above which the fewest texts are on the wrong side."""
    s, place = np.unique(scores, return_inverse=True)
    toxic = np.bincount(place, counts * labels)
    clean = np.bincount(place, counts * (1 - labels))
    wrong = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate(
        [np.cumsum(clean[::-1])[::-1], [0]])
    gaps = np.concatenate([[s[0]], s[1:] - s[:-1], [1 - s[-1]]])
    at = int(np.lexsort((-gaps, wrong))[0])
    return float((s[max(at - 1, 0)] + s[min(at, len(s) - 1)]) / 2) if 0 < at < len(s) else 0.5


def _logits(texts: DataFrame, net: TextFilters) -> DataFrame:
    """Logits, to three places, in place of the texts of (``_id``, ``_lang``, ``_text``)."""
    shared = texts.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordVectors(shared.value)
        for batch in batches:
            found = [round(shared.value.logit(known.of(t.as_py())), 3) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.float64())],
                ["_id", "_lang", "logit"])

    return texts.select("_id", "_lang", "_text").mapInArrow(run, T.StructType([
        texts.schema["_id"], texts.schema["_lang"], T.StructField("logit", T.DoubleType())]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                   part_rows: int = PART_ROWS, text: str = "text", key: str = "doc_id",
                   language: str = "lang") -> TextFilters:
    """Train and calibrate on all labelled documents; a fifth of them, chosen by a hash of their
    key, only calibrates.

    ``part_rows`` is how many one task learns, about.  Rows with a NULL key, label or text are left out;
    with no usable rows of one class the network stays untrained and scores near the share of that
    class."""
    texts = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"), (
        F.col(language).cast("string") if language in docs.columns else F.lit(None).cast("string"))
        .alias("_lang")).filter(F.col("_text").isNotNull())
    flags = materialize(
        labels.select(F.col(key).alias("_id"), F.col(label).cast("int").alias("_y"))
        .filter(F.col("_y").isin(0, 1) & F.col("_id").isNotNull()).dropDuplicates(["_id"])
        .join(texts.select("_id"), "_id", "left_semi"))
    counts = {r["_y"]: r["n"] for r in flags.groupBy("_y").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    if len(counts) < 2:
        net = TextFilters.new()
        net.embeddings[:] = 0
        net.shift = _logit(counts.get(1, 0) / total * 0.98 + 0.01) if total else _logit(0.01)
        return net
    place = F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(5 * math.ceil(0.8 * total / part_rows)))
    part, held = F.floor(place / 5), place % 5 == 0
    weights = (total / counts[0] / 2, total / counts[1] / 2)

    def trained(learner: Learner, chosen: Column, passes: int) -> Learner:
        own = flags.filter(~held & chosen)
        return train(likely(texts, own, "_id").filter(~held & chosen).select(
            part.alias("_part"), F.xxhash64("_id", F.lit(2)).alias("_at"), "_id", "_text"),
            own.withColumn("_part", part), learner, weights, passes)

    learner = trained(Learner.new(), part == 0, PASSES[0])
    learner = trained(learner, part > 0, PASSES[1])
    # Unseen words have no say.
    learner.net.embeddings[learner.table_sums == 0] = 0
    own = flags.filter(held)
    found = (_logits(likely(texts, own, "_id").filter(held), learner.net).join(own, "_id")
             .groupBy("_lang", "_y", "logit").agg(F.count("*").alias("n"))
             .orderBy("logit", "_y", "_lang").toArrow())
    return calibrate(learner.net, found["logit"].to_numpy(), found["_y"].to_numpy(),
                     found["n"].to_numpy(), found["_lang"].to_pylist()) if len(found) else learner.net


def score_toxicity(docs: DataFrame, net: TextFilters, text: str = "text",
                   language: str = "lang") -> DataFrame:
    """Add ``toxicity`` (0 to 1, from the whole text alone) and ``toxic`` (above the cut of the
    row's language, 0.5 for others).

    NULL and empty texts are scored like a text without known words.  Other columns are kept;
    ones named like the new columns are replaced.
    """
    rest = [c for c in docs.columns if c not in ("toxicity", "toxic")]
    schema = T.StructType([docs.schema[c] for c in rest]
                          + [T.StructField("toxicity", T.DoubleType()),
                             T.StructField("toxic", T.BooleanType())])
    shared = docs.sparkSession.sparkContext.broadcast(net)
    place = rest.index(text)
    spoken = rest.index(language) if language in rest else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = WordVectors(model)
        for batch in batches:
            scores = [model.score(known.of(t.as_py())) for t in batch.column(place)]
            cuts = ([0.5] * len(batch) if spoken is None else
                    [model.cuts.get(x, 0.5) for x in batch.column(spoken).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()),
                 pa.array([s >= c for s, c in zip(scores, cuts)], pa.bool_())],
                [*rest, "toxicity", "toxic"])

    return docs.select(*rest).mapInArrow(run, schema)
