"""Document quality from two views that teach each other.

One classifier sees only the text's content (which characters and how varied its words are),
the other only the page's metadata (host, language, length and layout).  Each round, either
labels the unlabelled documents it is most sure of for the other.  Their calibrated scores
are then combined to judge every document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dukkan.operators.common import materialize

BINS = 12
CONTENT = ["symbols", "upper", "digits", "bars", "stops", "word_length", "distinct",
           "top_word", "doubled", "controls"]
METADATA = ["host", "language", "log_chars", "log_lines", "line_length", "bytes_per_char"]


def describe(text: str | None, host: str | None, language: str | None) -> list[float]:
    """The features of both views, content first."""
    text = text or ""
    raw = text.encode()
    bytes_ = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = max(1, len(raw))
    words = raw.split()
    n = max(1, len(words))
    distinct = Counter(words)
    doubled = sum(map(bytes.__eq__, words, words[1:])) if len(words) > 1 else 0
    top = max(distinct.values(), default=0)
    lines = bytes_[10] + 1
    return [bytes_[list(b"#*$%&<>!@^~=+")].sum() / size, bytes_[65:91].sum() / size,
            bytes_[48:58].sum() / size, bytes_[124] / size, bytes_[list(b".,;:?")].sum() / n,
            size / n, len(distinct) / n, top / n, doubled / n,
            bytes_[:9].sum() / size,
            xxhash.xxh3_64_intdigest((host or "").encode()) % 64,
            xxhash.xxh3_64_intdigest((language or "").encode()) % 64,
            float(np.log1p(len(text))), float(np.log1p(lines)), len(text) / lines,
            size / max(1, len(text))]


@dataclass
class View:
    """Logistic regression over quantile bins of a few features."""

    columns: slice
    edges: np.ndarray | None = None
    weights: np.ndarray | None = None

    def _cells(self, rows: np.ndarray) -> np.ndarray:
        own = rows[:, self.columns]
        return np.stack([np.searchsorted(e, own[:, i], "right") + i * (BINS + 1)
                         for i, e in enumerate(self.edges)], axis=1)

    def fit(self, rows: np.ndarray, labels: np.ndarray, steps: int = 300) -> View:
        own = rows[:, self.columns]
        self.edges = np.quantile(own, np.linspace(0, 1, BINS + 1)[1:], axis=0).T
        cells = self._cells(rows)
        width = len(self.edges) * (BINS + 1)
        self.weights, bias, sums = np.zeros(width + 1), 0.0, np.full(width + 1, 1e-6)
        share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
        for _ in range(steps):
            z = self.weights[cells].sum(axis=1) + self.weights[-1]
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) * share
            g = np.bincount(cells.ravel(), np.repeat(error, cells.shape[1]), width + 1)
            g[-1] = error.sum()
            g += 1e-4 * self.weights
            sums += g * g
            self.weights -= 0.3 * g / np.sqrt(sums)
        return self

    def logit(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(self.weights[self._cells(rows)].sum(axis=1) + self.weights[-1], -30, 30)


@dataclass
class QualityModel:
    """Both views and the weights that combine their scores."""

    content: View
    metadata: View
    combine: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        if self.content.weights is None:
            return np.full(len(rows), 1 / (1 + np.exp(-self.combine[2])))
        z = (self.combine[0] * self.content.logit(rows)
             + self.combine[1] * self.metadata.logit(rows) + self.combine[2])
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


#: Gives each view rows and labels that the other one is sure of.
Lender = Callable[[list[View], float], list[tuple[np.ndarray, np.ndarray]]]


def co_train(rows: np.ndarray, labels: np.ndarray, lend: Lender, rounds: int = 4) -> QualityModel:
    """Train both views; ``labels`` are 0 or 1.

    Every round each view learns from the labelled rows and from those that the other view was
    surest of in the round before.  A fifth of the labelled rows is kept back to weigh the views."""
    n = len(CONTENT)
    views = [View(slice(0, n)), View(slice(n, None))]
    if not len(labels) or labels.min() == labels.max():
        share = float(labels.mean()) * 0.98 + 0.01 if len(labels) else 0.5
        return QualityModel(*views, np.array([0, 0, np.log(share / (1 - share))]))
    held = np.arange(len(labels)) % 5 == 0
    if len(set(labels[held])) < 2 or len(set(labels[~held])) < 2:
        held[:] = False
    x, y = rows[~held], labels[~held]
    for view in views:
        view.fit(x, y)
    for _ in range(rounds):
        lent = lend(views, float(y.mean()))
        for view, (more, guess) in zip(views, lent):
            view.fit(np.concatenate([x, more]), np.concatenate([y, guess]))
    check = held if held.any() else ~held
    x = np.stack([v.logit(rows[check]) for v in views] + [np.ones(check.sum())], axis=1)
    combine, sums = np.array([0.5, 0.1, 0.0]), np.full(3, 1e-6)
    for _ in range(2000):
        g = ((1 / (1 + np.exp(-np.clip(x @ combine, -30, 30))) - labels[check])[:, None] * x
             ).mean(axis=0) + 1e-4 * combine
        sums += g * g
        combine -= 0.1 * g / np.sqrt(sums)
    return QualityModel(*views, combine)


def lender(unlabelled: DataFrame, share: float, most: int) -> Lender:
    """Both views judge all ``unlabelled`` documents; each passes on the ``share`` it is surest of, in
    proportion to the classes, of which at most ``most`` of a class are trained on."""

    def lend(views: list[View], good: float) -> list[tuple[np.ndarray, np.ndarray]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *[pa.array(v.logit(rows)) for v in views]],
                    ["_features", "view0", "view1"])

        judged = unlabelled.select("_features").mapInArrow(
            run, "_features array<double>, view0 double, view1 double")
        ends = F.array(F.lit(share * (1 - good)), F.lit(1 - share * good))
        cuts = judged.agg(*[F.percentile_approx(f"view{i}", ends, 10_000) for i in (0, 1)]).first()
        found = []
        for giver in (1, 0):
            if cuts[giver] is None:  # there are no unlabelled documents
                found.append((np.empty((0, len(CONTENT) + len(METADATA))), np.empty(0, int)))
                continue
            low, high = cuts[giver]
            sure = [judged.filter(F.col(f"view{giver}") <= low), judged.filter(F.col(f"view{giver}") >= high)]
            both = [df.select("_features").orderBy(F.xxhash64("_features")).limit(most).toArrow()["_features"]
                    .to_pylist() for df in sure]
            found.append((np.array(both[0] + both[1], float),
                          np.repeat([0, 1], [len(both[0]), len(both[1])])))
        return found

    return lend


def _described(docs: DataFrame, columns: list[str], text: str, host: str, language: str
               ) -> DataFrame:
    schema = T.StructType([docs.schema[c] for c in columns]
                          + [T.StructField("_features", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [batch.column(len(columns) + i) for i in range(3)]
            found = [describe(t.as_py(), h.as_py(), x.as_py()) for t, h, x in zip(*values)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(columns)], pa.array(found, pa.list_(pa.float64()))],
                [*columns, "_features"])

    return docs.select(*columns, F.col(text).cast("string").alias("_t"),
                       F.col(host).cast("string").alias("_h"),
                       F.col(language).cast("string").alias("_l")).mapInArrow(run, schema)


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                  max_labelled: int = 10_000, max_lent: int = 2_500, lent_share: float = 0.05,
                  text: str = "text", key: str = "doc_id", host: str = "source",
                  language: str = "lang") -> QualityModel:
    """Co-train on at most ``max_labelled`` labelled documents and on all others.

    In every round both views judge all unlabelled documents, and each lends the other the
    ``lent_share`` it is surest of; at most ``max_lent`` of a class, chosen by a hash, are trained on.
    NULL and other labels than 0 and 1 count as unlabelled.  Without labels of both classes every
    document gets the share of good labels."""
    flags = labels.select(key, F.col(label).cast("int").alias("_y")).filter(
        F.col("_y").isin(0, 1) & F.col(key).isNotNull()).dropDuplicates([key])
    described = materialize(_described(docs, [key], text, host, language))
    some = flags.orderBy(F.xxhash64(key), key).limit(max_labelled)
    table = described.join(F.broadcast(some), key).orderBy(F.xxhash64(key), key).toArrow()
    y = np.array(table["_y"].to_pylist(), int)
    rows = np.array(table["_features"].to_pylist(), float).reshape(len(y), -1)
    others = materialize(described.join(flags, key, "left_anti").select("_features"))
    return co_train(rows, y, lender(others, lent_share, max_lent))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text",
                  host: str = "source", language: str = "lang") -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better) to every document.

    NULL and empty texts are scored by the same features (all zero).  Other columns are kept;
    one named ``quality_score`` is replaced."""
    rest = [c for c in docs.columns if c != "quality_score"]
    schema = T.StructType([docs.schema[c] for c in rest]
                          + [T.StructField("quality_score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    places = [rest.index(c) for c in (text, host, language)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [describe(*(x.as_py() for x in values))
                    for values in zip(*(batch.column(i) for i in places))]
            scores = shared.value.score(np.array(rows, float).reshape(len(rows), -1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*rest, "quality_score"])

    return docs.select(*rest).mapInArrow(run, schema)
