"""Removing passages that an earlier document already holds.

Every run of ``min_words`` words is filed under its anchor, the smallest hash among the
five-word runs inside it.  Equal runs have equal anchors, and neighbouring runs mostly share
one, so a text is filed as a few short regions.  Regions whose anchor occurs in one document
only are unique.  A region that an earlier document repeats as a whole is removed at once.

The others are compared in shards of the reference text, one for each anchor.  A shard keeps a
suffix automaton of its regions; they stream through it in document order, and their matching
statistics (the longest text ending at each word that an earlier document also holds) give the
spans to remove.  Every region visits only the shard that can match it, so the work grows with
the text and not with the number of shards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dukkan.llm.words import WordHashes, windows
from dukkan.operators.common import materialize

ANCHOR_WORDS = 5
#: Anchors with more different regions file every run of words on its own.
REGIONS_PER_SHARD = 2_000
_SPACE = re.compile(rb"([ \t-\r]+)")


class SuffixAutomaton:
    """All runs of words seen so far, each with the first document that holds it."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [None]
        self.last = 0

    def start(self) -> None:
        """Begin another text."""
        self.last = 0

    def add(self, word: bytes, document: object) -> None:
        known = self.next[self.last].get(word)
        if known is not None and self.length[known] == self.length[self.last] + 1:
            self.last = known
            return
        if known is not None:
            self.last = self._split(self.last, word, known)
            return
        new, at = self._state({}, self.length[self.last] + 1, document), self.last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            self.link[new] = 0
        else:
            old = self.next[at][word]
            self.link[new] = (old if self.length[old] == self.length[at] + 1
                              else self._split(at, word, old))
        self.last = new

    def _state(self, edges: dict[bytes, int], length: int, document: object) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(0)
        self.first.append(document)
        return len(self.next) - 1

    def _split(self, at: int, word: bytes, old: int) -> int:
        copy = self._state(dict(self.next[old]), self.length[at] + 1, self.first[old])
        self.link[copy], self.link[old] = self.link[old], copy
        while at >= 0 and self.next[at].get(word) == old:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def matches(self, words: list[bytes], size: int, document: object) -> list[int]:
        """Places where ``size`` words start that another, earlier document holds."""
        at = length = 0
        found = []
        for i, word in enumerate(words):
            while at and word not in self.next[at]:
                at = self.link[at]
                length = self.length[at]
            if word in self.next[at]:
                at, length = self.next[at][word], length + 1
            if length >= size:
                while self.length[self.link[at]] >= size:  # the state of exactly those words
                    at = self.link[at]
                    length = self.length[at]
                if self.first[at] != document:
                    found.append(i - size + 1)
        return found


def _regions(hashes: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Regions of many texts at once: text, anchor, content, first word, number of runs.

    ``hashes`` holds the words of all texts, ``texts`` the text of each word."""
    n = max(0, len(hashes) - size + 1)
    low = anchors = windows(hashes, ANCHOR_WORDS)[:n + size - ANCHOR_WORDS]
    low = low[:n].copy()
    for i in range(1, size - ANCHOR_WORDS + 1):
        np.minimum(low, anchors[i:i + n], out=low)
    at = np.flatnonzero(texts[:n] == texts[len(texts) - n:])
    if not len(at):
        return (np.empty(0, np.int64),) * 5
    low, text = low[at], texts[at]
    starts = np.concatenate([[0], 1 + np.flatnonzero((low[1:] != low[:-1])
                                                     | (text[1:] != text[:-1]))])
    # Regions with the same runs have the same content, whatever order they come in.
    content = np.add.reduceat(windows(hashes, size)[at], starts)
    return text[starts], low[starts], content, at[starts], np.diff(np.append(starts, len(at)))


def remove_repeats(docs: DataFrame, min_words: int = 13, text: str = "text",
                   key: str = "doc_id") -> DataFrame:
    """Cut every run of ``min_words`` or more words that also starts in a document with a
    smaller key out of ``text``, and add ``n_words`` (before) and ``n_removed``.

    Runs are judged on the given texts, not on what is left of them.  Words are compared as
    they are; white space before a kept word is kept, and a text that loses nothing stays as it
    is.  NULL texts stay NULL and have no words.  Rows with a NULL key are left alone and are no
    reference for others.  Rows that share a key count as one document and lose the same
    places.  Other columns are kept; ones named like the new columns are replaced.
    ``min_words`` must be at least 5.
    """
    kind = docs.schema[key].dataType
    texts = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for at in range(0, len(batch), 250):
                part = batch.slice(at, 250)
                split = [t.encode().split() for t in part.column(1).to_pylist()]
                counts = np.fromiter(map(len, split), np.int64, len(split))
                row, anchor, content, place, runs = _regions(
                    known.of(list(chain.from_iterable(split))),
                    np.repeat(np.arange(len(split)), counts), min_words)
                place = place - (np.cumsum(counts) - counts)[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                     part.column(0).take(pa.array(row)), pa.array(place), pa.array(runs)],
                    ["anchor", "content", "id", "place", "runs"])

    schema = T.StructType([T.StructField("anchor", T.LongType()),
                           T.StructField("content", T.LongType()), T.StructField("id", kind),
                           T.StructField("place", T.LongType()),
                           T.StructField("runs", T.LongType())])
    filed = texts.filter("id is not null and text is not null").mapInArrow(file, schema)
    one, all_ = Window.partitionBy("anchor", "content"), Window.partitionBy("anchor")
    shared = materialize(
        filed.repartition("anchor")  # serves both windows
        .withColumn("first", F.min("id").over(one))
        .withColumn("_low", F.min("id").over(all_)).withColumn("_high", F.max("id").over(all_))
        .withColumn("_some", F.min("content").over(all_))
        .withColumn("_other", F.max("content").over(all_))
        .withColumn("rows", F.count("*").over(all_)).filter("_low != _high")
        .select("anchor", "id", "place", "runs", "rows", (F.col("id") > F.col("first")).alias("again"),
                (F.col("_some") != F.col("_other")).alias("mixed")))

    # Regions that no earlier document repeats as a whole may still overlap with one.
    unclear = (shared.filter("mixed and not again").groupBy("id")
               .agg(F.collect_list(F.struct("anchor", "place", "runs", "rows")).alias("regions")))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            rows = []
            for number, (text_, regions) in enumerate(zip(batch.column(1), batch.column(2))):
                words = text_.as_py().encode().split()
                for r in regions.as_py():
                    start, runs = r["place"], r["runs"]
                    if r["rows"] <= REGIONS_PER_SHARD:
                        rows.append((number, r["anchor"], start,
                                     b" ".join(words[start:start + runs + min_words - 1])))
                        continue
                    for i in range(start, start + runs):
                        run = words[i:i + min_words]
                        shard = int(windows(known.of(run), min_words).view(np.int64)[0])
                        rows.append((number, shard, i, b" ".join(run)))
            for at in range(0, len(rows), 20_000):
                number, anchor, place, words = zip(*rows[at:at + 20_000])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor, pa.int64()), batch.column(0).take(pa.array(number)),
                     pa.array(place, pa.int64()), pa.array(words, pa.binary())],
                    ["shard", "id", "place", "words"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, automaton = None, SuffixAutomaton()
        for batch in batches:
            rows, places = [], []
            columns = (batch.column(i).to_pylist() for i in range(4))
            for number, (own, id_, place, words) in enumerate(zip(*columns)):
                if own != shard:
                    shard, automaton = own, SuffixAutomaton()
                words = words.split(b" ")
                found = automaton.matches(words, min_words, id_)
                rows += [number] * len(found)
                places += [place + i for i in found]
                automaton.start()
                for word in words:
                    automaton.add(word, id_)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(pa.array(rows, pa.int64())), pa.array(places, pa.int64()),
                 pa.array([1] * len(rows), pa.int64())], ["id", "place", "runs"])

    cut = T.StructType([T.StructField("shard", T.LongType()), T.StructField("id", kind),
                        T.StructField("place", T.LongType()),
                        T.StructField("words", T.BinaryType())])
    matched = (texts.join(unclear, "id").select("id", "text", "regions").mapInArrow(cut_out, cut)
               .repartition("shard").sortWithinPartitions("shard", "id", "place")
               .mapInArrow(match, T.StructType([schema["id"], schema["place"], schema["runs"]])))
    spans = (shared.filter("again").select("id", "place", "runs").union(matched)
             .groupBy(F.col("id").alias("_id"))
             .agg(F.collect_list("place").alias("_places"), F.collect_list("runs").alias("_runs")))

    rest = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    out = T.StructType([T.StructField(c, T.StringType()) if c == text else docs.schema[c]
                        for c in rest]
                       + [T.StructField("n_words", T.LongType()),
                          T.StructField("n_removed", T.LongType())])
    at_text = rest.index(text)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            for value, places, runs in zip(*(batch.column(i) for i in
                                             (at_text, len(rest), len(rest) + 1))):
                raw = (value.as_py() or "").encode()
                words = raw.split()
                gone = np.zeros(len(words) + 1, np.int64)
                if places.is_valid:
                    start = np.minimum(places.values.to_numpy(), len(words))
                    end = np.minimum(start + runs.values.to_numpy() + min_words - 1, len(words))
                    np.add.at(gone, start, 1)
                    np.add.at(gone, end, -1)
                gone = np.cumsum(gone)[:-1] > 0
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(_without(raw, gone) if removed[-1] else value.as_py())
            columns = list(batch.columns[:len(rest)])
            columns[at_text] = pa.array(kept, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                [*rest, "n_words", "n_removed"])

    return (docs.select(*rest).withColumn(text, F.col(text).cast("string"))
            .join(spans, F.col(key) == F.col("_id"), "left").drop("_id")
            .mapInArrow(remove, out))


def _without(raw: bytes, gone: np.ndarray) -> str:
    """The text without the words marked in ``gone`` and the white space before them."""
    parts = _SPACE.split(raw)  # text, space, text, ...
    if not parts[0]:
        parts = parts[1:]  # now space before every word
    else:
        parts = [b"", *parts]
    kept = b"".join(space + word for space, word, out in zip(parts[::2], parts[1::2], gone)
                    if not out)
    return kept.decode().strip(" \t\n\r\x0b\x0c")
