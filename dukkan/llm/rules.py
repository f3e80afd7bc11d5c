"""Quality rules for documents: counts within a text, and lines shared across documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import re
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dukkan.llm.near_copies import likely, near_copies
from dukkan.llm.words import WordHashes, windows
from dukkan.operators.common import materialize

_SYMBOLS = b"#*$%&|<>"
_SYMBOL_TABLE = np.zeros(256, bool)
_SYMBOL_TABLE[list(_SYMBOLS)] = True
_DIGITS = re.compile(r"\d+")

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated(hashes: np.ndarray, size: int = 3) -> int:
    """Words inside a run of ``size`` words that occurs at least twice in the text."""
    runs = windows(hashes, size)
    if len(runs) < 2:
        return 0
    order = np.argsort(runs)
    same = np.zeros(len(runs) + 1, bool)
    same[1:-1] = runs[order[1:]] == runs[order[:-1]]
    twice = order[same[1:] | same[:-1]]
    inside = np.zeros(len(hashes), bool)
    for i in range(size):
        inside[twice + i] = True
    return int(inside.sum())


def _plain(words: list[bytes]) -> bytes:
    """A line as it is compared with others: in lower case, its words joined by one space and
    every number replaced by 0."""
    return _DIGITS.sub("0", b" ".join(words).decode().lower()).encode()


def text_counts(text: str | None, known: WordHashes) -> tuple[tuple[int, ...], dict[int, int]]:
    """The counts of one text, and the words in all occurrences of each line, by its hash."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    dup, seen, lines = 0, set(), Counter()
    for line in text.split("\n"):
        parts = line.encode().split()
        if parts:
            dup += line in seen
            seen.add(line)
            lines[known[_plain(parts)]] += len(parts)
    symbols = int(_SYMBOL_TABLE[np.frombuffer(raw, np.uint8)].sum())
    chars = len(b"".join(words).decode())
    return (len(words), chars, symbols, dup, _repeated(known.of(words))), lines


def judge_documents(docs: DataFrame, text: str = "text", key: str = "doc_id",
                    host: str = "source", max_share: float = 0.05, min_documents: int = 20,
                    min_left: float = 0.2, min_words: int = 50,
                    max_repeated: int = 50) -> DataFrame:
    """Counts and verdict for every document.

    A document fails the base rules with fewer than ``min_words`` words or with more than
    ``max_repeated`` percent of them in repeated three-word runs.  Of the others, those are
    rejected that have less than ``min_left`` of their words left once the lines are removed
    that are common on their host: found in more than ``min_documents`` documents and more
    than ``max_share`` of the host's documents.  Near copies of one document count once, so they
    don't make its lines common.  A NULL host is a host of its own.

    Returns ``key``, the counts (``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``), ``n_common_words``, ``common_lines`` (hashes of the document's common lines,
    for ``remove_common_lines``; NULL without any), ``base_failed`` and ``kept``.  A NULL or empty
    text has no words and fails.  Keys should be unique; rows that share a key are judged on
    their common lines together.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                found = [text_counts(t, known) for t in part.column(2).to_pylist()]
                columns = [pa.array(c, pa.int64()) for c in zip(*[c for c, _ in found])]
                ends = np.cumsum([0, *[len(rows) for _, rows in found]])
                hashes = np.array([h for _, rows in found for h in rows], np.uint64)
                sizes = [n for _, rows in found for n in rows.values()]
                lines = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                        [pa.array(hashes.view(np.int64)), pa.array(sizes, pa.int64())],
                        ["line", "words"]))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns, lines],
                                                 ["key", "host", *_COUNTS, "lines"])

    line = T.StructType([T.StructField(c, T.LongType()) for c in ("line", "words")])
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType),
                           T.StructField("host", T.StringType()),
                           *[T.StructField(c, T.LongType()) for c in _COUNTS],
                           T.StructField("lines", T.ArrayType(line))])
    counted = materialize(docs.select(F.col(key), F.col(host).cast("string"),
                                      F.col(text).cast("string")).mapInArrow(count, schema)
                          .withColumn("host", F.coalesce("host", F.lit("\0"))))
    lines = counted.select("key", "host", F.explode("lines").alias("l")).select("key", "host", "l.*")
    sizes = counted.groupBy("host").agg(F.count("*").alias("documents"))

    def common(rows: DataFrame) -> DataFrame:
        """Lines with more than the allowed number of rows."""
        return (rows.groupBy("host", "line").agg(F.count("*").alias("n"))
                .filter(F.col("n") > min_documents).join(sizes, "host")
                .filter(F.col("n") > max_share * F.col("documents")).select("host", "line"))

    # Only documents that hold a line common among all of them need a search for copies.
    held = materialize(lines.join(common(lines), ["host", "line"]))
    holders = held.select(F.col("key").alias("id")).distinct()
    texts = materialize(likely(docs.select(F.col(key).alias("id"), F.col(text).alias("text")),
                               holders).join(holders, "id", "left_semi"))
    groups = near_copies(texts, key="id").select(F.col("id").alias("key"), "component_id").distinct()
    apart = held.join(groups, "key").select("host", "line", "component_id").distinct()
    lost = (held.join(common(apart), ["host", "line"]).groupBy("key")
            .agg(F.sum("words").alias("n_common_words"), F.collect_list("line").alias("common_lines")))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words")))
    return (counted.drop("lines", "host").join(lost, "key", "left")
            .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (
                F.col("n_words") - F.col("n_common_words") >= min_left * F.col("n_words")))
            .withColumnRenamed("key", key))


def remove_common_lines(docs: DataFrame, judged: DataFrame, text: str = "text",
                        key: str = "doc_id") -> DataFrame:
    """``docs`` with their texts less the ``common_lines`` that ``judge_documents`` found.

    Other lines stay as they are, and so do texts without common lines."""
    lost = (judged.filter(F.col("common_lines").isNotNull()).dropDuplicates([key])
            .select(F.col(key).alias("_key"), "common_lines"))
    names, place = docs.columns, docs.columns.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            texts = []
            for t, hashes in zip(batch.column(place).to_pylist(), batch.column(-1).to_pylist()):
                if hashes:
                    common = {h % 2 ** 64 for h in hashes}
                    t = "\n".join(line for line in t.split("\n")
                                  if known[_plain(line.encode().split())] not in common)
                texts.append(t)
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, names)

    return (docs.join(lost, F.col(key) == F.col("_key"), "left").drop("_key")
            .mapInArrow(cut, docs.schema))
