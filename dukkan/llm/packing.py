"""Packing tokenized documents into training sequences by vector best fit.

Texts become token ids, documents longer than a sequence are cut into full pieces, and
pieces are placed into sequences.  A sequence has up to three capacities: tokens, documents
and attention cost (the sum of squared piece lengths).  Pieces are placed longest first;
each goes to the open sequence that takes it under every capacity and scores best.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: Distinct words whose ids one task remembers.
REMEMBERED_WORDS = 500_000
#: Pieces that are packed together in one task.
PIECES_PER_GROUP = 20_000


#: Words made only of characters that normalizing leaves alone but for their case.
_LATIN = regex.compile("[!-~\u00c0-\u017e]+")


def _merger(tokenizer: dict) -> tiktoken.Encoding:
    """The tokenizer's merges with a line feed in place of its end-of-word mark.

    White space is never part of a word, so the line feed is free.  A merge's number is its
    result's id, as in the vocabulary."""
    mark = tokenizer["model"]["end_of_word_suffix"]
    # Byte-level vocabularies write a byte as its own character if that is visible, and the
    # others, in order, as the characters from 256 on.
    shown = [b for b in range(33, 256) if chr(b).isprintable()]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
    added = {token["content"] for token in tokenizer["added_tokens"]}
    ranks = {bytes(byte[c] for c in token.removesuffix(mark)) + b"\n" * token.endswith(mark): number
             for token, number in tokenizer["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks,
                             special_tokens={})


class _WordIds(dict):
    """Little-endian 32-bit ids of each word, as bytes.

    The vocabulary's splitting rule never joins text across white space, so a text's ids
    are their words' ids in order.  Latin words take a short way to the same ids: many are split
    and merged in one call.  The tokenizer itself encodes the others."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        content = json.loads(tokenizer_json)
        rule = content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.parts = regex.compile(f"{rule}| ")
        self.merger = _merger(content)
        self.space = self.merger.encode_ordinary(" \n")[0]

    def learn(self, words: set[bytes]) -> None:
        """Make sure that all ``words`` have their ids here."""
        if len(self) + len(words) > REMEMBERED_WORDS:
            self.clear()
        latin, others = [], []
        for word in words:
            if word not in self:
                plain = word.isascii() or _LATIN.fullmatch(word.decode())
                (latin if plain else others).append(word)
        if latin:
            parts = self.parts.findall(b" ".join([*latin, b""]).decode().lower())
            ids = self.merger.encode_to_numpy("\n".join([*parts, ""])).astype("<u4")
            start, data = 0, ids.tobytes()
            for word, end in zip(latin, (4 * np.flatnonzero(ids == self.space)).tolist()):
                self[word] = data[start:end]
                start = end + 4
        for at in range(0, len(others), 20_000):
            part = others[at:at + 20_000]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in part],
                                                     add_special_tokens=False)
            for word, encoding in zip(part, found):
                self[word] = np.array(encoding.ids, "<u4").tobytes()


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int = 1, max_tokens: int = 4096,
             text: str = "text", key: str = "doc_id") -> DataFrame:
    """Cut every document into pieces of at most ``max_tokens`` token ids.

    A document's ids are those of its whole text followed by ``end_id``; a NULL or empty text
    gives ``end_id`` alone.  Returns ``key``, ``piece`` (from 0), ``start`` (ids before the
    piece), ``length`` and ``ids`` (little-endian unsigned 32-bit ids as binary).
    ``tokenizer_json`` is the content of a tokenizer file: a lower-casing byte-level BPE with word
    ends, whose splitting rule drops white space.  Repeated keys are tokenized row by row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * max_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordIds(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                split = [(t or "").encode().split() for t in part.column(1).to_pylist()]
                known.learn(set().union(*split))
                rows, pieces = [], []
                for row, words in enumerate(split):
                    ids = b"".join(map(known.__getitem__, words)) + end
                    for n, start in enumerate(range(0, len(ids), step)):
                        rows.append((row, n, start // 4))
                        pieces.append(ids[start:start + step])
                row, n, start = (pa.array(x) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(row), n.cast(pa.int32()), start.cast(pa.int64()),
                     pa.array([len(p) // 4 for p in pieces], pa.int64()),
                     pa.array(pieces, pa.binary())],
                    ["key", "piece", "start", "length", "ids"])

    key_type = docs.schema[key].dataType
    schema = T.StructType([
        T.StructField("key", key_type), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType())])
    return (docs.select(F.col(key), F.col(text).cast("string"))
            .mapInArrow(cut, schema).withColumnRenamed("key", key))


def best_fit(lengths: np.ndarray, max_tokens: int, max_documents: int | None = None,
             max_attention: float | None = None, weights: tuple[float, ...] = (1, 1, 1),
             score: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    ``score="norm"`` picks the sequence whose weighted residual capacity (as shares of the
    whole capacities) is smallest after placing the piece; ``"dot"`` the one whose residual
    has the largest weighted dot product with the piece's needs.  A piece that exceeds a
    capacity on its own gets a sequence of its own.
    """
    n = len(lengths)
    needs = [lengths / max_tokens]
    if max_documents:
        needs.append(np.full(n, 1 / max_documents))
    if max_attention:
        needs.append(lengths.astype(float) ** 2 / max_attention)
    needs = np.stack(needs, axis=1)
    w = np.asarray(weights[:needs.shape[1]], float)
    left = np.empty((max(n, 1), needs.shape[1]))
    used = np.zeros(max(n, 1), np.int64)
    ids = np.empty(max(n, 1), np.int64)
    sequence, offset = np.empty(n, np.int64), np.empty(n, np.int64)
    open_count = made = 0
    smallest = needs.min(axis=0) if n else None
    slack = 1e-9
    for i in np.argsort(-lengths, kind="stable"):
        need, at = needs[i], -1
        if open_count:
            room = left[:open_count]
            fits = (room >= need - slack).all(axis=1)
            if fits.any():
                rest = ((room - need) ** 2) @ w if score == "norm" else -(room @ (w * need))
                at = int(np.where(fits, rest, np.inf).argmin())
        if at < 0:
            at, ids[open_count], used[open_count] = open_count, made, 0
            left[open_count] = 1
            open_count, made = open_count + 1, made + 1
        sequence[i], offset[i] = ids[at], used[at]
        used[at] += lengths[i]
        left[at] -= need
        if (left[at] < smallest - slack).any():  # nothing fits any more: close it
            open_count -= 1
            left[at], used[at], ids[at] = left[open_count], used[open_count], ids[open_count]
    return sequence, offset


def pack(pieces: DataFrame, groups: int, max_tokens: int = 4096,
         max_documents: int | None = None, max_attention: float | None = None,
         weights: tuple[float, ...] = (1, 1, 1), score: str = "norm",
         length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; other columns are kept.

    Pieces are dealt evenly to ``groups`` tasks (about ``PIECES_PER_GROUP`` each), and every
    group is packed on its own: with thousands of pieces, at most one sequence of a group
    ends up part empty.  ``sequence_id`` is unique across groups, and the pieces of a sequence
    lie in it without gaps.  An empty input gives an empty result; existing columns named
    ``sequence_id`` or ``offset`` are replaced.
    """
    rows = pieces.drop("sequence_id", "offset").withColumn(
        "_group", F.pmod(F.xxhash64(*[F.col(c) for c, kind in pieces.dtypes
                                      if kind in ("bigint", "int", "string")
                                      and c not in ("sequence_id", "offset")]),
                         F.lit(groups)).cast("int"))
    schema = T.StructType([f for f in rows.schema if f.name != "_group"]
                          + [T.StructField("sequence_id", T.LongType()),
                             T.StructField("offset", T.LongType())])

    def place(frame: pa.Table) -> pa.Table:
        number, offset = best_fit(frame[length].to_numpy(), max_tokens, max_documents,
                                  max_attention, weights, score)
        group = frame["_group"][0].as_py()
        return (frame.drop_columns(["_group"])
                .append_column("sequence_id", pa.array(number + (group << 40), pa.int64()))
                .append_column("offset", pa.array(offset, pa.int64())))

    return rows.groupBy("_group").applyInArrow(place, schema)


def group_count(docs: DataFrame) -> int:
    """Tasks to deal the pieces of ``docs`` to."""
    return max(1, round(docs.count() / PIECES_PER_GROUP))
