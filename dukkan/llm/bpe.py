"""Byte-level byte-pair encoding and decoding in numpy.

A text is split by the vocabulary's pattern, and every distinct match is encoded once per
batch.  Matches of similar length form a padded matrix of token ids; in every pass each row
merges its leftmost pair of lowest rank, found by looking its pairs up in a hash table, and
closes the gap, until no row has a known pair.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How byte-level vocabularies of this family split a text before merging.  White space is
#: spelled out because Python counts four separator controls as white space and they don't.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Distinct matches whose ids one task remembers.
REMEMBERED = 300_000
_NONE = np.iinfo(np.int64).max


def read_ranks(content: bytes) -> list[bytes]:
    """Tokens by id, from the content of a rank file (base64 token and rank per line)."""
    pairs = [line.split() for line in content.splitlines() if line]
    tokens = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class Merger:
    """Encodes byte strings by the ranks of ``tokens``."""

    def __init__(self, tokens: list[bytes]):
        rank = {t: i for i, t in enumerate(tokens)}
        self.first = np.array([rank[bytes([b])] for b in range(256)], np.int64)
        found = {}
        for token, i in rank.items():
            for cut in range(1, len(token)):
                a, b = rank.get(token[:cut]), rank.get(token[cut:])
                if a is not None and b is not None:
                    found[a << 32 | b] = i
        # An open-addressing hash table of pairs: every probe is one vectorised lookup.
        self.bits = max(4, (4 * len(found)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, _NONE, np.int64)
        keys = np.fromiter(found, np.int64, len(found))
        ranks = np.fromiter(found.values(), np.int64, len(found))
        slot, self.probes = self._slot(keys), 0
        while len(keys):
            free = self.keys[slot] < 0
            _, one = np.unique(slot[free], return_index=True)
            take = np.flatnonzero(free)[one]
            self.keys[slot[take]], self.ranks[slot[take]] = keys[take], ranks[take]
            rest = np.ones(len(keys), bool)
            rest[take] = False
            keys, ranks = keys[rest], ranks[rest]
            slot = (slot[rest] + 1) & ((1 << self.bits) - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                >> np.uint64(64 - self.bits)).astype(np.int64)

    def _rank(self, pairs: np.ndarray) -> np.ndarray:
        """Rank of each pair, or the largest integer."""
        slot = self._slot(pairs)
        out = np.where(self.keys[slot] == pairs, self.ranks[slot], _NONE)
        for _ in range(self.probes - 1):
            open_ = np.flatnonzero((out == _NONE) & (self.keys[slot] >= 0) & (pairs >= 0))
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) & ((1 << self.bits) - 1)
            hit = open_[self.keys[slot[open_]] == pairs[open_]]
            out[hit] = self.ranks[slot[hit]]
        return out

    def encode(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of every piece."""
        out: list[np.ndarray] = [None] * len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(sizes, kind="stable")
        at = 0
        while at < len(order):
            # Lengths within a factor of 1.25, and at most about a million cells a matrix.
            widest = max(4, int(sizes[order[at]] * 5 // 4))
            end = at + int(np.searchsorted(sizes[order[at:]], widest, "right"))
            end = min(end, at + max(1, 1_000_000 // widest))
            rows = order[at:end]
            for row, ids in zip(rows, self._merge([pieces[r] for r in rows])):
                out[row] = ids
            at = end
        return out

    def _merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(lengths.max(initial=1))
        ids = np.full((len(pieces), width), -1, np.int64)
        inside = np.arange(width) < lengths[:, None]
        ids[inside] = self.first[np.frombuffer(b"".join(pieces), np.uint8)]
        done: list[np.ndarray] = [None] * len(pieces)
        alive = np.arange(len(pieces))
        ranks = self._pair_ranks(ids)
        while len(alive):
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(alive), np.int64)
            lowest = (ranks[np.arange(len(alive)), best] if ranks.shape[1]
                      else np.full(len(alive), _NONE))
            over = lowest == _NONE
            if over.any():
                for row, line in zip(alive[over], ids[over]):
                    done[row] = line[line >= 0]
                keep = ~over
                alive, ids, ranks = alive[keep], ids[keep], ranks[keep]
                best, lowest = best[keep], lowest[keep]
                if not len(alive):
                    break
            # Put the merged token at its place and move what follows one to the left.
            row = np.arange(len(alive))
            keep = np.ones(ids.shape, bool)
            keep[row, best + 1] = False
            ids[row, best] = lowest
            ids = ids[keep].reshape(len(alive), -1)
            keep = np.ones(ranks.shape, bool)
            keep[row, best] = False
            ranks = ranks[keep].reshape(len(alive), -1)
            for side in (-1, 0):  # only the pairs beside the merged token are new
                at = best + side
                new = np.flatnonzero((at >= 0) & (at < ranks.shape[1]))
                a, b = ids[new, at[new]], ids[new, at[new] + 1]
                ranks[new, at[new]] = self._rank(np.where(b < 0, -1, a << 32 | b))
        return done

    def _pair_ranks(self, ids: np.ndarray) -> np.ndarray:
        a, b = ids[:, :-1], ids[:, 1:]
        pairs = np.where(b < 0, -1, a << 32 | b)
        return self._rank(pairs.ravel()).reshape(pairs.shape)


def encode(docs: DataFrame, ranks: bytes, text: str = "text", into: str = "ids") -> DataFrame:
    """Add ``into``: the token ids of every whole text, without special tokens.

    ``ranks`` is the content of a rank file.  NULL and empty texts give an empty array.  All
    other columns are kept; one named like ``into`` is replaced.
    """
    rest = [c for c in docs.columns if c != into]
    schema = T.StructType([docs.schema[c] for c in rest]
                          + [T.StructField(into, T.ArrayType(T.IntegerType()))])
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    place = rest.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex
        merger = Merger(read_ranks(shared.value))
        matches = regex.compile(SPLIT_PATTERN).findall
        known: dict[str, bytes] = {}
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                split = [matches(t or "") for t in part.column(place).to_pylist()]
                seen = set().union(*split)
                if len(known) + len(seen) > REMEMBERED:
                    known.clear()
                new = [p for p in seen if p not in known]
                for piece, ids in zip(new, merger.encode([p.encode() for p in new])):
                    known[piece] = ids.astype(np.int32).tobytes()
                rows = [b"".join(map(known.__getitem__, pieces)) for pieces in split]
                offsets = np.zeros(len(rows) + 1, np.int32)
                offsets[1:] = np.cumsum([len(r) // 4 for r in rows])
                values = pa.array(np.frombuffer(b"".join(rows), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(offsets), values)],
                    [*rest, into])

    return docs.select(*rest).mapInArrow(run, schema)


def decode(docs: DataFrame, ranks: bytes, ids: str = "ids", into: str = "bytes") -> DataFrame:
    """Add ``into``: the bytes that the token ids stand for (empty for NULL or no ids).

    All other columns are kept; one named like ``into`` is replaced.  An id outside the
    vocabulary raises an error.
    """
    rest = [c for c in docs.columns if c != into]
    schema = T.StructType([docs.schema[c] for c in rest]
                          + [T.StructField(into, T.BinaryType())])
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    place = rest.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = read_ranks(shared.value)
        for batch in batches:
            column = batch.column(place)
            texts = [b"".join(map(tokens.__getitem__,
                                  (column[i].values.to_numpy() if column[i].is_valid else ())))
                     for i in range(len(column))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*rest, into])

    return docs.select(*rest).mapInArrow(run, schema)
