"""Drawing documents that resemble a target: importance weights from hashed runs of words.

Every run of one to three words falls into a bucket.  A bucket's gain compares how common it is in
the target with how common it is in the documents, and a document's weight is the sum of its gains.
Random noise of the right shape, added to the weights, turns the highest sums into a sample drawn
in proportion to the importance of each document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from dukkan.operators.common import in_ranges, materialize

#: Buckets of the hashed runs, and words in the longest run.
BUCKETS, LONGEST = 10_000, 3
#: Words whose runs are interned together; longer texts are taken in pieces.
WORDS = 20_000
#: Texts whose runs are in memory at a time.
ROWS = 500

#: A-Z in lower case; ASCII characters other than letters and digits become spaces.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


#: Constants of xxhash64.
PRIME1, PRIME2, PRIME3, PRIME4, PRIME5 = map(np.uint64, (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579,
    2870177450012600261))
#: Checksums of single bytes, from which CRC-32 goes on byte by byte.
BYTE_CRC = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
#: Runs of at least so many bytes are hashed one by one.
LONG = 32


def _turned(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits)


class Runs:
    """Pieces of one string of bytes, given by their starts and sizes, measured all at once."""

    def __init__(self, data: bytes, starts: np.ndarray, sizes: np.ndarray):
        self.data, self.starts, self.sizes = data, starts, sizes
        padded = data + bytes(8)
        self.bytes = np.frombuffer(padded, np.uint8)
        self.eights = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))

    def __getitem__(self, at: int) -> bytes:
        return self.data[self.starts[at]:self.starts[at] + self.sizes[at]]

    def xxhash64(self) -> np.ndarray:
        out = PRIME5 + self.sizes.astype(np.uint64)
        for done in range(0, LONG, 8):
            own = np.flatnonzero(self.sizes >= done + 8)
            lane = _turned(self.eights[self.starts[own] + done] * PRIME2, 31) * PRIME1
            out[own] = _turned(out[own] ^ lane, 27) * PRIME1 + PRIME4
        done = self.sizes // 8 * 8
        own = np.flatnonzero(self.sizes - done >= 4)
        lane = (self.eights[self.starts[own] + done[own]] & np.uint64(2 ** 32 - 1)) * PRIME1
        out[own] = _turned(out[own] ^ lane, 23) * PRIME2 + PRIME3
        done = self.sizes // 4 * 4
        for _ in range(3):
            own = np.flatnonzero(done < self.sizes)
            lane = self.bytes[self.starts[own] + done[own]] * PRIME5
            out[own] = _turned(out[own] ^ lane, 11) * PRIME1
            done[own] += 1
        out = (out ^ out >> np.uint64(33)) * PRIME2
        out = (out ^ out >> np.uint64(29)) * PRIME3
        out ^= out >> np.uint64(32)
        for i in np.flatnonzero(self.sizes >= LONG):
            out[i] = xxhash.xxh64_intdigest(self[i])
        return out

    def crc32(self, which: np.ndarray) -> np.ndarray:
        """Checksums of some of the runs, a byte of each at a time, the longest first."""
        order = np.argsort(-self.sizes[which], kind="stable")
        starts, sizes = self.starts[which][order], self.sizes[which][order]
        out = np.full(len(which), 2 ** 32 - 1, np.uint32)
        for done in range(LONG):
            left = np.searchsorted(-sizes, -done)
            now = out[:left]
            out[:left] = BYTE_CRC[now & 255 ^ self.bytes[starts[:left] + done]] ^ now >> 8
        out ^= np.uint32(2 ** 32 - 1)
        for i in range(np.searchsorted(-sizes, -LONG, "right")):
            out[i] = zlib.crc32(self[which[order[i]]])
        back = np.empty_like(out)
        back[order] = out
        return back

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the bytes of runs ``a`` are those of runs ``b``."""
        same = self.sizes[a] == self.sizes[b]
        for done in range(0, LONG, 8):
            own = np.flatnonzero(same & (self.sizes[a] > done))
            spare = np.maximum(done + 8 - self.sizes[a[own]], 0).astype(np.uint64)
            differ = (self.eights[self.starts[a[own]] + done]
                      ^ self.eights[self.starts[b[own]] + done]) << spare * np.uint64(8)
            same[own] = differ == 0
        for i in np.flatnonzero(same & (self.sizes[a] > LONG)):
            same[i] = self[a[i]] == self[b[i]]
        return same


class RunTable:
    """Open-addressed table of runs: ``slots`` says where each run went, and ``bucket`` and ``count``
    belong to the slots.

    Slots are found by xxhash64 and the bytes are compared, so runs that share a hash keep apart."""

    def __init__(self, runs: Runs):
        keys = runs.xxhash64()
        size = 1 << max(4, (2 * len(keys)).bit_length())
        holder = np.full(size, -1, np.int32)  # one of the runs in each slot
        at = (keys & np.uint64(size - 1)).astype(np.int32)
        waiting = np.arange(len(keys), dtype=np.int32)
        while len(waiting):
            here = at[waiting]
            free = holder[here] < 0
            holder[here[free]] = waiting[free]
            first = holder[here]
            same = first == waiting
            again = np.flatnonzero(~same & (keys[first] == keys[waiting]))
            same[again] = runs.equal(waiting[again], first[again])
            waiting = waiting[~same]
            at[waiting] = (at[waiting] + 1) & (size - 1)
        self.slots = at
        self.count = np.bincount(at, minlength=size)
        self.bucket = np.zeros(size, np.int64)
        filled = np.flatnonzero(holder >= 0)
        self.bucket[filled] = runs.crc32(holder[filled]) % BUCKETS


def _pieces(texts: list[str | None]) -> Iterator[tuple[int, list[bytes], int]]:
    """Number of the text, words, and how many of them start runs; the others only end some."""
    for number, text in enumerate(texts):
        words = (text or "").encode().translate(LETTERS).split()
        for at in range(0, len(words), WORDS):
            yield number, words[at:at + WORDS + LONGEST - 1], min(WORDS, len(words) - at)


def _runs(pieces: list[tuple[int, list[bytes], int]]) -> tuple[Runs, np.ndarray]:
    """All runs of the pieces' words and the number of the text that each is from."""
    words = [w for _, piece, _ in pieces for w in piece]
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    sizes = np.array([len(piece) for _, piece, _ in pieces])
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    left = np.repeat(sizes, sizes) - place
    own = place < np.repeat([first for _, _, first in pieces], sizes)
    number = np.repeat([number for number, _, _ in pieces], sizes)
    firsts = [np.flatnonzero(own & (left >= length)) for length in range(1, LONGEST + 1)]
    first = np.concatenate(firsts)
    last = np.concatenate([f + i for i, f in enumerate(firsts)])
    return Runs(b" ".join(words), starts[first], ends[last] - starts[first]), number[first]


def _tables(texts: list[str | None]) -> Iterator[tuple[np.ndarray, RunTable]]:
    """Tables of the runs in all texts, a bounded number of words at a time, with their texts."""
    waiting, words = [], 0
    for piece in _pieces(texts):
        waiting.append(piece)
        words += len(piece[1])
        if words >= WORDS:
            runs, owners = _runs(waiting)
            yield owners, RunTable(runs)
            waiting, words = [], 0
    if waiting:
        runs, owners = _runs(waiting)
        yield owners, RunTable(runs)


def interned(rows: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The runs of all texts, stored so that they are taken apart only once.

    Every row of ``rows`` gives its ``key``, ``n_words``, ``n_features`` and ``buckets``, the bucket of
    every run as two bytes.  Every task adds one row that has only ``counts``: how many of its runs
    fell into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                features, found = np.zeros(len(part), np.int64), [[] for _ in range(len(part))]
                for owners, table in _tables(part.column(1).to_pylist()):
                    np.add.at(total, table.bucket, table.count)
                    buckets = table.bucket[table.slots].astype("<u2")
                    order = np.argsort(owners, kind="stable")
                    cuts = np.flatnonzero(np.diff(owners[order])) + 1
                    for own in np.split(order, cuts):
                        if len(own):
                            found[owners[own[0]]].append(buckets[own].tobytes())
                    features += np.bincount(owners, minlength=len(part))
                # n words start n runs of one word, n - 1 of two and n - 2 of three.
                words = np.where(features > 1, features // 3 + 1, features)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(words), pa.array(features),
                     pa.array(map(b"".join, found), pa.binary()),
                     pa.nulls(len(part), pa.list_(pa.int64()))], names)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, id_type), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
             pa.nulls(1, pa.binary()), pa.array([total])], names)

    names = [key, "n_words", "n_features", "buckets", "counts"]
    id_type = to_arrow_type(rows.schema[key].dataType)
    kind = rows.schema[key].dataType.simpleString()
    return materialize(rows.select(key, F.col(text).cast("string")).mapInArrow(
        run, f"`{key}` {kind}, n_words long, n_features long, buckets binary, counts array<long>"))


def bucket_counts(runs: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    found = (runs.filter("counts is not null").select(F.posexplode("counts")).groupBy("pos")
             .agg(F.sum("col").alias("n")).orderBy("pos").toArrow())
    return found["n"].to_numpy() if len(found) else np.zeros(BUCKETS, np.int64)


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more common each bucket is in the target; one more
    run in every bucket keeps unseen ones finite."""
    size = len(source)
    share = (target + 1.0) * (source.sum() + size) / ((source + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def weigh(runs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Every document of ``runs`` with its ``weight``: the gains of all its runs, repeats included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = [int(gains[np.frombuffer(b, "<u2")].sum()) for b in batch["buckets"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(weight, pa.int64())], [*batch.schema.names[:3], "weight"])

    docs = runs.filter("counts is null").drop("counts")
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields[:3],
                                              T.StructField("weight", T.LongType())]))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
             seed: int = 42, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, without replacement and
    by how much their words resemble those of ``target``.

    Returns ``key``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of
    ``docs``; rows that are not drawn have no rank.  The noise depends on ``seed`` and the key alone, so
    a run can be repeated.  Rows that share a key share their noise; a NULL key counts as an empty
    one.  An empty target makes common words a disadvantage; an empty table gives an empty one."""
    runs = interned(docs, text, key)
    wanted = interned(target.select(F.lit(None).cast("long").alias(key), text), text, key)
    gains = bucket_gains(bucket_counts(runs), bucket_counts(wanted))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
              + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance))).cast("long")
    scored = (weigh(runs, gains).withColumn("score", F.col("weight") + noise)
              .withColumn("_long", F.col("n_words") >= min_words))
    order = [F.desc("_long"), F.desc("score"), F.asc(key)]
    ranges = in_ranges(scored, order)
    # Ranks go on from range to range; there are only as many ranges as partitions.
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_n"), F.count_if("_long").alias("_m"))
    whole = Window.partitionBy(F.lit(0))
    sizes = sizes.select(
        "_range", F.floor(F.sum("_m").over(whole) * percent / 100).alias("_drawn"),
        F.coalesce(F.sum("_n").over(whole.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranges.join(F.broadcast(sizes), "_range").withColumn("rank", place.cast("long"))
            .withColumn("rank", F.when(F.col("rank") <= F.col("_drawn"), F.col("rank")))
            .select(key, "n_words", "n_features", "weight", "score", "rank"))
