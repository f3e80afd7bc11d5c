"""Drawn documents against weights and ranks computed one document at a time."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import xxhash

from dukkan.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def buckets(text):
    """Number of words, and the bucket of every run."""
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000
                        for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, min_words):
    own = {i: buckets(text) for i, text in docs}
    source = collections.Counter(b for _, found in own.values() for b in found)
    wanted = collections.Counter(b for text in target for b in buckets(text)[1])
    out = {}
    for i, (_, found) in own.items():
        weight = sum(math.floor(1000 * math.log(
            (wanted[b] + 1) * (source.total() + 10_000) / ((source[b] + 1) * (wanted.total() + 10_000))))
            for b in found)
        chance = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        out[i] = len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance)))
    drawn = sorted((i for i in own if own[i][0] >= min_words), key=lambda i: (-out[i][2], i))
    rank = {i: n + 1 for n, i in enumerate(drawn[:percent * len(drawn) // 100])}
    return {i: (*out[i], rank.get(i)) for i in out}


def drawn(spark, docs, target, **given):
    table = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, rank int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    return resampling.resample(table.repartition(3), wanted, **given)


def test_ranks_match_single_documents(spark, monkeypatch):
    monkeypatch.setattr(resampling, "WORDS", 50)  # longer texts are taken in pieces
    rng = random.Random(4)
    words = ["Alpha", "beta", "gamma7", "d", "épée", "漢字", "x" * 31, "y" * 32, "z" * 70, "the", "of"]
    texts = [None, "", " -- ", "one", "one two", "ONE two-three", "of " * 400] + [
        rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randint(3, 120))) for _ in range(80)]
    docs = list(enumerate([*texts, *texts[-20:]]))
    target = ["the of the of alpha", "beta beta", None]
    found = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"])
             for r in drawn(spark, docs, target, percent=30, min_words=5).collect()}
    assert found == expected(docs, target, 30, 5)


def test_empty_tables_and_keys_that_are_missing_or_repeat(spark):
    assert drawn(spark, [], ["a b"]).count() == 0
    rows = [(None, "a b c"), (None, "a b c"), (3, "a"), (3, "a")]
    found = drawn(spark, rows, [], percent=100, min_words=1).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4]
    assert sorted(r.n_words for r in found) == [1, 1, 3, 3]


def test_runs_are_hashed_and_compared_like_their_bytes():
    rng = random.Random(2)
    data = bytes(rng.choices(b"ab ", k=3000))
    starts = np.array([rng.randrange(2900) for _ in range(2000)])
    runs = resampling.Runs(data, starts, np.array([rng.randint(1, 70) for _ in starts]))
    own = [runs[i] for i in range(2000)]
    assert runs.xxhash64().tolist() == [xxhash.xxh64_intdigest(r) for r in own]
    assert runs.crc32(np.arange(2000)).tolist() == [zlib.crc32(r) for r in own]
    other = np.random.default_rng(3).permutation(2000)
    assert runs.equal(np.arange(2000), other).tolist() == [r == own[j] for r, j in zip(own, other)]


def test_runs_that_share_a_hash_keep_apart(monkeypatch):
    monkeypatch.setattr(resampling.Runs, "xxhash64", lambda runs: np.zeros(len(runs.sizes), np.uint64))
    runs = resampling.Runs(b"one two one", np.array([0, 4, 8]), np.array([3, 3, 3]))
    table = resampling.RunTable(runs)
    assert table.slots[0] == table.slots[2] != table.slots[1]
    assert table.count[table.slots].tolist() == [2, 1, 2]
