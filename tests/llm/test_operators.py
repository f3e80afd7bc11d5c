"""Every operator against a brute-force version, on small rows that the tests make up."""

from __future__ import annotations

import collections
import os
import random
import re
import tempfile

import numpy as np
import pytest
from dukkan.llm import (bpe, chat, near_copies, neighbours, packing, quality, repeats, rules,
                        sharding, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(count=120, seed=3):
    """Made-up texts: random words, copies with small edits, shared passages and odd cases."""
    rng = random.Random(seed)
    words = ["ab", "Cd", "ef.", "gh", "ij", "é", "kl", "mn,", "op", "qr", "st", "uv"]
    shared = " ".join(rng.choices(words, k=16))
    texts = [None, "", "  \n ", "one", "ab Cd", "ab ab ab ab ab ab ab ab " * 5, "x" * 5000,
             "tail  spaces \t\n", "line\nline\n\nline"]
    while len(texts) < count:
        text = rng.choices(words, k=rng.randint(1, 90))
        texts.append(" ".join(text))
        if rng.random() < 0.5:
            text[rng.randrange(len(text))] = "edited"
            texts.append(" ".join(text))
        if rng.random() < 0.3:
            texts.append("\n".join([" ".join(text[:7]), shared, texts[-1]]))
        if rng.random() < 0.2:
            texts.append(texts[-1])
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"h{i % 2}" if i % 5 else None, "en", i) for i, t in made_up_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, "
                                       "n_words int").repartition(3)


def words(text):
    return WORD.findall(text or "")


@pytest.mark.parametrize("region_members", [1_000_000, 200])
def test_near_copies_match_all_pairs(docs, region_members):
    sets = {}
    for i, text in made_up_texts():
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
        sets[i] = {tuple(w[j:j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_copies.near_copies(docs, 4, 85, region_members=region_members).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), group[i]) for i, s in sets.items()}


def test_near_copies_store_little_of_texts_that_resemble_no_other(spark, scratch, monkeypatch):
    # Made-up words.
    rng = random.Random(8)
    rows = [(i, " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(300))) for i in range(400)]
    monkeypatch.setattr("dukkan.operators.common.new_work_dir",
                        lambda spark, job: tempfile.mkdtemp(dir=scratch) + "/new")
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.filter("component_id = doc_id").count() == 400
    stored = sum(os.path.getsize(os.path.join(folder, name))
                 for folder, _, names in os.walk(scratch) for name in names if name.endswith(".parquet"))
    assert stored < 0.2 * sum(len(text) for _, text in rows)


def test_rows_without_given_keys(spark):
    rows = spark.createDataFrame([(i % 50 or None, str(i)) for i in range(100)], "k long, t string")
    left = near_copies.without(rows, spark.createDataFrame([(i,) for i in range(1, 40)], "x long"), "k")
    assert sorted(r.k or 0 for r in left.collect()) == sorted([0, 0, *range(40, 50), *range(40, 50)])
    assert near_copies.without(rows, rows.select("k").limit(0), "k").count() == 100


def test_repeats_match_every_window(docs):
    first = {}
    for i, text in made_up_texts():
        w = words(text)
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j:j + 13]), i)
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, text in made_up_texts():
        w = words(text)
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j:j + 13])] < i
                for k in range(j, j + 13)}
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
        assert words(found[i].text) == [x for k, x in enumerate(w) if k not in gone]
        if not gone:
            assert found[i].text == text


def test_crowded_anchors_are_filed_run_by_run(docs, monkeypatch):
    want = {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "REGIONS_PER_SHARD", 0)
    assert {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs).collect()} == want


def test_rules_match_plain_counts(docs):
    found = {r.doc_id: r for r in rules.judge_documents(docs).collect()}
    for i, text in made_up_texts():
        w, seen, dup = words(text), set(), 0
        for line in (text or "").split("\n"):
            if words(line):
                dup += line in seen
                seen.add(line)
        runs = collections.Counter(zip(w, w[1:], w[2:]))
        twice = {k for j in range(len(w) - 2) if runs[tuple(w[j:j + 3])] > 1
                 for k in (j, j + 1, j + 2)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), dup, len(twice))
        assert r.base_failed == (len(w) < 50 or 2 * len(twice) > len(w))


def test_common_lines_deplete_documents(spark):
    rng = random.Random(8)
    own = [" ".join("".join(rng.choices("abcdef", k=6)) for _ in range(60)) for _ in range(40)]
    common = " ".join("".join(rng.choices("uvwxyz", k=6)) for _ in range(400))
    rows = [(i, f"{t}\n{common}\n{t} end") for i, t in enumerate(own)] + [
        (100 + i, own[0]) for i in range(40)]  # copies don't make a line common
    found = rules.judge_documents(spark.createDataFrame(
        [(i, t, "h") for i, t in rows], "doc_id long, text string, source string"),
        min_left=0.5).collect()
    assert {r.doc_id for r in found if r.kept} == {100 + i for i in range(40)}


def test_lines_of_a_notice_are_common_and_those_of_near_copies_are_not(spark):
    rng = random.Random(9)

    def made_up(count):
        return ["".join(rng.choices("abcdefgh", k=7)) for _ in range(count)]

    notice = "\n".join(" ".join(made_up(20)) for _ in range(5))
    rows = [f"{notice}\n{' '.join(made_up(20))}" for _ in range(30)]
    lines = [made_up(20) for _ in range(8)]
    for i in range(30):  # each copy has another word of its own
        copy = [list(line) for line in lines]
        copy[i % 8][i % 20] = f"edited{'x' * i}"
        rows.append("\n".join(map(" ".join, copy)))
    once = made_up(2)  # one document repeats a line between many others
    rows.append("\n".join(f"{' '.join(made_up(1))}\n{' '.join(once)}" for _ in range(60)))
    found = rules.judge_documents(spark.createDataFrame(
        [(i, t, "h") for i, t in enumerate(rows)], "doc_id long, text string, source string"))
    assert {r.doc_id: r.n_common_words for r in found.collect()} == {
        i: 100 if i < 30 else 0 for i in range(61)}


def test_shards_are_even_and_gapless(docs):
    found = sharding.shard_by_bytes(docs, 5).collect()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in found:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(found) == len(made_up_texts())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in found)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_best_fit_respects_every_capacity():
    lengths = np.random.default_rng(1).integers(1, 100, 300)
    for score in ("norm", "dot"):
        number, offset = packing.best_fit(lengths, 100, 4, 6000, score=score)
        for s in set(number):
            own = lengths[number == s]
            assert own.sum() <= 100 and len(own) <= 4
            assert (own ** 2).sum() <= 6000 or len(own) == 1
            order = np.argsort(offset[number == s])
            assert list(offset[number == s][order]) == [0, *np.cumsum(own[order])[:-1]]


def test_tokens_match_the_tokenizer(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        found = packing.tokenize(docs, file.read(), max_tokens=50).collect()
    ids = collections.defaultdict(list)
    for r in sorted(found, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id])
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    for i, text in made_up_texts():
        assert ids[i] == [*plain.encode(text or "", add_special_tokens=False).ids, 1]


def test_words_of_all_latin_letters_have_the_ids_of_the_tokenizer():
    letters = [chr(c) for c in range(0x17F) if not chr(c).isspace()]
    words = [f"{a}{b}'s{a}" for a in letters for b in letters[::7]]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        known = packing._WordIds(file.read())
    known.learn({w.encode() for w in words})
    for word, found in zip(words, known.tokenizer.encode_batch(words, add_special_tokens=False)):
        assert np.frombuffer(known[word.encode()], "<u4").tolist() == found.ids, word


def test_byte_pairs_match_the_library_and_decode_back(spark):
    import base64
    import tiktoken
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        content = file.read()
    library = tiktoken.Encoding(
        "test", special_tokens={},
        pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
        mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split,
                                                                     content.splitlines())})
    texts = [*made_up_texts(), (900, "a\x1cb    c\x85\r\n  d 漢字 😀 it's 12345 !!??")]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    found = bpe.decode(bpe.encode(rows, content), content).collect()
    for r in found:
        assert list(r.ids) == library.encode_ordinary(r.text or "")
        assert bytes(r.bytes) == (r.text or "").encode()


def test_nearest_vectors_find_the_true_ones(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((400, 16))
    vectors[7] = vectors[6]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, table.filter("vec_id % 20 = 6 or vec_id > 999"))
    got = collections.defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    norms = np.linalg.norm(vectors, axis=1)
    hits = 0
    for q, near in got.items():
        scores = vectors @ vectors[q] / norms / norms[q]
        scores[q] = -2
        hits += len(set(near) & set(np.argsort(-scores)[:5].tolist()))
    assert set(got) == set(range(6, 400, 20)) and got[6][0] == 7
    assert hits >= 0.9 * 5 * len(got)


def test_toxicity_on_held_out_texts(spark):
    # Made-up words; a text is toxic when one starts with "grumb".
    rng = random.Random(2)
    def text(bad):
        w = ["".join(rng.choices("aeiou", k=5)) for _ in range(40)]
        return " ".join([*w, "grumb" + rng.choice(["le", "ler", "ling"])] if bad else w)
    rows = [(i, text(i % 4 == 0), "en", int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    net = toxicity.learn_toxicity(docs.drop("toxic"), docs.filter("doc_id < 600"))
    tests = docs.filter("doc_id >= 600").union(spark.createDataFrame(
        [(900, None, None, 0), (901, "", "xx", 0)], docs.schema))
    found = toxicity.score_toxicity(tests, net).collect()
    assert sum(r.toxic == bool(r.toxicity >= 0.5) for r in found) >= 195
    assert sum((r.toxicity >= 0.5) == (r.doc_id % 4 == 0 and r.doc_id < 900) for r in found) >= 195


def test_toxicity_is_learned_from_all_parts_of_the_labels(spark):
    # Made-up words; every toxic text has one of 40 of its own.
    rng = random.Random(4)
    bad = ["grumb" + "".join(rng.choices("bcdfg", k=5)) for _ in range(40)]
    rows = [(i, " ".join(["".join(rng.choices("aeiou", k=5)) for _ in range(20)]
                         + ([bad[i // 3 % 40]] if i % 3 == 0 else [])), i % 3 == 0) for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    net = toxicity.learn_toxicity(docs.drop("toxic"), docs.filter("doc_id < 2100"), part_rows=500)
    slots = toxicity.WordSlots()
    known = sum(bool(net.embeddings[slots.of(word)[0, 0]].any()) for word in bad)
    assert known == 40
    found = toxicity.score_toxicity(docs.filter("doc_id >= 2100").drop("toxic"), net).collect()
    assert sum((r.toxicity >= 0.5) == (r.doc_id % 3 == 0) for r in found) >= 285


def test_toxicity_shuffles_labelled_texts_once(spark, monkeypatch, capsys):
    # Made-up words, labels for every other text.
    docs = spark.createDataFrame([(i, f"some {'grumble' if i % 4 == 0 else 'words'} {i}") for i in range(400)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 400, 2)], "doc_id long, toxic int")
    fetch, moved = type(docs).toArrow, []

    def explained(df):
        capsys.readouterr()
        df.explain("formatted")
        inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
        moved.append(sum("_text#" in columns for columns in inputs))
        return fetch(df)

    monkeypatch.setattr(type(docs), "toArrow", explained)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more labels than fit
    try:
        toxicity.learn_toxicity(docs, labels, part_rows=50)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert moved == [1, 1, 0]


def test_the_most_frequent_word_may_be_short():
    text = "buy " * 30 + " ".join(f"longer{i}" for i in range(70))
    found = quality.describe(text, "h", "en")
    assert found[quality.CONTENT.index("top_word")] == 0.3


def test_quality_on_held_out_texts(docs, spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(["###", "%%"] if i % 3 == 0 else ["good", "plain", "words"],
                                     k=60)), "h", "en", int(i % 3 != 0)) for i in range(600)]
    made = spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string, quality int")
    model = quality.learn_quality(made.drop("quality"), made.filter("doc_id < 300"))
    found = quality.score_quality(made.filter("doc_id >= 300"), model).collect()
    assert all((r.quality_score >= 0.5) == bool(r.quality) for r in found)
    assert quality.score_quality(docs, model).count() == docs.count()


def test_tool_calls_are_ordered_and_checked(spark):
    # Made-up chat messages: c waits for b, b for a; d and e wait for each other.
    rows = [(1, 5, "call", "a", "find", '{"q": "x"}', None, None),
            (1, 1, "call", "b", "find", '{"q": 1}', "a", None),
            (1, 0, "call", "c", "find", "no json", "b", None),
            (1, 2, "call", "d", "other", "{}", "e", None),
            (1, 3, "call", "e", "find", "{}", "d", None),
            (1, 9, "result", "a", None, None, None, "found"),
            (None, 1, "call", "z", "find", "{}", None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, kind string, call_id string, "
                                        "name string, arguments string, parent_id string, "
                                        "content string")
    tools = {"find": {"required": ["q"], "properties": {"q": {"type": "string"}}}}
    found = chat.link_tool_calls(table, tools).orderBy("position").collect()
    assert [(r.position, r.call_id) for r in found] == list(enumerate("abcde"))
    assert found[0].json == ('{"after":null,"arguments":{"q":"x"},"id":"a","name":"find",'
                             '"result":"found"}')
    assert [r.errors for r in found] == [
        [], ["q is not of type string", "no result"], ["arguments are not JSON", "no result"],
        ["unknown tool", "no result", "calls form a cycle"],
        ["q is missing", "no result", "calls form a cycle"]]


def test_arguments_that_cannot_be_read_or_written():
    # Made-up arguments: a cut-off character, deep nesting and numbers that JSON lacks.
    for text in (r'{"q": "\ud83d"}', "[" * 200_000, '{"q": NaN}', '{"q": 1e999}', None, ""):
        assert chat.parsed(text) == (False, text)
        assert chat.argument_errors(text, {}) == ["arguments are not JSON"]
    either = {"properties": {"q": {"type": ["string", "null"]}}}
    assert chat.argument_errors('{"q": null}', either) == []
    assert chat.argument_errors('{"q": 1}', either) == ["q is not of type string or null"]


def test_empty_tables(docs):
    none = docs.limit(0)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
              encoding="utf-8") as file:
        pieces = packing.tokenize(none, file.read())
    assert packing.pack(pieces, 1).count() == 0
    for result in (near_copies.near_copies(none), repeats.remove_repeats(none),
                   rules.judge_documents(none), sharding.shard_by_bytes(none, 4)):
        assert result.count() == 0
    net = toxicity.learn_toxicity(none, none.selectExpr("doc_id", "1 as toxic"))
    assert 0 <= toxicity.score_toxicity(docs, net).first().toxicity < 0.5


def test_near_pairs_connect_what_all_comparisons_connect():
    rng = np.random.default_rng(5)
    for _ in range(60):
        seeds = [rng.choice(400, 40, replace=False) for _ in range(4)]
        sets = []
        for _ in range(60):  # each set strays from a seed by up to a quarter
            own = seeds[rng.integers(4)].copy()
            own[:rng.integers(0, 10)] = rng.integers(400, 600)
            own[rng.integers(0, 40, rng.integers(0, 6))] = rng.integers(600, 900)
            sets.append(np.unique(own).astype(np.uint64))
        links = near_copies.near_pairs(sets, 80)
        both = [(i, j) for i in range(60) for j in range(i)
                if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))]
        assert set(links) | {(j, i) for i, j in links} <= set(both) | {(j, i) for i, j in both}
        assert grouped(links) == grouped(both)
        assert len(links) == 60 - len(set(grouped(links)))


def grouped(links, count=60):
    """The smallest member of every set's group."""
    low = list(range(count))
    for _ in range(count):
        for i, j in links:
            low[i] = low[j] = min(low[i], low[j])
    return low
