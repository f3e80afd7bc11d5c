"""The operators of this package applied to a folder of tables.

Each function takes a session and the folder that holds ``documents.parquet`` and the other
tables, works on the whole table and returns a compact result: keys, counts, scores and
digests in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukkan.llm import (bpe, near_copies, neighbours, packing, private, quality, repeats,
                        resampling, rules, sharding, toxicity, whitening)
from dukkan.operators.common import materialize


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file; ``folder`` defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by a similarity of 85 % of their four-word shingles."""
    return near_copies.near_copies(_read(spark, sf_dir, "documents"), words=4, percent=85)


def pack_documents(spark: SparkSession, sf_dir: str, max_tokens: int = 4096) -> DataFrame:
    """All documents as token pieces, placed into sequences of ``max_tokens``."""
    docs = _read(spark, sf_dir, "documents")
    pieces = packing.tokenize(docs, tokenizer_file("word_bpe_49k.json").decode(),
                              max_tokens=max_tokens)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
                        packing.group_count(docs), max_tokens, max_documents=max_tokens,
                        max_attention=max_tokens ** 2)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to check the model."""
    docs, labels = _read(spark, sf_dir, "documents"), _read(spark, sf_dir, "labels")

    def held_out(c: str) -> F.Column:
        return F.crc32(F.col(c).cast("string").cast("binary")) % 5 == 0

    net = toxicity.learn_toxicity(docs, labels.filter(~held_out("doc_id")))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), net).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier documents hold."""
    left = repeats.remove_repeats(_read(spark, sf_dir, "documents").select("doc_id", "text"))
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return left.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.trim(words).cast("binary"), 256).alias("kept_sha256"))


def shard_documents(spark: SparkSession, sf_dir: str, shards: int = 40) -> DataFrame:
    """Documents in shards of nearly equal bytes."""
    return (sharding.shard_by_bytes(_read(spark, sf_dir, "documents"), shards)
            .withColumn("law", F.lit("bytes"))
            .withColumn("grown_shard", F.lit(None).cast("int")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document from its content and its metadata."""
    docs = _read(spark, sf_dir, "documents")
    model = quality.learn_quality(docs, _read(spark, sf_dir, "labels"))
    return quality.score_quality(docs.select("doc_id", "text", "source", "lang"), model).select(
        "doc_id", F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).alias("kept"))


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    ids = bpe.encode(_read(spark, sf_dir, "documents").select("doc_id", "text"), ranks)
    digests = ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256)
        .alias("ids_sha256"), "ids")
    return bpe.decode(digests, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256"))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return rules.judge_documents(_read(spark, sf_dir, "documents")).drop("common_lines")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = _read(spark, sf_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def whitened_embeddings(spark: SparkSession, sf_dir: str, components: int = 32) -> DataFrame:
    """Every usable vector along the ``components`` largest components, one row for each."""
    vectors = _read(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.learn_whitening(vectors, components)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, "
                                         "whitened double, explained double, identity_error double")
    found = materialize(whitening.whiten(vectors, model).drop("embedding"))
    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.values]).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.count).alias("n"), "deviation",
        F.col("col").alias("whitened"), F.get(shares, "pos").alias("explained"),
        F.lit(whitening.identity_error(found)).alias("identity_error"))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A twentieth of the documents of at least 20 words, drawn to resemble the benchmark."""
    return resampling.resample(_read(spark, sf_dir, "documents"),
                               _read(spark, sf_dir, "benchmark")).drop("n_words")


def private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: how many spans of each kind the patterns find, and all
    spans that are to be redacted."""
    found = private.find_private(_read(spark, sf_dir, "documents"))

    def listed(spans: str) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, private.PATTERNS),
                        F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
