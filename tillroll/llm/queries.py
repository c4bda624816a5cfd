"""The corpus operators applied to stored tables, one function per query.

Each takes the session and a folder of Parquet tables and returns one row per document
(or per query vector or packed piece), with digests in place of long texts so that two
runs can be compared cheaply. The operators themselves return the texts and spans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    conversation_tree,
    credentials,
    language,
    neighbours,
    packing,
    passages,
    personal_data,
    pieces,
    quality,
    simhash,
    spans,
    word_vectors,
)
from tillroll.session import prepare, stored

#: Rows handed to Python at once. Documents run to over 100 KB, so that the default of
#: 10,000 could exceed an executor's memory.
ROWS_PER_BATCH = "1000"


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def tokenizer_path(name: str) -> str:
    """A file in the folder of public tokenizers that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out():
    """Whether a document is kept for measuring a model: one in three, by its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labels.

    Documents whose id's checksum leaves remainder 1 by 3 are held out of training.
    """
    docs = documents(spark, sf_dir)
    held_out = _held_out()
    model = language.learn(docs.where(~held_out))
    return language.with_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(documents(spark, sf_dir), shingle_words=3, max_distance=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document, those in passages met earlier, and a digest of the rest."""
    left = passages.without_repeats(documents(spark, sf_dir), window=20)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts of pattern matches, and all spans."""
    docs = documents(spark, sf_dir)
    found = credentials.with_secrets(docs, credentials.learn(docs))
    own = F.col("secrets")
    return found.select(
        "doc_id",
        *[spans.count(own, kind, with_added=False).alias(f"n_{kind}") for kind in credentials.KINDS],
        F.sha2(spans.listing(own, with_added=False), 256).alias("base_sha256"),
        spans.listing(own).alias("spans"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens."""
    pieces = packing.pack(documents(spark, sf_dir), tokenizer_path("byte_bpe_50k.tiktoken"), length=1024)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    docs = documents(spark, sf_dir).select("doc_id", "text", "lang", "source")
    counted = stored(quality.with_counts(docs).drop("text"), "quality-counts")
    return quality.judged(counted, quality.limits(counted)).select(
        "doc_id", *quality.COUNTS, "base_failed", "kept"
    )


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again, as digests."""
    found = pieces.with_pieces(documents(spark, sf_dir), tokenizer_path("piece_bpe_32k.model"))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five nearest embeddings of every fiftieth one."""
    prepare(spark)
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), neighbours=5, tables=8, probes=20)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts of pattern matches, and all spans."""
    docs = documents(spark, sf_dir)
    found = personal_data.with_personal_data(docs, personal_data.learn(docs))
    own = F.col("personal_data")
    return found.select(
        "doc_id",
        *[spans.count(own, kind, with_added=False).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(spans.listing(own, with_added=False), 256).alias("base_sha256"),
        spans.listing(own).alias("spans"),
    )


def shared_openings(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations, with the tokens that sharing it saves.

    A character counts as a token. ``ends_sha256`` is a digest of the ids of the
    conversations that end there, the empty text's if none do.
    """
    paths = stored(conversation_tree.sequences(turns, everyone), "conversation-sequences")
    nodes = stored(conversation_tree.prefix_tree(paths), "conversation-tree").withColumnRenamed("saved_chars", "saved_tokens")
    ended = nodes.where("ends IS NOT NULL").join(conversation_tree.id_digests(paths), "ends")
    inner = nodes.where("ends IS NULL").withColumn("ends_sha256", F.sha2(F.lit(""), 256))
    return ended.unionByName(inner).drop("ends")


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is to be of quality, learned from two thirds of the labels."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    pooled = stored(word_vectors.with_pooled(docs, word_vectors.learn_vectors(docs)).drop("text"), "pooled-documents")
    model = word_vectors.learn_quality(pooled.where(~_held_out()).join(labels, "doc_id"))
    return word_vectors.with_quality(pooled, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
