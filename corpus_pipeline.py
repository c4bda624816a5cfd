"""From raw documents to packed training sequences.

Each stage takes the session, the documents the stage before kept, and the folder of the
source tables. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import credentials, language, packing, passages, simhash
from tillroll.llm.queries import ROWS_PER_BATCH, tokenizer_path
from tillroll.session import prepare, stored

#: Texts of which less than this share of n-grams belongs to the best language are in
#: none of the known ones.
LEAST_LANGUAGE_SCORE = 0.2


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no known language; fill in missing labels."""
    found = language.with_language(docs, language.learn(docs))
    kept = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one(docs, shingle_words=3, max_distance=3).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that an earlier document or passage holds."""
    left = passages.without_repeats(docs, window=20)
    return left.withColumn("n_chars", _length(docs)).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a placeholder."""
    found = credentials.with_secrets(docs, credentials.learn(docs))
    return found.withColumn("text", F.col("masked")).withColumn("n_chars", _length(docs)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.tiktoken"), length=1024)


def _length(docs: DataFrame):
    return F.length("text").cast(docs.schema["n_chars"].dataType)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``, storing what each one keeps."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
