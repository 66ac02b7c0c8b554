"""Turn raw documents into packed training sequences.

Each stage reads the documents that the one before it kept and hands on all of their
columns; the last gives the pieces of the packed sequences.  Between stages the documents
are written as Parquet, so a stage that is run again doesn't repeat the earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream.llm.exact_dedup import drop_copies
from plantstream.llm.jaccard_join import drop_near_copies
from plantstream.llm.language_id import UNKNOWN, fit_languages, predict_languages
from plantstream.llm.packing import pack_texts
from plantstream.llm.secret_scan import redact_secrets
from plantstream.llm.words import named
from plantstream.session import materialize


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter; ``lang`` of the others becomes the one found.  It stays
    as it is if no document has a known language to learn from."""
    langs, tables = fit_languages(docs.where(F.col("lang") != UNKNOWN))
    if not langs:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_languages(docs, (langs, tables)).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*named(docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, one document stays."""
    return drop_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, one document stays."""
    return drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Secrets in the texts become a mark; all documents stay."""
    masked = redact_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*named(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 4096."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_token=2)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_similar),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
