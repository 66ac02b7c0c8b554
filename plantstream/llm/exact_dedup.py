"""Exact deduplication of texts with a two-pass Bloom filter.

The first pass finds the filter positions that more than one text hits; only rows whose
hash hits such positions can have a copy.  Those rows are shuffled and compared by
SHA-256.  All others pass straight through, in place.

Of equal texts, the row with the largest ``doc_id`` stays.  Defined cases: a null text
equals an empty one; a null id is smaller than any other; of rows that repeat both id
and text, one stays.  Extra columns are kept by ``drop_copies``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantstream.llm.membership import possibly_in, repeated_filter
from plantstream.session import materialize


def _digest():
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))


def find_copies(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256."""
    hashed = materialize(docs.select("doc_id", _digest().alias("sha")), "text-digests")
    hit = possibly_in(hashed, F.col("sha"), repeated_filter(hashed, "sha"))
    tested = hashed.withColumn("hit", hit)
    alone = tested.where(~F.col("hit")).select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "sha",
    )
    rows = tested.where("hit").drop("hit")
    groups = rows.groupBy("sha").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    repeat = F.row_number().over(Window.partitionBy("sha", "doc_id").orderBy(F.lit(1)))
    compared = (
        rows.withColumn("repeat", repeat)
        .join(groups, "sha")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
            "sha",
        )
    )
    return alone.unionByName(compared).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("sha")).alias("text_sha256")
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.  Only rows that may have a
    copy are shuffled."""
    # The whole row travels as one column, so its names can't clash with those used here.
    hashed = docs.select(F.struct("*").alias("row"), "doc_id", _digest().alias("sha"))
    digests = materialize(hashed.select("doc_id", "sha"), "text-digests")
    filled = repeated_filter(digests, "sha")
    keep = digests.where(possibly_in(digests, F.col("sha"), filled)).groupBy("sha").agg(F.max("doc_id").alias("keep_id"))
    tested = hashed.withColumn("hit", possibly_in(docs, F.col("sha"), filled))
    rows = tested.where("hit")
    same = (rows["sha"] == keep["sha"]) & rows["doc_id"].eqNullSafe(keep["keep_id"])
    kept = rows.join(keep, same, "left_semi").dropDuplicates(["sha", "doc_id"])
    return tested.where("NOT hit").unionByName(kept).select("row.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return find_copies(spark.read.parquet(f"{folder}/documents.parquet"))
