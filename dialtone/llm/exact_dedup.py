"""Exact de-duplication: documents with the same text, byte for byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_hash(text: Column) -> Column:
    """128 bits of the text's content."""
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame,
    keep_largest_id: bool = False,
    hashed_by: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """For every document the copy that stays: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Documents are grouped by a 128-bit content hash and, within it, by the text
    itself, so texts whose hashes collide stay apart. Each task first reduces
    its own copies to one row, so a group of any size costs a row per task.
    The smallest id of a group stays, or the largest on request.

    A null text counts as an empty one. Rows without an id take part and can
    only stay where no row of the group has an id. Of repeated rows (same id,
    same text) each is returned, all marked alike. Other columns are ignored;
    an empty table gives an empty result.
    """
    best = F.max if keep_largest_id else F.min
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", "text", hashed_by(F.col("text")).alias("hash"))
    groups = (
        texts.groupBy("hash", "text")
        .agg(F.count(F.lit(1)).alias("group_size"), best("doc_id").alias("keep_id"))
        .where("group_size > 1")
        .select("hash", F.unhex(F.sha2("text", 256)).alias("digest"), "group_size", "keep_id")
    )
    rows = texts.select("doc_id", "hash", F.unhex(F.sha2("text", 256)).alias("digest"))
    return rows.join(groups, ["hash", "digest"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.col("keep_id").isNull()).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates_at(spark, folder: str) -> DataFrame:
    """The copies in a folder's ``documents``; of equal texts the largest id stays."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), keep_largest_id=True)
