"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote, so a lost executor or a stopped
run costs a stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialtone.llm.line_dedup import remove_repeated_lines
from dialtone.llm.near_dedup import remove_near_duplicates
from dialtone.llm.packing import pack_documents
from dialtone.llm.pii import mask_personal_data
from dialtone.llm.toxicity import fit, remove_toxic
from dialtone.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a toxic sentence, as learned from the folder's ``labels``."""
    return remove_toxic(docs, fit(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many sources repeat."""
    return remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return remove_near_duplicates(docs)


def mask_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data masked."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of the documents' tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("personal_data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; every stage's result is written to the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
