"""Loading the input tables from a folder of Parquet tables.

A folder holds one ``<name>.parquet`` per table (a file or a folder of part
files). Loading is lazy: column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialtone.schemas import TABLES, conform


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str, typed: bool = True) -> DataFrame:
    """Read table ``name`` from ``folder``; conform it when its schema is declared."""
    df = spark.read.parquet(table_path(folder, name))
    if typed and name in TABLES:
        df = conform(df, TABLES[name], table=name)
    return df


def load_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Read several tables from ``folder`` as a name -> DataFrame mapping."""
    return {n: load_table(spark, folder, n) for n in names}
