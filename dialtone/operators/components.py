"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.session import scratch_path


def _toward_smallest(links: DataFrame) -> DataFrame:
    """One round: every node's neighbours are linked to the smallest node near it instead."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("near")).unionAll(
        links.select(F.col("low").alias("node"), F.col("high").alias("near"))
    )
    smallest = both.groupBy("node").agg(F.least(F.col("node"), F.min("near")).alias("low"))
    # Larger neighbours first, then smaller ones: alternating keeps the number of links from growing.
    large = both.join(smallest, "node").where("near > node").select(F.col("near").alias("high"), "low").distinct()
    smallest = large.groupBy("high").agg(F.min("low").alias("smallest"))
    return (
        large.join(smallest, "high")
        .select(F.explode(F.array("high", "low")).alias("high"), F.col("smallest").alias("low"))
        .where("high > low")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (its first two columns, 64-bit numbers).

    A component is named after its smallest node. Rounds grow with the
    logarithm of the longest chain, not with its length. Each round's links are
    written to the shared checkpoint folder, so a lost executor costs one round
    at most. Edges with a missing end are ignored.
    """
    spark = edges.sparkSession
    a, b = (F.col(c).cast("long") for c in edges.columns[:2])
    nodes = edges.select(F.explode(F.array(a, b)).alias("node")).where("node is not null").distinct()
    links = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        a.isNotNull() & b.isNotNull() & (a != b)
    )
    before = None
    while True:
        path = scratch_path(spark, "components")
        _toward_smallest(links).write.parquet(path)
        links = spark.read.schema("high long, low long").parquet(path)
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == before or now[0] == 0:
            break
        before = now
    return nodes.join(links, nodes["node"] == links["high"], "left").select(
        "node", F.coalesce("low", "node").alias("component")
    )
