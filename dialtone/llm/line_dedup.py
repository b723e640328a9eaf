"""Removing lines that many sites repeat: menus, notices, licence texts, copied passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**12 registers: an estimate is within 1.6 % of the truth two times out of three.
SKETCH_LOG2 = 12
SKETCH_ERROR = 0.0163
# Bytes from which a line is unlikely to be written twice by chance.
SENTENCE_BYTES = 20


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(line: Column) -> Column:
    """128 bits of a line without surrounding spaces; null for a blank line."""
    line = F.trim(line)
    return F.when(line != "", F.unhex(F.md5(line)))


def _distinct_lines(text: Column) -> Column:
    """Hashes of a text's lines, each once, without blank ones."""
    return F.array_compact(F.array_distinct(F.transform(_lines(text), _line_hash)))


def _row_key() -> Column:
    """Tells rows apart even where ids are missing or repeated."""
    return F.xxhash64("doc_id", "text")


def repeated_lines(docs: DataFrame, min_sites: int = 4, short_sites: int = 10) -> DataFrame:
    """Hashes of lines found on at least ``min_sites`` distinct sites, each with the ``first`` document that has it.

    That is the one with the smallest ``doc_id``, given with its ``size``, the number of different lines.

    Many authors write "Yes." or "And then?" of their own accord, so a line
    under ``SENTENCE_BYTES`` has to be on ``short_sites``.

    A HyperLogLog sketch of the sites is kept for each line; sketches of
    different tasks merge, so a line that is in every document costs one sketch
    per task. Lines whose estimate is too near the threshold to be sure are
    counted exactly.
    """
    # What holds for a whole document is computed before its lines are dealt out, not once for each.
    lines = docs.select(
        "text",
        F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.size(_distinct_lines(F.col("text"))).alias("size"))).alias("first"),
        F.coalesce("source", F.lit("")).alias("site"),
    ).select(
        "first",
        "site",
        F.inline(
            F.transform(
                _lines(F.col("text")),
                lambda x: F.struct(
                    _line_hash(x).alias("line"), (F.octet_length(F.trim(x)) < SENTENCE_BYTES).alias("short")
                ),
            )
        ),
    ).where("line is not null")
    needed = F.when(F.col("short"), short_sites).otherwise(min_sites)
    # No line is on more sites than it has occurrences.
    spread = (
        lines.groupBy("line", "short")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LOG2))).alias("sites"),
            F.min("first").alias("first"),
            F.count(F.lit(1)).alias("times"),
        )
        .where(F.col("times") >= needed)
    )
    near = F.abs(F.col("sites") - needed) <= F.greatest(F.lit(1), F.round(4 * SKETCH_ERROR * needed))
    counted = (
        lines.select("line", "site")
        .join(spread.where(near).select("line", "short", "first"), "line")
        .select("line", "short", "first", "site")
        .distinct()
        .groupBy("line", "short", "first")
        .count()
        .where(F.col("count") >= needed)
        .select("line", "first")
    )
    sure = spread.where(~near & (F.col("sites") > needed)).select("line", "first")
    return sure.unionByName(counted)


def remove_repeated_lines(
    docs: DataFrame, min_sites: int = 4, short_sites: int = 10, copy_share: float = 0.8
) -> DataFrame:
    """The documents without the lines that at least ``min_sites`` sites repeat, short ones ``short_sites``.

    The document with the smallest id keeps its line, so nothing disappears
    from the corpus. A document that loses ``copy_share`` of its characters or
    more may be a copy of a page: it stays whole, for de-duplication of
    documents to judge, if another has the same lines, or if ``copy_share`` of
    its lines, and of those of the document that has them first, are shared.
    If not, it is a short page under long notices and keeps what is its own.

    All rows and columns are returned; only ``text`` changes, and ``n_chars``
    with it where there is such a column. A null text stays null, blank lines
    stay, a null ``source`` counts as a site of its own, repeated rows are
    treated alike.
    """
    rows = docs.select("doc_id", "source", "text").where("text is not null")
    lines = _distinct_lines(F.col("text"))
    pages = rows.select("doc_id", _row_key().alias("key"), lines.alias("lines")).select(
        "doc_id", "key", "lines", F.size("lines").alias("size"), F.xxhash64(F.sort_array("lines")).alias("content")
    )
    same = pages.groupBy("content").agg((F.min("key") < F.max("key")).alias("same")).where("same")
    drop = (
        pages.select("doc_id", "key", "size", "content", F.explode("lines").alias("line"))
        .join(repeated_lines(rows, min_sites, short_sites), "line")
        .where(~F.col("doc_id").eqNullSafe(F.col("first.doc_id")))
        .groupBy("key", "content", "size", "first")
        .agg(F.collect_set("line").alias("drop"))
        .groupBy("key", "content")
        .agg(
            F.flatten(F.collect_list("drop")).alias("drop"),
            F.max(F.size("drop") >= copy_share * F.greatest("size", "first.size")).alias("shared"),
        )
        .join(same, "content", "left")
        .select("key", "drop", (F.col("shared") | F.col("same").isNotNull()).alias("copy"))
    )
    # Only this function's names meet the join; the documents' own columns travel in one struct.
    joined = docs.select(_row_key().alias("key"), F.struct("*").alias("doc")).join(drop, "key", "left")
    text = F.col("doc.text")
    left = F.array_join(
        F.filter(_lines(text), lambda x: ~F.coalesce(F.array_contains("drop", _line_hash(x)), F.lit(False))), "\n"
    )
    joined = joined.withColumn("left", F.when(F.col("drop").isNotNull(), left))
    strip = ~F.col("copy") | (F.length("left") > (1 - copy_share) * F.length(text))
    new = {"text": F.when(strip, F.col("left")).otherwise(text)}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(strip, F.length("left")).otherwise(F.col("doc.n_chars")).cast(docs.schema["n_chars"].dataType)
    return joined.select([new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def remove_repeated_lines_at(spark, folder: str) -> DataFrame:
    """A folder's ``documents`` without lines that many sources repeat."""
    return remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
