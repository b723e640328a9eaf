"""CSV scan and sink that keep every value.

Reading binds columns by header name and reads every field as text; typing is
left to ``dialtone.schemas.conform``. Writing quotes text that needs it,
doubles embedded quotes and keeps surrounding spaces, so text survives a round
trip: NULL is written as an empty unquoted field and ``''`` as ``""``. Doubles
are written in their shortest exact form (``1.3E9``) and read back equal.

By default an empty field, quoted or not, reads as NULL. With
``keep_empty=True`` a quoted empty field reads back as ``''``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialtone.schemas import conform

# Reader and writer options that make text survive unchanged.
READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_csv_text(spark: SparkSession, path: str, keep_empty: bool = False, multi_line: bool = True) -> DataFrame:
    """Every column of a CSV folder with a header, as text, named by the header.

    Without ``multi_line``, no field may hold a line break, and large files are
    split among tasks.
    """
    options = dict(READ_OPTIONS, multiLine=str(multi_line).lower())
    if keep_empty:
        # A NULL marker that no field has lets only unquoted empty fields become NULL.
        options.update(nullValue=uuid.uuid4().hex, emptyValue="")
    return spark.read.options(**options).csv(path)


def must_read_whole(spark: SparkSession, path: str) -> bool:
    """Whether a CSV folder may hold line breaks inside fields, so that its files can't be split among tasks.

    Until a quoted field holds a line break, every line has an even number of
    quotes, and whatever is quoted fills its field. Carriage returns and lines
    of blanks count too, since they can read differently in a split file.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    # With one quote in place of each quoted text, only commas and other quotes may stand beside a quote.
    stray = F.regexp_replace(line, '"[^"]*"', '"').rlike('[^,"]"|"[^,"]')
    odd = (quotes % 2 == 1) | stray | line.contains("\r") | line.rlike(r"^[\x00-\x20]+$")
    return not spark.read.option("lineSep", "\n").text(path).where(odd).isEmpty()


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    required=None,
    table: str = "table",
    keep_empty: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV folder and, given a schema, type its columns by header name."""
    df = read_csv_text(spark, path, keep_empty=keep_empty, multi_line=multi_line)
    if schema is None:
        return df
    return conform(df, schema, required=required, table=table)


def _flat(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text; CSV holds only flat values."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a CSV folder with a header, one part file per partition."""
    _flat(df).write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def write_single_csv(df: DataFrame, path: str, sort_by=None, mode: str = "overwrite", leave_out=()) -> None:
    """Write ``df`` as exactly one CSV part file with a header.

    ``repartition(1)`` adds a shuffle so the work above it keeps its
    parallelism and only the final rows meet in one task (``coalesce(1)``
    would pull the whole last stage into that task). ``overwrite`` replaces
    whatever the folder held, including leftovers of a stopped run. Columns in
    ``leave_out`` serve the order only and are not written.
    """
    out = df.repartition(1)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    write_csv(out.drop(*leave_out), path, mode=mode)


def preview(df: DataFrame, n: int = 20, order_by=None) -> list:
    """The first ``n`` rows of ``df`` (in ``order_by`` order when given)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n).collect()
