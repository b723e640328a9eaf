"""Declared schemas of the input tables and conforming a table to them.

Column names are fixed by the data. Conforming binds columns by name, never by
position: text columns are converted with ``try_cast`` (a value that does not
parse becomes NULL, also with ANSI mode on), numeric columns keep their width
unless the declared type is a double, and extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACTIVITY = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("area", T.StringType()),
        T.StructField("calls_made", T.IntegerType()),
        T.StructField("calls_successful", T.IntegerType()),
    ]
)

PROFILES = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("sales_amount", T.DoubleType()),
    ]
)

DEAL_LINES = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("caller_id", T.LongType(), False),
        T.StructField("company", T.StringType()),
        T.StructField("recipient", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("product_sold", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

CALL_LOG = T.StructType(
    [
        T.StructField("call_id", T.LongType(), False),
        T.StructField("caller_id", T.LongType(), False),
        T.StructField("called_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("duration_s", T.IntegerType()),
        T.StructField("outcome", T.StringType(), False),
        T.StructField("country", T.StringType()),
    ]
)

PROFILE_UPDATES = T.StructType(
    [
        T.StructField("change_id", T.LongType(), False),
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("sales_amount", T.StringType()),
        T.StructField("changed_at", T.TimestampType(), False),
        T.StructField("uploaded_at", T.TimestampType(), False),
    ]
)

INVOICE_LINES = T.StructType(
    [
        T.StructField("invoice_line_id", T.LongType(), False),
        T.StructField("deal_id", T.LongType()),
        T.StructField("invoiced_at", T.TimestampType(), False),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)

# Table name -> declared schema, for the tables the jobs read.
TABLES = {
    "agent_activity": ACTIVITY,
    "agent_profiles": PROFILES,
    "deal_lines": DEAL_LINES,
    "call_log": CALL_LOG,
    "profile_updates": PROFILE_UPDATES,
    "invoice_lines": INVOICE_LINES,
}

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class MissingColumnsError(ValueError):
    """A table lacks columns that a report reads."""


def require_columns(df: DataFrame, columns, table: str = "table") -> None:
    """Raise ``MissingColumnsError`` unless ``df`` has every name in ``columns``."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks required column(s): {', '.join(missing)}")


def conform(df: DataFrame, schema: T.StructType, required=None, table: str = "table") -> DataFrame:
    """Bind ``df``'s columns to ``schema`` by name.

    Only ``required`` columns (default: all declared ones) must be present.
    Text becomes the declared type with ``try_cast``; integers keep their width
    when an integer is declared; a declared double is always produced. Columns
    not in the schema keep their place at the end.
    """
    names = [f.name for f in schema.fields]
    require_columns(df, names if required is None else required, table)
    current = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in schema.fields:
        if field.name not in current:
            continue
        have = current[field.name]
        want = field.dataType
        c = F.col(field.name)
        if have == want:
            out.append(c)
        elif isinstance(want, _INTEGRAL) and isinstance(have, _INTEGRAL):
            out.append(c)
        elif isinstance(have, T.StringType):
            out.append(c.try_cast(want).alias(field.name))
        else:
            out.append(c.try_cast(want).alias(field.name))
    extras = [F.col(n) for n in df.columns if n not in names]
    return df.select(*out, *extras)
