"""Typing of text that people typed. The values are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from dialtone.functions.parsing import is_blank, parse_amount, parse_id
from dialtone.plans.profiles import profile_upload_quarantine

IDS = [
    (" 0042 ", 42),
    ("42", 42),
    ("\t7\n", 7),
    ("", None),
    ("n/a", None),
    ("42x", None),
    ("-42", None),
    ("42.0", None),
    ("abc", None),
    ("99999999999999999999", None),
    (None, None),
]
AMOUNTS = [
    ("1234.50", 1234.5),
    ("1.2345E+03", 1234.5),
    (" 1234.5 ", 1234.5),
    ("1234", 1234.0),
    ("-3.5", -3.5),
    ("+2", 2.0),
    ("1,234.50", None),
    ("1234,50", None),
    ("x", None),
    ("", None),
    ("NaN", None),
    ("-", None),
    ("€ 12", None),
    ("1e999", None),
    (None, None),
]


@pytest.mark.parametrize("text, expected", IDS)
def test_parse_id(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_id("t")).first()[0] == expected


@pytest.mark.parametrize("text, expected", AMOUNTS)
def test_parse_amount(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_amount("t")).first()[0] == expected


def test_blank(spark):
    df = spark.createDataFrame([(None,), ("",), (" \t",), ("x",)], "t string")
    assert [r[0] for r in df.select(is_blank("t")).collect()] == [True, True, True, False]


def test_quarantine_reasons(spark):
    rows = [(1, "12", "100.0"), (2, "n/a", "100.0"), (3, "12", "1,5"), (4, "12", " "), (5, None, "x")]
    df = spark.createDataFrame(rows, "change_id bigint, id string, sales_amount string")
    got = {r.change_id: (r.accepted, r.reason) for r in profile_upload_quarantine(df).collect()}
    assert got == {1: (True, None), 2: (False, "bad_id"), 3: (False, "bad_amount"), 4: (True, None), 5: (False, "bad_id")}
    assert df.where(F.col("change_id") > 0).count() == len(got)
