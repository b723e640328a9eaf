import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Columns that share their names with those the operators use inside.
CLASHING = ["row_key", "key", "line", "site", "hash", "doc", "left", "drop", "node", "component", "weak", "base", "masked"]
LONG = "word " * 30_000 + "x" * 60_000 + " 0" * 20_000


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls in every column, empty and very long texts, repeated ids and rows, clashing names."""
    rows = [
        (1, "a b c d e f\nfoot", "en", "s1", 16),
        (1, "a b c d e f\nfoot", "en", "s1", 16),
        (1, "another text with the same id", None, None, None),
        (None, "no id here at all", "en", "s2", 17),
        (None, "no id here at all", "en", "s2", 17),
        (2, None, "en", "s1", None),
        (3, "", "en", "s1", 0),
        (4, " \n\t ", "en", "s1", 4),
        (5, LONG, "en", "s1", len(LONG)),
        (6, "a b c d e f\nfoot", "en", "s3", 16),
    ]
    df = spark.createDataFrame(rows, DOCS)
    return df.selectExpr("*", *(f"'x' AS {c}" for c in CLASHING))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
