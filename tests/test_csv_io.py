"""CSV sink and scan: values survive, columns bind by name, overwrite replaces.

Names and addresses are made up for the tests.
"""

import glob
import os

import pytest

from dialtone.schemas import PROFILES
from dialtone.sources.csv import must_read_whole, read_csv_table, read_csv_text, write_csv, write_single_csv


def test_round_trip_keeps_every_value(spark, tmp_path):
    rows = [
        (1, "Émile Dupré", "Weg 1, 1000 AA, Ede", 13444401.05),
        (2, "", ' "quoted" ', 1.3e9),
        (3, None, "tab\there,  spaces  ", -0.01),
        (3, None, "tab\there,  spaces  ", -0.01),
        (4, "line\nbreak", None, None),
    ]
    df = spark.createDataFrame(rows, PROFILES)
    path = str(tmp_path / "profiles")
    write_csv(df, path)
    back = read_csv_table(spark, path, PROFILES, keep_empty=True)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_columns_bind_by_header_name(spark, tmp_path):
    path = tmp_path / "swapped"
    path.mkdir()
    (path / "part-0.csv").write_text("sales_amount,name,id,address\nx,Ann,7,\"1000 AA, Ede\"\n")
    df = read_csv_table(spark, str(path), PROFILES)
    assert df.columns == ["id", "name", "address", "sales_amount"]
    assert tuple(df.first()) == (7, "Ann", "1000 AA, Ede", None)


def test_single_file_overwrite(spark, tmp_path):
    path = str(tmp_path / "report")
    write_single_csv(spark.range(10).toDF("n"), path)
    write_single_csv(spark.range(3).toDF("n"), path)
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    assert sorted(int(r.n) for r in read_csv_text(spark, path).collect()) == [0, 1, 2]


@pytest.mark.parametrize(
    "text, whole",
    [
        ('1,"a, ""b""",""\n2,,"""c"""\n', False),
        ('1,"a\nb"\n', True),
        # A quote inside an unquoted field makes the number of quotes even.
        ('x"y,"a\nb",z"w\n', True),
        ('x","a\nb","z\n', True),
        ("1,a\r\n2,b\r\n", True),
    ],
)
def test_line_breaks_inside_fields_are_found(spark, tmp_path, text, whole):
    # Made-up fields, some of them badly quoted.
    (tmp_path / "part-0.csv").write_bytes(b"id,a,b\n" + text.encode())
    assert must_read_whole(spark, str(tmp_path)) == whole
