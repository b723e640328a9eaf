"""Every query that has a SQL statement gives the same rows as that SQL."""

import importlib

import pytest

from dialtone.plans import query_sql, query_sql_names
from tests.compare import assert_same, duckdb_rows

PLAN_MODULES = [
    "dialtone.plans.reports",
    "dialtone.plans.quality",
    "dialtone.plans.calls",
    "dialtone.plans.profiles",
    "dialtone.plans.scorecard",
    "dialtone.plans.billing",
    "dialtone.plans.companies",
    "dialtone.plans.form",
    "dialtone.plans.staffing",
]

ORDERED = {"department_top_sellers"}


def find_query(name):
    for mod in PLAN_MODULES:
        try:
            m = importlib.import_module(mod)
        except ModuleNotFoundError:
            continue
        fn = getattr(m, f"{name}_at", None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", query_sql_names())
def test_query_matches_sql(spark, name, folder_name):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    df = find_query(name)(spark, folder)
    cols, expected = duckdb_rows(folder, query_sql(name))
    assert df.columns == cols
    assert_same(df.collect(), expected, ordered=name in ORDERED)
