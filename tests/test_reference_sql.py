"""Every query with reference SQL returns exactly the rows DuckDB computes."""

import os

import pytest

from fraglens import runs
from fraglens.oracle import ORACLE_SQL

from .conftest import assert_same, data_dir, duck_for, rows_of_duck, rows_of_spark

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, name, folder):
    base = data_dir(folder)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    cols, got = rows_of_spark(getattr(runs, name)(spark, base))
    want = rows_of_duck(duck_for(base), ORACLE_SQL[name], cols)
    assert_same(got, want)
