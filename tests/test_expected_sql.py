"""Every loan job with expected-result SQL gives the same rows as DuckDB over the same tables."""

import os

import pytest

from compare import duckdb_rows, same_rows
from ratecraft.plans import loan_sql, loans

NAMES = sorted(loan_sql.EXPECTED_SQL)
ORDERED = {"preview_rows"}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, name, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    df = getattr(loans, name)(spark, folder)
    cols, expected = duckdb_rows(folder, loan_sql.EXPECTED_SQL[name])
    assert list(df.columns) == cols
    ok, msg = same_rows([tuple(r) for r in df.collect()], expected, ordered=name in ORDERED)
    assert ok, msg


def test_every_sql_has_a_job():
    assert len(NAMES) >= 50
