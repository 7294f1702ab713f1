"""Line-feed jobs: validation against a plain-Python check, redeliveries against DuckDB."""

import csv
import os
import re

import pytest

from compare import duckdb_rows, same_rows
from ratecraft.plans import intake, intake_sql, loans
from ratecraft.sources.tables import read_table

INT = re.compile(r"-?[0-9]+")
DOUBLE = re.compile(r"[-+]?(([0-9]+(\.[0-9]*)?)|(\.[0-9]+))([eE][-+]?[0-9]+)?|[-+]?Infinity|NaN")


def expected_quarantine(rows, types):
    bad = []
    for r in rows:
        line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if r["line_no"] == 1 or line == "":
            continue
        fields = next(csv.reader([line]))
        if len(fields) != len(types):
            bad.append((r["line_id"], r["file_name"], r["line_no"], "field_count"))
            continue
        for f, t in zip(fields, types):
            if f in ("", "NA"):
                continue
            if t == "int" and not (INT.fullmatch(f) and -(2**31) <= int(f) < 2**31):
                break
            if t == "double" and not DOUBLE.fullmatch(f):
                break
        else:
            continue
        bad.append((r["line_id"], r["file_name"], r["line_no"], "bad_value"))
    return bad


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_quarantine_matches_plain_python(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    spec = loans.load_spec(spark, folder)
    rows = read_table(spark, folder, "application_csv").collect()
    expected = expected_quarantine(rows, [t for _, t in spec.columns])
    got = [tuple(r) for r in intake.csv_validate_quarantine(spark, folder).collect()]
    assert sorted(got) == sorted(expected)
    assert {r[3] for r in expected} == {"field_count", "bad_value"}


def test_redelivered_matches_duckdb(spark):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
        got = intake.redelivered(spark, folder)
        cols, expected = duckdb_rows(folder, intake_sql.REDELIVERED_FILES)
        assert got.columns == cols
        ok, msg = same_rows([tuple(r) for r in got.collect()], expected)
        assert ok, msg
        assert len(expected) > 0
