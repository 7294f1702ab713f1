"""Comparing Spark results with DuckDB SQL stating the expected result over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("applications", "column_roles", "band_rules", "application_csv")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return _norm(a) == _norm(b)


def same_rows(spark_rows: list[tuple], duck_rows: list[tuple], ordered: bool = False) -> tuple[bool, str]:
    """Compare two bags of rows (or sequences when ``ordered``) with float tolerance."""
    if len(spark_rows) != len(duck_rows):
        return False, f"row counts differ: spark {len(spark_rows)} duckdb {len(duck_rows)}"
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in duck_rows]
    if not ordered:
        a = sorted(a, key=lambda r: _key([_norm(x) for x in r]))
        b = sorted(b, key=lambda r: _key([_norm(x) for x in r]))
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(close(x, y) for x, y in zip(ra, rb)):
            return False, f"first difference: spark {ra} duckdb {rb}"
    return True, ""
