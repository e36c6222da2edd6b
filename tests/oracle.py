"""Comparing job results with SQL run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb

TABLES = (
    "application_train", "application_test", "submission_template", "bureau", "previous_application",
    "pos_cash_balance", "credit_card_balance",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_equal(spark_rows, sql_rows, rel=1e-9):
    """Order-insensitive comparison with tolerance on floats."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in sql_rows), key=repr)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), (ra, rb)
            else:
                assert x == y, (ra, rb)


def compare_with_sql(spark, fn, sql, folder):
    df = fn(spark, folder)
    got = [tuple(r) for r in df.collect()]
    con = duck(folder)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want = rel.fetchall()
    assert names == df.columns, (names, df.columns)
    rows_equal(got, want)
