"""Where the sample tables lie, and comparison of Spark results with DuckDB statements over them."""

from __future__ import annotations

import math
import os

import duckdb


def data_root() -> str:
    """The folder that holds sf0.001, sf0.01 and sf0.1, from the environment variable TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def open_duck(folder: str):
    """A DuckDB connection with one view per Parquet table of ``folder``, named after it."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def _sort_key(row):
    exact = tuple((x is None, str(x)) for x in row if not isinstance(x, float))
    coarse = tuple(float(f"{x:.3g}") for x in row if isinstance(x, float))
    return exact, coarse


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=_sort_key)


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, con, sql):
    """Spark result equals the DuckDB result as a multiset of rows (floats to 1e-9), same columns."""
    want = con.execute(sql)
    names = [d[0] for d in want.description]
    expect = rows_of(want.fetchall())
    assert spark_df.columns == names, (spark_df.columns, names)
    got = rows_of(spark_df.collect())
    assert len(got) == len(expect), (len(got), len(expect))
    bad = [(g, e) for g, e in zip(got, expect) if not close(g, e)]
    assert not bad, bad[:3]
