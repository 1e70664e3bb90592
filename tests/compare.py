"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import pytest

TABLES = ("feed_actions", "message_actions", "experiments")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6) + 0.0)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if v is None:
        return ("null",)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    return ("v", v)


def canonical(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, sql: str, data_dir: str) -> None:
    cols, expected = duckdb_rows(sql, data_dir)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = canonical(got), canonical(expected)
    for x, y in zip(a, b):
        assert all(map(_close, x, y)), (x, y)


def _close(x: tuple, y: tuple) -> bool:
    """Equal, or numbers that rounding put on two sides of a half."""
    return x == y or (x[0] == y[0] == "f" and math.isclose(x[1], y[1], rel_tol=0, abs_tol=1.5e-6))


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(value)
