"""Result comparison helpers: multisets of rows, floats within tolerance."""

from __future__ import annotations

import math
import os

import duckdb

from tests.conftest import FEEDS


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEEDS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Rows of a DuckDB query as tuples (NULL as None, NaN as float NaN)."""
    table = duck(data_dir).sql(sql).to_arrow_table()
    return table_rows(table)


def table_rows(table) -> list[tuple]:
    cols = [c.to_pylist() for c in table.columns]
    return list(zip(*cols)) if cols else []


def spark_rows(df) -> list[tuple]:
    """Rows of a Spark DataFrame as tuples, through Arrow to keep NULL and NaN apart."""
    return table_rows(df.toArrow())


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, (int,)):
        return (2, float(v))
    return (4, str(v))


def _sorted(rows: list[tuple]) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    for a, e in zip(_sorted(actual), _sorted(expected)):
        assert len(a) == len(e), (a, e)
        for x, y in zip(a, e):
            if x[0] == 2 and y[0] == 2:
                assert math.isclose(x[1], y[1], rel_tol=rel, abs_tol=1e-9), (a, e)
            else:
                assert x == y, (a, e)


def assert_matches_sql(df, data_dir: str, sql: str, rel: float = 1e-9) -> None:
    assert_same_rows(spark_rows(df), run_sql(data_dir, sql), rel)
