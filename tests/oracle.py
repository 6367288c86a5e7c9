"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    v = _map_like(v)
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if pd.isna(v) if not isinstance(v, (str, bytes)) else False:
        return None
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, base_dir: str, sql: str) -> None:
    left = spark_df.toPandas()
    right = duck(base_dir, sql)
    cols = list(left.columns)
    assert sorted(cols) == sorted(right.columns), (cols, list(right.columns))
    lrows, rrows = rows_of(left, cols), rows_of(right, cols)
    assert len(lrows) == len(rrows), (len(lrows), len(rrows))
    diffs = [(a, b) for a, b in zip(lrows, rrows) if not _close(a, b)]
    assert not diffs, diffs[:5]


def _close(a, b) -> bool:
    """Equal, allowing floats rounded to 6 places to differ in the last place."""
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1.5e-6 * max(1.0, abs(a))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= 1.5e-6 * max(1.0, abs(a))
    return a == b


def _map_like(v):
    if isinstance(v, dict) and set(v) == {"key", "value"} and isinstance(v["key"], (list, tuple)) or (
        isinstance(v, dict) and set(v) == {"key", "value"} and hasattr(v["key"], "tolist")
    ):
        keys = list(v["key"])
        vals = list(v["value"])
        return dict(zip(keys, vals))
    return v
